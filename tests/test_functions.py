from datetime import date
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfshift.functions import numbers, text
from shelfshift.functions.dates import week_number
from tests.made_up import EDGE_CASE_STRINGS, create_df


def evaluate(spark, data_type, values, column_fn):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values]).select(
        column_fn(F.col("x"))
    )
    return [value for (value,) in df.collect()]


def test_sum_cents_is_exact(spark):
    amounts = create_df(spark, "x double", [(0.1,), (0.2,), (-0.3,), (1.15,), (None,)])
    assert amounts.agg(numbers.sum_cents("x")).first()[0] == 115
    assert amounts.filter("x IS NULL").agg(numbers.sum_cents("x")).first()[0] == 0


def test_share_comparison_is_exact_for_large_values(spark):
    total = 9 * 10**18
    parts = [total // 5 * 4 + offset for offset in (-1, 0, 1)]
    signs = evaluate(
        spark,
        "bigint",
        parts,
        lambda x: F.sign(numbers.excess_over_share(x, F.lit(total), 0.8)),
    )
    assert signs == [-1, 0, 1]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    big = 10**15
    fractions = [
        (big, big + 1),
        (big + 1, big + 2),
        (1, 3),
        (2, 6),
        (-1, -3),
        (-1, 3),
        (1, -4),
        (7, 2),
        (0, 5),
    ]
    rank_col = F.dense_rank().over(Window.orderBy(numbers.fraction_sort_key("n", "d")))
    ranked = (
        create_df(spark, "n bigint, d bigint", fractions)
        .select("n", "d", rank_col)
        .collect()
    )
    sorted_fractions = sorted({Fraction(n, d) for n, d in fractions})
    assert all(sorted_fractions[rank - 1] == Fraction(n, d) for n, d, rank in ranked)


def test_week_numbers_start_at_one(spark):
    days = [
        date(2016, 8, 1),
        date(2016, 8, 7),
        date(2016, 8, 8),
        date(2017, 7, 31),
        None,
    ]
    assert evaluate(spark, "date", days, lambda x: week_number(x, days[0])) == [
        1,
        1,
        2,
        53,
        None,
    ]


def test_attribute_values_are_cleaned(spark):
    cases = {
        "g#$h#$v/w/x": "v",
        "a/b#$c": "c",
        "其他/x": "其它",
        "a\nb#$c": "c",
        "/x": "",
        " A ": " A ",
    }
    assert evaluate(spark, "string", cases, text.clean_attribute_value) == list(
        cases.values()
    )


def test_plain_number_parses_only_unsigned_decimals(spark):
    invalid = ["", "1.", ".5", "-1", "1e3", "12g", "１２", "12\n", "\t12", "NaN", None]
    assert evaluate(spark, "string", [" 012.50 ", *invalid], text.plain_number) == [
        12.5
    ] + [None] * len(invalid)


def test_folder_keys_are_unique_path_safe_and_reversible(spark):
    texts = [*EDGE_CASE_STRINGS, "奶" * 500, "奶" * 501]
    keys = evaluate(spark, "string", texts, text.folder_key)
    assert keys == [text.folder_name(value) for value in texts]
    assert len({key.lower() for key in keys}) == len(texts)
    assert all(key.isascii() and "/" not in key and 0 < len(key) < 220 for key in keys)
    assert evaluate(spark, "string", keys[:-2], text.folder_text) == EDGE_CASE_STRINGS
