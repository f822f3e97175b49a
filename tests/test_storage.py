from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfshift import scratch
from shelfshift.operators.attributes import get_attribute_names_from_map
from shelfshift.plans.catalog import category_dimension
from shelfshift.sources.catalog_tables import CatalogTable, Database
from shelfshift.sources.formats import (
    ORC,
    PARQUET,
    PLAIN_TEXT_WITH_HEADER,
    TEXT,
    TsvFormat,
)
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.sources.wide_text import format_wide_text, wide_text_table
from shelfshift.storage import Location
from tests.comparison import assert_same_rows
from tests.made_up import EDGE_CASE_STRINGS, create_df

DAY = date(2017, 7, 31)
NEXT_DAY = date(2017, 8, 1)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def read_part_file_lines(folder: Path) -> list[list[str]]:
    return [
        file.read_bytes().decode().split("\n")[:-1]
        for file in sorted(folder.rglob("part-*"))
    ]


@pytest.mark.parametrize(
    "file_format", [PARQUET, ORC, TEXT], ids=["parquet", "orc", "text"]
)
def test_edge_case_strings_round_trip_in_data_and_partition_columns(
    spark, folder, file_format
):
    rows = [(value, 2**62 + 1, 1 / 3, value) for value in EDGE_CASE_STRINGS] + [
        (None, None, None, "nulls")
    ]
    table = DatedTable(folder, "t string, n bigint, x double", ("c",), file_format)
    table.write(create_df(spark, "t string, n bigint, x double, c string", rows), DAY)
    assert_same_rows(table.read(DAY).drop("dt"), rows)
    assert_same_rows(
        table.read(DAY, ["", "007", "奶酪"]).select("c"), [("",), ("007",), ("奶酪",)]
    )


@pytest.mark.parametrize("file_format", [PARQUET, TEXT], ids=["parquet", "text"])
def test_long_partition_values_round_trip(spark, folder, file_format):
    merged_category = "-".join(map(str, range(200)))
    subclass = "奶" * 1000
    rows = [
        (1, merged_category, "short"),
        (2, "7", subclass),
        (3, merged_category, subclass + "!"),
    ]
    table = DatedTable(folder, "n int", ("c", "s"), file_format)
    for row in rows:
        table.write(create_df(spark, "n int, c string, s string", [row]), DAY)
    assert_same_rows(table.read(DAY).drop("dt"), rows)
    assert_same_rows(table.read(DAY, [merged_category]).drop("dt"), rows[::2])


def test_catalog_table_overwrites_only_incoming_partitions(spark, folder):
    database = Database.open(folder)
    table = CatalogTable(database, "counts", "n int", "c")
    rows = [*enumerate([*EDGE_CASE_STRINGS, "x" * 999, "12"])]
    table.write(create_df(spark, "n int, c string", rows), DAY)
    table.write(create_df(spark, "n int, c string", [(1, "12")]), NEXT_DAY)
    table.write(create_df(spark, "n int, c string", [(-1, "12")]), DAY)
    assert_same_rows(table.read([DAY]).drop("dt"), [*rows[:-1], (-1, "12")])
    assert_same_rows(
        spark.sql(f"SELECT n, dt FROM {database.name}.counts WHERE c = '12'"),
        [(-1, DAY), (1, NEXT_DAY)],
    )

    spark.sql(f"DROP TABLE {table.full_name}")
    assert_same_rows(table.read([DAY, NEXT_DAY], ["12"]).select("n"), [(-1,), (1,)])


def test_empty_rerun_clears_daily_catalog_partition(spark, folder):
    table = CatalogTable(Database.open(folder), "days", "id bigint", format="orc")
    for day, row_count in ((DAY, 2), (NEXT_DAY, 1), (DAY, 0)):
        table.write(spark.range(row_count), day)
    assert_same_rows(spark.table(table.full_name), [(0, NEXT_DAY)])


def test_plain_text_is_never_quoted(spark, folder, tmp_path):
    table = DatedTable(folder, "t string, n int", format=PLAIN_TEXT_WITH_HEADER)
    table.write(
        create_df(
            spark, "t string, n int", [(value, None) for value in EDGE_CASE_STRINGS]
        ),
        DAY,
    )
    sanitized = [
        value.translate(str.maketrans("\t\n\r", "   ")) for value in EDGE_CASE_STRINGS
    ]
    files = read_part_file_lines(tmp_path)
    assert {lines[0] for lines in files} == {"t\tn"}
    assert sorted(line for lines in files for line in lines[1:]) == sorted(
        f"{value}\t" for value in sanitized
    )
    assert_same_rows(
        table.read(DAY).drop("dt"), [(value or None, None) for value in sanitized]
    )


def test_malformed_text_rows_are_repaired_or_dropped(folder, tmp_path):
    # Simulate malformed input: a NUL in place of 's', too few fields, too many, a blank line and an invalid number.
    (tmp_path / f"dt={DAY}").mkdir()
    (tmp_path / f"dt={DAY}" / "part-0").write_text(
        "u\0er\t1\nshort\ntoo\tlong\t3\n\nother\tx\n"
    )
    table = DatedTable(folder, "t string, n int", format=TsvFormat(repair=True))
    assert_same_rows(table.read(DAY).drop("dt"), [("user", 1), ("other", None)])


@pytest.mark.parametrize(
    "file_format", [ORC, TEXT, PLAIN_TEXT_WITH_HEADER], ids=["orc", "text", "plain"]
)
def test_rerun_overwrites_only_target_partitions(spark, folder, file_format):
    table = DatedTable(folder, "n int", ("c",), file_format)
    initial_df = create_df(spark, "n int, c string", [(1, "a"), (2, "b"), (3, "c")])
    table.write(initial_df, DAY)
    table.write(initial_df, NEXT_DAY)

    table.write(create_df(spark, "n int, c string", [(10, "a")]), DAY)
    assert_same_rows(table.read(DAY).drop("dt"), [(10, "a"), (2, "b"), (3, "c")])
    table.replace(create_df(spark, "n int, c string", [(11, "a")]), DAY, ["a", "b"])
    assert_same_rows(table.read(DAY).drop("dt"), [(11, "a"), (3, "c")])
    table.replace(initial_df.filter("false"), DAY)
    assert table.read(DAY).isEmpty()
    assert_same_rows(table.read(NEXT_DAY).drop("dt"), initial_df)


def test_failed_rerun_preserves_existing_partition(spark, folder):
    table = DatedTable(folder, "id bigint")
    table.replace(spark.range(2), DAY)
    with pytest.raises(PySparkException, match="made-up fault"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up fault')) AS id"
            ),
            DAY,
        )
    assert_same_rows(table.read(DAY), [(0, DAY), (1, DAY)])
    assert table.read(NEXT_DAY).dtypes == table.read(DAY).dtypes


def test_wide_text_has_per_category_attribute_columns(spark, folder, tmp_path):
    rows = [("1", n, {"size": str(n), "a\tb": None}) for n in range(6)] + [
        ("2", 7, {"hue": "re\nd"}),
        ("3", 8, None),
    ]
    skus_df = create_df(
        spark,
        "item_third_cate_cd string, item_sku_id bigint, attributes map<string, string>",
        rows,
    )
    wide_text_table(folder).write(
        format_wide_text(
            skus_df, get_attribute_names_from_map(skus_df), rows_per_file=3
        ),
        DAY,
    )
    *category1_files, category2_lines, category3_lines = read_part_file_lines(tmp_path)
    key_header = "item_third_cate_cd\titem_sku_id"
    assert [lines[0] for lines in category1_files] == [
        f"{key_header}\tattr:a b\tattr:size"
    ] * 2
    assert sorted(line for lines in category1_files for line in lines[1:]) == [
        f"1\t{n}\t\t{n}" for n in range(6)
    ]
    assert category2_lines == [f"{key_header}\tattr:hue", "2\t7\tre d"]
    assert category3_lines == [key_header, "3\t8"]


def test_merged_table_ignores_replays_and_failed_batches(spark, folder):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    table = MergedTable(folder, "k int, n bigint", sum_by_key, fan_in=2)
    batch_df = create_df(spark, "k int, n bigint", [(1, 1)])
    assert table.read().isEmpty()
    for batch_id in ["a", "b", "a", "c", "d", "b", "e"]:
        table.apply(batch_id, batch_df)
    with pytest.raises(PySparkException, match="made-up fault"):
        table.apply(
            "f",
            spark.range(9).selectExpr(
                "1 AS k", "if(id < 8, id, raise_error('made-up fault')) AS n"
            ),
        )
    assert_same_rows(table.read(), [(1, 5)])

    reopened = MergedTable(folder, "k int, n bigint", sum_by_key, fan_in=2)
    # The first four batches have been compacted in pairs, and then into a single folder.
    assert_same_rows(reopened.earlier_rows("d", batch_df.select("k")), [(1, 2), (1, 1)])
    assert_same_rows(reopened.earlier_rows("e", batch_df.select("k")), [(1, 4)])
    for batch_id in ["a", "f"]:
        reopened.apply(batch_id, batch_df)
    assert_same_rows(reopened.read(), [(1, 6)])


def test_category_dimension_reads_tree_from_text_file(spark, tmp_path):
    header = [
        f"item_{level}_cate_{suffix}"
        for level in ("first", "second", "third")
        for suffix in ("cd", "name")
    ]
    lines = [
        header,
        ["NULL"] * 6,
        ["1", "a", "2", "b", "3", "old"],
        ["NULL", " a", "9", '"b', "3", "x-y/z "],
    ]
    (tmp_path / "tree").write_text("".join("\t".join(line) + "\n" for line in lines))
    dimension_df = category_dimension(spark, "unused", tree_file=str(tmp_path / "tree"))
    assert_same_rows(dimension_df, [(None, "a", "9", '"b', "3", "x-y/z")])


def test_warehouse_scans_use_partition_pruning(spark, tiny, tmp_path):
    matches_df = Warehouse(spark, tiny).table("shop_sku_matches")
    matches_df.write.partitionBy("dt").parquet(
        str(tmp_path / "shop_sku_matches.parquet")
    )
    latest_df = Warehouse(spark, str(tmp_path)).latest(
        "shop_sku_matches", also=(date(2017, 6, 10),)
    )
    assert_same_rows(latest_df, matches_df.filter("dt IN ('2017-06-10', '2017-07-29')"))
    assert (
        "PartitionFilters: [dt"
        in latest_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("extension", "file_format"), [("orc", ORC), ("tsv", TsvFormat(header=True))]
)
def test_warehouse_reads_orc_and_text_tables(
    spark, tiny, tmp_path, extension, file_format
):
    order_lines_df = Warehouse(spark, tiny).table("order_lines")
    encoded_df = order_lines_df.select(*file_format.encode(order_lines_df.schema))
    file_format.writer(encoded_df).save(str(tmp_path / f"order_lines.{extension}"))
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).table("order_lines"), order_lines_df
    )
    with pytest.raises(FileNotFoundError, match="page_views"):
        Warehouse(spark, str(tmp_path)).table("page_views")


def test_warehouse_reads_from_catalog_database(spark, tiny):
    shops_df = Warehouse(spark, tiny).table("shop_snapshots")
    shops_df.withColumns(
        {"dt": F.col("dt").cast("string"), "extra": F.lit(1)}
    ).createGlobalTempView("shop_snapshots")
    snapshot_df = Warehouse(spark, "catalog:global_temp").snapshot(
        "shop_snapshots", DAY
    )
    assert_same_rows(snapshot_df, shops_df.filter(F.col("dt") == DAY))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        inner_file = Location(
            spark, scratch.materialize(outer_df, "inner").inputFiles()[0]
        )
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
