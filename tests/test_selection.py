import csv
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from shelfshift.codes import CATEGORY, SKU
from shelfshift.config import (
    AssortmentOptions,
    ModelOptions,
    RunConfig,
    ScopeConfig,
    TreeOptions,
)
from shelfshift.operators import assortment
from shelfshift.operators.candidates import (
    ATTRIBUTE_COLUMNS,
    CANDIDATE_KEY,
    SALES_COLUMNS,
    SWITCHING_COLUMNS,
)
from shelfshift.operators.decision_tree import decision_tree
from shelfshift.plans import features, profit, selection
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.storage import Location
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import copy_warehouse, create_df

END_DATE = RunConfig().end_date


@pytest.fixture(scope="module")
def selected(spark, small, tmp_path_factory):
    """Run assortment selection and return its output folder and decisions."""
    folder = tmp_path_factory.mktemp("selection")
    return folder, selection.assortment_selection(
        spark, small, model=ModelOptions(trials=1), out_dir=str(folder)
    )


@pytest.fixture
def out(spark, selected):
    return Location(spark, str(selected[0]))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("candidate_base", ("web_id", "sku_name")),
        ("candidate_margin", SALES_COLUMNS),
        ("candidate_attributes", ATTRIBUTE_COLUMNS),
        ("candidate_switching", SWITCHING_COLUMNS),
    ],
)
def test_selection_input_matches_sql_definitions(out, small, name, columns):
    stored_df = (
        selection.selection_table(out).read(END_DATE).select(*CANDIDATE_KEY, *columns)
    )
    assert_same_rows(
        stored_df,
        fetch_sql_rows(
            small, name, f"SELECT {', '.join(stored_df.columns)} FROM result"
        ),
    )


def test_selection_input_falls_back_from_observed_to_predicted_to_site_mean(out):
    rows = selection.selection_table(out).read(END_DATE).collect()
    rates = {
        (r[CATEGORY], r[SKU]): r
        for r in profit.prediction_table(out, "profit_rate").read(END_DATE).collect()
    }
    rates_by_site = defaultdict(list)
    for row in rows:
        if (row[CATEGORY], row[SKU]) in rates and row.web_id in (0, 1, 2):
            rates_by_site[row[CATEGORY], row.web_id].append(row.profit_rate)

    def get_expected_source_and_rate(row):
        if rate_row := rates.get((row[CATEGORY], row[SKU])):
            return (
                "predicted" if rate_row.observed_rate is None else "observed"
            ), rate_row.profit_rate
        site_rates = rates_by_site.get((row[CATEGORY], row.web_id))
        return (
            ("site_mean", pytest.approx(fmean(site_rates)))
            if site_rates
            else ("none", None)
        )

    assert {row.rate_source for row in rows} >= {"observed", "predicted", "site_mean"}
    for row in rows:
        assert (row.rate_source, row.profit_rate) == get_expected_source_and_rate(row)
        margin = (
            None
            if row.profit_rate is None
            else pytest.approx(row.profit_rate / 100 * row.total_net_sales)
        )
        assert row.total_net_margin == margin
    report_df = (
        selection.site_rate_files(out)
        .read(END_DATE)
        .select(CATEGORY, "web_id", "mean_profit_rate")
    )
    assert_same_rows(
        report_df,
        [(*site, fmean(site_rates)) for site, site_rates in rates_by_site.items()],
    )


def test_selection_report_includes_all_category_attributes(selected, small):
    query = f"""
        SELECT {CATEGORY}, count(DISTINCT {SKU}), list(DISTINCT 'attr:' || attr_name) FILTER (attr_name IS NOT NULL)
        FROM result LEFT JOIN (FROM sku_attributes WHERE dt = '{END_DATE}') USING ({CATEGORY}) GROUP BY 1"""
    for category, sku_count, attr_columns in fetch_sql_rows(
        small, "candidate_base", query
    ):
        (file,) = selected[0].glob(
            f"reports/selection_input/dt={END_DATE}/{CATEGORY}={category}/*/part-*"
        )
        with file.open(encoding="utf-8", newline="") as handle:
            header, *rows = csv.reader(handle, delimiter="\t", quoting=csv.QUOTE_NONE)
        assert header[20:] == sorted(attr_columns)
        assert [len(row) for row in rows] == [len(header)] * sku_count


def test_subclass_run_does_not_overwrite_category_table(spark, out, small):
    query = f"SELECT {CATEGORY}, subclass, list({SKU}) FROM result GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1"
    ((category, subclass, subclass_skus),) = fetch_sql_rows(
        small, "level4_members", query
    )
    category_skus = {
        row[SKU]
        for row in selection.selection_table(out).read(END_DATE, [category]).collect()
    }
    inputs = CategoryInputs.of(spark, small, RunConfig(categories=(category,)))
    subclass_df = selection.build_selection_input(inputs, out, ScopeConfig(), subclass)
    assert (
        {row[SKU] for row in subclass_df.collect()}
        == category_skus & set(subclass_skus)
        != category_skus
    )
    assert selection.selection_table(out).read(END_DATE, [category]).count() == len(
        category_skus
    )


def test_every_candidate_has_decision_and_impact_totals_reconcile(
    spark, selected, small
):
    folder, decisions_df = selected
    assert_same_rows(
        decisions_df.select(*CANDIDATE_KEY),
        (row[:2] for row in fetch_sql_rows(small, "candidate_base")),
    )
    rows = decisions_df.collect()
    assert {(row.web_id == 2, row.decision) for row in rows} == {
        (True, "add"),
        (True, "skip"),
        (False, "keep"),
        (False, "drop"),
    }
    for category in {row[CATEGORY] for row in rows}:
        sales, sku_counts = Counter(), Counter()
        for row in rows:
            if row[CATEGORY] == category:
                sales[row.decision] += max(row.total_net_sales or 0, 0)
                sku_counts[row.decision] += 1
        assert (
            sales["drop"] <= 0.05 * (sales["drop"] + sales["keep"])
            and sku_counts["add"] <= sku_counts["drop"]
        )
    impact = selection.assortment_impact(
        spark, small, recompute=False, out_dir=str(folder)
    ).collect()
    assert sum(row.dropped_skus for row in impact) == sum(
        row.decision == "drop" for row in rows
    )
    assert sum(row.margin_impact for row in impact) == pytest.approx(
        sum(row.margin_impact for row in rows)
    )


def test_keeps_best_sellers_with_missing_or_zero_sales_estimate(spark, tiny, tmp_path):
    top_sellers_query = f"SELECT {SKU}, order_net_sales FROM result WHERE web_id = 0 ORDER BY 2 DESC NULLS LAST LIMIT 2"
    (missing, sales), (zeroed, _) = fetch_sql_rows(
        tiny, "candidate_sales_summary", top_sellers_query
    )
    estimates_query = f"""
        SELECT * REPLACE (if({SKU} = {zeroed}, 0, total_net_sales) AS total_net_sales)
        FROM sku_estimates WHERE {SKU} <> {missing}"""
    data_dir = copy_warehouse(tiny, tmp_path / "in", {"sku_estimates": estimates_query})
    out = str(tmp_path / "out")
    impact_df = selection.assortment_impact(
        spark, data_dir, model=ModelOptions(trials=1), out_dir=out
    )
    assert_same_rows(
        impact_df,
        selection.assortment_impact(spark, data_dir, recompute=False, out_dir=out),
    )
    rows = {
        row[SKU]: row
        for row in selection.assortment_table(Location(spark, out))
        .read(END_DATE)
        .collect()
    }
    assert (
        rows[missing].decision,
        rows[missing].total_net_sales,
        rows[zeroed].decision,
    ) == ("keep", sales, "keep")
    assert {row.decision for row in rows.values() if row.total_net_sales is None} <= {
        "keep",
        "skip",
    }
    assert all(
        row.sales_impact < 0
        for row in rows.values()
        if row.decision == "drop" and row.total_net_sales > 0
    )


def test_assortment_replaces_lowest_utility_skus_within_budget(spark):
    schema = f"""
        {SKU} bigint, web_id int, subclass string, total_net_sales double, final_switching double,
        halo_factor double, profit_rate double"""
    rows = [
        (1, 0, "milk", 400.0, 0.5, 1.0, 10.0),
        (2, 1, "milk", 450.0, 0.0, 1.0, 10.0),
        (3, 0, "milk/fresh", 40.0, 0.1, 1.5, 10.0),
        (4, None, None, 50.0, 0.2, 1.0, None),
        (5, 0, "milk", 50.0, 0.4, 1.0, 10.0),
        (6, 0, "cheese", 10.0, 0.1, 1.0, 10.0),
        (7, 2, "milk", 100.0, 0.3, 1.0, 10.0),
        (8, 2, "milk", 100.0, 0.05, 1.0, 10.0),
    ]
    candidates_df = create_df(spark, schema, rows).selectExpr("*", f"'c' AS {CATEGORY}")
    pairs = [("c", 3, 3, 0.2), ("c", 3, 4, 0.2), ("c", 3, 1, 0.6)]
    switching_df = create_df(
        spark,
        f"{CATEGORY} string, src_item_id bigint, dst_item_id bigint, switching_prob double",
        pairs,
    )
    decisions_df = assortment.choose_assortment(
        candidates_df, switching_df, AssortmentOptions(0.1, sales_weight=0)
    )
    # The budget is 100. SKU 2 alone exceeds it, SKU 6 is the only cheese, and SKU 5 exceeds the remaining budget.
    assert_same_rows(
        decisions_df.filter("decision <> 'keep'").select(
            SKU, "utility", "decision", "sales_impact"
        ),
        [
            (3, 0.6, "drop", -6 - 36 * 0.25),
            (4, 1.0, "drop", -10 - 40 * 0.09),
            (7, 3.0, "add", 30.0),
            (8, 0.5, "skip", 0.0),
        ],
    )
    assert_same_rows(
        assortment.assortment_impact(decisions_df), [("c", 4, 1, 2, 1000.0, 1.4, 0.14)]
    )


def build_reference_tree(skus, flows, options, path=()):
    """Build the expected tree recursively in plain Python, as {path: (SKU count, split attribute)}."""
    node_flows = [
        (a, b, spend) for a, b, spend in flows if a != b and a in skus and b in skus
    ]
    total_spend = sum(spend for *_, spend in node_flows)

    def compute_gain(name):
        source_shares = Counter()
        target_shares = Counter()
        observed_share = 0
        for a, b, spend in node_flows:
            source = skus[a].get(name, "缺失")
            target = skus[b].get(name, "缺失")
            source_shares[source] += spend / total_spend
            target_shares[target] += spend / total_spend
            observed_share += spend / total_spend * (source == target)
        chance_share = min(
            sum(source_shares[value] * target_shares[value] for value in source_shares),
            1,
        )
        noise = options.min_significance * math.sqrt(
            chance_share * (1 - chance_share) / len(node_flows)
        )
        return (
            round(observed_share - chance_share, 9)
            if observed_share - chance_share >= max(options.min_gain, noise)
            else 0
        )

    can_split = (
        len(path) < options.max_depth and len(node_flows) >= options.min_transitions
    )
    best_attr = can_split and max(
        sorted({name for attrs in skus.values() for name in attrs}), key=compute_gain
    )
    if not (best_attr and compute_gain(best_attr)):
        return {path: (len(skus), None)}
    nodes = {path: (len(skus), best_attr)}
    for value in {attrs.get(best_attr, "缺失") for attrs in skus.values()}:
        child_skus = {
            sku: attrs
            for sku, attrs in skus.items()
            if attrs.get(best_attr, "缺失") == value
        }
        nodes |= build_reference_tree(child_skus, node_flows, options, (*path, value))
    return nodes


def test_decision_tree_recovers_synthetic_attribute_hierarchy(spark):
    rng = random.Random(5)
    skus = {
        sku: {name: rng.choice("xy") for name in ("brand", "size", "hue")}
        for sku in range(40)
    }
    del skus[0]["size"]
    flows = [
        (
            a,
            b,
            rng.random()
            * (9 if x["brand"] == y["brand"] else 1)
            * (3 if x.get("size") == y.get("size") else 1),
        )
        for a, x in skus.items()
        for b, y in skus.items()
    ]
    sku_rows = [("c", sku, attrs, 1.0) for sku, attrs in skus.items()] + [
        ("bare", 99, None, 1.0)
    ]
    options = TreeOptions(max_depth=2, min_gain=0.05)
    nodes = decision_tree(
        create_df(
            spark,
            f"{CATEGORY} string, {SKU} bigint, attributes map<string, string>, sale_amount double",
            sku_rows,
        ),
        create_df(
            spark, "from_item_id bigint, item_id bigint, spendswitch_ad double", flows
        ).selectExpr("*", f"'c' AS {CATEGORY}", "1L AS transitions"),
        options,
    ).collect()
    nodes_by_id = {node.node_id: node for node in nodes}

    def get_path(node):
        return (
            ()
            if node.parent_id is None
            else (*get_path(nodes_by_id[node.parent_id]), node.attr_value)
        )

    actual = {
        get_path(node): (node.sku_count, node.split_attr)
        for node in nodes
        if node[CATEGORY] == "c"
    }
    assert actual == build_reference_tree(skus, flows, options)
    assert [actual[key][1] for key in [(), ("x",), ("y",)]] == ["brand", "size", "size"]
    assert [
        (node.depth, node.split_attr) for node in nodes if node[CATEGORY] == "bare"
    ] == [(0, None)]


def test_decision_trees_partition_all_switching_skus(spark, small):
    nodes = selection.consumer_decision_tree(spark, small).collect()
    sku_counts_by_parent = Counter()
    for node in nodes:
        sku_counts_by_parent[node.parent_id] += node.sku_count
    assert sku_counts_by_parent[None] == len(fetch_sql_rows(small, "switching_skus"))
    assert any(node.split_attr for node in nodes)
    for node in nodes:
        assert sku_counts_by_parent[node.node_id] == (
            0 if node.split_attr is None else node.sku_count
        )


def unpivot_attributes(wide_df):
    return wide_df.selectExpr(
        CATEGORY, "sku_id", "web_id", "inline(arrays_zip(attr_names, attr_values))"
    )


def test_unpivoted_wide_matrix_matches_long_format(spark, hostile):
    assert_same_rows(
        unpivot_attributes(features.attribute_matrix_wide(spark, hostile)),
        fetch_sql_rows(hostile, "attribute_matrix"),
    )
    single_category_df = features.attribute_matrix_wide(
        spark, hostile, RunConfig(categories=("007",))
    )
    attr_names = [
        field.metadata["attr_name"] for field in single_category_df.schema[3:]
    ]
    unpivoted = [
        (*row[:3], *attr)
        for row in single_category_df.collect()
        for attr in zip(attr_names, row[3:])
    ]
    assert_same_rows(
        unpivoted,
        fetch_sql_rows(
            hostile, "attribute_matrix", f"FROM result WHERE {CATEGORY} = '007'"
        ),
    )


def test_matrix_supports_high_cardinality_attribute_names(spark, tiny, tmp_path):
    attributes_query = f"""
        SELECT range AS row_seq, range // 40 AS sku_id, 0 AS web_id, 'name ' || range AS attr_name,
               'value' AS attr_value, (range // 40)::TEXT AS {CATEGORY}, DATE '{END_DATE}' AS dt FROM range(300 * 40)"""
    data_dir = copy_warehouse(
        tiny, tmp_path / "in", {"sku_attributes": attributes_query}
    )
    out = tmp_path / "out"
    expected = [
        (str(i // 40), i // 40, 0, f"name {i}", "value") for i in range(300 * 40)
    ]
    assert_same_rows(features.attribute_matrix(spark, data_dir), expected)
    assert_same_rows(
        unpivot_attributes(features.attribute_matrix_wide(spark, data_dir)), expected
    )
    for category in "01":
        features.attribute_matrix(
            spark, data_dir, RunConfig(categories=(category,)), str(out)
        )
    assert_same_rows(
        unpivot_attributes(
            features.matrix_table(Location(spark, str(out))).read(END_DATE)
        ),
        expected[:80],
    )
