"""Marketplace shop similarity based on shared visitors, product overlap and sales volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY
from shelfshift.functions.numbers import excess_over_share, from_cents, sum_cents
from shelfshift.operators import browsing
from shelfshift.operators.graph import connected_components
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.pairing import build_offset_pairs
from shelfshift.operators.ranking import rank_within, running_sum_within
from shelfshift.scratch import materialize

# Shops compete for a visitor only within one category.
SHOP_SESSION_KEYS = (*browsing.SESSION_KEY, CATEGORY)

SHOP_PAIR_KEYS = ("pop_vender_id1", "pop_vender_id2")


def get_listed_shops(snapshot: DataFrame) -> DataFrame:
    """Return the shops that appear on any top list."""
    return snapshot.filter("top_cid1 IS NOT NULL").select("vender_id").distinct()


def get_shops_with_sales(snapshot: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the shops with positive sales on the top list of any of the given level-1 categories."""
    return get_listed_shops(
        snapshot.filter(F.col("top_cid1").isin(*categories) & (F.col("top_gmv") > 0))
    )


def get_shop_details(snapshot: DataFrame) -> DataFrame:
    """Return one name and URL per shop, taking the minimum when values conflict."""
    return snapshot.groupBy("vender_id").agg(
        F.min("shop_name").alias("name"), F.min("shop_url").alias("url")
    )


def count_shop_views(page_views: DataFrame, shops: DataFrame) -> DataFrame:
    """Count the views of each given shop (``item_id``), grouped by ``SHOP_SESSION_KEYS``."""
    views = browsing.session_views(page_views).filter(F.col(CATEGORY).isNotNull())
    views = views.withColumnRenamed("pop_vender_id", "item_id")
    return browsing.count_views(
        skew_join(views, shops.toDF("item_id"), ["item_id"], "left_semi"),
        SHOP_SESSION_KEYS,
    )


def shop_substitution(view_pairs: DataFrame, exclude_self: bool = False) -> DataFrame:
    """Compute each ordered shop pair's share of the source shop's view pairs."""
    return browsing.compute_view_switching(
        view_pairs, exclude_self=exclude_self
    ).selectExpr(
        "src_item_id AS from_shop_id",
        "dst_item_id AS to_shop_id",
        "page_views_switch",
        "source_total AS from_shop_total_switch",
        "switching_prob AS switch_prob",
    )


def _symmetrize_matches(matches: DataFrame) -> DataFrame:
    """Emit each match in both directions, with one shop's ID, name and product and the other shop's ID."""
    return matches.dropna(subset=list(SHOP_PAIR_KEYS)).selectExpr(
        """stack(2, pop_vender_id1, shop_name1, main_sku_id1, pop_vender_id2,
                    pop_vender_id2, shop_name2, main_sku_id2, pop_vender_id1)
           AS (pop_vender_id1, shop_name, main_sku_id, pop_vender_id2)"""
    )


def _compute_overlap(products: DataFrame, totals: DataFrame) -> DataFrame:
    shared_counts = products.groupBy(*SHOP_PAIR_KEYS).agg(
        F.count_distinct("main_sku_id").alias("match_spu_num")
    )
    with_totals = skew_join(shared_counts, totals, ["pop_vender_id1"])
    return with_totals.withColumn(
        "overlap_ratio", F.try_divide("match_spu_num", "spu_num")
    )


def compute_product_overlap(matches: DataFrame) -> DataFrame:
    """For each ordered shop pair, compute the share of the first shop's matched products that both sell."""
    products = _symmetrize_matches(matches)
    shops = products.groupBy("pop_vender_id1").agg(
        F.count_distinct("main_sku_id").alias("spu_num"),
        F.min("shop_name").alias("shop_name1"),
    )
    names = shops.selectExpr(
        "pop_vender_id1 AS pop_vender_id2", "shop_name1 AS shop_name2"
    )
    return skew_join(_compute_overlap(products, shops), names, ["pop_vender_id2"])


def select_top_products(sales: DataFrame, share: float) -> DataFrame:
    """Select each shop's top products up to a cumulative ``share`` of sales, excluding the one that exceeds it."""
    by_product = sales.filter("main_sku_id IS NOT NULL").groupBy(
        "vender_id", "main_sku_id"
    )
    product_sales = by_product.agg(sum_cents("gmv").alias("sold")).filter("sold > 0")
    running_sum = F.col("running_sum")
    total_sales = F.col("positive_sum")
    ranked = running_sum_within(product_sales, ["vender_id"], "sold", ["main_sku_id"])
    return ranked.filter(
        excess_over_share(running_sum, total_sales, share) <= 0
    ).select(
        "vender_id",
        "main_sku_id",
        from_cents("sold").alias("spu_gmv"),
        F.col("rank").alias("gmv_rank"),
        (running_sum / total_sales).alias("gmv_share"),
    )


def compute_best_seller_overlap(
    matches: DataFrame, best_sellers: DataFrame
) -> DataFrame:
    """For each ordered pair of distinct shops, compute the share of the first shop's best sellers that both offer."""
    top_products = best_sellers.selectExpr("vender_id AS pop_vender_id1", "main_sku_id")
    cross_shop_matches = _symmetrize_matches(
        matches.filter("pop_vender_id1 <> pop_vender_id2")
    )
    products = skew_join(
        cross_shop_matches, top_products, top_products.columns, "left_semi"
    )
    return _compute_overlap(
        products,
        top_products.groupBy("pop_vender_id1").agg(F.count("*").alias("spu_num")),
    )


def compute_rolling_sales(
    sales: DataFrame, shops: DataFrame, report_dates: Sequence[date], days: int
) -> DataFrame:
    """Return positive shop sales totals in cents (``sold``) for the window ending on each report date ``dt``.

    Sales are summed by category (``mode`` 'cid3') and by brand ('brand'), in one scan for all dates.
    """
    shop_sales = skew_join(sales, shops, ["vender_id"], "left_semi").withColumnRenamed(
        "dt", "sale_day"
    )
    exploded = shop_sales.withColumn("dt", F.explode(F.lit(list(report_dates))))
    unpivoted = exploded.filter(
        F.datediff("dt", "sale_day").between(0, days - 1)
    ).selectExpr(
        "dt",
        "vender_id",
        "gmv",
        "stack(2, 'cid3', cid3, 'brand', brand_code) AS (mode, group_id)",
    )
    by_group = unpivoted.filter("group_id IS NOT NULL").groupBy(
        "dt", "mode", "group_id", "vender_id"
    )
    return by_group.agg(sum_cents("gmv").alias("sold")).filter("sold > 0")


def find_sales_rank_neighbours(sales_totals: DataFrame, max_gap: int) -> DataFrame:
    """Find the shops within ``max_gap`` ranks of each shop in that shop's highest-selling groups."""
    group_keys = ["group_id", "mode", "dt"]
    with_max_sales = with_group_totals(
        sales_totals, ["vender_id", "mode", "dt"], F.max("sold").alias("best")
    )
    ranked = rank_within(with_max_sales, group_keys, "sold", ["vender_id"])
    banded = ranked.selectExpr(
        *group_keys,
        "vender_id",
        "rank",
        f"rank div {max_gap + 1} AS band",
        "sold = best AS main",
    )
    banded = materialize(banded, "ranks")
    # Nearby ranks fall in the same or an adjacent band, which avoids a full cross join within large groups.
    pairs = build_offset_pairs(banded, group_keys, "band", [-1, 0, 1])
    is_neighbour = (
        f"a_main AND a_vender_id <> b_vender_id AND abs(a_rank - b_rank) <= {max_gap}"
    )
    return pairs.filter(is_neighbour).selectExpr(
        "dt",
        "a_vender_id AS vender_id",
        "a_rank AS gmv_rank",
        "b_vender_id AS similar_vender_id",
        "b_rank AS similar_vender_gmv_rank",
        "group_id",
        "mode",
    )


def build_competitor_scorecard(
    substitution: DataFrame, overlap: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Combine the three similarity metrics per ordered pair of distinct shops and count how many are present."""
    pair_keys = ["vender_id", "rival_vender_id"]
    by_views = substitution.select("from_shop_id", "to_shop_id", "switch_prob").toDF(
        *pair_keys, "switch_prob"
    )
    by_products = overlap.select(*SHOP_PAIR_KEYS, "overlap_ratio", F.lit(1)).toDF(
        *pair_keys, "overlap_ratio", "matched"
    )
    rank_gap = "abs(gmv_rank - similar_vender_gmv_rank)"
    by_volume = neighbours.selectExpr("vender_id", "similar_vender_id", rank_gap).toDF(
        *pair_keys, "rank_gap"
    )
    metrics = by_views.unionByName(by_products, allowMissingColumns=True)
    metrics = metrics.unionByName(by_volume, allowMissingColumns=True)
    by_pair = metrics.filter("vender_id <> rival_vender_id").groupBy(*pair_keys)
    return by_pair.agg(
        F.max("switch_prob").alias("switch_prob"),
        F.max("overlap_ratio").alias("overlap_ratio"),
        F.min("rank_gap").alias("rank_gap"),
        F.expr(
            "int(count(switch_prob) + count(matched) + least(count(rank_gap), 1)) AS signals"
        ),
    )


def resolve_product_groups(matches: DataFrame) -> DataFrame:
    """Resolve pairwise matches into groups of identical products, with SKU and shop counts per group."""
    offers = matches.selectExpr(
        "stack(2, sku_id1, pop_vender_id1, sku_id2, pop_vender_id2) AS (sku_id, shop)"
    )
    edges = matches.select("sku_id1", "sku_id2")
    components = materialize(
        connected_components(offers.distinct(), "sku_id", edges, "group_id"), "offers"
    )
    sizes = components.groupBy("group_id").agg(
        F.count_distinct("sku_id").alias("group_skus"),
        F.count_distinct("shop").alias("group_shops"),
    )
    skus = components.select("sku_id", "group_id").distinct()
    return skew_join(skus, sizes, ["group_id"]).select(
        "sku_id", "group_id", "group_skus", "group_shops"
    )
