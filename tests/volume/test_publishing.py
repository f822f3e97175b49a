"""Test that results already partitioned by category are published without a shuffle."""

from shelfshift.config import REPORT_DATE, ScopeConfig
from shelfshift.plans.scope_results import publish, published_table, scope_files
from shelfshift.storage import Location


def test_scope_files_are_published_without_shuffle(spark, tmp_path, shuffled_rows):
    out = Location(spark, str(tmp_path))
    exprs = ["id AS src_item_id", "id AS dst_item_id", "1D AS switching_prob"]
    pairs = spark.range(90).selectExpr(
        "string(id % 3) AS cid3", "'s' AS scope_id", "'order' AS model", *exprs
    )
    scope_files(out, "switching_prob", ScopeConfig()).write(pairs, REPORT_DATE)
    assert shuffled_rows(lambda: publish(out, REPORT_DATE)) == 0
    published = published_table(out, "switching_prob").read(REPORT_DATE)
    assert (published.count(), len(published.inputFiles())) == (90, 3)
