"""Test that results already partitioned by category are loaded into the catalog without a shuffle."""

from shelfshift.config import REPORT_DATE
from shelfshift.sources.catalog_tables import CatalogTable, Database
from shelfshift.storage import Location
from tests.comparison import assert_same_rows


def test_prepartitioned_rows_are_loaded_without_shuffle(spark, tmp_path, shuffled_rows):
    table = CatalogTable(
        Database.open(Location(spark, str(tmp_path))), "filed", "id bigint", "c"
    )
    df = spark.range(0, 90, 1, 3).selectExpr("id", "string(id div 30) AS c")
    assert shuffled_rows(lambda: table.write(df, REPORT_DATE, rebalance=False)) == 0
    assert_same_rows(table.read([REPORT_DATE]).drop("dt"), df)
