"""Test the on-disk size of staged inputs and results."""

from shelfshift.config import REPORT_DATE
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location


def test_dated_table_is_smaller_than_default_parquet_output(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1)
    df.write.parquet(str(tmp_path / "plain"))
    DatedTable(Location(spark, str(tmp_path / "table")), "id bigint").write(
        df, REPORT_DATE
    )
    default_size, table_size = (
        next((tmp_path / name).rglob("part-*")).stat().st_size
        for name in ("plain", "table")
    )
    assert table_size < 0.75 * default_size
