"""Test that a long scope ID does not inflate the size of a scope's pair files."""

import gzip

from pyspark.sql import functions as F

from shelfshift.config import REPORT_DATE, ScopeConfig
from shelfshift.plans.scope_results import scope_files
from shelfshift.storage import Location


def test_pair_files_with_long_scope_id_are_compressed(spark, tmp_path):
    scope_id = "-".join(map(str, range(1000, 1100)))
    pairs = spark.range(5000).selectExpr(
        "id AS src_item_id", "1L AS dst_item_id", "0.5D AS switching_prob"
    )
    files = scope_files(Location(spark, str(tmp_path)), "switching_prob", ScopeConfig())
    metadata_columns = {
        "scope_id": F.lit(scope_id),
        "model": F.lit("order"),
        "cid3": F.lit("a"),
    }
    files.write(pairs.withColumns(metadata_columns), REPORT_DATE)
    (file,) = tmp_path.rglob("part-*")
    assert file.stat().st_size < 20 * 5000 and files.read(REPORT_DATE).count() == 5000
    lines = gzip.decompress(file.read_bytes()).decode().splitlines()
    assert sorted(lines) == sorted(
        f"{scope_id}\t{item}\t1\t0.5\torder" for item in range(5000)
    )
