"""Test that streaming and incremental jobs match batch results regardless of input batching or interruptions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfshift.plans import incremental, shops
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.schemas import TABLE_SCHEMAS
from shelfshift.storage import Location
from shelfshift.streaming import listings, orders, views
from shelfshift.streaming.runner import StreamOptions
from tests.comparison import assert_same_rows, connect, fetch_sql_rows
from tests.made_up import create_df

# Definition name -> (streaming job, source table, last table updated in each micro-batch).
STREAMS = {
    "click_sessions": (views.stream_click_sessions, "page_views", "sessions"),
    "live_shop_substitution": (views.stream_shop_substitution, "page_views", "pairs"),
    "clean_order_lines": (orders.stream_order_dedupe, "order_lines", "lines"),
    "weekly_sales": (orders.stream_weekly_sales, "order_lines", "weeks"),
    "basket_transitions": (orders.stream_basket_transitions, "order_lines", "pairs"),
    "current_candidates": (listings.stream_candidate_upsert, "candidate_skus", "skus"),
    "shop_sales_windows": (listings.stream_shop_gmv_windows, "shop_gmv", "windows"),
}


class Stop(Exception):
    """Raised to simulate a job interruption."""


def write_input_batch(
    source_dir: str, table: str, target_dir: Path, batch_id: int, num_batches: int
) -> None:
    """Write one input batch, hashing on row number to ignore event time and spread duplicates across batches."""
    (target_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    with connect(source_dir) as connection:
        batch_query = f"FROM {table} QUALIFY hash(row_number() OVER ()) % {num_batches} = {batch_id}"
        connection.execute(
            f"COPY ({batch_query}) TO '{target_dir}/{table}.parquet/{batch_id}.parquet'"
        )
        connection.execute(
            f"COPY shop_snapshots TO '{target_dir}/shop_snapshots.parquet'"
        )


@pytest.fixture(scope="module")
def interrupted_streams(request, spark, hostile, tmp_path_factory):
    """Run each stream on three batches, failing once before and once after a batch's final commit marker."""
    original_touch = Location.touch
    failure_points = {}

    def touch_with_failure(marker: Location) -> None:
        matched_patterns = [
            pattern for pattern in list(failure_points) if fnmatch(marker.path, pattern)
        ]
        if not matched_patterns or failure_points.pop(matched_patterns[0]) == "after":
            original_touch(marker)
        if matched_patterns:
            raise Stop

    def run_stream(name: str, base_dir: Path):
        (job, table, last_table), data_dir, out_dir = (
            STREAMS[name],
            base_dir / "in",
            str(base_dir / "out"),
        )
        failure_points[f"{out_dir}/*/{last_table}/_applied/*-batch-1"] = "before"
        failure_points[f"{out_dir}/*/{last_table}/_applied/*-batch-2"] = "after"
        write_input_batch(hostile, table, data_dir, 0, 3)
        for batch_id in (1, 2):
            write_input_batch(hostile, table, data_dir, batch_id, 3)
            with pytest.raises(StreamingQueryException, match="Stop"):
                job(
                    spark,
                    str(data_dir),
                    options=StreamOptions(files_per_batch=1),
                    out_dir=out_dir,
                )
        return job(spark, str(data_dir), out_dir=out_dir).collect(), out_dir

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(Location, "touch", touch_with_failure)
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "clean_order_lines"]
)
def test_interrupted_stream_matches_batch_result(interrupted_streams, hostile, name):
    rows, _ = interrupted_streams[name].result()
    assert_same_rows(rows, fetch_sql_rows(hostile, name))


def test_order_lines_are_deduplicated_or_quarantined(
    spark, interrupted_streams, hostile
):
    rows, out_dir = interrupted_streams["clean_order_lines"].result()
    assert_same_rows(
        (row[:5] for row in rows),
        (row[:5] for row in fetch_sql_rows(hostile, "clean_order_lines")),
    )
    with connect(hostile) as connection:
        valid_query = "FROM order_lines WHERE sale_ord_valid_flag = 1"
        line_columns = (
            "item_sku_id, sale_ord_id, sale_ord_tm::DATE, sale_qtty, after_prefr_amount"
        )
        versions = set(
            connection.sql(f"SELECT {line_columns} {valid_query}").fetchall()
        )
        incomplete_query = f"{valid_query} AND (user_id IS NULL OR parent_sale_ord_id IS NULL OR sale_ord_tm IS NULL)"
        expected_quarantined = connection.sql(incomplete_query).fetchall()
    assert all(row[2:] in versions for row in rows)
    assert_same_rows(
        orders.quarantine_table(Location(spark, out_dir)).read(), expected_quarantined
    )


def test_late_orders_retract_superseded_basket_transitions(spark, tmp_path):
    def ingest_orders(*days: int):
        """Append orders in which one customer buys SKU n on day n of the month, then run the stream."""
        lines = [
            (
                n,
                n,
                "u",
                n,
                datetime(2017, 1, n),
                None,
                1.0,
                0.1,
                0.1,
                1,
                "",
                "",
                "c",
                None,
            )
            for n in days
        ]
        orders_df = create_df(spark, TABLE_SCHEMAS["order_lines"], lines)
        orders_df.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
        return orders.stream_basket_transitions(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )

    ingest_orders(1, 3, 4, 5, 6, 8)
    assert_same_rows(
        ingest_orders(2, 7), [("c", day, day + 1, 1, 0.2) for day in range(1, 8)]
    )


def test_order_upsert_resumes_and_accepts_out_of_order_loads(
    spark, tiny, tmp_path, monkeypatch
):
    def write_order_lines(condition: str) -> None:
        with connect(tiny) as connection:
            connection.execute(
                f"COPY (FROM order_lines WHERE {condition}) TO '{tmp_path}/order_lines.parquet'"
            )

    attempted_months = []
    original_store = MergedTable._store

    def store_with_failure(table, first, last, name, rows):
        attempted_months.append(name[5:12])
        if attempted_months == ["2017-06", "2017-07"]:
            raise Stop
        original_store(table, first, last, name, rows)

    monkeypatch.setattr(MergedTable, "_store", store_with_failure)
    out_dir = str(tmp_path / "out")
    write_order_lines("dt BETWEEN '2017-06-01' AND '2017-08-02'")
    with pytest.raises(Stop):
        incremental.order_lines_upsert(spark, str(tmp_path), out_dir)
    partial_df = incremental.current_order_lines(Location(spark, out_dir)).read()
    assert {row.dt.month for row in partial_df.collect()} == {6}
    incremental.order_lines_upsert(spark, str(tmp_path), out_dir)
    write_order_lines("dt >= '2017-05-01'")
    result = incremental.order_lines_upsert(spark, str(tmp_path), out_dir)
    assert attempted_months[2:] == ["2017-07", "2017-08", "2017-05", "2017-08"]
    assert_same_rows(result, fetch_sql_rows(tmp_path, "order_lines_upsert"))


def test_backfill_recomputes_only_incomplete_partitions(spark, small, tmp_path):
    def list_partition_files(day: str) -> set[Path]:
        return set((tmp_path / "shop_volume_similarity" / f"dt={day}").glob("part-*"))

    shops.shop_volume_similarity_daily(spark, small, out_dir=str(tmp_path))
    committed_files = list_partition_files("2017-07-31")
    # Simulate an interrupted run: data files without a commit marker.
    for day in ("2017-07-24", "2017-07-25"):
        (tmp_path / "shop_volume_similarity" / f"dt={day}").mkdir()
        (tmp_path / "shop_volume_similarity" / f"dt={day}" / "part-0").write_text(
            "half a file"
        )
    result = incremental.shop_volume_backfill(
        spark, small, dates_per_pass=4, out_dir=str(tmp_path)
    )
    assert_same_rows(result, fetch_sql_rows(small, "shop_volume_backfill"))
    assert (
        list_partition_files("2017-07-31") == committed_files
        and len(list_partition_files("2017-07-24")) == 1
    )


def test_rolling_substitution_resumes_after_last_completed_day(spark, tiny, tmp_path):
    for day in (3, 4, 4):
        result = incremental.shop_substitution_rolling(
            spark, tiny, run_date=date(2017, 8, day), out_dir=str(tmp_path)
        )
    assert_same_rows(result, fetch_sql_rows(tiny, "shop_substitution_rolling"))
    with pytest.raises(ValueError, match="already past"):
        incremental.shop_substitution_rolling(
            spark, tiny, run_date=date(2017, 8, 2), out_dir=str(tmp_path)
        )
