"""A merge-on-read Parquet table updated incrementally by named batches of changes."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize
from shelfshift.storage import Location

_BUCKET, _BUCKETS = "key_bucket", 4096
# Parquet scans can only skip whole pages. At this page size, looking up a few keys reads only a few pages per file.
_PAGE_ROWS = 2000


class _Segment(NamedTuple):
    """A data directory containing the batches with sequence numbers ``first`` through ``last``."""

    first: int
    last: int
    name: str
    folder: str

    @classmethod
    def parse(cls, dir_name: str) -> _Segment:
        first, last, _, name = dir_name.split("-", 3)
        return cls(int(first), int(last), name, dir_name)


@dataclass(frozen=True)
class MergedTable:
    """A table that writes each batch as a separate segment and merges the segments on read.

    Write cost therefore scales with the batch, not the table. A batch is committed only once its marker is
    written, so an interrupted write leaves the previous state readable and reapplying a batch ID is a no-op.
    Concurrent writers are not supported. Nothing is ever deleted: segments superseded by compaction are no
    longer read and can be cleaned up by a retention policy.

    Attributes:
        columns: The stored schema, as a DDL string.
        merge: Combines rows into one per key. Must be associative: merging partial results must equal
            merging all rows at once.
        period: A day or week column. Files are sorted by it so that a batch reads only the affected periods.
        key: A column whose hash bucket is also a sort key, so that a batch reads only the pages containing its keys.
        fan_in: The number of segments with equal batch counts to compact into one. This keeps the number of
            segments per read small and write amplification logarithmic.
    """

    location: Location
    columns: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    period: str | None = None
    key: str | None = None
    fan_in: int = 16

    def has(self, batch_id: str) -> bool:
        return batch_id in self._batches

    def is_first(self, batch_id: str) -> bool:
        return not self._live_parts(before=batch_id)

    def apply(self, batch_id: str, changes_df: DataFrame) -> DataFrame:
        """Merge and write the changes unless ``batch_id`` is already committed, then return the stored batch."""
        if not self.has(batch_id):
            self._compact()
            self._store(self._next_number, self._next_number, batch_id, changes_df)
        return self._load([self._batches[batch_id]])

    def read(self) -> DataFrame:
        """Return the current merged state of the table."""
        segments = self._live_parts()
        return (
            self._load(segments)
            if len(segments) == 1
            else self.merge(self._load(segments))
        )

    def earlier_rows(self, batch_id: str, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows committed before ``batch_id``, semi-joined to ``keys_df`` on all its columns."""
        segments = self._live_parts(before=batch_id)
        if not segments:
            return self._load(segments).limit(0)
        keys_df = materialize(keys_df.distinct(), "groups")
        df = self._load(segments, with_bucket=self.key in keys_df.columns)
        # Literal IN lists enable predicate pushdown. They stay short because periods and buckets are bounded.
        if self.period in keys_df.columns:
            periods = [
                period for (period,) in keys_df.select(self.period).distinct().collect()
            ]
            df = df.filter(F.col(self.period).isin(periods))
        if self.key in keys_df.columns:
            buckets = [
                str(bucket)
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(f"{_BUCKET} IN ({', '.join(buckets) or 'NULL'})").drop(
                _BUCKET
            )
        return skew_join(df, keys_df, keys_df.columns, "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(_BUCKETS))

    @cached_property
    def _parts(self) -> list[_Segment]:
        """All committed segments, in write order."""
        segments = map(_Segment.parse, (self.location / "_applied").names())
        return sorted(segments, key=lambda segment: (segment.last, -segment.first))

    def _live_parts(self, before: str | None = None) -> list[_Segment]:
        """Return the fewest segments covering all batches, or those preceding ``before``, searching newest first."""
        end = (
            self._batches[before].first
            if before in self._batches
            else self._next_number
        )
        live_segments = []
        while end:
            live_segments.append(
                self._parts[
                    bisect_left(self._parts, end, key=lambda segment: segment.last) - 1
                ]
            )
            end = live_segments[-1].first
        return live_segments[::-1]

    @cached_property
    def _batches(self) -> dict[str, _Segment]:
        return {segment.name: segment for segment in self._parts}

    @property
    def _next_number(self) -> int:
        return self._parts[-1].last + 1 if self._parts else 0

    def _compact(self) -> None:
        while len(candidates := self._live_parts()[-self.fan_in :]) == self.fan_in:
            if len({segment.last - segment.first for segment in candidates}) > 1:
                return
            self._store(
                candidates[0].first,
                candidates[-1].last,
                "merged",
                self._load(candidates),
            )

    def _load(
        self, segments: Sequence[_Segment], with_bucket: bool = False
    ) -> DataFrame:
        reader = self.location.spark.read.schema(
            f"{self.columns}, {_BUCKET} int" if with_bucket else self.columns
        )
        return reader.parquet(
            *((self.location / segment.folder).path for segment in segments)
        )

    def _store(self, first: int, last: int, name: str, df: DataFrame) -> None:
        dir_name = f"{first:09d}-{last:09d}-{uuid.uuid4().hex}-{name}"
        merged_df = self.merge(df)
        sort_cols = [self.period] if self.period else []
        if self.key:
            merged_df = merged_df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            sort_cols = [*sort_cols, _BUCKET]
        sorted_df = (
            merged_df.sortWithinPartitions(*sort_cols) if sort_cols else merged_df
        )
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            (self.location / dir_name).path
        )
        (self.location / "_applied" / dir_name).touch()
        self._batches[name] = segment = _Segment.parse(dir_name)
        self._parts.append(segment)
