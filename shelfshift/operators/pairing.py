"""Pair generation for the distinct items in a session or basket.

Callers first deduplicate each group to one row per item, so the cost scales with the number of output
pairs rather than the number of views or order lines. Group size determines the join strategy. Small
groups are joined directly. Large groups, such as crawler sessions, are split into tiles of about
``TILE_SIZE`` by ``TILE_SIZE`` items and distributed across the cluster. Nothing is capped or dropped.

The members are scanned more than once, so they should be materialized. Each pair contains the group
keys and the remaining columns of both members, prefixed with ``a_`` and ``b_``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.operators.joins import split_by_group_size
from shelfshift.scratch import materialize

TILE_SIZE = 128

# Array column in which ``collect_members`` stores each group's members.
MEMBERS_COLUMN = "_members"

_GROUP_HASH_COLUMN = "_group_hash"
_SIDES = (("a", "b"), ("b", "a"))


def build_unordered_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    item_column: str,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each unordered item pair in a group exactly once, including self-pairs.

    For a symmetric metric, aggregating these pairs before calling ``add_reverse_pairs`` halves the shuffle.
    """
    members = _with_group_hash(members, group_keys)
    large_groups = _find_large_groups(members, [_GROUP_HASH_COLUMN], tile_side)
    if large_groups is None:
        return _tiled_join(
            members, members, [_GROUP_HASH_COLUMN, *group_keys], None
        ).filter(f"a_{item_column} <= b_{item_column}")
    grids = large_groups.selectExpr(
        _GROUP_HASH_COLUMN, "tiles AS _rows", "tiles AS _columns"
    )
    pairs = _tiled_join(
        members,
        members,
        [_GROUP_HASH_COLUMN, *group_keys],
        grids,
        unordered_by=item_column,
    )
    in_order = F.col(f"a_{item_column}") <= F.col(f"b_{item_column}")
    member_columns = members.drop(_GROUP_HASH_COLUMN, *group_keys).columns
    column_swaps = [
        (f"{side}_{name}", f"{opposite}_{name}")
        for name in member_columns
        for side, opposite in _SIDES
    ]
    return pairs.withColumns(
        {
            side: F.when(in_order, F.col(side)).otherwise(F.col(opposite))
            for side, opposite in column_swaps
        }
    )


def build_offset_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    offsets: Sequence[int],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each ordered pair (a, b) in a group where b's position minus a's is one of ``offsets``.

    Each pair has b's position in ``position_column`` and the offset in ``gap``. Groups that fit in one tile
    are paired within a single row, which avoids a shuffle if the input comes from ``collect_members``.
    """
    if MEMBERS_COLUMN in members.columns:
        is_large = F.size(MEMBERS_COLUMN) > tile_side
        small_df = members.filter(~is_large)
        large_df = explode_members(members.filter(is_large))
        large_df = None if large_df.isEmpty() else large_df
    else:
        small_df, large_df = split_by_group_size(members, group_keys, tile_side)
        small_df = collect_members(small_df, group_keys)
    pairs = _offset_pairs_from_arrays(small_df, group_keys, position_column, offsets)
    return (
        pairs
        if large_df is None
        else pairs.unionByName(
            _offset_pairs_by_join(
                large_df, group_keys, position_column, offsets, tile_side
            )
        )
    )


def collect_members(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per group, collecting the non-key columns into an array of structs in ``MEMBERS_COLUMN``."""
    return members.groupBy(*group_keys).agg(
        F.collect_list(F.struct(*members.drop(*group_keys).columns)).alias(
            MEMBERS_COLUMN
        )
    )


def explode_members(members: DataFrame) -> DataFrame:
    """Return one row per member, exploding ``MEMBERS_COLUMN`` if it is present."""
    return (
        members.select("*", F.inline(MEMBERS_COLUMN)).drop(MEMBERS_COLUMN)
        if MEMBERS_COLUMN in members.columns
        else members
    )


def _offset_pairs_from_arrays(
    groups: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    offsets: Sequence[int],
) -> DataFrame:
    field_names = groups.schema[MEMBERS_COLUMN].dataType.elementType.names
    a, b = (
        F.inline(MEMBERS_COLUMN).alias(*(f"{side}_{name}" for name in field_names))
        for side in "ab"
    )
    pairs = groups.dropna(subset=list(group_keys)).select("*", a).select("*", b)
    offset = F.col(f"b_{position_column}") - F.col(f"a_{position_column}")
    matching_pairs = pairs.filter(offset.isin(list(offsets))).withColumn(
        "gap", offset.cast("int")
    )
    return matching_pairs.drop(
        MEMBERS_COLUMN, f"a_{position_column}"
    ).withColumnRenamed(f"b_{position_column}", position_column)


def _offset_pairs_by_join(
    members: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    offsets: Sequence[int],
    tile_side: int,
) -> DataFrame:
    def shift_positions(df: DataFrame) -> DataFrame:
        with_offsets = df.withColumn("gap", F.explode(F.lit(list(offsets))))
        return with_offsets.withColumn(
            position_column, F.col(position_column) + F.col("gap")
        )

    members = _with_group_hash(members, group_keys)
    keys = [_GROUP_HASH_COLUMN, position_column]
    grids = large_groups = _find_large_groups(members, keys, tile_side)
    if large_groups is not None:
        tile_counts = (
            shift_positions(large_groups)
            .selectExpr(*keys, "tiles AS a", "1 AS b")
            .union(large_groups.selectExpr(*keys, "1", "tiles"))
        )
        grids = tile_counts.groupBy(*keys).agg(
            F.max("a").alias("_rows"), F.max("b").alias("_columns")
        )
    return _tiled_join(
        shift_positions(members), members, [*keys, *group_keys], grids
    ).withColumnRenamed("a_gap", "gap")


def add_reverse_pairs(
    pairs: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Add the reverse of every row whose two items differ."""
    forward = F.struct(left_column, right_column)
    backward = F.struct(
        F.col(right_column).alias(left_column), F.col(left_column).alias(right_column)
    )
    directions = F.when(
        F.col(left_column) == F.col(right_column), F.array(forward)
    ).otherwise(F.array(forward, backward))
    other_columns = [
        name for name in pairs.columns if name not in (left_column, right_column)
    ]
    return pairs.select(*other_columns, F.inline(directions)).select(*pairs.columns)


def _with_group_hash(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a hash of the group keys for cheap counting and sorting. Pairs are still joined on all group keys."""
    return members.withColumn(_GROUP_HASH_COLUMN, F.hash(*group_keys))


def _find_large_groups(
    members: DataFrame, group_keys: Sequence[str], tile_side: int
) -> DataFrame | None:
    """Return the groups that span multiple tiles, with their ``tiles`` count per side, or None if there are none."""
    tile_counts = members.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_side).alias("tiles")
    )
    large_groups = materialize(tile_counts.filter("tiles > 1"), "wide-groups")
    return None if large_groups.isEmpty() else large_groups


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    grids: DataFrame | None,
    unordered_by: str | None = None,
) -> DataFrame:
    """Perform an equi-join, splitting each group listed in ``grids`` into ``_rows`` by ``_columns`` tiles.

    With ``unordered_by``, this must be a self-join, and only tiles on or above the diagonal are joined.
    """
    a, b = (
        side.toDF(*(name if name in keys else prefix + name for name in side.columns))
        for side, prefix in ((left, "a_"), (right, "b_"))
    )
    if grids is None:
        return a.join(b, keys).drop(_GROUP_HASH_COLUMN)
    grid_keys = [name for name in keys if name in grids.columns]
    untiled = a.join(grids, grid_keys, "left_anti").join(
        b.join(grids, grid_keys, "left_anti"), keys
    )
    tile_filter = "_row <= _column" if unordered_by else "true"
    left_tiles = _replicate_to_tiles(
        a.join(grids, grid_keys), keys, "_row", "_column", tile_filter
    )
    right_tiles = _replicate_to_tiles(
        b.join(grids, grid_keys), keys, "_column", "_row", tile_filter
    )
    tiled = left_tiles.hint("merge").join(right_tiles, [*keys, "_row", "_column"])
    if unordered_by:
        in_order = f"a_{unordered_by} <= b_{unordered_by}"
        untiled = untiled.filter(in_order)
        tiled = tiled.filter(f"_row < _column OR {in_order}")
    return untiled.unionByName(tiled.drop("_row", "_column")).drop(_GROUP_HASH_COLUMN)


def _replicate_to_tiles(
    members: DataFrame,
    keys: list[str],
    hash_axis: str,
    replication_axis: str,
    tile_filter: str,
) -> DataFrame:
    """Hash each member to a grid row or column and replicate it to the tiles there that match ``tile_filter``."""
    replicated = members.selectExpr(
        "*",
        f"pmod(xxhash64(*), {hash_axis}s) AS {hash_axis}",
        f"explode(sequence(0L, {replication_axis}s - 1)) AS {replication_axis}",
    ).filter(tile_filter)
    # Tiles are cheap to shuffle but expensive to join. An explicit partition count stops AQE from coalescing them.
    spark = members.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return replicated.drop("_rows", "_columns").repartition(
        num_partitions, *keys, "_row", "_column"
    )
