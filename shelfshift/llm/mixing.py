"""Mix sources to target weights, using only built-in Spark functions.

Each source's documents are ordered by a seeded hash and repeated, epoch by epoch, until the source's token
budget is reached. The sort is range-partitioned, so a source of any size is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.corpus import deduplicate_by_id
from shelfshift.llm.words import word_count
from shelfshift.operators.joins import skew_join
from shelfshift.operators.ranking import rank_within, running_sum_within
from shelfshift.scratch import materialize


@dataclass(frozen=True)
class MixOptions:
    """Options for mixing sources.

    ``weights`` maps sources to weights, with missing sources defaulting to 0. A sequence is instead assigned
    round-robin to the sources in code-point order, nulls last. The mix is ``volume`` times as large as the
    corpus. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "need some weights, none of them negative, volume >= 0 and max_epochs >= 1"
            )


def plan_mix(
    docs: DataFrame, options: MixOptions, size: Column | None = None
) -> DataFrame:
    """Compute how many tokens to sample from each row. ``size`` is a row's token count, by default its word count.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (including repeats) and
    ``source``. Each source contributes exactly its rounded target; at most one of its documents is truncated.

    Null is treated as a regular source. A null text or size counts as 0 and contributes nothing. Duplicate
    rows and rows without an id count as separate documents. Extra columns are ignored, and empty input
    returns no rows.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), size.alias("size")
    )
    # Materialize because token counting is expensive and range partitioning would evaluate it twice.
    doc_sizes = materialize(doc_sizes, "sizes").withColumns(
        {
            "source_key": F.expr("coalesce(concat('0', source), '1')"),
            "draw": F.xxhash64(F.lit(options.seed), "doc_id", "size"),
        }
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_token_budgets(
        _assign_source_weights(sources, options.weights), options
    )
    running_totals = running_sum_within(
        doc_sizes, ["source_key"], "draw", ["doc_id"], amount="size"
    )

    budget_expr = "bigint(round(target))"
    epoch_size_expr = "greatest(source_size, 1)"
    partial_epoch_expr = f"least(size, greatest(0, {budget_expr} % {epoch_size_expr} - (running_sum - size)))"
    sampled_tokens_expr = (
        f"({budget_expr} div {epoch_size_expr}) * size + {partial_epoch_expr} AS taken"
    )
    with_targets = skew_join(running_totals, targets, ["source_key"])
    return with_targets.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_tokens_expr, "source"
    )


def mix_documents(docs: DataFrame, options: MixOptions) -> DataFrame:
    """Build the mixed corpus: one row per document for each epoch that samples it, with the columns of ``docs``.

    The document that exhausts a source's budget is truncated after its last sampled word. Rows are first
    deduplicated with ``deduplicate_by_id``, and those without words are dropped.
    """
    docs = deduplicate_by_id(docs)
    plan = plan_mix(docs, options).filter("taken > 0").select("doc_id", "size", "taken")
    sampled = docs.select("doc_id", F.struct("*").alias("row")).join(plan, "doc_id")
    repeated = sampled.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS wanted"
    )
    words = F.split("row.text", r"(?<=\S)(?=\s)")
    truncated = F.array_join(F.slice(words, 1, F.col("wanted").cast("int")), "")
    text = F.when(F.expr("wanted < size"), truncated).otherwise(F.col("row.text"))
    return repeated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> name"), "left").fillna(
            0.0, "weight"
        )
    ranked = rank_within(sources, [], "source_key", ascending=True)
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _allocate_token_budgets(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Allocate token budgets by weight, redistributing the excess of capped sources to the rest (water-filling)."""
    sources = materialize(
        sources.select("source_key", "source_size", "weight"), "sources"
    )
    capacity = F.col("source_size") * options.max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > capacity
        remaining_budget = F.sum("source_size") * options.volume - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_tokens_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * tokens_per_weight, capacity).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight
