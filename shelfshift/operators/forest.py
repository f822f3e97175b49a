"""A single random forest that predicts a profit metric for products across all categories.

Attributes vary by category, and some, such as brand, have unbounded cardinality. Each attribute value
is therefore target-encoded as an *effect*: how far the labels of the category's training products with
that value deviate from the category mean. This gives every product the same small set of numeric features.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import (
    BRAND,
    CATEGORY,
    NET_WEIGHT,
    ORIGIN,
    PACKING,
    SELF_SITE,
    SUBCLASS,
)
from shelfshift.concurrency import run_concurrently
from shelfshift.config import ModelOptions
from shelfshift.functions.numbers import safe_divide
from shelfshift.operators.attributes import ATTRIBUTE_KEY, PRODUCT_KEY
from shelfshift.operators.joins import skew_join
from shelfshift.operators.prices import compute_price_z_scores
from shelfshift.scratch import materialize
from shelfshift.storage import Location

# Attributes whose effect is a separate feature. The effects of all other attributes are summed.
_DEDICATED_FEATURE_ATTRIBUTES = (BRAND, SUBCLASS, ORIGIN, PACKING, NET_WEIGHT)

# Effects for training products are computed out of fold to prevent target leakage.
_NUM_FOLDS = 5

# Shrink effects towards zero, as if this many extra products with the mean label shared the value.
_SMOOTHING_WEIGHT = 2

# Labels are quantized to multiples of this power of two. This makes their sums exact, so the model
# does not depend on task completion order.
_LABEL_STEP = 2.0**-10

# Every task shuffles a histogram for each node of each tree, regardless of its row count.
_ROWS_PER_TASK = 500_000

_LEAF_SIZES = (1, 4)

# Spark parallelizes training by rows only. Trees are independent, so fit a large forest as concurrent subforests.
_GROVE_LEAVES, _GROVE_MEMORY_MB = 32_768, 32
# A subforest runs one job per tree level, so one that starts late becomes a straggler and leaves most cores idle.
_MAX_CONCURRENT_SUBFORESTS = 20


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for one random forest."""

    num_trees: int = 30
    max_depth: int = 7
    min_leaf_size: int = 3

    @property
    def groves(self) -> int:
        return math.ceil(self.num_trees * 2**self.max_depth / _GROVE_LEAVES)


@dataclass(frozen=True)
class Forest:
    """A fitted forest, stored as subforests (``groves``), with the range and mean of its training labels."""

    settings: Hyperparameters
    groves: Sequence[RandomForestRegressionModel]
    label_range: tuple[float, float]
    label_mean: float

    def predict(
        self, examples: DataFrame, output_column: str = "prediction"
    ) -> DataFrame:
        """Add predictions, imputing the global label mean for categories that have no training labels."""
        features = F.transform(
            "features", lambda feature: F.coalesce(feature, F.lit(self.label_mean))
        )
        low, high = map(F.lit, self.label_range)
        scored = examples.withColumns(
            {"vector": array_to_vector(features), "votes": F.lit(0.0)}
        )
        for subforest in self.groves:
            weighted_sum = F.col("votes") + F.col("estimate") * subforest.getNumTrees
            scored = (
                subforest.transform(scored)
                .withColumn("votes", weighted_sum)
                .drop("estimate")
            )
        clipped = F.least(
            F.greatest(F.col("votes") / self.settings.num_trees, low), high
        )
        return scored.withColumn(output_column, clipped).drop("vector", "votes")

    def save(self, folder: Location) -> None:
        paths = (
            (folder / "groves" / f"{index:03d}").path
            for index in range(len(self.groves))
        )
        run_concurrently(
            folder.spark,
            (
                partial(subforest.save, path)
                for subforest, path in zip(self.groves, paths)
            ),
        )
        (folder / "labels.json").write_text(
            json.dumps([asdict(self.settings), self.label_range, self.label_mean])
        )

    @classmethod
    def load(cls, folder: Location) -> Forest:
        params, label_range, label_mean = json.loads(
            (folder / "labels.json").read_text()
        )
        paths = (
            (folder / "groves" / name).path for name in (folder / "groves").names()
        )
        subforests = run_concurrently(
            folder.spark,
            (partial(RandomForestRegressionModel.load, path) for path in paths),
        )
        return cls(
            Hyperparameters(**params), subforests, tuple(label_range), label_mean
        )


@dataclass(frozen=True)
class Trial:
    forest: Forest
    mape: float


def percentage_error(prediction: str = "prediction") -> Column:
    """Return a MAPE aggregate: the mean of |label - prediction| / |label|, skipping zero labels."""
    return F.avg(F.abs(safe_divide(F.col("label") - F.col(prediction), F.col("label"))))


def build_examples(
    attributes: DataFrame, labels: DataFrame, options: ModelOptions
) -> DataFrame:
    """Build one example per product for every category with at least one labelled product.

    ``attributes`` has one row per priced product and attribute. ``labels`` has one ``label`` per product,
    used only for self-operated products. The train/test ``split`` depends only on the SKU and the seed.
    ``features`` is used for prediction and ``fit_features`` for training; neither uses test labels or
    data from other categories.
    """
    products = materialize(_split_products(attributes, labels, options), "products")
    means = (
        products.filter("label IS NOT NULL")
        .groupBy(CATEGORY)
        .agg(F.avg("target").alias("mean"))
    )
    means = materialize(means, "means")
    encoded = skew_join(products, means, [CATEGORY]).join(
        _target_encode(attributes, products, means, options), list(PRODUCT_KEY), "left"
    )
    by_product = encoded.fillna(0.0, ["effect", "fit_effect"]).groupBy(
        *PRODUCT_KEY, "web_id", "label", "split", "mean", "price_z"
    )
    examples = by_product.agg(
        _build_features("effect").alias("features"),
        _build_features("fit_effect").alias("fit_features"),
    )
    return materialize(examples.drop("mean", "price_z"), "examples", compact=True)


def _target_encode(
    attributes: DataFrame, products: DataFrame, means: DataFrame, options: ModelOptions
) -> DataFrame:
    """Compute each attribute row's ``effect`` over all training products and its out-of-fold ``fit_effect``.

    Values not seen in training have no effect, and their rows are dropped.
    """
    value_keys = [*ATTRIBUTE_KEY, "attr_value"]
    targets = products.filter("target IS NOT NULL").select(
        *PRODUCT_KEY, "target", "fold"
    )
    value_stats = (
        attributes.filter(F.col("web_id") == SELF_SITE)
        .join(targets, list(PRODUCT_KEY))
        .groupBy(*value_keys)
        .agg(
            F.sum("target").alias("total"),
            F.count("target").alias("seen"),
            F.array(
                *(
                    F.expr(f"sum(if(fold = {fold}, target, 0))")
                    for fold in range(_NUM_FOLDS)
                )
            ).alias("fold_total"),
            F.array(
                *(F.expr(f"count_if(fold = {fold})") for fold in range(_NUM_FOLDS))
            ).alias("fold_seen"),
        )
    )
    value_stats = materialize(
        skew_join(value_stats, means, [CATEGORY]), "value-statistics"
    )

    def compute_effect(sum_sql: str, count_sql: str) -> Column:
        return _quantize(
            F.expr(
                f"({sum_sql} - ({count_sql}) * mean) / ({count_sql} + {_SMOOTHING_WEIGHT})"
            )
        )

    fold = _fold_sql(options)
    return skew_join(attributes, value_stats, value_keys).select(
        *PRODUCT_KEY,
        "attr_name",
        compute_effect("total", "seen").alias("effect"),
        compute_effect(
            f"total - fold_total[{fold}]", f"seen - fold_seen[{fold}]"
        ).alias("fit_effect"),
    )


def _hash_bucket_sql(options: ModelOptions) -> str:
    return f"pmod(xxhash64({options.seed}, sku_id), 1000000)"


def _fold_sql(options: ModelOptions) -> str:
    return f"int({_hash_bucket_sql(options)} % {_NUM_FOLDS})"


def _quantize(value: Column) -> Column:
    return F.rint(value / _LABEL_STEP) * _LABEL_STEP


def _split_products(
    attributes: DataFrame, labels: DataFrame, options: ModelOptions
) -> DataFrame:
    self_site_labels = labels.select(
        *PRODUCT_KEY, "label", F.lit(SELF_SITE).alias("web_id")
    )
    products = compute_price_z_scores(attributes).join(
        self_site_labels, [*PRODUCT_KEY, "web_id"], "left"
    )
    bucket_sql = _hash_bucket_sql(options)
    split_sql = f"CASE WHEN label IS NOT NULL THEN if({bucket_sql} < {options.train_share} * 1000000, 'train', 'test') END"
    return products.selectExpr(
        *PRODUCT_KEY,
        "web_id",
        "label",
        "round(coalesce(price_z, 0), 6) AS price_z",
        f"{split_sql} AS split",
        f"{_fold_sql(options)} AS fold",
    ).withColumn("target", F.when(F.col("split") == "train", _quantize(F.col("label"))))


def _build_features(effect_column: str) -> Column:
    """Aggregate the feature array: category mean, price z-score, mean plus all effects, and the effects themselves."""

    def sum_effects(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(effect_column)).otherwise(0.0))

    attr_name = F.col("attr_name")
    dedicated_features = [
        sum_effects(attr_name == attribute)
        for attribute in _DEDICATED_FEATURE_ATTRIBUTES
    ]
    return F.array(
        "mean",
        "price_z",
        F.col("mean") + F.sum(effect_column),
        sum_effects(~attr_name.isin(*_DEDICATED_FEATURE_ATTRIBUTES)),
        *dedicated_features,
    )


def fit(
    train_df: DataFrame, param_sets: Sequence[Hyperparameters], seed: int
) -> list[Forest]:
    """Fit one forest per hyperparameter set concurrently. Return an empty list if there are no training rows."""
    label = _quantize(F.col("label"))
    row_count, mean, *label_range = train_df.agg(
        F.count("*"), F.avg(label), F.min("label"), F.max("label")
    ).first()
    if not row_count:
        return []
    # Bagging samples per partition, so derive partitioning and row order from the data alone for reproducibility.
    partitioned = train_df.repartition(
        math.ceil(row_count / _ROWS_PER_TASK), "sku_id"
    ).sortWithinPartitions(*PRODUCT_KEY)
    features = F.transform(
        "fit_features", lambda feature: F.coalesce(feature, F.lit(mean))
    )
    train_vectors = partitioned.select(
        array_to_vector(features).alias("vector"), label.alias("label")
    ).persist()

    def fit_subforest(
        params: Hyperparameters, index: int
    ) -> RandomForestRegressionModel:
        regressor = RandomForestRegressor(
            featuresCol="vector",
            predictionCol="estimate",
            numTrees=len(range(index, params.num_trees, params.groves)),
            maxDepth=params.max_depth,
            minInstancesPerNode=params.min_leaf_size,
            featureSubsetStrategy="all",
            maxMemoryInMB=_GROVE_MEMORY_MB,
            seed=random.Random(f"{seed} {index}").getrandbits(31),
        )
        return regressor.fit(train_vectors)

    try:
        fit_tasks = (
            partial(fit_subforest, params, index)
            for params in param_sets
            for index in range(params.groves)
        )
        subforests = iter(
            run_concurrently(
                train_df.sparkSession, fit_tasks, _MAX_CONCURRENT_SUBFORESTS
            )
        )
    finally:
        train_vectors.unpersist()
    return [
        Forest(
            params, list(islice(subforests, params.groves)), tuple(label_range), mean
        )
        for params in param_sets
    ]


def sample_hyperparameters(options: ModelOptions) -> list[Hyperparameters]:
    """Sample distinct hyperparameter sets from a Latin hypercube: evenly spaced values, combined at random.

    Tree counts are spaced on a log scale because additional trees have diminishing returns.
    """
    rng = random.Random(options.seed)
    num_trials = options.trials

    def sample_range(low: float, high: float) -> list[float]:
        fractions = (
            [step / (num_trials - 1) for step in range(num_trials)]
            if num_trials > 1
            else [0.5]
        )
        return rng.sample(
            [low + fraction * (high - low) for fraction in fractions], num_trials
        )

    tree_counts = map(math.exp, sample_range(*map(math.log, options.trees)))
    samples = zip(
        tree_counts, sample_range(*options.depths), sample_range(*_LEAF_SIZES)
    )
    return list(
        dict.fromkeys(Hyperparameters(*map(round, sample)) for sample in samples)
    )


def search_hyperparameters(examples: DataFrame, options: ModelOptions) -> list[Trial]:
    """Fit a forest per sampled hyperparameter set and evaluate them all in one pass over the test set.

    Returns an empty list if the training or test set is empty.
    """
    forests = fit(
        examples.filter("split = 'train'"),
        sample_hyperparameters(options),
        options.seed,
    )
    if not forests:
        return []
    scored = examples.filter("split = 'test'")
    prediction_columns = [f"trial_{index}" for index in range(len(forests))]
    for forest, column in zip(forests, prediction_columns):
        scored = forest.predict(scored, column)
    errors = scored.agg(*map(percentage_error, prediction_columns)).first()
    return [
        Trial(forest, mape) for forest, mape in zip(forests, errors) if mape is not None
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest MAPE, choosing the earliest on ties."""
    return min(trials, key=lambda trial: trial.mape)
