"""Observed profit rates, and models that predict them for marketplace and competitor SKUs."""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SELF_SITE, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import ModelOptions, RunConfig, require
from shelfshift.operators import forest, ledger
from shelfshift.plans.features import priced_cells
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.formats import PLAIN_TEXT_WITH_HEADER
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.run_log import FINISHED, Outcome, RunLog
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location

# Maps each target metric to its observed and predicted column names.
_METRIC_COLUMNS = {
    "profit_rate": ("observed_rate", "predicted_rate"),
    "net_profit": ("observed_profit", "predicted_profit"),
}

_MAX_NET_PROFIT_TRIALS = 50

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def prediction_files(out: Location, figure: str) -> DatedTable:
    schema = f"{SKU} bigint, {figure} double"
    return DatedTable(
        out / "reports" / figure, schema, by=(CATEGORY,), format=PLAIN_TEXT_WITH_HEADER
    )


def prediction_table(out: Location, figure: str) -> DatedTable:
    observed_col, predicted_col = _METRIC_COLUMNS[figure]
    schema = f"{SKU} bigint, {observed_col} double, scored boolean, {predicted_col} double, {figure} double"
    return DatedTable(out / figure, schema, by=(CATEGORY,))


def model_log(inputs: CategoryInputs, out: Location) -> RunLog:
    return RunLog(out / "logs" / str(inputs.end_date) / "models")


def tuned_models_folder(out: Location, end_date: date) -> Location:
    """Return the root folder for tuning runs.

    Each run has a numbered subfolder with its best model (readable by ``Forest.load``) and its ``examples``.
    """
    return out / "models" / "profit_rate" / str(end_date)


def _load_profit_rates(inputs: CategoryInputs) -> DataFrame:
    return ledger.usable_rates(inputs.extract("profit"))


def _load_ledger(inputs: CategoryInputs) -> DataFrame:
    """Materialize the ledger columns needed for labels and observed metrics, so the extract runs only once."""
    return materialize(
        inputs.extract("profit").select(CATEGORY, SKU, "gmv", "net_profit"), "books"
    )


def _prepare_examples(
    inputs: CategoryInputs, figure: str, options: ModelOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded product examples and the ledger rows their labels are derived from."""

    def load_labels_and_ledger() -> tuple[DataFrame, DataFrame]:
        ledger_df = _load_ledger(inputs)
        if figure == "profit_rate":
            observed = ledger.build_rate_labels(ledger.usable_rates(ledger_df))
        else:
            observed = ledger.observed_profit(ledger_df)
        return (
            materialize(
                observed.selectExpr(CATEGORY, f"{SKU} AS sku_id", f"{figure} AS label"),
                "labels",
            ),
            ledger_df,
        )

    cells, (labels, ledger_df) = run_concurrently(
        inputs.spark, [partial(priced_cells, inputs), load_labels_and_ledger]
    )
    return forest.build_examples(cells, labels, options), ledger_df


def _select_best_forest(
    examples: DataFrame, options: ModelOptions
) -> tuple[forest.Forest | None, str]:
    """Run a hyperparameter search and return the best model with a summary for the run log."""
    if trials := forest.search_hyperparameters(examples, options):
        best = forest.select_best_trial(trials)
        return (
            best.forest,
            f"best of {len(trials)} trials: {best.forest.settings}, held-out MAPE {best.mape:.4f}",
        )
    if untuned := forest.fit(
        examples.filter("label IS NOT NULL"), [forest.Hyperparameters()], options.seed
    ):
        return (
            untuned[0],
            f"too few labelled SKUs to hold some out: {untuned[0].settings}",
        )
    return None, "no labelled SKUs, so nothing is predicted"


def _with_predictions(
    examples: DataFrame, model: forest.Forest | None, output_col: str
) -> DataFrame:
    return (
        model.predict(examples, output_col)
        if model
        else examples.withColumn(output_col, F.lit(None).cast("double"))
    )


def predict(
    inputs: CategoryInputs, out: Location, figure: str, options: ModelOptions
) -> DataFrame:
    """Write and return each candidate's 'profit_rate' or 'net_profit', preferring observed values to predictions."""
    examples, ledger_df = _prepare_examples(inputs, figure, options)
    model, summary = _select_best_forest(examples, options)
    model_log(inputs, out).record(figure, Outcome(FINISHED, summary))
    return _write_predictions(inputs, out, figure, examples, ledger_df, model)


@dataclass(frozen=True)
class StoredModel:
    """Splits ``predict`` into preparation and scoring steps that can each be retried for a subset of categories.

    The model is trained once, by the first attempt to reach training, and each category is encoded
    independently. Predictions therefore do not depend on how categories are batched across retries.
    """

    location: Location
    figure: str

    def prepare(
        self, inputs: CategoryInputs, out: Location, options: ModelOptions
    ) -> None:
        """Write the categories' encoded examples, then train and save a model if none exists."""
        examples, _ = _prepare_examples(inputs, self.figure, options)
        inputs.store(self._encodings, examples)
        if self._pointer.exists():
            return
        model, summary = _select_best_forest(examples, options)
        model_log(inputs, out).record(self.figure, Outcome(FINISHED, summary))
        if model:
            model.save(self.location / (version := uuid.uuid4().hex))
            self._pointer.write_text(version)

    def predict(self, inputs: CategoryInputs, out: Location) -> DataFrame:
        model = (
            forest.Forest.load(self.location / self._pointer.read_text())
            if self._pointer.exists()
            else None
        )
        return _write_predictions(
            inputs,
            out,
            self.figure,
            inputs.stored(self._encodings),
            inputs.extract("profit"),
            model,
        )

    @property
    def _encodings(self) -> DatedTable:
        return DatedTable(
            self.location / "examples",
            "sku_id bigint, web_id int, features array<double>",
            (CATEGORY,),
        )

    @property
    def _pointer(self) -> Location:
        """File holding the current model version, written only after the model is fully saved."""
        return self.location / "current"


def _write_predictions(
    inputs: CategoryInputs,
    out: Location,
    figure: str,
    examples: DataFrame,
    ledger_df: DataFrame,
    model: forest.Forest | None,
) -> DataFrame:
    join_keys, (observed_col, predicted_col) = [CATEGORY, SKU], _METRIC_COLUMNS[figure]
    third_party_examples = examples.filter(
        F.col("web_id") != SELF_SITE
    ).withColumnRenamed("sku_id", SKU)
    predictions = _with_predictions(third_party_examples, model, predicted_col).select(
        *join_keys, predicted_col
    )
    observed = ledger.observed_profit(ledger_df).select(
        *join_keys, F.col(figure).alias(observed_col)
    )
    candidate_skus = (
        inputs.extract("candidates")
        .select(CATEGORY, F.col("sku_id").alias(SKU))
        .distinct()
    )
    combined = (
        candidate_skus.join(observed, join_keys, "left")
        .join(predictions, join_keys, "left")
        .selectExpr(
            *join_keys,
            observed_col,
            f"{predicted_col} IS NOT NULL AS scored",
            predicted_col,
            f"nvl({observed_col}, {predicted_col}) AS {figure}",
        )
    )
    result = materialize(combined.filter(F.col(figure).isNotNull()), figure)

    targets = (prediction_table(out, figure), prediction_files(out, figure))
    run_concurrently(
        inputs.spark, (partial(inputs.store, target, result) for target in targets)
    )
    return result


def profit_rate_predict(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: ModelOptions = ModelOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Train on self-operated SKUs and predict profit rates for marketplace and competitor SKUs."""
    return predict(
        CategoryInputs.of(spark, data_dir, run),
        output_folder(spark, out_dir),
        "profit_rate",
        options,
    )


def net_profit_predict(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: ModelOptions = ModelOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Train on self-operated SKUs and predict mean daily net profit for marketplace and competitor SKUs."""
    require(
        options.trials <= _MAX_NET_PROFIT_TRIALS,
        f"trials must be at most {_MAX_NET_PROFIT_TRIALS}",
    )
    return predict(
        CategoryInputs.of(spark, data_dir, run),
        output_folder(spark, out_dir),
        "net_profit",
        options,
    )


def profit_model_holdout(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: ModelOptions = ModelOptions(),
    settings: forest.Hyperparameters = forest.Hyperparameters(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return profit-rate predictions for all labelled SKUs, including the holdout set."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    labelled = _prepare_examples(inputs, "profit_rate", options)[0].filter(
        "label IS NOT NULL"
    )
    models = forest.fit(labelled.filter("split = 'train'"), [settings], options.seed)
    scored = _with_predictions(labelled, models[0] if models else None, "prediction")
    mape = scored.filter("split = 'test'").agg(forest.percentage_error()).first()[0]
    outcome = Outcome(FINISHED, f"{settings}, held-out MAPE {mape}")
    model_log(inputs, output_folder(spark, out_dir)).record("holdout", outcome)
    return scored.select(
        CATEGORY, F.col("sku_id").alias(SKU), "label", "split", "prediction"
    )


def profit_model_tuning(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: ModelOptions = ModelOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Tune the profit-rate model's hyperparameters, save the best model, and return each trial's MAPE."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    examples, _ = _prepare_examples(inputs, "profit_rate", options)
    trials = forest.search_hyperparameters(examples, options)
    best = forest.select_best_trial(trials) if trials else None
    if best:
        models_dir = tuned_models_folder(output_folder(spark, out_dir), run.end_date)
        version_dir = models_dir / f"{len(models_dir.names()):06d}"
        examples.write.parquet((version_dir / "examples").path)
        best.forest.save(version_dir)
    rows = [
        (i, *astuple(trial.forest.settings), trial.mape, trial is best)
        for i, trial in enumerate(trials, 1)
    ]
    schema = "trial int, num_trees int, max_depth int, min_leaf_size int, mape double, is_best boolean"
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(literals.cast(f"array<struct<{schema}>>"))


def sku_observed_profit(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each SKU's mean profit rate and mean daily net profit from the ledger."""
    return ledger.observed_profit(
        CategoryInputs.of(spark, data_dir, run).extract("profit")
    )


def profit_rate_labels(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    trim_above: int = 5000,
) -> DataFrame:
    """Build training labels: each SKU's mean profit rate, with outlier days trimmed in large categories."""
    return ledger.build_rate_labels(
        _load_profit_rates(CategoryInputs.of(spark, data_dir, run)), trim_above
    )


def profit_rate_bounds(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each SKU's mean profit rate, excluding days that are outliers relative to the category mean."""
    return ledger.compute_bounded_rates(
        _load_profit_rates(CategoryInputs.of(spark, data_dir, run))
    )


def approx_profit_rate_quantiles(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute approximate quantiles of daily profit rates per category, for choosing outlier thresholds."""
    return ledger.compute_rate_quantiles(
        _load_profit_rates(CategoryInputs.of(spark, data_dir, run)), _QUANTILES
    )
