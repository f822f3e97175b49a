from collections import defaultdict
from dataclasses import astuple
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY
from shelfshift.config import ModelOptions, RunConfig
from shelfshift.operators import forest
from shelfshift.plans import profit
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.storage import Location
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import copy_warehouse, create_df


def get_product_sites(data_dir):
    query = "SELECT DISTINCT item_third_cate_cd, sku_id, web_id FROM result"
    return {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, "profit_features", query)
    }


def get_product_metrics(data_dir, name, column):
    query = f"SELECT item_third_cate_cd, item_sku_id, {column} FROM result WHERE {column} IS NOT NULL"
    return {row[:2]: row[2] for row in fetch_sql_rows(data_dir, name, query)}


def test_model_beats_category_mean_baseline_on_holdout(spark, small, tmp_path):
    rows = profit.profit_model_holdout(spark, small, out_dir=str(tmp_path)).collect()
    sites = get_product_sites(small)
    labels = get_product_metrics(small, "profit_rate_labels", "profit_rate")
    assert_same_rows(
        (row[:3] for row in rows),
        [(*key, rate) for key, rate in labels.items() if sites.get(key) == 0],
    )

    train_labels = defaultdict(list)
    for row in rows:
        if row.split == "train":
            train_labels[row[0]].append(row.label)
    test_rows = [row for row in rows if row.split == "test" and row[0] in train_labels]
    assert 0.2 < len(test_rows) / len(rows) < 0.4
    model_mae = fmean(abs(row.label - row.prediction) for row in test_rows)
    assert model_mae < 0.85 * fmean(
        abs(row.label - fmean(train_labels[row[0]])) for row in test_rows
    )

    report = profit.model_log(
        CategoryInputs.of(spark, small, RunConfig()), Location(spark, str(tmp_path))
    ).last("holdout")
    mape = fmean(
        abs(1 - row.prediction / row.label) for row in rows if row.split == "test"
    )
    assert float(report.detail.split()[-1]) == pytest.approx(mape)


def test_tuning_flags_and_saves_best_trial(spark, tiny, tmp_path):
    trials = profit.profit_model_tuning(spark, tiny, out_dir=str(tmp_path)).collect()
    assert [trial.trial for trial in trials] == list(range(1, 11))
    assert len({trial[1:4] for trial in trials}) == 10
    (best,) = [trial for trial in trials if trial.is_best]
    assert best == min(trials, key=lambda trial: (trial.mape, trial.trial))
    models_dir = profit.tuned_models_folder(
        Location(spark, str(tmp_path)), RunConfig().end_date
    )
    subforests = forest.Forest.load(models_dir / models_dir.names()[-1]).groves
    assert sum(subforest.getNumTrees for subforest in subforests) == best.num_trees
    assert {
        (subforest.getMaxDepth(), subforest.getMinInstancesPerNode())
        for subforest in subforests
    } == {best[2:4]}


def test_default_search_covers_full_hyperparameter_ranges():
    samples = zip(*map(astuple, forest.sample_hyperparameters(ModelOptions())))
    assert [(min(values), max(values)) for values in samples] == [
        (10, 500),
        (1, 10),
        (1, 4),
    ]


def test_net_profit_rejects_trials_above_limit(spark, tiny):
    with pytest.raises(ValueError, match="at most 50"):
        profit.net_profit_predict(spark, tiny, options=ModelOptions(trials=51))


@pytest.mark.parametrize(
    ("job", "figure", "label_source"),
    [
        (profit.profit_rate_predict, "profit_rate", "profit_rate_labels"),
        (profit.net_profit_predict, "net_profit", "sku_observed_profit"),
    ],
)
def test_prefers_observed_values_and_scores_other_sites(
    spark, hostile, tmp_path, job, figure, label_source
):
    result = job(spark, hostile, options=ModelOptions(trials=2), out_dir=str(tmp_path))
    sites = get_product_sites(hostile)
    actuals = get_product_metrics(hostile, "sku_observed_profit", figure)
    labels = {
        key: label
        for key, label in get_product_metrics(hostile, label_source, figure).items()
        if sites.get(key) == 0
    }
    labelled_categories = {category for category, _ in labels}
    scored_keys = {
        key
        for key, site in sites.items()
        if site != 0 and key[0] in labelled_categories
    }
    query = "SELECT item_third_cate_cd, sku_id FROM candidate_skus WHERE dt <= DATE '2017-07-31'"
    candidate_keys = set(fetch_sql_rows(hostile, "current_skus", query))

    rows = result.collect()
    expected = [
        (*key, actuals.get(key), key in scored_keys)
        for key in candidate_keys & (scored_keys | set(actuals))
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    for *_, observed, is_scored, predicted, final in rows:
        assert final == (predicted if observed is None else observed)
        assert not is_scored or min(labels.values()) <= predicted <= max(
            labels.values()
        )
    stored_df = profit.prediction_files(Location(spark, str(tmp_path)), figure).read(
        RunConfig().end_date
    )
    assert_same_rows(
        stored_df.drop("dt"), result.select("item_sku_id", figure, CATEGORY)
    )


@pytest.mark.parametrize("ledger_skus", [0, 1])
def test_job_succeeds_with_too_few_labels(spark, tiny, tmp_path, ledger_skus):
    sites = get_product_sites(tiny)
    labels = get_product_metrics(tiny, "profit_rate_labels", "profit_rate")
    labelled_keys = sorted(key for key in labels if sites.get(key) == 0)[:ledger_skus]
    ledger_query = f"FROM profit_loss WHERE list_contains({[sku for _, sku in labelled_keys]}, item_sku_id)"
    result = profit.profit_rate_predict(
        spark, copy_warehouse(tiny, tmp_path, {"profit_loss": ledger_query})
    )
    assert_same_rows(
        result.filter("scored").select("predicted_rate").distinct(),
        [(labels[key],) for key in labelled_keys],
    )


def test_predictions_are_independent_of_test_labels_and_row_order(spark):
    products = [
        ("c", sku, 0 if sku < 200 else 1, "hue", f"v{sku % 4}", 10 + sku % 2)
        for sku in range(208)
    ]
    schema = f"{CATEGORY} string, sku_id bigint, web_id int, attr_name string, attr_value string, mean_price bigint"
    features_df = create_df(spark, schema, products)
    labels_df = features_df.selectExpr(
        CATEGORY, "sku_id", "10 * (sku_id % 4) + sku_id % 7 / 10 AS label"
    )

    def fit_predict(features_df, labels_df):
        examples_df = forest.build_examples(features_df, labels_df, ModelOptions())
        (model,) = forest.fit(
            examples_df.filter("split = 'train'"),
            [forest.Hyperparameters(10, 4, 1)],
            seed=1,
        )
        return model.predict(examples_df)

    baseline_df = fit_predict(features_df, labels_df)
    corrupted_labels_df = baseline_df.withColumn(
        "label", F.expr("if(split = 'test', 1e6, label)")
    )
    perturbed_df = fit_predict(features_df.repartition(5), corrupted_labels_df)
    assert_same_rows(
        *(
            df.select("sku_id", "split", "prediction")
            for df in (baseline_df, perturbed_df)
        )
    )
    unlabelled = {
        row.sku_id: row.prediction for row in baseline_df.filter("web_id = 1").collect()
    }
    for sku in range(200, 204):
        assert (
            unlabelled[sku]
            == unlabelled[sku + 4]
            == pytest.approx(10 * (sku % 4), abs=3)
        )
