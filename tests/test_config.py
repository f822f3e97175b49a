from datetime import date

import pytest

from shelfshift import cli
from shelfshift.config import (
    HaloOptions,
    ModelOptions,
    DateRange,
    RunConfig,
    ScopeConfig,
    SwitchingOptions,
)
from shelfshift.plans.order_switching import order_switching


@pytest.mark.parametrize(
    ("run", "start", "end"),
    [
        (RunConfig.before(date(2017, 8, 1)), date(2016, 8, 1), date(2017, 7, 31)),
        (RunConfig.before(date(2018, 1, 15)), date(2017, 1, 1), date(2017, 12, 31)),
        (RunConfig.before(date(2020, 3, 31)), date(2019, 3, 1), date(2020, 2, 29)),
        (RunConfig(date(2017, 7, 31), years=2), date(2015, 8, 1), date(2017, 7, 31)),
        (
            RunConfig(date(2017, 7, 31), start_date=date(2017, 7, 4)),
            date(2017, 7, 4),
            date(2017, 7, 31),
        ),
    ],
)
def test_run_config_date_range(run, start, end):
    assert run.period == DateRange(start, end)


def test_date_range_bounds_are_inclusive():
    assert DateRange.before(date(2017, 8, 1), 91) == DateRange(
        date(2017, 5, 2), date(2017, 7, 31)
    )
    assert len(DateRange.through(date(2017, 7, 31), 32).days) == 32


@pytest.mark.parametrize(
    ("settings", "arguments"),
    [
        (RunConfig, {"end_date": None}),
        (RunConfig, {"end_date": "2017-07-31"}),
        (RunConfig, {"categories": ()}),
        (RunConfig, {"categories": "123"}),
        (RunConfig, {"categories": (123,)}),
        (RunConfig, {"merge_categories": True}),
        (RunConfig, {"start_date": date(2030, 1, 1)}),
        (ScopeConfig, {"item_type": "spu"}),
        (ScopeConfig, {"level": "lvl5"}),
        (ScopeConfig, {"seller": "other"}),
        (SwitchingOptions, {"basket": "week"}),
        (SwitchingOptions, {"min_orders": 5, "max_orders": 4}),
        (HaloOptions, {"primary_share": 80}),
        (ModelOptions, {"trials": 101}),
    ],
)
def test_invalid_settings_are_rejected(settings, arguments):
    with pytest.raises(ValueError):
        settings(**arguments)


def test_cli_parses_flags_into_job_arguments():
    command = "order_switching --data-dir in --out-dir out --end-date 2018-02-28 --categories 7 8 --item-type brand"
    job, arguments, _ = cli.parse(
        [*command.split(), "--min-weeks", "3", "--no-adjust-for-variety"]
    )
    assert job is order_switching
    assert arguments == {
        "run": RunConfig(date(2018, 2, 28), ("7", "8")),
        "kind": ScopeConfig(item_type="brand"),
        "options": SwitchingOptions(min_weeks=3, adjust_for_variety=False),
        "out_dir": "out",
    }


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("monthly_category_run --data-dir in --out-dir out", "--end-date"),
        ("monthly_category_run --data-dir in --end-date 2017-07-31", "--out-dir"),
        (
            "shop_substitution_daily --data-dir in --out-dir out --run-date yesterday",
            "--run-date",
        ),
        (
            "order_switching --data-dir in --out-dir out --end-date 2017-07-31 --item-type spu",
            "item_type",
        ),
    ],
)
def test_cli_rejects_invalid_arguments(line, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse(line.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_cli_saves_result(spark, tiny, tmp_path):
    cli.main(
        [
            "category_dimension",
            "--data-dir",
            tiny,
            "--save",
            str(tmp_path / "dimension"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "dimension")).count() > 600
