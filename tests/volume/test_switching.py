"""Test shuffle volume and customer skew handling in order switching."""

import pytest

from shelfshift.config import RunConfig
from shelfshift.definitions import definition
from shelfshift.operators import pairing
from shelfshift.plans import order_switching
from shelfshift.scratch import materialize
from shelfshift.sources.inputs import CategoryInputs
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import create_df


def test_basket_sequencing_has_bounded_shuffle_volume(spark, small, shuffled_rows):
    analysis = order_switching.OrderSwitching(
        CategoryInputs.of(spark, small, RunConfig())
    )
    assert shuffled_rows(lambda: analysis.item_baskets) < 5 * analysis.lines().count()


def test_customer_skew_handling_preserves_baskets(spark, hostile, monkeypatch):
    monkeypatch.setattr(order_switching, "ROWS_PER_GROUP", 20)
    assert (
        assert_matches_sql(
            order_switching.day_baskets(spark, hostile),
            hostile,
            definition("day_baskets"),
        )
        > 0
    )


@pytest.mark.parametrize("tile_side", [4, 1000])
def test_offset_pairs_match_nested_loop_reference(spark, tile_side):
    sizes = {
        ("u", 1): 2,
        ("u", 2): 9,
        ("u", 4): 1,
        ("w", 1): 1,
        ("w", 2): 3,
        (None, 1): 2,
    }
    members = [(*key, item) for key, size in sizes.items() for item in range(size)]
    groups = materialize(
        pairing.collect_members(
            create_df(spark, "g string, at int, item int", members), ["g"]
        ),
        "groups",
    )
    pairs = pairing.build_offset_pairs(groups, ["g"], "at", [0, 1], tile_side)
    expected = [
        (*b, a[2])
        for a in members
        for b in members
        if a[0] and a[0] == b[0] and b[1] - a[1] in (0, 1)
    ]
    assert_same_rows(pairs.select("g", "at", "b_item", "a_item"), expected)
