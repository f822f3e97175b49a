"""Test that ranking shuffles rows only twice: once to partition them and once to assign row numbers."""

from shelfshift.operators.ranking import rank_within


def test_offset_join_does_not_reshuffle_rows(spark, shuffled_rows):
    df = spark.range(5000).selectExpr("id % 3 AS g", "id", "xxhash64(id) AS v")
    assert (
        shuffled_rows(lambda: rank_within(df, ["g"], "v", ["id"]).collect())
        < 2 * 5000 + 100
    )
