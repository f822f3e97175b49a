"""Fixture for measuring shuffle volume."""

import uuid

import pytest


@pytest.fixture
def shuffled_rows(spark, configure):
    """Return a function that counts an action's shuffle write records, with an 8 KB auto-broadcast threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    sc = spark.sparkContext

    def count_shuffled_rows(action) -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        # Long-running sessions evict skipped stages immediately. They wrote no records, so they can be ignored.
        stages = [stage for stage in stages if tracker.getStageInfo(stage)]
        assert stages
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    return count_shuffled_rows
