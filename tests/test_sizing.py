"""Aggregates by reading or message: the rows that one task holds do not grow with the feed."""

import re

import pytest

from airgrid.operators import sizing
from airgrid.plans import feed, rollups


@pytest.mark.parametrize("job, key", [
    (feed.clean_readings, "batch_id#, station#, pollutant#, ts#"), (feed.masked_readings, "batch_id#, station#, pollutant#, ts#"),
    (feed.unit_convert, "batch_id#, station#, pollutant#, ts#"), (feed.regulatory_round, "batch_id#, station#, pollutant#, ts#"),
    (feed.series_select, "batch_id#, msg_id#"), (rollups.feed_profile, "batch_id#, msg_id#")])
def test_tasks_follow_the_number_of_readings(spark, tiny, monkeypatch, job, key):
    rows = spark.read.parquet(f"{tiny}/readings.parquet").count()
    for tasks in (20, 40):
        monkeypatch.setattr(sizing, "TASK_ROWS", -(-rows // tasks))
        plan = re.sub(r"#\d+L?", "#", job(spark, tiny)._jdf.queryExecution().executedPlan().toString())
        dealt = f"Exchange hashpartitioning({key}, {-(-rows // sizing.TASK_ROWS)}), REPARTITION_BY_NUM"
        assert dealt in plan
        # No groups are held before the rows are dealt.
        assert "Aggregate" not in plan.split(dealt)[1].split("Exchange")[0].split("FileScan")[0]
