"""Written reports, and the monthly capture of a batch that covers only part of a month."""

import datetime as dt

from pyspark.sql import functions as F

from airgrid.plans.outputs import spread_by, written
from airgrid.plans.rollups import monthly_capture


def test_reports_come_back_as_written(spark):
    rows = spark.createDataFrame([("A", dt.datetime(2024, m, 1, h), float(h)) for m in (1, 2) for h in range(5)],
                                 "station string, ts timestamp_ntz, value double")
    back = written(rows, "test_report")
    assert back.schema.names == rows.schema.names and sorted(back.collect()) == sorted(rows.collect())
    assert written(rows.limit(0), "test_report").collect() == []


def test_daily_reports_store_their_day_as_text(spark):
    rows = spark.createDataFrame([("A", dt.date(2024, 3, 9))], "station string, day date")
    back = written(rows, "test_report")
    folder = back.inputFiles()[0].rpartition("/month=")[0]
    assert spark.read.parquet(folder).first().day_text == "2024-03-09"


def test_spreading_may_split_a_large_group(spark):
    plan = spread_by(spark.range(10).withColumn("month", F.lit(1)), "month")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan._jdf.queryExecution().executedPlan().toString()


def test_eight_days_do_not_complete_a_month(spark):
    """Two overlapping batches of eight days in February 2024, and one whole January."""
    def hours(batch, start, n):
        return [(batch, "A", "O3", start + dt.timedelta(hours=h), 1.0 if h % 2 else None) for h in range(n)]

    grid = spark.createDataFrame(hours("a", dt.datetime(2024, 2, 1), 192) + hours("b", dt.datetime(2024, 2, 1), 192)
                                 + [(*r[:4], 1.0) for r in hours("c", dt.datetime(2024, 1, 1), 744)],
                                 "batch_id string, station string, pollutant string, ts timestamp_ntz, nom_value double")
    got = {r.month.month: (r.month_hours, r.valid_hours, r.complete) for r in monthly_capture(grid, 0.75).collect()}
    assert got == {1: (744, 744, True), 2: (696, 96, False)}
