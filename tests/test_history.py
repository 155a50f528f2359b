"""Replay, upsert and the history store (values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.operators import history as hist
from airgrid.session import new_run_dir

H = dt.datetime(2024, 1, 1)
ROW = ("report string, period timestamp_ntz, station string, pollutant string, unit string, "
       "concentration double, ica int, category string, batch_id string")


def _rows(spark, items):
    return spark.createDataFrame(
        [("nom_hourly", H + dt.timedelta(hours=h), s, "O3", "ppm", v, None, None, b) for h, s, v, b in items], ROW)


def test_upsert_replaces_whole_hours(spark):
    stored = _rows(spark, [(1, "BINE", 10.0, "old"), (1, "UTP", 20.0, "old"), (2, "BINE", 11.0, "old"),
                           (2, "UTP", 21.0, "old")])
    new = _rows(spark, [(2, "BINE", 99.0, "new"), (3, "BINE", 30.0, "new")])
    got = sorted((r["period"].hour, r["station"], r["concentration"], r["origin"])
                 for r in hist.merge_history(stored, new).collect())
    assert got == [(1, "BINE", 10.0, "history"), (1, "UTP", 20.0, "history"), (2, "BINE", 99.0, "new"),
                   (3, "BINE", 30.0, "new")]


def test_upsert_twice_changes_nothing(spark):
    stored = _rows(spark, [(1, "BINE", 10.0, "old")])
    new = _rows(spark, [(1, "BINE", 12.0, "new"), (2, "UTP", 5.0, "new")])
    once = hist.merge_history(stored, new).drop("origin")
    twice = hist.merge_history(once, new).drop("origin")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_replay_takes_latest_run_per_period(spark):
    items = [("nom_hourly", H, "A", "O3", None, 1.0, None, None, "run1", H),
             ("nom_hourly", H, "B", "O3", None, 2.0, None, None, "run1", H),
             ("nom_hourly", H, "A", "O3", None, 3.0, None, None, "run2", H + dt.timedelta(days=1)),
             ("nom_hourly", H, "A", "O3", None, 3.0, None, None, "run2", H + dt.timedelta(days=1))]
    df = spark.createDataFrame(items, ROW + ", written_at timestamp_ntz")
    got = [(r["station"], r["concentration"], r["batch_id"]) for r in hist.history_replay(df).collect()]
    assert got == [("A", 3.0, "run2")]


def test_write_reports_job(spark, tiny):
    from airgrid.plans.feed import FeedPlan, write_reports

    out = new_run_dir(spark, "test_reports")
    paths = write_reports(spark, tiny, out)
    plan = FeedPlan(spark, tiny)
    for report, path in paths.items():
        written = spark.read.parquet(path)
        assert written.count() == getattr(plan, report).count()
    daily = spark.read.parquet(paths["nom_daily"]).select("day", "day_text").limit(5).collect()
    assert all(r["day"].isoformat() == r["day_text"] for r in daily)


class Stopped(Exception):
    pass
