"""Trailing means and NowCast on small hand-built grids (values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.operators.feed import batch_bounds
from airgrid.operators.grid import hourly_grid
from airgrid.operators.windows import with_windows

T0 = dt.datetime(2024, 1, 1)


def _clean(spark, pollutant, unit, values, start=T0):
    rows = [("b", "S", pollutant, unit, start + dt.timedelta(hours=i), float(v), True, i)
            for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "batch_id string, station string, pollutant string, unit string, "
                                       "ts timestamp_ntz, value double, valid boolean, msg_id long")


def _windowed(spark, rules, pollutant, unit, values):
    clean = _clean(spark, pollutant, unit, values)
    hours = len(values)
    bounds = spark.createDataFrame([("b", T0, T0 + dt.timedelta(hours=hours - 1))],
                                   "batch_id string, lo timestamp_ntz, hi timestamp_ntz")
    return with_windows(hourly_grid(clean, bounds), rules).orderBy("ts")


def test_rolling_mean_worked_example(spark, rules):
    w = _windowed(spark, rules, "O3", "ppb", [10, 20, 30, 40, 50, 60, None, None, None])
    got = [r["ica_mean"] for r in w.collect()]
    assert got == [None] * 5 + [35.0, 35.0, 35.0, None]


@pytest.mark.parametrize("window,weight,mean", [
    ([100] * 12, 1.0, 100.0),
    ([100] + [80] * 11, 0.8, 84.2952),
    ([100] + [20] * 11, 0.5, 60.0098),
    ([None, 100] + [20] * 10, 0.5, 60.0195),
    ([100, None] + [20] * 10, 0.5, 73.3507),
    ([0] * 12, 1.0, 0.0),
    ([100, None, None] + [20] * 9, None, None),
])
def test_nowcast_worked_values(spark, rules, window, weight, mean):
    values = list(reversed(window))  # oldest first on the grid
    w = _windowed(spark, rules, "PM10", "ug/m3", values).collect()
    last = w[-1]
    if weight is None:
        assert last["nowcast"] is None
    else:
        assert last["nowcast_weight"] == weight
        assert round(last["nowcast"], 4) == mean


def test_nowcast_null_in_first_eleven_hours(spark, rules):
    w = _windowed(spark, rules, "PM2.5", "ug/m3", [50] * 14).collect()
    assert [r["nowcast"] is None for r in w] == [True] * 11 + [False] * 3


def test_grid_fills_gaps_and_drops_off_grid(spark, rules):
    rows = [("b", "S", "O3", "ppb", T0, 1.0, True, 1), ("b", "S", "O3", "ppb", T0 + dt.timedelta(hours=3), 2.0, True, 2),
            ("b", "S", "O3", "ppb", T0 + dt.timedelta(hours=3, minutes=30), 9.0, True, 3),
            ("b", "T", "NO2", "ppb", T0 + dt.timedelta(minutes=30), 5.0, True, 4)]
    clean = spark.createDataFrame(rows, "batch_id string, station string, pollutant string, unit string, "
                                        "ts timestamp_ntz, value double, valid boolean, msg_id long")
    raw = clean.select("batch_id", "ts")
    g = hourly_grid(clean, batch_bounds(raw)).orderBy("station", "ts").collect()
    s = [(r["station"], r["ts"].hour, r["nom_value"], r["filled"]) for r in g]
    assert s == [("S", 0, 1.0, False), ("S", 1, None, True), ("S", 2, None, True), ("S", 3, 2.0, False),
                 ("T", 0, None, True), ("T", 1, None, True), ("T", 2, None, True), ("T", 3, None, True)]


def test_single_window_operator(spark, rules):
    """All trailing windows share one Window node after a single exchange by series."""
    w = _windowed(spark, rules, "O3", "ppb", [1.0] * 30)
    plan = w._jdf.queryExecution().optimizedPlan().toString()
    # One for the gaps between readings, one for all trailing windows.
    assert plan.count("Window [") == 2


@pytest.mark.parametrize("value", [9.9e11, 4e-7, 1e300, 58.1])
def test_mean_of_equal_hours_at_any_magnitude(spark, rules, value):
    last = _windowed(spark, rules, "SO2", "ppb", [value] * 24).where("k = 23").first()
    assert last["ica_mean"] == pytest.approx(value, rel=1e-13)


def test_absurd_values_do_not_overflow(spark, rules):
    # A made-up logger glitch far beyond any real concentration.
    w = _windowed(spark, rules, "O3", "ppb", [10, 20, 1e15, 40, 50, 60, 70, 80]).collect()
    assert w[-1]["ica_mean"] == (10 + 20 + 40 + 50 + 60 + 70 + 80 + 1e15) / 8
