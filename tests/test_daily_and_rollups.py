"""Daily statistics and worst-category rollups on small made-up series."""

import datetime as dt

from pyspark.sql import functions as F

from airgrid.operators import reports, rollups
from airgrid.operators.grid import hourly_grid
from airgrid.operators.windows import with_windows

DAY = dt.datetime(2024, 5, 1)
CLEAN = ("batch_id string, station string, pollutant string, unit string, ts timestamp_ntz, value double, "
         "valid boolean, msg_id long")


def _daily(spark, rules, rows, lo, hi):
    clean = spark.createDataFrame(rows, CLEAN)
    bounds = spark.createDataFrame([("b", lo, hi)], "batch_id string, lo timestamp_ntz, hi timestamp_ntz")
    w = with_windows(hourly_grid(clean, bounds), rules)
    return reports.daily_stats(rules, w)


def _series(pollutant, unit, values, start=DAY):
    return [("b", "S", pollutant, unit, start + dt.timedelta(hours=i), float(v), True, i)
            for i, v in enumerate(values) if v is not None]


def test_daily_mean_needs_eighteen_hours(spark, rules):
    rows = _series("PM10", "ug/m3", [50] * 18 + [None] * 6)
    rows += [("b", "T", "PM10", "ug/m3", DAY + dt.timedelta(hours=i), 50.0, True, 100 + i) for i in range(17)]
    d = _daily(spark, rules, rows, DAY, DAY + dt.timedelta(hours=23))
    nom = {r["station"]: (r["concentration"], r["category"]) for r in reports.nom_daily(rules, d).collect()}
    assert nom == {"S": (50.0, "Aceptable")}


def test_zeros_count_for_category_not_index(spark, rules):
    d = _daily(spark, rules, _series("PM10", "ug/m3", [40] * 17 + [0] * 7), DAY, DAY + dt.timedelta(hours=23))
    nom = [(r["concentration"], r["category"]) for r in reports.nom_daily(rules, d).collect()]
    assert nom == [(28.0, "Buena")]
    assert reports.ica_daily(rules, d).count() == 0


def test_one_hour_of_o3_is_enough(spark, rules):
    d = _daily(spark, rules, _series("O3", "ppb", [100]), DAY, DAY)
    assert [(r["concentration"], r["category"]) for r in reports.nom_daily(rules, d).collect()] == [(0.1, "Mala")]


def test_co_eight_hour_window_crosses_midnight(spark, rules):
    d = _daily(spark, rules, _series("CO", "ppm", [10] * 24 + [2] * 24), DAY, DAY + dt.timedelta(hours=47))
    got = {r["day"]: (r["concentration"], r["category"]) for r in reports.nom_daily(rules, d).collect()}
    assert got[dt.date(2024, 5, 2)] == (9.0, "Aceptable")


def _report(spark, cats, station_of=lambda i: "S"):
    rows = [("b", station_of(i), f"P{i}", DAY, c, None if c is None else {"Buena": 0, "Mala": 2}[c])
            for i, c in enumerate(cats)]
    return spark.createDataFrame(rows, "batch_id string, station string, pollutant string, ts timestamp_ntz, "
                                       "category string, severity int")


def _series_of(spark, n, station_of=lambda i: "S"):
    return spark.createDataFrame([("b", station_of(i), f"P{i}") for i in range(n)],
                                 "batch_id string, station string, pollutant string")


def test_station_worst_coverage(spark, rules):
    full = _report(spark, ["Buena"] * 4 + ["Mala", None])
    got = rollups.station_worst(rules, full.where(F.col("category").isNotNull()), _series_of(spark, 6), "ts").collect()
    assert [(r["category"], r["n_categorized"], r["n_series"]) for r in got] == [("Mala", 5, 6)]
    short = _report(spark, ["Buena"] * 3 + ["Mala", None, None])
    assert rollups.station_worst(rules, short, _series_of(spark, 6), "ts").count() == 0


def test_network_worst_without_threshold(spark, rules):
    got = rollups.network_worst(rules, _report(spark, ["Mala"] + [None] * 5), "ts").collect()
    assert [(r["category"], r["n_series"]) for r in got] == [("Mala", 1)]
    assert rollups.network_worst(rules, _report(spark, [None] * 6), "ts").count() == 0


def test_zone_worst_over_series(spark, rules):
    zones = spark.createDataFrame([("Z", f"S{i}") for i in range(6)], "zone string, station string")
    def station(i):
        return f"S{i % 6}"
    ok = _report(spark, ["Buena"] * 14 + [None] * 4, station)
    got = rollups.zone_worst(rules, ok, _series_of(spark, 18, station), zones, "ts").collect()
    assert [(r["category"], r["n_categorized"], r["n_series"]) for r in got] == [("Buena", 14, 18)]
    short = _report(spark, ["Buena"] * 13 + [None] * 5, station)
    assert rollups.zone_worst(rules, short, _series_of(spark, 18, station), zones, "ts").count() == 0
