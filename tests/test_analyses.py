"""Episodes, station index, zone capture and reconciliation on small hand-worked tables."""

import datetime as dt

from airgrid.plans import analyses

DAY = dt.datetime(2024, 5, 1)
NOM = "batch_id string, station string, pollutant string, ts timestamp_ntz, concentration double, category string, severity int"


def _at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_episodes_end_at_gaps_and_better_hours(spark, rules):
    rows = [("a", "S", "O3", _at(h), c, name, rank) for h, c, name, rank in [
        (0, 0.1, "Mala", 2), (1, 0.2, "Muy mala", 3), (2, 0.01, "Buena", 0), (3, 0.1, "Mala", 2), (5, 0.1, "Mala", 2),
        (0.5, 0.3, "Mala", 2), (1.5, 0.1, "Mala", 2), (6, None, None, None)]]
    rows.append(("b", "S", "O3", _at(3), 0.01, "Buena", 0))  # the later batch clears hour 3
    got = {(r.start_ts, r.end_ts, r.hours, r.worst, r.peak)
           for r in analyses.episodes(rules, spark.createDataFrame(rows, NOM)).collect()}
    assert got == {(_at(0), _at(1), 2, "Muy mala", 0.2), (_at(5), _at(5), 1, "Mala", 0.1),
                   (_at(0.5), _at(1.5), 2, "Mala", 0.3)}


def test_station_index_keeps_ties(spark, rules):
    rows = [("a", DAY.date(), "S", "PM10", 90), ("b", DAY.date(), "S", "PM10", 70), ("a", DAY.date(), "S", "O3", 70),
            ("a", DAY.date(), "S", "CO", 10)]
    got = analyses.station_index(rules, spark.createDataFrame(
        rows, "batch_id string, day date, station string, pollutant string, ica int")).collect()
    assert [(r.ica, r.responsible, r.n_pollutants) for r in got] == [(70, ["O3", "PM10"], 3)]
    assert got[0].fill


def test_zone_capture_lists_silent_zones(spark, rules):
    daily = spark.createDataFrame(
        [("a", "S", p, DAY.date(), 5) for p in rules.names] + [("b", "S", "O3", DAY.date(), 9), ("a", "T", "O3", DAY.date(), 0)],
        "batch_id string, station string, pollutant string, day date, category_hours long")
    zones = spark.createDataFrame([("one", "S"), ("two", "S"), ("two", "T"), ("far", "U")], "zone string, station string")
    got = {r.zone: (r.configured, r.reporting, r.share, r.stations, r.stations_reporting, r.sufficient)
           for r in analyses.zone_capture(rules, daily, zones).collect()}
    assert got == {"one": (6, 6, 1.0, 1, 1, True), "two": (12, 6, 0.5, 2, 1, False), "far": (6, 0, 0.0, 1, 0, False)}
    assert analyses.zone_capture(rules, daily, zones.limit(0)).count() == 0


def test_reconcile_counts_each_hour_once(spark):
    schema = "batch_id string, station string, pollutant string, ts timestamp_ntz, nom_value double"
    feed = spark.createDataFrame([("a", "S", "O3", _at(0), 1.0), ("b", "S", "O3", _at(0), 2.0), ("a", "S", "O3", _at(1), 5.0),
                                  ("a", "S", "O3", _at(2), 4.0)], schema)
    sheets = spark.createDataFrame([("x", "S", "O3", _at(0), 2.0), ("x", "S", "O3", _at(1), 4.0), ("x", "S", "O3", _at(9), 1.0)],
                                   schema)
    r = analyses.reconcile(feed, sheets).first()
    assert (r.in_both, r.feed_only, r.sheet_only, r.differing, r.mean_gap) == (2, 1, 1, 1, 0.5)
