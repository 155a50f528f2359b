"""The daily bulletin on a few made-up days: coverage of views, repeated runs, stored layouts."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from airgrid.plans.bulletin import Bulletin, start_from_history
from airgrid.session import new_run_dir

POLLUTANTS = ["O3", "NO2", "SO2", "CO", "PM10", "PM2.5"]
NEW = "batch_id string, day date, station string, pollutant string, unit string, concentration double, category string"
SERIES = "station string, pollutant string"
D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def published(bulletin):
    return {(r.view, r.name, r.day, r.station, r.pollutant): r for r in bulletin.rows().collect()}


@pytest.fixture
def bulletin(spark, rules):
    zones = spark.createDataFrame([("Z", "A"), ("Z", "B"), ("Z", "A"), ("Empty", "none")], "zone string, station string")
    return Bulletin(spark, new_run_dir(spark, "test_bulletin"), rules, zones)


def day_rows(batch, day, station, categories):
    return [(batch, day, station, p, "ppm", 1.0, c) for p, c in zip(POLLUTANTS, categories)]


def test_worst_category_needs_three_quarters(spark, bulletin):
    """Station A has 5 of 6 categories on the first day and 4 on the second; B has one series."""
    new = day_rows("x", D1, "A", ["Buena", "Mala", "Buena", "Buena", "Buena"]) + day_rows("x", D2, "A", ["Mala"] * 4)
    new += [("x", D2, "B", "O3", "ppm", 2.0, "Aceptable")]
    series = spark.createDataFrame([("A", p) for p in POLLUTANTS] + [("B", "O3")], SERIES)
    bulletin.publish(spark.createDataFrame(new, NEW), series)
    rows = published(bulletin)
    assert len(rows) == 2 * (7 + 6 + 1 + 7)

    def view(view, name, day, station="A"):
        r = rows[view, name, day, station, "O3"]
        return r.view_category, r.n_series, r.n_categorized
    assert view("station", "A", D1) == ("Mala", 6, 5) and view("station", "A", D2) == (None, 6, 4)
    assert view("station", "B", D1, "B") == (None, 1, 0) and view("station", "B", D2, "B") == ("Aceptable", 1, 1)
    assert view("zone", "Z", D1) == (None, 7, 5) and view("general", "General", D1) == ("Mala", 7, 5)
    assert rows["station", "A", D1, "A", "PM2.5"].category is None


def test_next_edition_starts_from_the_wide_view(spark, bulletin):
    """A stored day is replaced whole; a series of which nothing is left stays; a repeat changes nothing."""
    history = spark.createDataFrame(
        [("nom_daily", dt.datetime(2024, 5, d), s, "CO", "ppm", float(d), None, "Buena", "old", dt.datetime(2024, 6, 1))
         for d, s in ((1, "A"), (2, "gone_with time"))],
        "report string, period timestamp_ntz, station string, pollutant string, unit string, concentration double, "
        "ica int, category string, batch_id string, written_at timestamp_ntz")
    start_from_history(bulletin, history)
    new = spark.createDataFrame(day_rows("b", D2, "a", ["Mala"]) + day_rows("a", D2, "lost", ["Mala"]), NEW)
    series = spark.createDataFrame([("a", "O3"), ("lost", "O3")], SERIES)
    bulletin.publish(new, series)
    first = published(bulletin)
    bulletin.publish(new, series)
    assert published(bulletin) == first
    general = {k[2:4]: (r.concentration, r.category) for k, r in first.items() if k[0] == "general"}
    assert general == {
        (D1, "A"): (1.0, "Buena"), (D2, "A"): (None, None), (D1, "gone_with time"): (None, None),
        (D2, "gone_with time"): (None, None), (D1, "a"): (None, None), (D2, "a"): (1.0, "Mala"),
        (D1, "lost"): (None, None), (D2, "lost"): (None, None)}
    folder = bulletin.editions.latest()
    station = spark.read.parquet(f"{folder}/station/name=a").where("day = '2024-05-02'").first()
    assert (station["AIRE_O3"], station["CANTIDAD_ppm_O3"], station["Calidad del aire"]) == ("Mala", 1.0, "Mala")


def test_stopped_and_unreadable_editions(spark, bulletin, tmp_path, monkeypatch):
    new = spark.createDataFrame(day_rows("b", D1, "A", ["Mala"]), NEW)
    series = spark.createDataFrame([("A", "O3")], SERIES)
    bulletin.publish(new, series)
    kept = published(bulletin)
    with monkeypatch.context() as m:
        m.setattr(bulletin, "_write_stations", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            bulletin.publish(spark.createDataFrame(day_rows("c", D1, "A", ["Buena"]), NEW), series)
    assert published(bulletin) == kept
    bulletin.editions.root = str(tmp_path)
    broken = tmp_path / "edition-00000001"
    (broken / "general" / "columns-0000").mkdir(parents=True)
    (broken / "_COMPLETE").touch()
    (broken / "general" / "columns-0000" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Py4JJavaError):
        bulletin.publish(new, series)
