"""Sheet decoding on a small logger sheet (made up for the test)."""

import datetime as dt

from airgrid.sources.sheets import SheetDecode, accepted_positions, header_locate, sheet_unpivot

NBSP = " "
GRID = [
    ["Reporte horario", None, None, None, None, None],
    ["Fecha & Hora", "BINE", "Status", f"BINE{NBSP}", "Status", "UTP"],
    [None, "O3", None, "TMP", None, "PM2.5"],
    [None, "ppb", None, "C", None, "ug/m3"],
    ["31/12/2024 22:00", "41", "Ok", "12", "Ok", "18"],
    ["31/12/2024 23:00", "44", "InVld", "11", "Ok", "NoData"],
    ["31/12/2026 24:00", "58.5", " OK ", "11", "Ok", "0"],
    ["01/01/2025 00:00", "99", "Ok", "11", "Ok", "99"],
    ["01/01/2025 00:30", "77", "Ok", "10", "Ok", "77"],
    ["01/01/2025 02:00", "-3", "Ok", "10", "Ok", "21"],
    ["Minimum", "-3", None, "10", None, "0"],
]


def _sheet(spark, grid=GRID, batch="f.xlsx#0"):
    rows = [(batch, "f.xlsx", "Hoja1", 0, i, cells) for i, cells in enumerate(grid)]
    return spark.createDataFrame(rows, "batch_id string, file string, sheet string, sheet_no int, row_no int, "
                                       "cells array<string>")


def test_header_found_and_fallback(spark):
    got = header_locate(_sheet(spark)).collect()[0]
    assert (got["header_row"], got["found"]) == (1, True)
    notes = _sheet(spark, [["Notas"], ["fecha y hora"]], "n.xlsx#1")
    got = header_locate(notes).collect()[0]
    assert (got["header_row"], got["found"]) == (0, False)


def test_decode_worked_sheet(spark, rules):
    d = SheetDecode(_sheet(spark), rules)
    ts = {r["row_no"]: r["ts"] for r in d.timestamp_parse().collect()}
    assert ts[6] == dt.datetime(2025, 1, 1, 0, 0)
    assert ts[10] is None
    assert [r["row_no"] for r in d.rejected().collect()] == [10]
    dup = d.duplicates().collect()
    assert [(r["row_no"], r["kept_row_no"], r["identical"]) for r in dup] == [(7, 6, False)]
    readings = {(r["station"], r["pollutant"], r["ts"]): (r["value"], r["status"], r["has_status"])
                for r in d.readings().collect()}
    midnight, before = dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 31, 23)
    assert readings[("BINE", "O3", midnight)] == (58.5, " OK ", True)
    assert readings[("UTP", "PM2.5", midnight)] == (0.0, None, False)
    assert readings[("UTP", "PM2.5", before)] == (None, None, False)
    assert {k[:2] for k in readings} == {("BINE", "O3"), ("UTP", "PM2.5")}


def test_profile_counts_filled_hours_before_filling(spark, rules):
    p = SheetDecode(_sheet(spark), rules).profile().collect()[0]
    assert (p["found"], p["data_rows"], p["bad_dates"], p["duplicates"], p["kept_rows"]) == (True, 7, 1, 1, 5)
    assert (p["grid_hours"], p["filled_hours"]) == (5, 1)
    assert p["bad_examples"] == ["Minimum"]


def test_unpivot_keeps_every_station_cell(spark):
    u = sheet_unpivot(_sheet(spark)).where("row_no = 4").orderBy("pos").collect()
    assert [(r["pos"], r["station"], r["pollutant"], r["cell"], r["status"], r["has_status"]) for r in u] == [
        (1, "BINE", "O3", "41", "Ok", True), (3, "BINE", "TMP", "12", "Ok", True),
        (5, "UTP", "PM2.5", "18", None, False)]


def test_header_cells_are_not_carried_by_every_row(spark, rules):
    d = SheetDecode(_sheet(spark), rules)
    assert not {"stations", "pollutants", "units", "columns", "positions"} & set(d.timed.columns)
    accepted = accepted_positions(d.headers, rules).collect()
    assert [(r["batch_id"], [e["pos"] for e in r["accepted"]]) for r in accepted] == [("f.xlsx#0", [1, 5])]
