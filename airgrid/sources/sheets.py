"""Decoding of raw workbook sheet grids (`sheet_rows`) into long hourly readings.

A sheet is a grid: optional preamble, a header row whose first cell holds the
date-time marker, a pollutant row and a unit row, then data rows whose first
cell is the time and whose value cells are each followed by a status cell.

The three header rows of each sheet are folded into one small row of arrays
(position -> station, pollutant, unit). Which positions hold a configured series is
settled there, once per sheet; the result is joined to the data rows by batch and
applied with higher-order functions, so no per-cell join is needed. Time repair
and first-row-wins deduplication use one window per sheet ordered by physical
row. A sheet is bounded by the workbook format (at most 1,048,576 rows), so a
sheet always fits one task, however many sheets a file or a station has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.numbers import coerce_number
from airgrid.functions.text import utrim
from airgrid.functions.text import is_ok_status
from airgrid.functions.timeparse import is_midnight_24, parse_logger_time, repaired_midnight, year_text
from airgrid.rules import Rules

# Text of the header row's first cell.
HEADER_MARKER = "Fecha & Hora"
# Header of the status column that follows each value column.
STATUS_HEADER = "Status"
# Rows between the header row and the first data row: pollutant and unit.
HEADER_ROWS = 3
# Distinct rejected first-cell texts kept as examples per sheet.
BAD_EXAMPLES = 10

SHEET = ["batch_id", "file", "sheet", "sheet_no"]


def header_locate(sheet_rows: DataFrame) -> DataFrame:
    """Header row of each sheet: the first row whose first cell contains the marker
    (case-sensitive, untrimmed), else row 0 with found false."""
    hit = F.coalesce(F.get("cells", 0).contains(HEADER_MARKER), F.lit(False))
    g = sheet_rows.groupBy(*SHEET).agg(F.min(F.when(hit, F.col("row_no"))).alias("_h"))
    return g.select(*SHEET, F.coalesce("_h", F.lit(0)).alias("header_row"), F.col("_h").isNotNull().alias("found"))


def sheet_headers(sheet_rows: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """Per sheet: header_row, found and the header cell arrays `stations`, `pollutants`, `units`."""
    located = located if located is not None else header_locate(sheet_rows)
    h = located.select("batch_id", "header_row", "found")
    rows = sheet_rows.select("batch_id", "row_no", "cells").join(h, "batch_id")
    rows = rows.where((F.col("row_no") >= F.col("header_row")) & (F.col("row_no") < F.col("header_row") + HEADER_ROWS))
    off = F.col("row_no") - F.col("header_row")
    g = rows.groupBy("batch_id").agg(
        F.first(F.when(off == 0, F.col("cells")), ignorenulls=True).alias("stations"),
        F.first(F.when(off == 1, F.col("cells")), ignorenulls=True).alias("pollutants"),
        F.first(F.when(off == 2, F.col("cells")), ignorenulls=True).alias("units"))
    return h.join(g, "batch_id", "left")


def _nonblank(c: Column) -> Column:
    t = utrim(c)
    return F.when(t != "", t)


def header_positions(headers: DataFrame) -> DataFrame:
    """Adds `columns`: for every position p >= 1 a struct of (pos, station, pollutant, unit), each
    trimmed, null when empty; and `positions`: those whose station header is neither empty nor
    'Status'. Stations are not filled from neighbours."""
    width = F.greatest(F.size("stations"), F.size("pollutants"), F.size("units"))
    idx = F.when(width > 1, F.sequence(F.lit(1), width - 1)).otherwise(F.array().cast("array<int>"))
    entries = F.transform(idx, lambda p: F.struct(
        p.alias("pos"), _nonblank(F.get("stations", p)).alias("station"),
        _nonblank(F.get("pollutants", p)).alias("pollutant"), _nonblank(F.get("units", p)).alias("unit")))
    kept = F.filter("columns", lambda e: e["station"].isNotNull() & (e["station"] != STATUS_HEADER))
    return headers.select("*", entries.alias("columns")).select("*", kept.alias("positions"))


def data_rows(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows after the header block, with the sheet's header info attached."""
    j = sheet_rows.select("batch_id", "row_no", "cells").join(headers, "batch_id")
    return j.where(F.col("row_no") > F.col("header_row") + (HEADER_ROWS - 1))


def sheet_unpivot(sheet_rows: DataFrame) -> DataFrame:
    """One row per data cell under a station header, with its station, pollutant, unit, time text
    and the status cell to its right (none for the row's last position)."""
    d = data_rows(sheet_rows, header_positions(sheet_headers(sheet_rows)))
    last = F.size("cells") - 1
    cells = F.transform("positions", lambda e: F.struct(
        e["pos"].alias("pos"), e["station"].alias("station"), e["pollutant"].alias("pollutant"),
        e["unit"].alias("unit"), F.get(F.col("cells"), e["pos"]).alias("cell"),
        F.when(e["pos"] != last, F.get(F.col("cells"), e["pos"] + 1)).alias("status"),
        (e["pos"] != last).alias("has_status")))
    x = d.select("batch_id", "row_no", F.get("cells", 0).alias("time_text"), F.explode(cells).alias("e"))
    return x.select("batch_id", "row_no", F.col("e.pos").alias("pos"), F.col("e.station").alias("station"),
                    F.col("e.pollutant").alias("pollutant"), F.col("e.unit").alias("unit"), "time_text",
                    F.col("e.cell").alias("cell"), F.col("e.status").alias("status"),
                    F.col("e.has_status").alias("has_status"))


def numeric_coerce(unpivoted: DataFrame) -> DataFrame:
    return unpivoted.select("batch_id", "row_no", "pos", "cell", coerce_number(F.col("cell")).alias("value"))


def timed_rows(data: DataFrame) -> DataFrame:
    """Data rows with their time: `time_text` (first cell as stored), `repaired` (a 24:00 row),
    `ts` (null when the text does not parse), and deduplication: `kept_row_no` is the lowest
    row_no sharing the row's ts, `kept` marks that row, `kept_cells` its cells after the first."""
    first = F.get("cells", 0)
    by_row = Window.partitionBy("batch_id").orderBy("row_no")
    is24 = is_midnight_24(first)
    # Year of the nearest earlier data row whose time is not 24:00 (a struct keeps a null year).
    prev = F.last(F.when(~is24, F.struct(F.coalesce(
        F.date_format(parse_logger_time(first), "yyyy"), year_text(first)).alias("y"))), ignorenulls=True).over(
        by_row.rowsBetween(Window.unboundedPreceding, -1))
    t = data.select("*", first.alias("time_text"), is24.alias("repaired"), prev.alias("_prev"))
    year = F.when(F.col("_prev").isNull(), year_text(first)).otherwise(F.col("_prev.y"))
    t = t.select(*[c for c in t.columns if c != "_prev"],
                 F.when(F.col("repaired"), repaired_midnight(first, year))
                 .otherwise(parse_logger_time(first)).alias("ts"))
    by_ts = Window.partitionBy("batch_id", "ts").orderBy("row_no")
    rest = F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    t = t.select("*", F.first("row_no").over(by_ts).alias("kept_row_no"),
                 F.first(rest).over(by_ts).alias("kept_cells"), rest.alias("_rest"))
    return t.select(*[c for c in t.columns if c != "_rest"],
                    (F.col("ts").isNotNull() & (F.col("row_no") == F.col("kept_row_no"))).alias("kept"),
                    F.coalesce(F.col("_rest") == F.col("kept_cells"), F.lit(False)).alias("identical"))


def accepted_positions(headers: DataFrame, rules: Rules) -> DataFrame:
    """Per sheet of `headers` (see `header_positions`), `accepted`: positions whose (pollutant, unit)
    is a configured pair; a repeated (station, pollutant) keeps its rightmost position."""
    pairs = [F.struct(F.lit(r.pollutant).alias("p"), F.lit(r.unit).alias("u")) for r in rules.pollutants]
    ok = F.filter("columns", lambda e: F.coalesce(
        F.struct(e["pollutant"].alias("p"), e["unit"].alias("u")).isin(*pairs), F.lit(False)))
    last = F.filter("_ok", lambda e: ~F.exists("_ok", lambda o: o["station"].eqNullSafe(e["station"])
                                               & (o["pollutant"] == e["pollutant"]) & (o["pos"] > e["pos"])))
    return headers.select("batch_id", ok.alias("_ok")).select("batch_id", last.alias("accepted"))


class SheetDecode:
    """The decoding stages of a set of sheets, built lazily and shared by the sheet jobs."""

    def __init__(self, sheet_rows: DataFrame, rules: Rules):
        self.sheet_rows = sheet_rows
        self.rules = rules
        self.located = header_locate(sheet_rows)
        self.headers = header_positions(sheet_headers(sheet_rows, self.located))
        self.timed = timed_rows(data_rows(sheet_rows, self.located.select("batch_id", "header_row")))

    def midnight_repair(self) -> DataFrame:
        return self.timed.select("batch_id", "row_no", "time_text", "repaired", "ts")

    def timestamp_parse(self) -> DataFrame:
        return self.timed.select("batch_id", "row_no", "time_text", "ts")

    def rejected(self) -> DataFrame:
        """Data rows whose first cell gives no timestamp (footers, blanks, notes)."""
        return self.timed.where(F.col("ts").isNull()).select("batch_id", "row_no", "time_text")

    def duplicates(self) -> DataFrame:
        """Data rows repeating an earlier row's timestamp; the lowest row_no wins."""
        return (self.timed.where(F.col("ts").isNotNull() & ~F.col("kept"))
                .select("batch_id", "row_no", "ts", "kept_row_no", "identical"))

    def readings(self) -> DataFrame:
        """Long readings of the configured series from the surviving data rows."""
        kept = self.timed.where(F.col("kept")).join(accepted_positions(self.headers, self.rules), "batch_id")
        last = F.size("cells") - 1
        entries = F.transform("accepted", lambda e: F.struct(
            e["station"].alias("station"), e["pollutant"].alias("pollutant"), e["unit"].alias("unit"),
            F.get(F.col("cells"), e["pos"]).alias("cell"),
            F.when(e["pos"] != last, F.get(F.col("cells"), e["pos"] + 1)).alias("status"),
            (e["pos"] != last).alias("has_status")))
        x = kept.select("batch_id", "row_no", "ts", F.explode(entries).alias("e"))
        return x.select("batch_id", F.col("e.station").alias("station"), F.col("e.pollutant").alias("pollutant"),
                        F.col("e.unit").alias("unit"), "ts", coerce_number(F.col("e.cell")).alias("value"),
                        F.col("e.status").alias("status"), F.col("e.has_status").alias("has_status"), "row_no")

    def bounds(self) -> DataFrame:
        """First and last surviving data-row timestamp of each sheet."""
        return (self.timed.where(F.col("kept")).groupBy("batch_id")
                .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")))

    def profile(self) -> DataFrame:
        """Per sheet: header found, data rows, rejected rows with examples, duplicates, time
        range, grid hours and the hours the grid fills (counted before filling)."""
        t = self.timed
        counts = t.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(F.col("ts").isNull()).alias("bad_dates"),
            F.count_if(F.col("ts").isNotNull() & ~F.col("kept")).alias("duplicates"),
            F.count_if("kept").alias("kept_rows"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        sec = F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts"))
        grid_hours = F.when(F.col("first_ts").isNotNull(), F.floor(sec / 3600) + 1)
        on_grid = t.where(F.col("kept")).join(counts.select("batch_id", "first_ts"), "batch_id")
        on_grid = on_grid.groupBy("batch_id").agg(
            F.count_if(F.timestamp_diff("SECOND", F.col("first_ts"), F.col("ts")) % 3600 == 0).alias("_on"))
        bad = (t.where(F.col("ts").isNull() & F.col("time_text").isNotNull())
               .groupBy("batch_id", "time_text").agg(F.min("row_no").alias("_first")))
        bad = (bad.select("*", F.row_number().over(Window.partitionBy("batch_id").orderBy("_first")).alias("_n"))
               .where(F.col("_n") <= BAD_EXAMPLES))
        examples = bad.groupBy("batch_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_first", "time_text"))),
                        lambda s: s["time_text"]).alias("bad_examples"))
        out = (self.located.select("batch_id", "found").join(counts, "batch_id", "left")
               .join(on_grid, "batch_id", "left").join(examples, "batch_id", "left"))
        return out.select(
            "batch_id", "found", F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
            F.coalesce("bad_dates", F.lit(0)).alias("bad_dates"),
            F.coalesce("bad_examples", F.array().cast("array<string>")).alias("bad_examples"),
            F.coalesce("duplicates", F.lit(0)).alias("duplicates"), "first_ts", "last_ts",
            grid_hours.cast("long").alias("grid_hours"),
            (grid_hours - F.coalesce("_on", F.lit(0))).cast("long").alias("filled_hours"),
            F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"))


def clean_from_sheets(readings: DataFrame) -> DataFrame:
    """Sheet readings in the cleaned-feed form the report stages take."""
    return readings.select("batch_id", "station", "pollutant", "unit", "ts", "value",
                           is_ok_status(F.col("status"), F.col("has_status")).alias("valid"),
                           F.col("row_no").cast("long").alias("msg_id"))

