"""Stored report history: replay of runs, upserts of new results, audits.

History rows are long: (report, period, station, pollutant, unit, concentration,
ica, category, batch_id). A run replaces whole periods: for each (report,
period) the rows of the latest run having that period are the current state.
Winners are found with a grouped max (partial aggregation on the map side,
one small row per period) and applied with a semi join, never by collecting
a period's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.bands import nom_category
from airgrid.rules import Rules

HISTORY_COLUMNS = ["report", "period", "station", "pollutant", "unit", "concentration", "ica", "category",
                   "batch_id"]
CATEGORY_REPORTS = ("nom_hourly", "nom_daily")
REPORTS = ("ica_hourly", "nom_hourly", "ica_daily", "nom_daily")
KEY = ["report", "period", "station", "pollutant"]


def history_replay(history: DataFrame) -> DataFrame:
    """Current state of each stored report: per (report, period), the rows of the run with the
    greatest (written_at, batch_id) that has the period. Stations that run lacks vanish."""
    run = F.struct("written_at", "batch_id")
    winners = (history.groupBy("report", "period").agg(F.max(run).alias("_win"))
               .select("report", "period", F.col("_win.written_at").alias("written_at"),
                       F.col("_win.batch_id").alias("batch_id")))
    kept = history.join(winners, ["report", "period", "written_at", "batch_id"], "left_semi")
    # Rows equal in their key within one run are copies of each other.
    return kept.select(*HISTORY_COLUMNS).dropDuplicates(KEY)


def latest_batch_wins(new: DataFrame, period: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """New rows of the batch with the greatest batch_id having rows at each period (and key)."""
    by = [*keys, period]
    top = new.groupBy(*by).agg(F.max("batch_id").alias("batch_id"))
    return new.join(top, [*by, "batch_id"], "left_semi")


def merge_history(stored: DataFrame, new: DataFrame, keys: tuple[str, ...] = ("report",),
                  origin: str = "new") -> DataFrame:
    """Upsert: stored rows whose (keys, period) the new data does not have, plus the new rows.
    Both frames carry HISTORY_COLUMNS; the result adds `origin`: `origin` for new rows, and for
    stored ones what they carry already, or else 'history'.

    Where the stored rows of a period came by an earlier merge of the same origin, the greater
    batch_id keeps the period, so the order in which batches are merged does not matter."""
    by = [*keys, "period"]
    if "origin" in stored.columns:
        before = F.col("origin")
        held = (stored.where(F.col("origin") == origin).groupBy(*by).agg(F.max("batch_id").alias("_held")))
        new = (new.join(held, by, "left").where(F.col("_held").isNull() | (F.col("batch_id") >= F.col("_held")))
               .drop("_held"))
    else:
        before = F.lit("history").alias("origin")
    kept = stored.join(new.select(*by).distinct(), by, "left_anti")
    return (kept.select(*HISTORY_COLUMNS, before)
            .unionByName(new.select(*HISTORY_COLUMNS, F.lit(origin).alias("origin"))))


def as_history(report: str, rows: DataFrame, period: str) -> DataFrame:
    """Report rows in history form; a daily day becomes the period at its midnight."""
    cols = set(rows.columns)
    p = F.col(period).cast("timestamp_ntz") if period == "day" else F.col(period)

    def col(name, typ):
        return F.col(name).cast(typ) if name in cols else F.lit(None).cast(typ)
    return rows.select(F.lit(report).alias("report"), p.alias("period"), "station", "pollutant",
                       col("unit", "string").alias("unit"), col("concentration", "double").alias("concentration"),
                       col("ica", "int").alias("ica"), col("category", "string").alias("category"), "batch_id")


def results_as_history(index: str, categories: str, rows: DataFrame, period: str) -> DataFrame:
    """The reports `index` and `categories` in history form, from `rows` that carry the nullable
    results of both, so that one pass over them gives both."""
    def cells(report, kept):
        types = {"unit": "string", "concentration": "double", "ica": "int", "category": "string"}
        return F.struct(F.lit(report).alias("report"), *[
            (F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
    both = F.array(F.when(F.col("ica").isNotNull(), cells(index, ["ica"])),
                   F.when(F.col("concentration").isNotNull(), cells(categories, ["unit", "concentration", "category"])))
    rows = rows.select(F.col(period).cast("timestamp_ntz").alias("period"), "station", "pollutant", "batch_id",
                       F.explode(both).alias("_r")).where(F.col("_r").isNotNull())
    return rows.select("*", "_r.*").select(*HISTORY_COLUMNS)


def rerun_diff(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Cells that differ between stored and recomputed rows over periods both sides cover."""
    common = stored.select("period").distinct().join(new.select("period").distinct(), "period")
    s = stored.join(common, "period", "left_semi").select(
        "period", "station", "pollutant", F.col("concentration").alias("stored_concentration"),
        F.col("category").alias("stored_category"), F.lit(True).alias("_s"))
    n = new.join(common, "period", "left_semi").select(
        "period", "station", "pollutant", F.col("concentration").alias("new_concentration"),
        F.col("category").alias("new_category"), F.lit(True).alias("_n"))
    j = s.join(n, ["period", "station", "pollutant"], "full_outer")
    same = (F.col("stored_concentration").eqNullSafe(F.col("new_concentration"))
            & F.col("stored_category").eqNullSafe(F.col("new_category")))
    change = (F.when(F.col("_s").isNull(), F.lit("added")).when(F.col("_n").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (j.where(F.col("_s").isNull() | F.col("_n").isNull() | ~same)
            .select("period", "station", "pollutant", "stored_concentration", "stored_category",
                    "new_concentration", "new_category", change.alias("change")))


def series_catalog(current: DataFrame) -> DataFrame:
    """Stations and series of each report, with their first and last period and value count."""
    has_value = F.col("concentration").isNotNull() | F.col("ica").isNotNull()
    return current.groupBy("report", "station", "pollutant").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_if(has_value).alias("n_values"))


def report_extent(current: DataFrame) -> DataFrame:
    return current.groupBy("report").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct("period").alias("periods"),
        F.count_distinct("station", "pollutant").alias("series"),
        F.count(F.lit(1)).alias("rows"))


def zero_audit(history: DataFrame) -> DataFrame:
    """Exact zero concentrations per stored category-report run; zero is suppressed by the
    reports, so any count above 0 is a finding."""
    return (history.where(F.col("report").isin(*CATEGORY_REPORTS))
            .groupBy("report", "batch_id")
            .agg(F.count_if(F.col("concentration") == 0).alias("zeros"), F.count(F.lit(1)).alias("rows")))


def history_reclassify(rules: Rules, history: DataFrame) -> DataFrame:
    """Stored category-report rows whose category differs from the one its bands give."""
    rows = history.where(F.col("report").isin(*CATEGORY_REPORTS))
    rows = rows.select("report", "period", "station", "pollutant", "batch_id", "concentration", "category",
                       nom_category(rules, F.col("pollutant"), F.col("concentration")).alias("expected"))
    return rows.where(~F.col("category").eqNullSafe(F.col("expected")))
