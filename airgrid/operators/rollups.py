"""Worst-category rollups by network (batch), station and zone, and the zone cuts.

Categories are ranked by their integer severity, so "worst" is a plain
`max(severity)` that Spark aggregates partially on the map side; the label is
mapped back from the severity afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.bands import severity_category
from airgrid.operators.sizing import checked_broadcast
from airgrid.rules import Rules


def _worst(rules: Rules, rows: DataFrame, keys: list[str], counted: str = "n_series") -> DataFrame:
    # Uncategorized rows are left out after grouping: a filter on the rows would work out each category twice.
    g = (rows.groupBy(*keys).agg(F.max("severity").alias("severity"), F.count("category").alias(counted))
         .where(F.col(counted) > 0))
    return g.select(*keys, severity_category(rules, F.col("severity")).alias("category"), "severity", counted)


def network_worst(rules: Rules, report: DataFrame, period: str) -> DataFrame:
    """Worst category over all categorized series of a batch per period; one series suffices."""
    return _worst(rules, report, ["batch_id", period]).select(
        "batch_id", period, "category", "severity", "n_series")


def station_series(clean: DataFrame) -> DataFrame:
    """(batch_id, station, pollutant) series present in the cleaned feed, all-null ones included."""
    return clean.select("batch_id", "station", "pollutant").distinct()


def station_worst(rules: Rules, report: DataFrame, series: DataFrame, period: str) -> DataFrame:
    """Worst category per (batch, station, period) when at least ceil(0.75 N) of the station's
    N series have one."""
    n = series.groupBy("batch_id", "station").agg(F.count(F.lit(1)).cast("int").alias("n_series"))
    n, _ = checked_broadcast(n)
    w = _worst(rules, report, ["batch_id", "station", period], counted="n_categorized")
    out = w.join(n, ["batch_id", "station"])
    need = F.ceil(F.col("n_series") * F.lit(rules.coverage))
    return (out.where(F.col("n_categorized") >= need)
            .select("batch_id", "station", period, "category", "severity", "n_series",
                    F.col("n_categorized").cast("int").alias("n_categorized")))


def zone_members(zones: DataFrame) -> DataFrame:
    return zones.select("zone", "station").distinct()


def zone_worst(rules: Rules, report: DataFrame, series: DataFrame, zones: DataFrame, period: str) -> DataFrame:
    """Worst category per (batch, zone, period) over all series of the zone's stations, when at
    least ceil(0.75 N) of the zone's N series have one. Zones without data are absent."""
    members = zone_members(zones)
    n = (series.join(members, "station")
         .groupBy("batch_id", "zone").agg(F.count(F.lit(1)).cast("int").alias("n_series")))
    n, _ = checked_broadcast(n)
    w = _worst(rules, report.join(members, "station"), ["batch_id", "zone", period], counted="n_categorized")
    out = w.join(n, ["batch_id", "zone"])
    need = F.ceil(F.col("n_series") * F.lit(rules.coverage))
    return (out.where(F.col("n_categorized") >= need)
            .select("batch_id", "zone", period, "category", "severity", "n_series",
                    F.col("n_categorized").cast("int").alias("n_categorized")))


def zone_view(report: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    """Report rows of each zone's listed stations; a station in two zones appears twice."""
    return report.join(zone_members(zones), "station").select("zone", *columns)
