"""The gap-free hourly grid of each batch's series.

Every series of a batch spans the batch's hours from its first to its last
timestamp. Rather than generating all hours and joining readings back on
(series, hour), which would shuffle both sides again, each reading emits the
empty hours up to the next reading of its series (`lead` over the series
window) with `explode(sequence(...))`. The readings are shuffled once by
series; the grid is born in place, already partitioned by series, so the
window functions that follow need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.feed import SERIES, mask_columns

GRID_COLUMNS = ["batch_id", "station", "pollutant", "ts", "ica_value", "nom_value", "filled"]


def hourly_grid(clean: DataFrame, bounds: DataFrame, bounds_broadcast: bool = True) -> DataFrame:
    """Grid rows (batch_id, station, pollutant, ts, ica_value, nom_value, filled, k).

    `bounds` gives each batch's lo and hi; hours are lo + k hours up to hi.
    Readings off the grid (e.g. at :30 when lo is on the hour) keep their series
    on the grid but give it no value. `k` is the hour's position in the batch.

    The bounds join is meant to be a broadcast (see `sizing.checked_broadcast`).
    When it is not, the join shuffles by batch alone; the readings are then
    re-shuffled by series so a batch holding much of the data still spreads
    over many tasks in the window stage.

    With a `from_ts` column in `bounds`, only rows from that time on are expected in `clean`
    (a slice of each batch, as a stream recomputes it); hour positions `k` stay those of the
    whole batch."""
    m = clean.select(*SERIES, "ts", *mask_columns()).join(bounds, "batch_id")
    if not bounds_broadcast:
        m = m.repartition(*SERIES)
    sec = F.timestamp_diff("SECOND", F.col("lo"), F.col("ts"))
    # A slice of the batch (bounds with `from_ts`) starts its grid at the first grid hour at or
    # after from_ts; the whole batch starts at lo.
    if "from_ts" in bounds.columns:
        first = F.greatest(F.ceil(F.timestamp_diff("SECOND", F.col("lo"), F.col("from_ts")) / 3600), F.lit(0))
    else:
        first = F.lit(0)
    m = m.select(*SERIES, "ts", "lo", "ica_value", "nom_value",
                 F.when(sec % 3600 == 0, F.floor(sec / 3600)).alias("k_at"),
                 F.ceil(sec / 3600).alias("k_from"), first.alias("k_first"),
                 F.floor(F.timestamp_diff("SECOND", F.col("lo"), F.col("hi")) / 3600).alias("k_last"))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    m = m.select("*",
                 F.when(F.lag("ts").over(w).isNull(), F.col("k_first")).otherwise(F.col("k_from")).alias("k_start"),
                 F.coalesce(F.lead("k_from").over(w) - 1, F.col("k_last")).alias("k_end"))
    hours = F.when(F.col("k_start") <= F.col("k_end"),
                   F.sequence(F.col("k_start"), F.col("k_end"))).otherwise(F.array().cast("array<bigint>"))
    g = m.select(*SERIES, "lo", "k_at", "ica_value", "nom_value", F.explode(hours).alias("k"))
    here = F.coalesce(F.col("k") == F.col("k_at"), F.lit(False))
    return g.select(*SERIES,
                    F.timestamp_add("HOUR", F.col("k"), F.col("lo")).alias("ts"),
                    F.when(here, F.col("ica_value")).alias("ica_value"),
                    F.when(here, F.col("nom_value")).alias("nom_value"),
                    (~here).alias("filled"),
                    F.col("k").cast("int").alias("k"))

