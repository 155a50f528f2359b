"""Broadcasts and task counts that follow the measured size of the data.

A table derived from the data (one row per batch, per station, ...) is small in
practice but has no bound by construction. `checked_broadcast` writes it once
below the shared work folder, so that it is computed once, and marks it for
broadcast only if its files are small; otherwise the join shuffles.

An aggregate with about as many groups as rows holds its task's share of them in memory.
`tasks_for` gives the number of tasks that keeps this share the same for tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.session import new_run_dir

# Size on disk up to which a derived table may be sent to every executor.
BROADCAST_BYTES = 32 << 20
# Rows whose groups one task keeps in memory.
TASK_ROWS = 250_000


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """(stored table, broadcast?) for a small derived table."""
    spark = df.sparkSession
    target = new_run_dir(spark, "derived")
    df.write.parquet(target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = spark.read.schema(df.schema).parquet(target)
    small = files.getContentSummary(path).getLength() <= max_bytes
    return (F.broadcast(stored) if small else stored), small


def tasks_for(rows: DataFrame) -> int:
    """Tasks over which to deal `rows` (a table or other stored rows, as they are counted)."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
