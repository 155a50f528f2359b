"""Writing reports as Parquet tables.

Reports are written partitioned by month of their period, sorted by period
within each file; a daily report also carries its day as `yyyy-MM-dd` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from airgrid.session import new_run_dir


def spread_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring rows of equal `columns` together for writing; a large group is split over several tasks."""
    return rows.hint("rebalance", *[F.col(c) for c in columns])


def write_report(rows: DataFrame, target: str) -> None:
    """Write a report in place of whatever report `target` holds, all of its months included."""
    period = "ts" if "ts" in rows.columns else "day"
    out = rows
    if period == "day":
        out = out.withColumn("day_text", F.date_format("day", "yyyy-MM-dd"))
    (spread_by(out.withColumn("month", F.date_format(F.col(period), "yyyy-MM")),
     "month").sortWithinPartitions("month", period).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("month").parquet(target))


def read_report(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """A written report with the columns of `schema`; an empty report has no rows."""
    stored = StructType([*schema.fields]).add("month", StringType())
    return spark.read.schema(stored).parquet(target).select(*schema.names)


def staged(rows: DataFrame, job: str) -> DataFrame:
    """`rows` stored below the shared work folder, for jobs that read them more than once."""
    target = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def written(rows: DataFrame, report: str) -> DataFrame:
    """Write a report below the shared work folder and return it as read back."""
    spark = rows.sparkSession
    target = new_run_dir(spark, report)
    write_report(rows, target)
    return read_report(spark, target, rows.schema)
