"""Reading the corpus tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.session import new_run_dir
from airgrid.sources.tables import read_table

MARKS = 1 << 22
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every document; a null text counts as empty."""
    return read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def rows_near(rows: DataFrame, keys: DataFrame, key: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """The `rows` whose `key` may be in `keys`, found without moving the others; with `how` "left_anti", the others.

    Keys are reduced to marks, of which there are at most MARKS, so their table is safe
    to broadcast at any size. Joining the result with `keys` then shuffles few rows."""
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = F.broadcast(keys.select(mark.alias("_mark")).distinct())
    return rows.join(marks, mark == F.col("_mark"), how)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and an
    expensive `df` used several times is computed once."""
    target = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
