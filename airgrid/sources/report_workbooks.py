"""An archive of wide report workbooks as long report runs.

Each workbook holds one run of one report. Its document properties name them: the
title is the report, the identifier the run, the creation time when it was written. The
sheet has a row per period and the columns of that run's series, so every file has
columns of its own. They are read from the file's header row, once per file, and
applied to its rows by position; columns that other files have do not matter.
"""

from __future__ import annotations

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.wide import CATEGORY_COLUMN, ICA_COLUMN, QUANTITY_COLUMN
from airgrid.sources.workbook import workbook_files, workbook_scan

PROPERTIES = "docProps/core.xml"
DUBLIN_CORE = "{http://purl.org/dc/elements/1.1/}"
TERMS = "{http://purl.org/dc/terms/}"


def _properties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                root = ET.fromstring(z.read(PROPERTIES))
            found.append({"file": posixpath.basename(path), "report": root.findtext(f"{DUBLIN_CORE}title"),
                          "batch_id": root.findtext(f"{DUBLIN_CORE}identifier"),
                          "written": root.findtext(f"{TERMS}created")})
        yield pa.RecordBatch.from_pylist(found, pa.schema([(c, pa.string()) for c in
                                                           ("file", "report", "batch_id", "written")]))


def archive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """(file, report, batch_id, written_at) of every workbook in `folder`."""
    rows = workbook_files(spark, folder).mapInArrow(
        _properties, "file string, report string, batch_id string, written string")
    return rows.select("file", "report", "batch_id", F.rtrim("written", F.lit("Z")).cast("timestamp_ntz")
                       .alias("written_at"))


def _series(grids: DataFrame) -> DataFrame:
    """Per file the series of its header row, each with the positions of its value and of its category."""
    cells = grids.where(F.col("row_no") == 0).select("file", F.posexplode("cells").alias("pos", "name"))

    def part(kind, group):
        return F.when(F.col("name").rlike(kind.pattern), F.regexp_extract("name", kind.pattern, group))
    is_category = F.col("name").rlike(CATEGORY_COLUMN.pattern)
    named = cells.select(
        "file", F.coalesce(part(QUANTITY_COLUMN, 3), part(CATEGORY_COLUMN, 2), part(ICA_COLUMN, 2)).alias("station"),
        F.coalesce(part(QUANTITY_COLUMN, 2), part(CATEGORY_COLUMN, 1), part(ICA_COLUMN, 1)).alias("pollutant"),
        part(QUANTITY_COLUMN, 1).alias("unit"), F.when(~is_category, F.col("pos")).alias("value"),
        F.when(is_category, F.col("pos")).alias("category")).where(F.col("station").isNotNull())
    series = named.groupBy("file", "station", "pollutant").agg(
        *[F.max(c).alias(c) for c in ("unit", "value", "category")])
    return series.groupBy("file").agg(F.collect_list(F.struct(
        "station", "pollutant", "unit", "value", "category")).alias("series"))


def archived_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows of every run in the archive, empty cells included, in the columns of the report history.

    A workbook that cannot be read, or a period or number that is none, is an error."""
    grids = workbook_scan(spark, folder).where(F.col("sheet_no") == 0).select("file", "row_no", "cells")
    cell = F.transform("series", lambda s: F.struct(
        s["station"].alias("station"), s["pollutant"].alias("pollutant"), s["unit"].alias("unit"),
        F.get(F.col("cells"), s["value"]).cast("double").alias("value"),
        F.get(F.col("cells"), s["category"]).alias("category")))
    rows = (grids.where((F.col("row_no") > 0) & F.get("cells", 0).isNotNull()).join(_series(grids), "file")
            .select("file", F.get("cells", 0).cast("timestamp_ntz").alias("period"), F.explode(cell).alias("cell"))
            .select("file", "period", "cell.*"))
    index = F.col("report").startswith("ica")
    return rows.join(archive_runs(spark, folder), "file").select(
        "report", "period", "station", "pollutant", "unit", F.when(~index, F.col("value")).alias("concentration"),
        F.when(index, F.col("value").cast("int")).alias("ica"), "category", "batch_id", "written_at")
