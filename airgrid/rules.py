"""Regulatory rule set: accepted series, index bands, category bands and colours.

The rules are small, fixed-size dimension tables. They are read once on the
driver, frozen, and compiled into column expressions, so
the band lookups run as generated code inside each stage instead of as joins.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Minimum share of a window's hours that must hold a value.
DEFAULT_COVERAGE = 0.75

# How each pollutant's hourly and daily category basis is formed.
#   hour      the hour's own value              daily: max   highest hour of the day
#   mean8     8-hour trailing mean              daily: max8  highest 8-hour mean ending in the day
#   nowcast   12-hour NowCast times its factor  daily: mean  calendar-day mean
HOURLY_BASIS = {"O3": "hour", "NO2": "hour", "SO2": "hour", "CO": "mean8",
                "PM10": "nowcast", "PM2.5": "nowcast"}
DAILY_BASIS = {"O3": "max", "NO2": "max", "SO2": "max", "CO": "max8",
               "PM10": "mean", "PM2.5": "mean"}

# Fixed window lengths, in hours, of the category report.
CATEGORY_MEAN_HOURS = 8
NOWCAST_HOURS = 12
DAY_HOURS = 24

# Column types of the rule tables (given, so reading them needs no schema discovery).
RULE_SCHEMAS = {
    "pollutant_rules": "pollutant STRING, unit STRING, report_unit STRING, divisor DOUBLE, ica_window INT, "
                       "decimals INT, nowcast_factor DOUBLE",
    "ica_bands": "pollutant STRING, band_no INT, c_lo DOUBLE, c_hi DOUBLE, i_lo INT, i_hi INT",
    "nom_bands": "pollutant STRING, band_no INT, lo DOUBLE, hi DOUBLE, category STRING",
    "categories": "category STRING, severity INT, fill STRING",
    "ica_colors": "lo INT, hi INT, fill STRING",
}

# Categories drawn with black text; the darker fills take white text.
LIGHT_CATEGORIES = ("Buena", "Aceptable")


@dataclass(frozen=True)
class PollutantRule:
    pollutant: str
    unit: str
    report_unit: str
    divisor: float
    ica_window: int
    decimals: int
    nowcast_factor: float | None


@dataclass(frozen=True)
class IcaBand:
    pollutant: str
    band_no: int
    c_lo: float
    c_hi: float
    i_lo: int
    i_hi: int


@dataclass(frozen=True)
class NomBand:
    pollutant: str
    band_no: int
    lo: float
    hi: float
    category: str


@dataclass(frozen=True)
class Category:
    category: str
    severity: int
    fill: str


@dataclass(frozen=True)
class IcaColor:
    lo: int
    hi: int
    fill: str


@dataclass(frozen=True)
class Rules:
    pollutants: tuple[PollutantRule, ...]
    ica_bands: tuple[IcaBand, ...]
    nom_bands: tuple[NomBand, ...]
    categories: tuple[Category, ...]
    ica_colors: tuple[IcaColor, ...] = ()
    coverage: float = DEFAULT_COVERAGE
    hourly_basis: dict = field(default_factory=lambda: dict(HOURLY_BASIS))
    daily_basis: dict = field(default_factory=lambda: dict(DAILY_BASIS))

    # ---- lookups -------------------------------------------------------
    def rule(self, pollutant: str) -> PollutantRule:
        for r in self.pollutants:
            if r.pollutant == pollutant:
                return r
        raise KeyError(pollutant)

    @property
    def names(self) -> list[str]:
        return [r.pollutant for r in self.pollutants]

    def bands_for(self, pollutant: str) -> list[IcaBand]:
        return sorted((b for b in self.ica_bands if b.pollutant == pollutant), key=lambda b: b.band_no)

    def nom_bands_for(self, pollutant: str) -> list[NomBand]:
        return sorted((b for b in self.nom_bands if b.pollutant == pollutant), key=lambda b: b.band_no)

    def severity(self, category: str) -> int:
        for c in self.categories:
            if c.category == category:
                return c.severity
        raise KeyError(category)

    def min_count(self, hours: int) -> int:
        """Values needed in a window of `hours`, e.g. 6 of 8 and 18 of 24."""
        return math.ceil(hours * self.coverage)

    # ---- loading -------------------------------------------------------
    @classmethod
    def from_tables(cls, spark: SparkSession, path: str, coverage: float = DEFAULT_COVERAGE) -> "Rules":
        """The rules of a table folder, read once per version of its rule files."""
        key = (path, coverage, _versions(spark, path))
        if key not in _LOADED:
            _LOADED[key] = cls._read_tables(spark, path, coverage)
        return _LOADED[key]

    @classmethod
    def _read_tables(cls, spark: SparkSession, path: str, coverage: float) -> "Rules":
        """Read the five rule tables of a table folder (`<path>/<name>.parquet`) in one job."""
        from pyspark.sql import functions as F

        tables = {"pollutant_rules": "pollutant,unit,report_unit,divisor,ica_window,decimals,nowcast_factor",
                  "ica_bands": "pollutant,band_no,c_lo,c_hi,i_lo,i_hi",
                  "nom_bands": "pollutant,band_no,lo,hi,category",
                  "categories": "category,severity,fill",
                  "ica_colors": "lo,hi,fill"}
        parts = None
        for name, cols in tables.items():
            df = (spark.read.schema(RULE_SCHEMAS[name]).parquet(f"{path}/{name}.parquet")
                  .select(F.lit(name).alias("t"), F.to_json(F.struct(*cols.split(","))).alias("j")))
            parts = df if parts is None else parts.unionByName(df)
        fetched: dict[str, list] = {name: [] for name in tables}
        for t, j in parts.collect():
            fetched[t].append(j)

        def rows(name: str, cols: str) -> list:
            keys = cols.split(",")
            got = [tuple(json.loads(j).get(k) for k in keys) for j in fetched[name]]
            # Repeated rows are copies; keep one of each, in a stable order.
            return sorted(set(got), key=repr)

        pollutants = tuple(
            PollutantRule(r[0], r[1], r[2], float(r[3]), int(r[4]), int(r[5]),
                          None if r[6] is None else float(r[6]))
            for r in sorted(rows("pollutant_rules",
                                 "pollutant,unit,report_unit,divisor,ica_window,decimals,nowcast_factor"),
                            key=lambda r: r[0]))
        ica = tuple(IcaBand(r[0], int(r[1]), float(r[2]), float(r[3]), int(r[4]), int(r[5]))
                    for r in rows("ica_bands", "pollutant,band_no,c_lo,c_hi,i_lo,i_hi"))
        nom = tuple(NomBand(r[0], int(r[1]), float(r[2]), float(r[3]), r[4])
                    for r in rows("nom_bands", "pollutant,band_no,lo,hi,category"))
        cats = tuple(sorted((Category(r[0], int(r[1]), r[2]) for r in rows("categories", "category,severity,fill")),
                            key=lambda c: c.severity))
        colors = tuple(sorted((IcaColor(int(r[0]), int(r[1]), r[2]) for r in rows("ica_colors", "lo,hi,fill")),
                              key=lambda c: c.lo))
        return cls(pollutants, ica, nom, cats, colors, coverage)

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Build rules from a JSON document with the same five tables as lists of objects."""
        doc = json.loads(text)
        return cls(
            tuple(PollutantRule(**r) for r in doc["pollutant_rules"]),
            tuple(IcaBand(**r) for r in doc["ica_bands"]),
            tuple(NomBand(**r) for r in doc["nom_bands"]),
            tuple(Category(**r) for r in doc["categories"]),
            tuple(IcaColor(**r) for r in doc.get("ica_colors", [])),
            float(doc.get("coverage", DEFAULT_COVERAGE)),
        )


# Rules already read, keyed by folder and the modification times of its rule files.
_LOADED: dict = {}


def _versions(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in RULE_SCHEMAS:
        p = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}.parquet")
        fs = p.getFileSystem(conf)
        out.append(max((st.getModificationTime() for st in fs.listStatus(p)), default=0))
    return tuple(out)
