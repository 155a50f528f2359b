"""String helpers that run as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def utrim(col: Column | str) -> Column:
    """Trim Unicode white space (no-break spaces and tabs too) from both ends; keeps case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = utrim(col)
    return F.when(t != "", t)


def is_ok_status(status: Column, has_status: Column) -> Column:
    """A value is valid when its feed sends no status, or the status reads `ok` in any case."""
    ok = F.lower(utrim(status)) == "ok"
    return F.coalesce(~has_status | ok, ~has_status, F.lit(False))
