"""Row-wise scalar functions, all built-in Spark expressions (whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key repairs shared by every state-keyed source: '&' is spelt out and the
# footnote marker '#' is dropped. Literal substring edits; no trimming or case change.
AMPERSAND_TO_AND = (("&", "and"),)
DROP_HASH = (("#", ""),)


def normalize_key(col: Column | str, replacements: Sequence[tuple[str, str]] = AMPERSAND_TO_AND
                  ) -> Column:
    """Apply literal substring replacements in order."""
    out = F.col(col) if isinstance(col, str) else col
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def apply_aliases(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """Map whole values to a canonical spelling; other values pass through."""
    out = F.col(col) if isinstance(col, str) else col
    if not aliases:
        return out
    expr = None
    for old, new in aliases.items():
        expr = (F.when(out == F.lit(old), F.lit(new)) if expr is None
                else expr.when(out == F.lit(old), F.lit(new)))
    return expr.otherwise(out)


def prefix_id(col: Column | str, prefix: str = "P") -> Column:
    """Identifier made of `prefix` followed by the value's text."""
    out = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), out.cast("string"))


def parse_date(col: Column | str, fmt: str) -> Column:
    """Parse a date string with a Spark datetime pattern, e.g. 'M/d/yyyy'."""
    out = F.col(col) if isinstance(col, str) else col
    return F.to_date(out, fmt)


def stamp_date(df: DataFrame, as_of: str | None = None, col: str = "date",
               fmt: str | None = None) -> DataFrame:
    """Add the ingest date (given, or today), optionally formatted as a label."""
    value = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    return df.withColumn(col, F.date_format(value, fmt) if fmt else value)


def ratio(num: Column | str, den: Column | str, per: float = 1.0, eps: float = 0.0) -> Column:
    """num / (den / per + eps); a zero divisor gives null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n, d / F.lit(per) + F.lit(eps))


def row_sum(cols: Sequence[Column | str]) -> Column:
    """Sum of the given columns with missing values counted as 0."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0)) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def interaction(a: Column | str, b: Column | str) -> Column:
    """Product of two columns."""
    return (F.col(a) if isinstance(a, str) else a) * (F.col(b) if isinstance(b, str) else b)


def sentinel_to_null(col: Column | str, sentinels: Sequence[str] = ("-", "")) -> Column:
    """Null when the whole cell equals a sentinel; other text is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(c)
