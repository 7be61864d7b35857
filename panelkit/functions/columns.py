"""Column-set operators: keep, drop, rename and pick columns by name or type.

All of these only change the projection, so Catalyst prunes the scan to the
columns that survive.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def project(df: DataFrame, keep: Sequence[str] | None = None,
            drop: Sequence[str] | None = None, ignore_missing: bool = True) -> DataFrame:
    """Keep the listed columns (in that order) and/or drop others."""
    present = set(df.columns)
    if keep is not None:
        missing = [c for c in keep if c not in present]
        if missing and not ignore_missing:
            raise KeyError(f"columns not found: {missing}")
        df = df.select(*[F.col(f"`{c}`") for c in keep if c in present])
    if drop:
        df = df.drop(*[c for c in drop if c in set(df.columns)])
    return df


def select_through(df: DataFrame, last_col: str) -> DataFrame:
    """Keep every column up to and including `last_col`."""
    cols = df.columns
    return df.select(*[F.col(f"`{c}`") for c in cols[: cols.index(last_col) + 1]])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus `exclude`."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Keep the numeric columns, or with `numeric=False` the others."""
    nums = set(numeric_columns(df))
    keep = [c for c in df.columns if (c in nums) == numeric]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                   patterns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Rename by exact name, then by regex substitutions applied in turn.

    Absent names are ignored; later rules see the result of earlier ones.
    """
    names = [(mapping or {}).get(c, c) for c in df.columns]
    for pattern, repl in patterns:
        names = [re.sub(pattern, repl, n) for n in names]
    return df.toDF(*names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case headers and join words with `_`; punctuation is kept."""
    return df.toDF(*["_".join(c.lower().split()) for c in df.columns])
