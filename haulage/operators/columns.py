"""Columns by header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _norm(name: str) -> str:
    return name.strip().lower()


def select_by_header(
    df: DataFrame, mapping: Mapping[str, str], required: bool = True
) -> DataFrame:
    """Select and rename columns whose headers match ignoring case and surrounding spaces.

    ``mapping`` maps expected headers to output names, in output order.  A
    missing header raises ``ValueError`` when ``required``; otherwise the
    output column is null text.
    """
    by_norm: dict[str, str] = {}
    for c in df.columns:
        by_norm.setdefault(_norm(c), c)
    cols = []
    missing = []
    for header, out in mapping.items():
        src = by_norm.get(_norm(header))
        if src is None:
            missing.append(header)
            cols.append(F.lit(None).cast("string").alias(out))
        else:
            cols.append(F.col(f"`{src}`").alias(out))
    if missing and required:
        raise ValueError(f"missing expected columns: {missing}; found {df.columns}")
    return df.select(*cols)
