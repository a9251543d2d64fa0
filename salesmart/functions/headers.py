"""Header normalization for raw exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def normalize_header(name: str) -> str:
    """Strip outer spaces, turn each space and each hyphen into ``_`` and lower-case the letters.

    Runs are not collapsed and other characters stay: ``" Sub-Category "`` gives ``sub_category``.
    """
    return name.strip(" ").replace(" ", "_").replace("-", "_").lower()


def normalize_headers(names: Iterable[str], table: str = "table") -> list[str]:
    """Normalize every header of one table, failing when two of them collide."""
    names = list(names)
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"{table}: headers {seen[new]!r} and {original!r} both normalize to {new!r}"
            )
        seen[new] = original
    return out


def with_normalized_headers(df: DataFrame, table: str = "table") -> DataFrame:
    """Rename all columns in one projection; values are untouched."""
    return df.toDF(*normalize_headers(df.columns, table))
