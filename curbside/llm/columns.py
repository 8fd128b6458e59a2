"""Column names for intermediate results beside columns of any name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
