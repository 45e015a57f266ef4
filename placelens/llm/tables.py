"""Reading the document tables, and tables written once between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.sources.landed import read_table
from placelens.sources.sinks import persisted

__all__ = ["persisted", "read_table", "rows_of"]


def rows_of(df: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that further ones of the caller cannot clash with those made here."""
    return df.select(*columns)
