"""Name and address similarity: ``ratio = round(200 * LCS / (len(a) + len(b)))``.

LCS is the length of the longest common character subsequence, so the ratio
counts insertions and deletions only. It runs as an Arrow-batched pandas UDF:
each pair costs one pass over the second string with the bit-parallel LCS
recurrence on Python integers (one word-parallel step per character), which
keeps long names cheap without a quadratic table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(b) > len(a):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def ratio(a: str | None, b: str | None) -> int:
    """Similarity 0..100; equal strings give 100, otherwise an empty or missing side gives 0."""
    if a is not None and a == b:
        return 100
    if not a or not b:
        return 0
    return round(200 * lcs_length(a, b) / (len(a) + len(b)))


@pandas_udf(IntegerType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    out = [
        ratio(None if x is None or x is pd.NA else x, None if y is None or y is pd.NA else y)
        for x, y in zip(a.tolist(), b.tolist())
    ]
    return pd.Series(out, dtype="int32")


def ratio_col(a: Column, b: Column) -> Column:
    """Column form of :func:`ratio`."""
    from pyspark.sql import SparkSession

    from placelens.runtime import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _ratio_udf(a, b)
