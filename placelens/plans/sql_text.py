"""Pieces of DuckDB SQL shared by the reference statements beside the jobs: reading text
numbers the way the jobs do, grade lists, and means that skip NULLs."""

from __future__ import annotations


def num(col: str) -> str:
    """Text read as a double; blank, 'nan' or unparseable text is NULL."""
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def whole(col: str) -> str:
    return f"CAST(trunc({num(col)}) AS BIGINT)"


def grade_average(col: str) -> str:
    """Mean grade of list text: Elite gives 1, numeric grades their mean, none gives NULL."""
    items = f"regexp_extract_all({col}, '[0-9]+(?:\\.[0-9]+)?|Elite')"
    nums = f"list_filter(list_transform({items}, lambda x: TRY_CAST(x AS DOUBLE)), lambda x: x IS NOT NULL)"
    return (
        f"(CASE WHEN {col} IS NULL OR NOT regexp_matches(trim({col}), '^\\[.*\\]$') THEN NULL "
        f"WHEN list_contains({items}, 'Elite') THEN 1.0 "
        f"WHEN len({nums}) > 0 THEN list_avg({nums}) ELSE NULL END)"
    )


def mean_of_three(a: str, b: str, c: str) -> str:
    """Mean of three values skipping NULLs; NULL when all three are."""
    return (
        f"(CASE WHEN {a} IS NULL AND {b} IS NULL AND {c} IS NULL THEN NULL "
        f"ELSE (coalesce({a}, 0) + coalesce({b}, 0) + coalesce({c}, 0)) "
        f"/ (({a} IS NOT NULL)::INT + ({b} IS NOT NULL)::INT + ({c} IS NOT NULL)::INT) END)"
    )


def grade_count(col: str) -> str:
    """Number of grades in list text: none for NULL or [], four for Elite, else the list length."""
    items = f"regexp_extract_all({col}, '[0-9]+(?:\\.[0-9]+)?|Elite')"
    return f"CAST(CASE WHEN {col} IS NULL THEN 0 WHEN list_contains({items}, 'Elite') THEN 4 ELSE len({items}) END AS INTEGER)"
