"""Reading numbers and Python-literal text from exported (CSV round-tripped) tables.

The exported place table stores every value as text: numbers such as ``'12.0'``,
``'nan'`` for missing values, tuples such as ``'(55.7, 12.5)'`` and lists such as
``"['Elite']"``. These helpers turn that text back into typed columns with
JVM-side expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

OPENING_HOURS_TYPE = ArrayType(
    StructType([StructField("open", StringType()), StructField("close", StringType())])
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(c: str | Column) -> Column:
    """Text read as a double: ``'12.0'`` is 12; blank, ``'nan'`` or other text is NULL.

    Casting alone would also read Java's suffixed forms such as ``'12d'``.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER_RE), text.try_cast("double"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def whole_number(c: str | Column, type_: str = "bigint") -> Column:
    """Text read through double, then truncated to an integral type."""
    return number(c).try_cast(type_)


def postal_code_text(c: str | Column) -> Column:
    """Postal code as text: ``'2100.0'`` becomes ``'2100'``, ranges and leading zeros stay, blank or ``'nan'`` is NULL."""
    v = F.trim(_col(c).cast("string"))
    return (
        F.when(v.isNull() | (v == "") | (F.lower(v) == "nan"), F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(v, r"^([0-9]+)\.0*$", "$1"))
    )


_TUPLE_RE = r"^\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)$"


def location_parts(c: str | Column) -> tuple[Column, Column]:
    """``'(lat, lon)'`` text as (latitude, longitude) doubles; unparseable gives NULLs."""
    v = F.trim(_col(c))
    ok = v.rlike(_TUPLE_RE)
    lat = F.when(ok, number(F.regexp_extract(v, _TUPLE_RE, 1)))
    lon = F.when(ok, number(F.regexp_extract(v, _TUPLE_RE, 2)))
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def location_text_parts(c: str | Column) -> tuple[Column, Column]:
    """The two raw texts inside ``'(lat, lon)'``, split at ``', '``."""
    v = _col(c)
    inner = F.regexp_extract(v, r"^\((.*)\)$", 1)
    parts = F.split(inner, ", ")
    ok = v.rlike(r"^\(.*\)$") & (F.size(parts) == 2)
    return F.when(ok, parts.getItem(0)), F.when(ok, parts.getItem(1))


_STR_LIST_RE = r"^\[\s*(('[^']*'|\"[^\"]*\")(\s*,\s*('[^']*'|\"[^\"]*\"))*)?\s*,?\s*\]$"


def string_list(c: str | Column) -> Column:
    """``"['a', 'b']"`` as ``array<string>``; NULL or unparseable text gives NULL."""
    v = F.trim(_col(c))
    items = F.regexp_extract_all(v, F.lit("'([^']*)'|\"([^\"]*)\""), 0)
    unquoted = F.transform(items, lambda s: F.substring(s, 2, F.length(s) - 2))
    return F.when(v.rlike(_STR_LIST_RE), unquoted)


_PAIR = r"\(\s*('[^']*'|None)\s*,\s*('[^']*'|None)\s*\)"
_PAIR_LIST_RE = r"^\[\s*(" + _PAIR + r"(\s*,\s*" + _PAIR + r")*)?\s*,?\s*\]$"


def _literal_text(s: Column) -> Column:
    return F.when(s == "None", F.lit(None).cast("string")).otherwise(
        F.substring(s, 2, F.length(s) - 2)
    )


def pair_list(c: str | Column) -> Column:
    """``"[('0900', '2200'), ...]"`` as ``array<struct<open, close>>`` in order."""
    v = F.trim(_col(c))
    pairs = F.regexp_extract_all(v, F.lit(_PAIR), 0)
    parsed = F.transform(
        pairs,
        lambda p: F.struct(
            _literal_text(F.regexp_extract(p, _PAIR, 1)).alias("open"),
            _literal_text(F.regexp_extract(p, _PAIR, 2)).alias("close"),
        ),
    )
    return F.when(v.rlike(_PAIR_LIST_RE), parsed).cast(OPENING_HOURS_TYPE)


_GRADE_ITEM = r"'[^']*'|\"[^\"]*\"|[0-9]+(\.[0-9]+)?"
_GRADE_LIST_RE = r"^\[\s*((" + _GRADE_ITEM + r")(\s*,\s*(" + _GRADE_ITEM + r"))*)?\s*,?\s*\]$"


def grade_list(c: str | Column) -> Column:
    """``'[1, 2]'``, ``"['2']"`` or ``"['Elite']"`` as ``array<string>``; ``'[]'`` is empty."""
    v = F.trim(_col(c))
    items = F.regexp_extract_all(v, F.lit(_GRADE_ITEM), 0)
    cleaned = F.transform(
        items,
        lambda s: F.when(s.startswith("'") | s.startswith('"'), F.substring(s, 2, F.length(s) - 2))
        .otherwise(s),
    )
    return F.when(v.rlike(_GRADE_LIST_RE), cleaned)


def grade_count(grades: Column) -> Column:
    """Number of grades: 0 when NULL or empty, 4 when the list holds Elite, else its length."""
    return (
        F.when(grades.isNull(), F.lit(0))
        .when(F.array_contains(grades, "Elite"), F.lit(4))
        .otherwise(F.size(grades))
        .cast("int")
    )


def grade_average(grades: Column) -> Column:
    """Mean grade, 1 being best: Elite gives 1, numeric grades their mean, none gives NULL."""
    nums = F.transform(F.filter(grades, lambda g: g != "Elite"), lambda g: g.try_cast("double"))
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    n = F.size(F.filter(nums, lambda x: x.isNotNull()))
    return (
        F.when(grades.isNull() | (F.size(grades) == 0), F.lit(None).cast("double"))
        .when(F.array_contains(grades, "Elite"), F.lit(1.0))
        .when(n > 0, total / n)
        .otherwise(F.lit(None).cast("double"))
    )
