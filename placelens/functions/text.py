"""Text expressions for names and addresses, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace-separated tokens; (?U) makes \S Unicode-aware, so no-break spaces separate too.
TOKEN_PATTERN = r"(?U)\S+"

# Street and house number: starts at the beginning or after ", ", needs an ASCII capital,
# and ends lazily at a house number (digits, optional character, optional capital, repeated)
# directly followed by a comma. (?d) makes only "\n" a line terminator for ".".
STREET_PATTERN = r"(?d)(?<=^|, )[^,\n]*[A-Z]+.*?([0-9]+.?[A-Z]?)+(?=,)"


def tokens(c: Column) -> Column:
    """Tokens of a text split on Unicode white space, empty pieces dropped; NULL stays NULL."""
    return F.when(c.isNotNull(), F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0))


def street(address: Column) -> Column:
    """Leftmost street-and-number match in an address, or NULL."""
    return F.regexp_substr(address, F.lit(STREET_PATTERN))


def remove_stopwords(toks: Column, stopwords: Column) -> Column:
    """For each stopword in rank order, drop its first occurrence while more than one token remains."""

    def step(acc: Column, word: Column) -> Column:
        at = F.array_position(acc, word)
        return F.when((F.size(acc) > 1) & (at > 0), F.filter(acc, lambda t, i: i != at - 1)).otherwise(acc)

    return F.aggregate(stopwords, toks, step)


def clean_name(name: Column, drop_positions: Column, stopwords: Column) -> Column:
    """Search name given the 0-based positions of the city tokens to drop, then stopwords."""
    toks = F.filter(tokens(name), lambda t, i: ~F.array_contains(drop_positions, i))
    return F.when(name.isNotNull(), F.array_join(remove_stopwords(toks, stopwords), " "))


def match_address(street_: Column, postal_code: Column, city: Column) -> Column:
    """Address used for inspection matching, with fallbacks for missing parts.

    ``P`` is the postal code, or empty when it is a range; ``C`` the city or empty.
    Code and street: ``street, P C``; code only: ``P C``; street only: ``street``; else NULL.
    """
    p = F.when(postal_code.contains("-"), F.lit("")).otherwise(postal_code)
    c = F.coalesce(city, F.lit(""))
    return (
        F.when(postal_code.isNotNull() & street_.isNotNull(), F.concat(street_, F.lit(", "), p, F.lit(" "), c))
        .when(postal_code.isNotNull(), F.concat(p, F.lit(" "), c))
        .when(street_.isNotNull(), street_)
    )
