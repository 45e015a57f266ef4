"""Request URLs for an outside fetcher. No credentials are ever added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(c: Column) -> Column:
    """UTF-8 percent-encoding that keeps ``A-Z a-z 0-9 _ . - ~ /``; space becomes ``%20``.

    ``url_encode`` follows form encoding (space as ``+``, ``*`` kept, ``~`` and ``/``
    escaped), so those four cases are switched back afterwards.
    """
    encoded = F.url_encode(c)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded
