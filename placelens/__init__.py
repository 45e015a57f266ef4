"""placelens: Spark jobs that clean, locate, link and rank restaurant listings.

The jobs start from landed tables (nearby-search JSON, place-detail JSON,
review-site and inspection-registry HTML, postal-area polygons and an
exported place table) and compose as ``DataFrame -> DataFrame`` transforms.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
