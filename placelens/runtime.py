"""Sending this package's Python code to executors.

Jobs that run Python on executors (page parsing, similarity scoring) send their
functions with cloudpickle. Registering the package for pickling by value makes
those functions, and the helpers they call, travel inside the task itself, so
executors need no installed copy of the package and no file is written for it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_PACKAGE = __name__.split(".")[0]


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle this package's functions by value whenever a job sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[_PACKAGE])
