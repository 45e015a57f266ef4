"""Two-dimensional Gaussian kernel density of place locations, bandwidth by Scott's rule.

With ``S`` the sample covariance of (x, y) and ``H = n^(-1/3) S``, the density at
``p`` is ``sum_q exp(-0.5 (p-q)' H^-1 (p-q)) / (2 pi n sqrt(det H))``, ``p`` included.

The coordinates are first *whitened* with the Cholesky factor of ``H``, so the
kernel becomes ``exp(-|u_p - u_q|^2 / 2)`` in plain Euclidean units, and repeated
locations collapse into weights (a location shared by many places is one row).

The bandwidth is one aggregate pass whose five numbers enter the plan as literals.
``kernel_density`` never pairs points. The locations of a cell, one bandwidth wide, are summed into a
small matrix of moments, the coefficients of a series that gives their joint kernel at any
place with a proven error. Every location then adds up the series of the cells in reach. A crowded
cell costs no more than a sparse one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.runtime import ship_package
from placelens.sources import sinks

TILE_CELLS = 8
PART_LOCATIONS = 4000


class Bandwidth(NamedTuple):
    """Scott's-rule bandwidth of a point set: its size and the whitening factors of ``H``."""

    n: int
    la: float | None
    lb: float | None
    lc: float | None
    norm: float | None

    @property
    def usable(self) -> bool:
        return self.norm is not None


def bandwidth(points: DataFrame) -> Bandwidth:
    """One aggregate pass over ``x``, ``y``; the five numbers come back to the driver.

    The factors are NULL when the sample covariance is singular or there are fewer than two points.
    """
    row = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp("x").alias("sxx"),
        F.var_samp("y").alias("syy"),
        F.covar_samp("x", "y").alias("sxy"),
    ).first()
    n, sxx, syy, sxy = row.n, row.sxx, row.syy, row.sxy
    if n < 2 or sxx is None or syy is None or sxy is None:
        return Bandwidth(n, None, None, None, None)
    det = sxx * syy - sxy * sxy
    if not (det > 0 and sxx > 0):
        return Bandwidth(n, None, None, None, None)
    f = n ** (-1.0 / 3.0)
    a = math.sqrt(f * sxx)
    b = f * sxy / a
    c = math.sqrt(f * syy - b * b)
    return Bandwidth(n, a, b, c, 2 * math.pi * n * f * math.sqrt(det))


def _whitened_locations(points: DataFrame, bw: Bandwidth) -> DataFrame:
    """Distinct locations with their multiplicity and whitened coordinates (u, v)."""
    locs = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    u = F.col("x") / F.lit(bw.la)
    v = (F.col("y") - F.lit(bw.lb) * u) / F.lit(bw.lc)
    return locs.select("x", "y", "w", u.alias("u"), v.alias("v"))


def _undefined(points: DataFrame) -> DataFrame:
    """Every distinct location with a NULL density (singular or too small input)."""
    return points.select("x", "y").distinct().withColumn("density", F.lit(None).cast("double"))


def _reach(n: int, tolerance: float) -> int:
    """Distance in cells beyond which ``n`` omitted terms sum below ``tolerance``."""
    return math.ceil(math.sqrt(2 * math.log(max(n / tolerance, math.e))))


def series_terms(n: int, tolerance: float) -> int:
    """How many terms per axis keep the error of a sum of ``n`` kernels below ``tolerance``.

    Around the centre of a source's cell the kernel is ``exp(-p^2/2) exp(-q^2/2) sum_a (p q)^a / a!`` on each axis, with
    ``|q| <= 1/2``. ``|p|^a exp(-p^2/2)`` is largest at ``p^2 = a``, which bounds every term that is left out.
    """
    bound = lambda a: math.exp(a * (math.log(0.5) + (math.log(a) - 1) / 2) - math.lgamma(a + 1))
    left_out = lambda k: sum(bound(a) for a in range(k, k + 40))
    return next(k for k in range(1, 100) if 2 * n * left_out(k) < tolerance)


def _powers(offsets: np.ndarray, terms: int) -> np.ndarray:
    """``exp(-t^2/2) t^a / sqrt(a!)`` for every offset ``t`` and ``a < terms``, as a last axis."""
    steps = np.concatenate([[1.0], 1 / np.sqrt(np.arange(1, terms))])
    factors = np.repeat(offsets[..., None], terms, axis=-1)
    factors[..., 0] = np.exp(-0.5 * offsets**2)
    return np.cumprod(factors * steps, axis=-1)


def _moments(terms: int) -> object:
    """Sums over the locations of each cell from which their kernels can be added up anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, j, u, v, w = (batch.column(c).to_numpy() for c in ("i", "j", "u", "v", "w"))
            order = np.lexsort((j, i))
            starts = np.flatnonzero(np.append(True, (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0))[: len(order)])
            along_u, along_v = _powers(u - i - 0.5, terms), _powers(v - j - 0.5, terms) * w[:, None]
            sums = [(along_u[own].T @ along_v[own]).tobytes() for own in np.split(order, starts[1:])] if len(order) else []
            first = order[starts]
            yield pa.record_batch({"i": pa.array(i[first]), "j": pa.array(j[first]), "moments": pa.array(sums, pa.binary())})

    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cell, from rows sorted by cell."""
    cell, total = None, None
    row = lambda: pa.record_batch({"i": pa.array([cell[0]]), "j": pa.array([cell[1]]), "moments": pa.array([total.tobytes()], pa.binary())})
    for batch in batches:
        for i, j, moments in zip(*(batch.column(c).to_pylist() for c in ("i", "j", "moments"))):
            if cell != (i, j):
                if cell is not None:
                    yield row()
                cell, total = (i, j), 0
            total = total + np.frombuffer(moments)
    if cell is not None:
        yield row()


def _sums_at(terms: int) -> object:
    """The kernel sums at the locations of a tile, from the cells within reach."""

    def run(targets: pa.Table, cells: pa.Table) -> pa.Table:
        u, v = targets["u"].to_numpy(), targets["v"].to_numpy()
        rows, columns = cells["i"].to_numpy(), cells["j"].to_numpy()
        along_v = {j: _powers(v - j - 0.5, terms) for j in np.unique(columns).tolist()}
        moments = [np.frombuffer(m).reshape(terms, terms) for m in cells["moments"].to_pylist()]
        sums = np.zeros(len(u))
        for i in np.unique(rows).tolist():
            inner = sum(along_v[columns[c]] @ moments[c].T for c in np.flatnonzero(rows == i).tolist())
            sums += (_powers(u - i - 0.5, terms) * inner).sum(axis=1)
        return pa.table({"x": targets["x"], "y": targets["y"], "s": sums})

    return run


def kernel_density(points: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Density at every distinct (x, y) of ``points``; returns x, y, density.

    The error stays below ``tolerance`` times what one point adds at its own place. The work grows with the number of locations, not
    of pairs, however crowded they lie.
    """
    ship_package(points.sparkSession)
    pts = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    bw = bandwidth(pts)
    if not bw.usable:
        return _undefined(pts)
    terms, reach = series_terms(bw.n, tolerance), _reach(bw.n, tolerance)
    places = sinks.persisted(points.sparkSession, _whitened_locations(pts, bw).withColumns({"i": F.floor("u"), "j": F.floor("v")}), "locations")
    layout = "i bigint, j bigint, moments binary"
    partial = places.select("i", "j", "u", "v", F.col("w").cast("double").alias("w")).mapInArrow(_moments(terms), layout)
    cells = partial.repartition("i", "j").sortWithinPartitions("i", "j").mapInArrow(_added_up, layout)

    # A tile's locations are dealt into parts of bounded size; each part meets the cells around the tile, whose number is fixed.
    tile = lambda c, shift=0: F.floor((F.col(c) + shift) / TILE_CELLS)
    tiled = places.select("x", "y", "u", "v", tile("i").alias("ti"), tile("j").alias("tj"))
    parts = tiled.groupBy("ti", "tj").agg(F.ceil(F.count("*") / PART_LOCATIONS).alias("parts"))
    near = cells.withColumn("ti", F.explode(F.sequence(tile("i", -reach), tile("i", reach))))
    near = near.withColumn("tj", F.explode(F.sequence(tile("j", -reach), tile("j", reach)))).join(parts, ["ti", "tj"])
    near = near.select("ti", "tj", "i", "j", "moments", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    dealt = tiled.join(parts.select("ti", "tj", F.col("parts").alias("of")), ["ti", "tj"]).withColumn("part", F.pmod(F.xxhash64("x", "y"), F.col("of"))).drop("of")
    group = ["ti", "tj", "part"]
    summed = dealt.groupBy(*group).cogroup(near.groupBy(*group)).applyInArrow(_sums_at(terms), "x double, y double, s double")
    return summed.select("x", "y", (F.col("s") / F.lit(bw.norm)).alias("density"))


def density_at_points(points: DataFrame, densities: DataFrame) -> DataFrame:
    """Attach the density of each point's location to every input row."""
    d = densities.select(F.col("x").alias("_x"), F.col("y").alias("_y"), "density")
    return points.join(d, (F.col("x") == F.col("_x")) & (F.col("y") == F.col("_y")), "left").drop("_x", "_y")
