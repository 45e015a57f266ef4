"""Point-in-polygon assignment of places to postal areas.

Containment is planar on (lon, lat). A point is inside an area when it lies
strictly inside the shell (first ring) of one of the area's polygons and neither
inside nor on any of that polygon's holes; boundary points are outside.

Spark has no containment join, and a range condition would plan as a nested
loop. Instead every polygon is covered by square cells of a few sizes. A cell that no
edge touches lies wholly inside or outside; cells on the border are divided again, down to the smallest size. Points
carry their cell of each size and meet the cover in an equi-join. Most fall into an inner
cell and are settled by the join; the ray-crossing test runs only for those in the smallest border
cells. Points are de-duplicated by location first, so a location shared by many places is tested once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.runtime import ship_package
from placelens.sources import sinks

CELL_SIZES = (0.64, 0.08, 0.01, 0.00125)  # sides in degrees; each divides the one before
PAIRS_AT_ONCE = 1 << 20  # of cells and edges


def _ring_sql(ring: str, px: str, py: str) -> tuple[str, str]:
    """SQL for (number of ray crossings, point-on-boundary) of a closed ring."""
    xi, yi = f"{ring}[i][0]", f"{ring}[i][1]"
    xj, yj = f"{ring}[i + 1][0]", f"{ring}[i + 1][1]"
    edges = f"sequence(0, size({ring}) - 2)"
    crossing = (
        f"CASE WHEN (({yi} > {py}) != ({yj} > {py})) AND "
        f"({px} < try_divide(({xj} - {xi}) * ({py} - {yi}), {yj} - {yi}) + {xi}) THEN 1 ELSE 0 END"
    )
    crossings = f"CASE WHEN size({ring}) < 2 THEN 0 ELSE aggregate({edges}, 0, (acc, i) -> acc + {crossing}) END"
    on_edge = (
        f"CASE WHEN size({ring}) < 2 THEN false ELSE exists({edges}, i -> "
        f"(({xj} - {xi}) * ({py} - {yi}) - ({yj} - {yi}) * ({px} - {xi})) = 0 "
        f"AND {px} BETWEEN least({xi}, {xj}) AND greatest({xi}, {xj}) "
        f"AND {py} BETWEEN least({yi}, {yj}) AND greatest({yi}, {yj})) END"
    )
    return crossings, on_edge


def _polygon_contains_sql(rings: str, px: str, py: str) -> str:
    """SQL: the polygon (shell then holes) strictly contains the point."""
    shell_cross, shell_edge = _ring_sql(f"{rings}[0]", px, py)
    hole_cross, hole_edge = _ring_sql("h", px, py)
    holes = f"CASE WHEN size({rings}) > 1 THEN slice({rings}, 2, size({rings}) - 1) ELSE array() END"
    in_hole = f"exists({holes}, h -> ({hole_cross}) % 2 = 1 OR ({hole_edge}))"
    return f"(size({rings}) > 0 AND ({shell_cross}) % 2 = 1 AND NOT ({shell_edge}) AND NOT {in_hole})"


def area_parts(areas: DataFrame) -> DataFrame:
    """One row per polygon of every area: ``area_seq, part_no, rings``."""
    return areas.select("area_seq", F.posexplode("polygons").alias("part_no", "rings")).filter(F.size("rings") > 0)


def _edges(ring: list) -> np.ndarray:
    """``x1, y1, x2, y2`` of each edge of a ring."""
    points = np.array(ring, np.float64).reshape(-1, 2)
    return np.hstack([points[:-1], points[1:]])


def _in_blocks(test: Callable[..., np.ndarray], edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``test`` of every (x, y), with the edges along a first axis, for a bounded number of pairs at once."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(edges)))
    sides = edges.T[:, :, None]
    return np.concatenate([test(*sides, x[i : i + step], y[i : i + step]) for i in range(0, len(x), step)], axis=-1)


def _is_within(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether a ring surrounds each point, none of which lies on it: a ray to the right crosses an odd number of edges."""

    def odd(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        rise = np.where(y1 == y2, 1.0, y2 - y1)
        return (((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / rise + x1)).sum(axis=0) % 2 == 1

    return _in_blocks(odd, edges, x, y)


def _touching(edges: np.ndarray, x: np.ndarray, y: np.ndarray, size: float) -> np.ndarray:
    """Which edges may touch which cells. Cells are taken a little larger, as rounding may put points just beyond them."""

    def near(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        left, low, right, high = x - size / 1000, y - size / 1000, x + size * 1.001, y + size * 1.001
        boxes = (np.minimum(x1, x2) <= right) & (np.maximum(x1, x2) >= left) & (np.minimum(y1, y2) <= high) & (np.maximum(y1, y2) >= low)
        sides = [(x2 - x1) * (b - y1) - (y2 - y1) * (a - x1) for a in (left, right) for b in (low, high)]
        return boxes & (np.minimum.reduce(sides) <= 0) & (np.maximum.reduce(sides) >= 0)

    return _in_blocks(near, edges, x, y)


def cover(rings: list, sizes: tuple[float, ...] = CELL_SIZES) -> np.ndarray:
    """Cells ``level, cx, cy, inside`` that cover a polygon; those not inside are of the smallest size and on its border."""
    shells = [_edges(ring) for ring in rings]
    if not len(shells[0]):
        return np.empty((0, 4), np.int64)
    corners = shells[0].reshape(-1, 2)
    (left, low), (right, high) = (np.floor(f(corners, axis=0) / sizes[0]).astype(np.int64) for f in (np.min, np.max))
    found, open_ = [], [(0, left, low, right - left + 1, high - low + 1, np.vstack(shells))]
    while open_:
        level, left, low, wide, tall, edges = open_.pop()
        size = sizes[level]
        cx, cy = (c.ravel() for c in np.meshgrid(left + np.arange(wide), low + np.arange(tall)))
        touching = _touching(edges, cx * size, cy * size, size)
        border = touching.any(axis=0)
        x, y = cx[~border], cy[~border]
        if len(x):
            within = [_is_within(ring, (x + 0.5) * size, (y + 0.5) * size) for ring in shells]
            inner = within[0] & ~np.logical_or.reduce([np.zeros(len(x), np.bool_), *within[1:]])
            found.append(np.stack([np.full(inner.sum(), level), x[inner], y[inner], np.ones(inner.sum(), np.int64)], axis=1))
        if level == len(sizes) - 1:
            found.append(np.stack([np.full(border.sum(), level), cx[border], cy[border], np.zeros(border.sum(), np.int64)], axis=1))
        else:
            n = round(size / sizes[level + 1])
            open_ += [(level + 1, cx[i] * n, cy[i] * n, n, n, edges[touching[:, i]]) for i in np.flatnonzero(border)]
    return np.concatenate(found)


def part_cells(parts: DataFrame, sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """The cover of every polygon: ``area_seq, part_no, level, cx, cy, inside``."""
    ship_package(parts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for area_seq, part_no, rings in zip(*(batch.column(c).to_pylist() for c in ("area_seq", "part_no", "rings"))):
                level, cx, cy, inside = cover(rings, sizes).T
                yield pa.record_batch({
                    "area_seq": pa.array([area_seq] * len(cx), pa.int64()), "part_no": pa.array([part_no] * len(cx), pa.int32()),
                    "level": pa.array(level.astype(np.int32)), "cx": pa.array(cx), "cy": pa.array(cy), "inside": pa.array(inside == 1),
                })

    layout = "area_seq bigint, part_no int, level int, cx bigint, cy bigint, inside boolean"
    return parts.select(F.col("area_seq").cast("bigint"), F.col("part_no").cast("int"), "rings").mapInArrow(run, layout)


def _cells_of(x: Column, y: Column, sizes: tuple[float, ...]) -> Column:
    """A point's cell of each size."""
    return F.array(*[F.struct(F.lit(i).alias("level"), F.floor(x / s).alias("cx"), F.floor(y / s).alias("cy")) for i, s in enumerate(sizes)])


def containment_pairs(points: DataFrame, areas: DataFrame, sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """Every (distinct location, area) pair where the area contains the location.

    ``points`` needs ``longitude`` and ``latitude``; the result has those two and ``area_seq``.
    """
    locations = points.select("longitude", "latitude").filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).distinct()
    located = locations.withColumn("cell", F.explode(_cells_of(F.col("longitude"), F.col("latitude"), sizes))).select("longitude", "latitude", "cell.*")
    parts = area_parts(areas)
    # Written once: Spark then knows how large the cover is when it plans the join with the points.
    cells = sinks.persisted(points.sparkSession, part_cells(parts, sizes), "area_cells")
    met = located.join(cells, ["level", "cx", "cy"]).select("longitude", "latitude", "area_seq", "part_no", "inside")
    # Only points in border cells fetch the rings.
    on_border = ~F.col("inside") & (F.col("area_seq") == F.col("ring_area")) & (F.col("part_no") == F.col("ring_part"))
    tested = met.join(parts.select(F.col("area_seq").alias("ring_area"), F.col("part_no").alias("ring_part"), "rings"), on_border, "left")
    within = F.col("inside") | F.expr(_polygon_contains_sql("rings", "longitude", "latitude"))
    return tested.filter(within).select("longitude", "latitude", "area_seq").distinct()


def last_containing_area(points: DataFrame, areas: DataFrame, sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """Each input row with ``area_seq``, ``postal_code`` and ``city_name`` of the containing
    area with the largest ``area_seq``; NULLs when none contains it or it has no point."""
    pairs = containment_pairs(points, areas, sizes)
    labelled = pairs.join(areas.select("area_seq", "postal_code", "city_name"), "area_seq")
    winner = labelled.groupBy("longitude", "latitude").agg(
        F.max(F.struct("area_seq", "postal_code", "city_name")).alias("_a")
    )
    winner = winner.select(
        F.col("longitude").alias("_lon"),
        F.col("latitude").alias("_lat"),
        F.col("_a.area_seq").alias("area_seq"),
        F.col("_a.postal_code").alias("postal_code"),
        F.col("_a.city_name").alias("city_name"),
    )
    cond = (F.col("longitude") == F.col("_lon")) & (F.col("latitude") == F.col("_lat"))
    return points.join(winner, cond, "left").drop("_lon", "_lat")


def occupied_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas containing at least one point; every containing area counts."""
    hit = containment_pairs(points, areas).select("area_seq").distinct()
    return areas.join(hit, "area_seq", "left_semi")
