"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors meet all rows in blocks of vectors, and a matrix product gives the scores. The scores of an
anchor's positives are the upper limits of overlapping windows. They cut the scores into disjoint slots:
a slot reaches from one limit down to the next. Tasks keep only the best rows of every slot, the same rule
combines the tasks' findings, and the answer for any positive is read from its own slot and those below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.llm.tables import persisted
from placelens.runtime import ship_package

SCALE = 256
BLOCK_CELLS = 1 << 18  # components in a block of vectors
MATRIX_CELLS = 1 << 20  # scores held at once
LARGEST = 1 << 20  # of a scaled component, so that scores and places within a block fit 64 bits
NOTHING = -(1 << 62)


def usable(vectors: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, cells, anchor``: rows that take part, once per ``vec_id``, components as ``floor(scale * x)``."""
    fits = lambda x: F.coalesce(F.abs(x) <= LARGEST / scale, F.lit(False)) & ~F.isnan(x)
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", fits))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = rows.select("vec_id", is_anchor.alias("anchor"), F.struct("label", cells.alias("cells")).alias("row"))
    once = rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
    return once.select("vec_id", F.col("row.label").alias("label"), F.col("row.cells").alias("cells"), "anchor")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors in order of ``vec_id``; shorter vectors are filled up with zeros."""
    for batch in batches:
        cells = batch.column("cells")
        lengths = cells.value_lengths().to_numpy(zero_copy_only=False)
        width = max(1, int(lengths.max(initial=0)))
        matrix = np.zeros((len(cells), width), np.int32)
        matrix[np.arange(width) < lengths[:, None]] = cells.flatten().to_numpy(zero_copy_only=False)
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        limits = np.stack(batch.column("limits").to_numpy(zero_copy_only=False)) if len(cells) else np.empty((0, 1))
        order, most = np.argsort(ids), max(1, BLOCK_CELLS // width)
        for at in range(0, len(ids), most):
            own = order[at : at + most]
            parts = {"ids": ids[own], "labels": labels[own].astype(np.int64), "limits": limits[own].astype(np.int64), "cells": matrix[own]}
            yield pa.record_batch({"first": pa.array([ids[own[0]]], pa.int64())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})


def _blocks(rows: DataFrame, prefix: str) -> DataFrame:
    packed = rows.select("vec_id", F.col("label").cast("bigint"), "cells", "limits").mapInArrow(
        _pack, "first bigint, ids binary, labels binary, limits binary, cells binary"
    )
    return packed.select([F.col(c).alias(prefix + c) for c in packed.columns])


class _Block:
    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str) -> None:
        part = lambda name, kind: np.frombuffer(batch.column(prefix + name)[row].as_buffer() or b"", kind)
        self.ids, self.labels = part("ids", np.int64), part("labels", np.int64)
        self.limits = part("limits", np.int64).reshape(len(self.ids), -1)
        self.cells = part("cells", np.int32).reshape(len(self.ids), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; floats hold them whole below 2^24 or 2^53."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width].astype(np.float64), b[:, :width].astype(np.float64)
    bound = np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0))
    kind = np.float32 if bound < 2**23 else np.float64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _best_in_slots(anchors: _Block, rows: _Block, same_label: bool, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``keep`` best rows of every anchor and slot, best first."""
    n, slots, size = len(anchors.ids), anchors.limits.shape[1] - 1, len(rows.ids)
    scores = np.full((n, slots, keep), NOTHING)
    ids = np.full((n, slots, keep), np.iinfo(np.int64).max)
    step = max(1, MATRIX_CELLS // size)
    for a in range(0, n, step):
        part = slice(a, a + step)
        # Score and place in one number: a higher score comes first, then a smaller id.
        keys = _scores(anchors.cells[part], rows.cells) * size + np.arange(size - 1, -1, -1)
        fits = (anchors.labels[part, None] == rows.labels) == same_label
        keys[~fits | (anchors.ids[part, None] == rows.ids)] = NOTHING
        keys.sort(axis=1)
        ends = [(keys < (anchors.limits[part, s, None] + 1) * size).sum(axis=1) for s in range(slots + 1)]
        for s in range(slots):
            at = ends[s][:, None] - 1 - np.arange(keep)
            key = np.take_along_axis(keys, np.maximum(at, 0), axis=1)
            found = (at >= ends[s + 1][:, None]) & (key != NOTHING)
            scores[part, s] = np.where(found, key // size, NOTHING)
            ids[part, s] = np.where(found, rows.ids[size - 1 - key % size], np.iinfo(np.int64).max)
    return scores, ids


def _search(same_label: bool, keep: int) -> object:
    def rows_of(anchors: _Block, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(scores != NOTHING)
        return pa.record_batch({
            "anchor_id": pa.array(anchors.ids[anchor]), "slot": pa.array(slot, pa.int32()),
            "vec_id": pa.array(ids[anchor, slot, place]), "score": pa.array(scores[anchor, slot, place]),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = None
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row, "a_")
                scores, ids = _best_in_slots(block, _Block(batch, row, "r_"), same_label, keep)
                if anchors is not None and np.array_equal(anchors.ids, block.ids):
                    scores, ids = np.concatenate([best[0], scores], axis=2), np.concatenate([best[1], ids], axis=2)
                    order = np.lexsort((ids, -scores), axis=2)[:, :, :keep]
                    scores, ids = np.take_along_axis(scores, order, 2), np.take_along_axis(ids, order, 2)
                elif anchors is not None:
                    yield rows_of(anchors, *best)
                anchors, best = block, (scores, ids)
        if anchors is not None:
            yield rows_of(anchors, *best)

    return run


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: the ``keep`` best rows of equal or other label in every slot of an anchor.

    ``limits`` of an anchor are the upper ends of its slots, highest first, and the last slot's lower end (not in it).
    Rows are dealt into as many groups as a shuffle has partitions, and every group meets all anchors.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    none = F.array(F.lit(0).cast("bigint"))
    right = _blocks(rows.withColumn("limits", none), "r_").withColumn("group", F.pmod(F.hash("r_first"), F.lit(groups)))
    left = _blocks(anchors, "a_").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = left.join(right, "group").drop("group", "a_first", "r_first").mapInArrow(
        _search(same_label, keep), "anchor_id bigint, slot int, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = SCALE) -> DataFrame:
    """The best ``negatives`` rows of another label for each anchor and positive.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored. The result is ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Scores are inner products of the components ``floor(scale * x)``. An anchor's positives
    are the best ``positives`` other rows of its label; a negative scores from ``share`` percent of the positive's score up to that score. Equal
    scores go by ``vec_id``.

    Rows with a NULL or non-finite value, or a component beyond ``LARGEST / scale``, take no part. Of rows that share a ``vec_id`` the
    smallest (label, vector) counts. Missing components of shorter vectors count as 0. An anchor without positives or
    negatives gives no row, and so does an empty table.
    """
    ship_package(vectors.sparkSession)
    rows = persisted(vectors.sparkSession, usable(vectors, is_anchor, scale), "vectors")
    anchors = rows.filter("anchor")
    all_scores = F.array(F.lit(1 << 41).cast("bigint"), F.lit(-(1 << 41)).cast("bigint"))
    near = best_rows(anchors.withColumn("limits", all_scores), rows, True, positives)
    near = persisted(vectors.sparkSession, near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("ends"))
    lowest = F.ceil(F.element_at("ends", -1) * share / 100) - 1
    # As many slots for every anchor: missing ones are empty.
    filled = F.concat("ends", F.array(lowest), F.array_repeat(lowest, F.lit(positives) - F.size("ends")))
    asked = anchors.join(limits.select(F.col("anchor_id").alias("vec_id"), filled.alias("limits")), "vec_id")
    slots = best_rows(asked, rows, False, negatives)

    best = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))).alias("best"))
    score = F.col("positive_score")
    inside = lambda x: (-x["down"] <= score) & (-x["down"] * 100 >= score * share)
    answers = near.join(best, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(F.filter("best", inside), 1, negatives)).alias("at", "row")
    )
    return answers.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"),
        "positive_score", (-F.col("row.down")).alias("negative_score"),
    )
