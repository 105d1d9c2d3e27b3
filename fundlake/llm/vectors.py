"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around
it.  Directions are products: the coordinates, rotated at random, are cut into
two halves, each with a small code of random directions, and every pair of
them is a filter.  Sorting the two lists of inner products lists all passed
filters without trying each pair.  Vectors that pass a common filter are
compared exactly.

Equal directions are one vector with a weight, so copies cost nothing.  A
filter with many vectors is cut into blocks, and every pair of blocks is a
task's share of the comparisons; only counts and a few links that connect each
block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import Scratch

BLOCK = 1000
FEWEST = 16  # filters that every vector passes at least


def _unit(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rows with a usable vector, as ``{dimension: row numbers}`` and unit vectors in double precision."""
    lengths = np.array([len(v) if v is not None else 0 for v in column.to_pylist()])
    found = {}
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        vectors = flat.reshape(len(rows), size)
        largest = np.abs(vectors).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        vectors = vectors[good] / largest[good][:, None]
        found[int(size)] = (rows[good], vectors / np.linalg.norm(vectors, axis=1)[:, None])
    return found


class CapFilters:
    """Product filters for one dimension, the same in every process."""

    def __init__(self, size: int, code: int, reach: float, seed: int = 11):
        draw = np.random.default_rng([seed, size])
        self.turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        self.cut = (size + 1) // 2
        halves = [draw.normal(size=(code, n)) for n in (self.cut, size - self.cut)]
        self.halves = [h / np.maximum(np.linalg.norm(h, axis=1), 1e-12)[:, None] for h in halves]
        self.reach, self.code = reach / np.sqrt(size), code

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Numbers of the filters that each vector passes, sorted; at least its ``FEWEST`` best."""
        turned = vectors @ self.turn
        left = turned[:, : self.cut] @ self.halves[0].T
        right = turned[:, self.cut :] @ self.halves[1].T
        result = []
        for a, b in zip(left, right):
            order_a, order_b = np.argsort(-a), np.argsort(-b)
            a, b = a[order_a], b[order_b]
            # The best FEWEST pairs are among the first FEWEST of both lists.
            best = np.partition((a[:FEWEST, None] + b[:FEWEST]).ravel(), -FEWEST)[-FEWEST]
            least = min(self.reach * np.sqrt(2), best)
            # For each left direction, the right ones that still exceed the bound come first in their list.
            number = np.searchsorted(-b, a - least + 1e-12, "right")
            left_at = np.repeat(order_a, number)
            right_at = order_b[np.concatenate([np.arange(n) for n in number])]
            result.append(np.sort(left_at * self.code + right_at))
        return result


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, code: int = 48, reach: float = 2.8
) -> DataFrame:
    """Links between vectors with at least this ``cosine``, counted and grouped.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns for every row ``vec_id``, ``n_links``
    (other rows linked to it), ``component_id`` (smallest ``vec_id`` reachable)
    and ``kept`` (whether it is that one).

    Every link found is exact; some near the threshold may be missed, as two
    vectors are only compared if they pass a common filter.  There are ``code``
    squared filters; ``reach`` is the inner product that one asks for, in
    standard deviations of a random vector's: lower finds more and compares more.
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and vectors of different dimension never link.  Rows with
    equal vectors link with each other; rows that repeat a ``vec_id`` count one
    by one.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = scratch.keep(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "row", F.monotonically_increasing_id()
    ))

    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, CapFilters] = {}
        for batch in batches:
            for size, (at, unit) in _unit(batch.column(1)).items():
                caps = filters.setdefault(size, CapFilters(size, code, reach))
                yield pa.record_batch({
                    "row": batch.column(0).take(pa.array(at)),
                    # Rounded, so that copies scaled by a factor are equal too.
                    "direction": pa.array([v.tobytes() for v in np.round(unit, 12) + 0.0], pa.binary()),
                    "unit": pa.array([v.tobytes() for v in unit], pa.binary()),
                    "filters": pa.array([f + size * code * code for f in caps.passed(unit)], pa.list_(pa.int64())),
                })

    placed = scratch.keep(rows.select("row", "embedding").mapInArrow(
        directions, "row bigint, direction binary, unit binary, filters array<bigint>"
    ))
    distinct = placed.groupBy("direction").agg(F.min("row").alias("node"), F.count("*").alias("weight"))
    distinct = scratch.keep(distinct)
    nodes = placed.drop("direction").join(distinct.drop("direction"), F.col("row") == F.col("node")).select(
        "node", "weight", "unit", "filters"
    )
    nodes = scratch.keep(nodes)

    # A filter with n vectors has ceil(n / BLOCK) blocks; each pair of blocks is one group.
    held = nodes.select(F.explode("filters").alias("filter")).groupBy("filter").count().filter("count > 1")
    held = held.select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    spread = nodes.select("*", F.explode("filters").alias("filter")).join(held, "filter").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    dealt = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "node", "weight", "unit", "filters",
    )

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        filter_id, low, high = key
        unit = np.stack([np.frombuffer(u) for u in block["unit"]])
        own = block["own"].to_numpy()
        weight, node = block["weight"].to_numpy(), block["node"].to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        i, j = np.nonzero(unit[left] @ unit[right].T >= cosine)
        i, j = left[i], right[j]
        once = i < j if low == high else np.ones(len(i), bool)
        i, j = i[once], j[once]
        # A pair that shares several filters counts in the first of them.
        passed = block["filters"].to_numpy()
        before = np.zeros((len(block), 0), bool)
        earlier = [f[f < filter_id] for f in passed]
        if len(i):
            names = np.unique(np.concatenate(earlier))
            before = np.zeros((len(block), len(names)), bool)
            for k, f in enumerate(earlier):
                before[k, np.searchsorted(names, f)] = True
        packed = np.packbits(before, axis=1)
        first = np.concatenate([
            ~(packed[i[k : k + 100_000]] & packed[j[k : k + 100_000]]).any(axis=1) for k in range(0, len(i), 100_000)
        ]) if len(i) else np.zeros(0, bool)
        links = np.bincount(i[first], weight[j[first]], len(block)) + np.bincount(j[first], weight[i[first]], len(block))
        # Links to the smallest reachable vector of the block say as much about components as all of them.
        label = node.copy()
        while len(i):
            before_round = label.copy()
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
            if (label == before_round).all():
                break
        return pd.DataFrame({"node": node, "links": links.astype(np.int64), "to": label})[lambda x: (x["links"] > 0) | (x["to"] != x["node"])]

    found = scratch.keep(dealt.groupBy("filter", "low", "high").applyInPandas(compare, "node bigint, links bigint, to bigint"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")), scratch)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))

    known = distinct.join(components, "node", "left").join(counts, "node", "left").select(
        "direction", F.col("node").alias("first"), F.coalesce("component", "node").alias("label"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    linked = placed.select("row", "direction").join(known, "direction").select("row", "label", "n_links")
    named = rows.select("vec_id", "row").join(linked, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("label", "row").alias("label")
    )
    lowest = named.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return named.join(lowest, "label").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.expr("vec_id = component_id"), F.lit(False)).alias("kept")
    )
