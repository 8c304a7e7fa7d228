"""Near-duplicate embeddings through a pivot-permutation index.

A bounded sample of vectors serves as reference points (pivots), thinned so that no
two are close: among interchangeable pivots of a dense group, its members would
choose almost at random and share too few. Every vector is
described by its nearest pivots in order, and listed under each of them. Vectors
of one list that share enough pivots are candidates, and candidates whose cosine
reaches the threshold are linked. A pair is judged only in the list of its lowest
common pivot, so it counts once.

Equal vectors are one entry with a number of copies. Long lists are cut into
tiles, and each pair of tiles is a piece of work of bounded size that returns link
counts and spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import connected_components
from punchcard.llm.simhash import spanning_links
from punchcard.sources.storage import stored

# Fewest and most vectors sampled as pivots; in between their number is twice the root of the number of vectors.
PIVOTS = (16, 8192)
# Highest cosine of two pivots.
APART = 0.7
# Vectors of one list that are compared in one piece of work.
TILE = 2048


def _usable() -> Column:
    """Whether a row's vector can link: it has an id, and finite parts that are not all zero."""
    v = F.col("embedding").cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: rep (smallest vec_id), copies, vector."""
    return (vectors.where(_usable()).groupBy(F.col("embedding").cast("array<double>").alias("vector"))
            .agg(F.min("vec_id").cast("long").alias("rep"), F.count("*").alias("copies")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length from a column of equally long lists."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _thinned(x: np.ndarray) -> np.ndarray:
    """The unit vectors ``x`` without those close to an earlier one that stays."""
    kept = x[:0]
    for k in range(0, len(x), 256):
        some = x[k:k + 256]
        some = some[~(some @ kept.T > APART).any(1)]
        near, stays = some @ some.T > APART, np.ones(len(some), bool)
        for i in range(len(some)):
            if stays[i]:
                stays[i + 1:] &= ~near[i, i + 1:]
        kept = np.concatenate((kept, some[stays]))
    return kept


def _describe(unique: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """rep, copies, vector (unit length, as bytes) and pivots: the nearest ones in order."""
    shared = unique.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, b.num_rows, 1024):
                part = b.slice(k, 1024)
                x = _matrix(part.column(2))
                order = np.argsort(-(x @ shared.value.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([r.tobytes() for r in x], pa.binary()),
                                                  pa.array(order.tolist(), pa.list_(pa.int32()))], ["rep", "copies", "vector", "pivots"])
    return unique.select("rep", "copies", "vector").mapInArrow(run, "rep long, copies long, vector binary, pivots array<int>")


def _judge(rows: pd.DataFrame, least_shared: int, cosine: float) -> pd.DataFrame:
    """The links between two tiles of a pivot's list: for each vector the number
    of vectors it links to, copies counted, and a spanning link."""
    pivot, i, j = (int(rows[c].iat[0]) for c in ("pivot", "i", "j"))
    left, right = rows[rows["mine"] == i], rows[rows["mine"] == j]
    names, at = np.unique(np.concatenate([np.concatenate(left["pivots"].to_list()), np.concatenate(right["pivots"].to_list())])
                          if len(right) and len(left) else np.empty(0, np.int32), return_inverse=True)
    if not len(names):
        return pd.DataFrame({"rep": [], "links": [], "to": []})
    k = len(left["pivots"].iat[0])
    marks = np.zeros((len(left) + len(right), len(names)), np.float32)
    marks[np.repeat(np.arange(len(marks)), k), at] = 1
    a, b = marks[:len(left)], marks[len(left):]
    low = np.searchsorted(names, pivot)
    candidates = (a @ b.T >= least_shared) & (a[:, :low] @ b[:, :low].T == 0)
    x, y = (np.frombuffer(b"".join(t["vector"]), np.float64).reshape(len(t), -1) for t in (left, right))
    p, q = left["rep"].to_numpy(), right["rep"].to_numpy()
    near = candidates & (x @ y.T >= cosine)
    if i == j:
        near &= p[:, None] < q[None, :]
    u, v = spanning_links(p, q, near)
    return pd.DataFrame({"rep": np.concatenate((p, q, u)), "to": np.concatenate((p, q, v)),
                         "links": np.concatenate((near @ right["copies"].to_numpy(), near.T @ left["copies"].to_numpy(), np.zeros(len(u), np.int64)))
                         }).query("links > 0 or to != rep")


def near_vectors(vectors: DataFrame, cosine: float = 0.9, nearest: int = 8, least_shared: int = 2) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    nearest: pivots that describe a vector. least_shared: pivots that candidates
    have in common at least; a lower number finds more of the pairs near the
    threshold and compares more.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked
    directly, equal ones included), component_id (smallest vec_id reachable) and
    kept (vec_id is the component's). Vectors that are null, empty, zero or hold
    null or non-finite parts link with nothing, and so do rows without a vec_id;
    vectors link only with vectors of their own length."""
    unique = stored(_unit_vectors(vectors), "distinct-vectors")
    sizes = [r for r in unique.groupBy(F.size("vector").alias("n")).count().collect()]
    judged = None
    for r in sizes:
        some = unique.where(F.size("vector") == r["n"])
        wanted = min(PIVOTS[1], max(PIVOTS[0], int(2 * r["count"] ** 0.5)))
        sample = some.orderBy(F.xxhash64("rep"), "rep").limit(wanted).select("vector").toArrow()["vector"].combine_chunks()
        pivots = _thinned(_matrix(sample))
        part = _linked(some, pivots, min(nearest, len(pivots)), min(least_shared, len(pivots)), cosine)
        judged = part if judged is None else judged.union(part)
    if judged is None:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    judged = stored(judged, "vector-links")
    groups = connected_components(judged.where("rep <> to").select(F.col("rep").alias("a"), F.col("to").alias("b")))
    links = judged.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (unique.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("c")))
    name, vector = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    found = vectors.where(_usable()).select(name, vector).join(known, "vector")
    rest = vectors.where(~_usable()).select(name, F.lit(0).cast("long").alias("n"), name.alias("c"))
    return (found.select("vec_id", "n", "c").union(rest)
            .select("vec_id", F.col("n").alias("n_links"), F.col("c").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("c"), F.lit(True)).alias("kept")))


def _linked(unique: DataFrame, pivots: np.ndarray, nearest: int, least_shared: int, cosine: float) -> DataFrame:
    listed = stored(_describe(unique, pivots, nearest), "pivot-lists").withColumn("pivot", F.explode("pivots"))
    tiles = listed.groupBy("pivot").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))  # a row for each pivot
    tiled = (listed.join(F.broadcast(tiles), "pivot").withColumn("mine", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("pivot", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "rep", "copies", "vector", "pivots"))
    return tiled.groupBy("pivot", "i", "j").applyInPandas(lambda rows: _judge(rows, least_shared, cosine), "rep long, links long, to long")
