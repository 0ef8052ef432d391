"""Nearest vectors by cosine, searched through one-bit codes.

Unit vectors are turned by a random rotation and kept as the signs of their
components, one bit each, with the inner product of vector and code as a
correction.  A query's inner product with a vector is estimated from the bits
and the correction; an error bound tells which vectors may be among the
nearest, and only those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.session import fresh_path, materialize

QUERY_BLOCK = 2048  # queries sent to the executors at once
ERROR_WIDTHS = 3.5  # of the estimate's spread; more means fewer misses and more exact comparisons
QUERY_BITS = 6  # per component of a rotated query
SEED = 7

_ROWS = 256
_PAIRS = 1 << 14


@cache
def rotation(dims: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same for every call."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 as rows of 64-bit words."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1).view(np.uint64)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One-bit codes of all usable vectors: key, vector, code, fit.

    Left out are vectors that are null, empty or zero, or hold a null or
    non-finite component.  Vectors may differ in length.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("key").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in _by_length(batch):
                dims = own.shape[1]
                unit = own / np.abs(own).max(1, keepdims=True)
                turned = unit / np.sqrt((unit * unit).sum(1, keepdims=True)) @ rotation(dims)
                fit = np.abs(turned).sum(1) / np.sqrt(dims)  # inner product with the vector of signs
                codes = pa.array([c.tobytes() for c in _pack(turned > 0)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["key"], part["vector"], codes, pa.array(fit)], names=["key", "vector", "code", "fit"])

    return materialize(rows.mapInArrow(encode, "key long, vector array<double>, code binary, fit double"))


def _by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """Rows parted by the length of their vectors, with these as a matrix."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    for dims in np.unique(lengths):
        part = rows.filter(pa.array(lengths == dims))
        yield part, pc.list_flatten(part["vector"]).to_numpy().reshape(-1, dims)


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query, ties to the smaller key."""
    order = np.lexsort((key, -score, query))
    query, key, score = query[order], key[order], score[order]
    first = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]])) if len(query) else np.empty(0, int)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return tuple(x[rank < k] for x in (query, key, score))


class _Queries:
    """A block of queries, ready to be compared with codes."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        dims = vectors.shape[1]
        self.keys, self.vectors, self.dims = keys, vectors, dims
        self.norms = np.sqrt((vectors * vectors).sum(1))
        turned = vectors / self.norms[:, None] @ rotation(dims)
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.low[:, None] + levels * self.step[:, None]
        self.total = rounded.sum(1)
        self.slack = np.sqrt(((turned - rounded) ** 2).sum(1))
        self.planes = [_pack(levels >> b & 1) for b in range(QUERY_BITS)]

    def bounds(self, codes: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosine of every query and code, and how far it may be off."""
        ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
        both = np.zeros((len(self.keys), len(codes)))
        for b, plane in enumerate(self.planes):
            for w in range(codes.shape[1]):
                both += np.bitwise_count(plane[:, w, None] & codes[None, :, w]) * float(1 << b)
        inner = (2 * (self.low[:, None] * ones + self.step[:, None] * both) - self.total[:, None]) / np.sqrt(self.dims)
        spread = ERROR_WIDTHS * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(1, self.dims - 1))
        return inner / fit, (spread + self.slack[:, None]) / fit


class _Nearest:
    """The k nearest found so far of queries of one length."""

    def __init__(self, queries: _Queries, k: int):
        self.queries, self.k = queries, k
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.worst = np.full(len(queries.keys), -np.inf)  # score of each query's k-th best so far

    def see(self, own: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> None:
        queries, norms = self.queries, np.sqrt((vectors * vectors).sum(1))
        for at in range(0, len(own), _ROWS):
            here = slice(at, at + _ROWS)
            guess, off = queries.bounds(codes[here], fit[here])
            q, v = np.nonzero(guess + off >= self.worst[:, None])
            v += at
            other = queries.keys[q] != own[v]
            q, v = q[other], v[other]
            score = np.concatenate([np.empty(0), *(
                (queries.vectors[q[i:i + _PAIRS]] * vectors[v[i:i + _PAIRS]]).sum(1) for i in range(0, len(q), _PAIRS))])
            score /= queries.norms[q] * norms[v]
            self.best = _best(*(np.concatenate(x) for x in zip(self.best, (q, own[v], score), strict=True)), self.k)
            last = np.flatnonzero(np.bincount(self.best[0], minlength=len(queries.keys)) == self.k)
            self.worst[last] = self.best[2][np.searchsorted(self.best[0], last) + self.k - 1]

    def found(self) -> pa.RecordBatch:
        query, key, score = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.queries.keys[query]), pa.array(key), pa.array(score)],
                                          names=["query_id", "vec_id", "score"])


def nearest(index: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k nearest others of each query vector: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``key``.  Queries are taken in blocks, each
    compared with the whole index in a job of its own whose result is stored, so
    the driver holds one block and the plan stays the same for any number of
    queries.  Every task keeps its k best, so at most that many rows of a query
    leave it.  Scores are cosines in double precision; ties go to the smaller
    key.  Only vectors of the same length have a cosine.
    """
    spark = index.sparkSession
    queries = index.where(is_query).select("key", "vector")
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    path = fresh_path(spark, "nearest")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast([(part["key"].to_numpy(), own) for part, own in _by_length(rows)])
        _search(index, shared, k).write.mode("append").parquet(path)
        shared.destroy()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(path).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _search(index: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest_of = {own.shape[1]: _Nearest(_Queries(keys, own), k) for keys, own in shared.value}
        for batch in batches:
            for part, vectors in _by_length(batch):
                if vectors.shape[1] in nearest_of:
                    codes = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint64).reshape(len(vectors), -1)
                    nearest_of[vectors.shape[1]].see(part["key"].to_numpy(), vectors, codes, part["fit"].to_numpy())
        for found in nearest_of.values():
            yield found.found()

    return index.mapInArrow(search, "query_id long, vec_id long, score double")
