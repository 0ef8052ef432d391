"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in at most 2r bits have a common variant within
r bits of each.  Every distinct fingerprint emits its variants within r bits;
the shuffle sends them to tasks by their leading bits, and equal variants in a
task link their fingerprints.  Emitting the leading bits only, with the bit
changes still to be made below them, keeps the shuffle small: a task completes
the variants that start with its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinemetry.llm.components import connected_components
from cinemetry.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
LEAD_BITS = 10  # of a variant, at least; they choose its task
SEED = 42

_WORDS_AT_ONCE = 1 << 16
_VARIANTS_AT_ONCE = 1 << 21
_NEXT_BITS = 6
_GROUP = 1 << 14  # fingerprints for each lead, about


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text's word shingles, as a signed integer.

    Words are parted by ASCII white space, A-Z lower-cased.  Fewer words than
    a shingle holds form one shingle; no words give 0.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(own) - words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _WORDS_AT_ONCE):
        spans = zip(starts[at:min(n, at + _WORDS_AT_ONCE)].tolist(), ends[at:at + _WORDS_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of each whole text."""

    @arrow_udf("long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return apply.asNondeterministic()(text)


def _flips(bits: int, most: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of every change of at most ``most`` of the lowest ``bits`` bits."""
    return [(sum(1 << b for b in chosen), k) for k in range(most + 1) for chosen in combinations(range(bits), k)]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable node of 0..n-1 over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


@cache
def _masks(bits: int, most: int) -> np.ndarray:
    return np.array([m for m, _ in _flips(bits, most)], np.uint64)


def _links(marks: np.ndarray, left: np.ndarray, free: int, max_bits: int) -> Iterator[np.ndarray]:
    """Links (2 rows of places) between marks that share a variant in their lowest ``free`` bits.

    ``left`` says how many bits each may still change.  Where the variants
    would be too many at once, the next bits part them: each mark goes on to
    all values of these bits in its reach, so every variant is made once.
    """
    if sum(int((left == r).sum()) * len(_masks(free, r)) for r in range(int(left.max()) + 1)) > _VARIANTS_AT_ONCE and free > _NEXT_BITS:
        free -= _NEXT_BITS
        own = marks >> np.uint64(free) & np.uint64((1 << _NEXT_BITS) - 1)
        for value in range(1 << _NEXT_BITS):
            then = left - np.bitwise_count(own ^ np.uint64(value)).astype(left.dtype)
            here = np.flatnonzero(then >= 0)
            if len(here) > 1:
                for found in _links(marks[here], then[here], free, max_bits):
                    yield here[found]
        return
    low = np.uint64((1 << free) - 1)
    at = [np.flatnonzero(left == r) for r in range(int(left.max()) + 1)]
    variants = np.concatenate([((marks[own] & low)[:, None] ^ _masks(free, r)).ravel() for r, own in enumerate(at)])
    owners = np.concatenate([np.repeat(own, len(_masks(free, r))) for r, own in enumerate(at)])
    order = np.argsort(variants, kind="stable")
    again = np.flatnonzero(np.diff(variants[order]) == 0)
    if len(again):
        # each variant's first owner stands for it
        head = again[np.concatenate([[True], np.diff(again) > 1])]
        hub = owners[order[head[np.searchsorted(head, again, "right") - 1]]]
        pairs = np.unique(np.stack([hub, owners[order[again + 1]]]), axis=1)
        yield pairs[:, np.bitwise_count(marks[pairs[0]] ^ marks[pairs[1]]) <= max_bits]


def _collide(marks: np.ndarray, left: np.ndarray, free: int, max_bits: int) -> np.ndarray:
    """Pairs (mark, smallest mark linked to it) among marks sent to one lead."""
    found = list(_links(marks, left.astype(np.int8), free, max_bits))
    if not found:
        return np.empty((2, 0), np.uint64)
    root = _roots(*np.concatenate(found, axis=1), len(marks))
    moved = np.flatnonzero(root != np.arange(len(marks)))
    return np.unique(np.stack([marks[moved], marks[root[moved]]]), axis=1)


def connect(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``marks`` has one column, ``mark``, without repeats; ``max_bits`` is even,
    as both sides reach half of it.  Colliding pairs are checked against the
    bit distance.  What a task finds connected is returned as links to its
    smallest member, so large groups give as many pairs as they have members.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    # More fingerprints get more groups, so that a group stays small.
    lead_bits = max(LEAD_BITS, (marks.count() // _GROUP).bit_length())
    radius, low = max_bits // 2, 64 - lead_bits
    leads = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(radius - k).alias("left"))
                      for m, k in _flips(lead_bits, radius)))
    # Spread out first: the few bytes of fingerprints grow many times.
    spread = marks.repartition(int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "mark")
    sent = spread.select("mark", F.explode(leads).alias("flip")).select(
        F.shiftrightunsigned("mark", low).bitwiseXOR(F.col("flip.mask")).alias("lead"),
        "mark", F.col("flip.left").alias("left"))

    def collide(rows: pa.Table) -> pa.Table:
        found = _collide(rows["mark"].to_numpy().view(np.uint64), rows["left"].to_numpy(), low, max_bits)
        return pa.table({"a": found[0].view(np.int64), "b": found[1].view(np.int64)})

    return sent.groupBy("lead").applyInArrow(collide, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document: key, fingerprint (long), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest key reachable over
    links.  Null and empty texts have fingerprint 0 and are linked like any
    other.  ``key`` should be unique; rows without a key are left out.
    """
    prints = materialize(docs.where(F.col(key).isNotNull())
                         .select(F.col(key).alias("key"), fingerprints(text, words).alias("mark")))
    least = prints.groupBy("mark").agg(F.min("key").alias("least"))
    roots = connected_components(connect(least.select("mark"), max_bits))
    marks = least.join(roots, least.mark == roots.node, "left").select(
        "mark", "least", F.coalesce("root", "mark").alias("root"))
    groups = marks.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(marks.join(groups, "root").select("mark", "component_id"), "mark")
            .select(F.col("key").alias(key), F.col("mark").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but the first, by key, of each near-duplicate group.

    All columns stay as they are; rows without a key stay.
    """
    found = near_duplicates(docs, key, text, words, max_bits)
    return docs.join(found.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(docs.columns)
