"""Benchmark passages in training documents.

The n-word windows of benchmark items are hashed and broadcast.  A scan over
the documents hashes every n-word window, verifies each hit word by word, and
reports or removes the words inside hits.  The benchmark is taken in blocks of
bounded size, so its size is never assumed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinemetry.llm.lookup import KeyIndex
from cinemetry.session import fresh_path, materialize

WORDS_PER_WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text in one broadcast
HITS = "n_words long, hits array<struct<first int, last int>>, items array<string>"

# Words are runs of digits, ASCII letters and non-ASCII characters, A-Z lower-cased.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
_GROUP_BYTES = 1 << 22
_NULL = "\x00null"  # stands for a null text while null means that a row goes


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class _WordIds(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


class WindowIndex:
    """The distinct windows of benchmark items, by a hash of their word numbers.

    Windows are kept as places in the words of all items, and their items as
    numbers: an index has about 16 times the bytes of its texts, twice that while it is built.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WORDS_PER_WINDOW):
        self.ids = _WordIds()
        self.names = [item for item, _ in items]
        texts = [np.array([self.ids.setdefault(w, len(self.ids)) for w in words_of(text)], np.int32) for _, text in items]
        self.words = np.concatenate([np.empty(0, np.int32), *texts])
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        first, sizes = np.cumsum(counts) - counts, np.minimum(counts, window)
        self._by_size = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            windows = counts[own] - size + 1
            starts = np.repeat(first[own] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            self._by_size.append((size, *self._distinct(starts, np.repeat(own, windows), size)))

    def _distinct(self, starts: np.ndarray, owners: np.ndarray, size: int) -> tuple:
        """Hash factor, index, places and items of the distinct windows among these."""
        factor = np.uint64(0x9E3779B97F4A7C15)
        while True:
            keys, at, row = np.unique(self._hash(self.words, starts, size, factor), return_index=True, return_inverse=True)
            if self._same(self.words, starts, starts[at][row], size).all():
                break
            factor += np.uint64(2)
        pairs = np.unique(row * len(self.names) + owners)
        ends = np.searchsorted(pairs, np.arange(len(keys) + 1) * len(self.names))
        return factor, KeyIndex(keys), starts[at], ends, (pairs % len(self.names)).astype(np.int32)

    @staticmethod
    def _hash(ids: np.ndarray, at: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for i in range(size):
            out = out * factor + ids[at + i].astype(np.uint64) + np.uint64(1)
        return out

    def _same(self, ids: np.ndarray, at: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Whether the words at each place are those of the window that starts at ``starts``."""
        same = np.ones(len(at), bool)
        for i in range(size):
            same &= ids[at + i] == self.words[starts + i]
        return same

    def scan(self, texts: list[str | None]) -> list[tuple[int, list[dict], list[str]]]:
        """For each text: its word count, merged hit ranges and the items hit."""
        words = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full(int(sizes.sum()) + len(words), -1, np.int64)  # -1 parts the texts
        starts = np.cumsum(sizes + 1) - sizes - 1
        for at, own in zip(starts, words, strict=True):
            ids[at:at + len(own)] = np.fromiter(map(self.ids.__getitem__, own), np.int64, len(own))
        change = np.zeros(len(ids) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for size, factor, index, places, ends, owners in self._by_size:
            if len(ids) < size:
                continue
            known = np.concatenate([[0], np.cumsum(ids >= 0)])
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            found = index.find(self._hash(ids, at, size, factor))
            at, found = at[found >= 0], found[found >= 0]
            same = self._same(ids, at, places[found], size)
            at, found = at[same], found[same]
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            doc = np.searchsorted(starts, at, "right") - 1
            for d, row in np.unique(np.stack([doc, found], 1), axis=0):
                names = (self.names[i] for i in owners[ends[row]:ends[row + 1]])
                items.setdefault(int(d), set()).update(n for n in names if n is not None)
        hit = np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8))
        first, last = np.flatnonzero(hit > 0), np.flatnonzero(hit < 0)
        doc = np.searchsorted(starts, first, "right") - 1
        ranges: dict[int, list[dict]] = {}
        for d, a, b in zip(doc.tolist(), first - starts[doc] if len(doc) else [], last - starts[doc] if len(doc) else [], strict=True):
            ranges.setdefault(d, []).append({"first": int(a), "last": int(b)})
        return [(int(n), ranges.get(d, []), sorted(items.get(d, ()))) for d, n in enumerate(sizes)]


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """Whole texts in lists of a few megabytes."""
    group, size = [], 0
    for t in texts:
        group.append(t.as_py())
        size += len(group[-1] or "")
        if size > _GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def _blocks(items: DataFrame, window: int = WORDS_PER_WINDOW) -> Iterator[Broadcast]:
    """Broadcast indexes over (item, text) rows, each of about ``BLOCK_BYTES`` of text."""
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        pairs = list(zip(*(c.to_pylist() for c in rows.columns), strict=True))
        yield items.sparkSession.sparkContext.broadcast(WindowIndex(pairs, window))


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WORDS_PER_WINDOW) -> DataFrame:
    """Benchmark passages in each document: key, n_words, hits, items.

    ``hits`` holds half-open ranges of word numbers inside any shared window;
    ``items`` the distinct ids, as strings in order, of the items found.  An
    item shorter than ``window`` words counts as one window, an item without
    words never hits, and items without an id hit but are not listed.  Null
    and empty texts have no words.  ``key`` must be unique.

    The result of each block of the benchmark is stored before the next block
    is read, so one block is in memory at a time.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    path = fresh_path(docs.sparkSession, "passages")
    for i, shared in enumerate(_blocks(known, window)):
        found = source.select("key", _scan(shared)("text").alias("r")).select("key", "r.*")
        # The first block names every document; later ones add only what they hit.
        (found.where(F.size("hits") > 0) if i else found).write.mode("append").parquet(path)
        shared.destroy()
    found = docs.sparkSession.read.parquet(path)
    if i:
        found = found.groupBy("key").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.withColumn("hits", F.expr("""
            aggregate(hits, cast(array() as array<struct<first int, last int>>), (done, h) ->
                if(size(done) > 0 and h.first <= element_at(done, -1).last,
                   concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                          'last', greatest(element_at(done, -1).last, h.last)))),
                   concat(done, array(h))))"""))
    return found.withColumnRenamed("key", key)


def _scan(shared):
    @arrow_udf(HITS)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})),
                          "items": pa.list_(pa.string())})
        for texts in batches:
            yield pa.array([dict(zip(("n_words", "hits", "items"), r, strict=True))
                            for group in _groups(texts) for r in shared.value.scan(group)], kind)

    return apply.asNondeterministic()


def cut_passages(text: str | None, hits: list[dict]) -> str | None:
    """The text without the stretches from the first to the last word of each hit."""
    if not hits:
        return text
    spans = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for hit in hits:
        parts.append(text[at:spans[hit["first"]][0]])
        at = spans[hit["last"] - 1][1]
    return "".join([*parts, text[at:]])


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut from ``text``.

    Other columns stay as they are.  A document goes if the cuts leave it no
    word; untouched documents stay, also null and empty ones.  Each further
    block of the benchmark reads what the blocks before it left, from a
    checkpoint, so at most two blocks are in memory at a time.
    """

    def cutter(shared):
        @arrow_udf("string")
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                out = []
                for group in _groups(texts):
                    for t, (_, hits, _) in zip(group, shared.value.scan(group), strict=True):
                        left = cut_passages(t, hits)
                        out.append(None if hits and not _WORD.search(left) else left if t is not None else _NULL)
                yield pa.array(out, pa.string())

        return apply.asNondeterministic()

    before = None
    for shared in _blocks(benchmark.select(F.lit(None).cast("string").alias("item"), "text")):
        if before:
            docs = materialize(docs)
            before.destroy()
        before = shared
        docs = docs.withColumn(text, cutter(shared)(text)).where(F.col(text).isNotNull())
        docs = docs.withColumn(text, F.when(F.col(text) != _NULL, F.col(text)))
    return docs
