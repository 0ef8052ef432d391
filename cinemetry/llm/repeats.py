"""Removal of long passages that occur more than once, byte by byte.

A byte goes if a window of ``WINDOW`` bytes that covers it also starts
anywhere else.  Comparing all windows would shuffle several times the text, so
windows are first gathered around anchors: each window's anchor is the
sequence of ``ANCHOR`` bytes in it with the smallest hash.  Equal windows have
equal anchors at equal places, and neighbouring windows mostly share theirs,
so a run of about 170 windows travels as one row.

1. Runs whose anchor occurs once hold no repeated window.
2. Runs that are equal as a whole are repeated as a whole.
3. Of runs that share an anchor but differ, one of each kind is compared
   window by window.

Passages that are long in words but shorter than a window stay in the text.
``shared_stretches`` counts them, so that they can be looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinemetry.session import materialize

WINDOW = 400
ANCHOR = 64
PASSAGE = 51  # words in a row that are always noticed where another document has them too
STRETCH = 32  # fewer words in a row never are

_SEGMENT = 1 << 20  # bytes hashed at once
_ROOM = 21  # bits for a place in a segment with its overlap
_SLOT = 48  # windows at nearby distances from their anchor are compared in one task

_RUN = "key long, whole long, doc long, first long, n int, lead int"


def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd base and of its inverse."""
    letters = np.random.default_rng(400).integers(0, 1 << 64, 256, np.uint64)
    base = 0x9E3779B97F4A7C15
    size = 1 << _ROOM

    def powers(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return letters, powers(base), powers(pow(base, -1, 1 << 64))


class _Hashes:
    """Hashes of any stretch of a byte string, from sums over its start."""

    tables: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def __init__(self, raw: bytes):
        if _Hashes.tables is None:
            _Hashes.tables = _hash_tables()
        letters, self.up, self.down = _Hashes.tables
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(letters[np.frombuffer(raw, np.uint8)] * self.up[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ out >> np.uint64(32)


def _runs(raw: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: key, whole, first, n, lead.

    ``lead`` is how far the anchor lies behind the first window's start.
    """
    hashes, n = _Hashes(raw), len(raw) - WINDOW + 1
    grams = len(raw) - ANCHOR + 1
    keys = hashes.of(slice(0, grams), slice(ANCHOR, None))
    room = np.uint64((1 << _ROOM) - 1)
    width = WINDOW - ANCHOR + 1
    order = np.full(-(-grams // width) * width, ~np.uint64(0), np.uint64)
    order[:grams] = keys & ~room | np.arange(grams, dtype=np.uint64)
    blocks = order.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, 1).ravel()
    anchor = (np.minimum(to_end[:n], from_start[width - 1:width - 1 + n]) & room).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(first, n))
    return keys[anchor[first]], hashes.of(first, first + size + WINDOW - 1), first, size, anchor[first] - first


def _segments(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of a long text that together hold each of its windows once."""
    for at in range(0, max(0, len(raw) - WINDOW + 1), _SEGMENT):
        yield at, raw[at:at + _SEGMENT + WINDOW - 1]


def _batch(names: str, columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[x.split()[0] for x in names.split(", ")])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
            for at, part in _segments((text.as_py() or "").encode()):
                key, whole, first, n, lead = _runs(part)
                rows.append((key.view(np.int64), whole.view(np.int64), np.full(len(key), doc), first + at,
                             n.astype(np.int32), lead.astype(np.int32)))
        if rows:
            yield _batch(_RUN, [np.concatenate(c) for c in zip(*rows, strict=True)])


_PIECE = "key long, whole long, slot int, first int, windows binary"


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows of chosen runs, parted by distance from the anchor."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch["text"], batch["runs"].to_pylist(), strict=True):
            raw = text.as_py().encode() if runs else b""
            for run in runs or ():
                part = raw[run["first"]:run["first"] + run["n"] + WINDOW - 1]
                own = _Hashes(part).of(slice(0, run["n"]), slice(WINDOW, None))
                own ^= np.uint64(run["key"] & (1 << 64) - 1)
                place = run["lead"] - np.arange(run["n"])  # of the anchor, seen from each window
                own += place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                cuts = np.flatnonzero(np.diff(place // _SLOT)) + 1
                for a, b in zip([0, *cuts], [*cuts, run["n"]], strict=True):
                    rows.append((run["key"], run["whole"], int(place[a]) // _SLOT, int(a), own[a:b].tobytes()))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["key", "whole", "slot", "first", "windows"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that occur in several of a partition's pieces."""
    own = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if own is None or not len(own):
        return
    raw = own["windows"].to_pylist()
    size = np.fromiter((len(x) // 8 for x in raw), np.int64, len(raw))
    hashes = np.frombuffer(b"".join(raw), np.uint64)
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    again = np.zeros(len(hashes) + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    start = np.cumsum(size) - size
    piece = np.repeat(np.arange(len(size)), size)
    edge = np.diff(again)
    fresh = np.zeros(len(hashes) + 1, bool)
    fresh[start] = True  # ranges end with their piece
    first = np.flatnonzero((edge[:-1] > 0) | fresh[:-1] & (again[1:-1] > 0))
    last = np.flatnonzero((edge[1:] < 0) | np.append(fresh[1:-1], True) & (again[1:-1] > 0))
    at = piece[first]
    offset = own["first"].to_numpy()[at] - start[at]
    yield _batch("key long, whole long, low int, high int", [
        own["key"].to_numpy()[at], own["whole"].to_numpy()[at],
        (first + offset).astype(np.int32), (last + 1 + offset).astype(np.int32)])


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges of each document that repeated windows cover: doc, spans.

    Windows are compared across and within documents and never cross them.
    Documents without repeats have no row.  ``key`` is a unique integer.
    """
    docs = _keyed(docs, key, text)
    runs = docs.where(F.col("doc").isNotNull() & (F.octet_length("text") >= WINDOW)).mapInArrow(_find_runs, _RUN)
    anchors = (runs.groupBy("key").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
               .where("n > 1").select("key", "differ"))
    shared = materialize(runs.join(anchors, "key"))
    kinds = shared.groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.first("differ").alias("differ"), F.max("n").alias("n"),
        F.min(F.struct("doc", "first", "n", "lead")).alias("one"))
    compared = (kinds.where("differ").select("one.*", "key", "whole")
                .groupBy("doc").agg(F.collect_list(F.struct("key", "whole", "first", "n", "lead")).alias("runs")))
    # Left like the last join, and so served by the same shuffle of the texts.
    found = (docs.join(compared, "doc", "left").select(F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs").mapInArrow(_hash_windows, _PIECE)
             .repartition("key", "slot").mapInArrow(_find_repeats, "key long, whole long, low int, high int"))
    ranges = kinds.where("copies > 1").select("key", "whole", F.lit(0).alias("low"), F.col("n").alias("high")).unionAll(found)
    start = F.col("first") + F.col("low")
    return (shared.join(ranges, ["key", "whole"])
            .groupBy("doc").agg(F.array_sort(F.collect_set(
                F.struct(start.alias("start"), (F.col("first") + F.col("high") + WINDOW - 1).alias("end")))).alias("spans")))


def _word_hashes(raw: bytes) -> np.ndarray:
    """A hash of each word, whatever white space stands between them."""
    out, at = [np.zeros(0, np.uint64)], 0
    while at < len(raw):
        part = raw[at:at + _SEGMENT]
        if at + _SEGMENT < len(raw):  # a word stays whole, unless it fills a segment
            part = part[:max(part.rfind(b" "), part.rfind(b"\n")) + 1 or None]
        letters = np.frombuffer(part, np.uint8)
        edge = np.diff(np.pad(((letters != 32) & ((letters < 9) | (letters > 13))).astype(np.int8), 1))
        out.append(_Hashes(part).of(np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)))
        at += len(part)
    return np.concatenate(out)


def _mark_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the stretches in each passage, the one with the smallest hash."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
            marks, size = _word_hashes((text.as_py() or "").encode()), 1
            if len(marks) < PASSAGE:
                continue
            while size < STRETCH:
                left = marks[:-size] * np.uint64(0x9E3779B97F4A7C15)
                marks, size = (left ^ left >> np.uint64(32)) + marks[size:], 2 * size
            least = np.unique(np.lib.stride_tricks.sliding_window_view(marks, PASSAGE - STRETCH + 1).min(1))
            rows.append((least.view(np.int64), np.full(len(least), doc)))
        if rows:
            yield _batch("mark long, doc long", [np.concatenate(c) for c in zip(*rows, strict=True)])


def shared_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many marked stretches of words each document shares with others: doc, n_shared.

    Documents that have ``PASSAGE`` words in a row in common mark the same
    stretch of ``STRETCH`` words in them, so comparing marks misses none.
    Documents that share no mark have no row.
    """
    marks = _keyed(docs, key, text).where("doc is not null").mapInArrow(_mark_stretches, "mark long, doc long")
    shared = marks.groupBy("mark").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return marks.join(shared, "mark", "left_semi").groupBy("doc").agg(F.count("*").alias("n_shared"))


def _merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for span in spans or ():
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return out


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        rows = []
        for text, own in zip(texts, spans.to_pylist(), strict=True):
            raw, merged = (text.as_py() or "").encode(), _merge(own)
            edges = [0, *(x for span in merged for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": len(merged), "kept": kept})
        yield pa.array(rows, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's bytes outside repeated passages: key, n_bytes, n_removed, n_spans, kept, n_shared.

    Both copies of a passage go.  ``kept`` is binary, as a cut may part the
    bytes of a character.  Null texts are empty, and texts shorter than a window stay whole.
    ``n_shared`` also tells of passages that are too short to go, see :func:`shared_stretches`.
    """
    joined = (_keyed(docs, key, text).join(repeated_ranges(docs, key, text), "doc", "left")
              .join(shared_stretches(docs, key, text), "doc", "left"))
    cut = arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()
    return joined.select(F.col("doc").alias(key), cut("text", "spans").alias("r"), F.coalesce("n_shared", F.lit(0).cast("long")).alias("n_shared")).select(
        key, "r.*", "n_shared")
