"""Language identification by prediction with partial matching.

For each language, counts of bytes after contexts of zero to three bytes form a
frozen context tree.  A text's code length under a language is the sum over
its bytes of the bits the longest matching context needs, plus the bits of
every escape to a shorter context.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinemetry.llm.lookup import KeyIndex
from cinemetry.llm.sentence_pieces import slices

UNDETERMINED = "und"
RESULT = "lang string, score double, bits_per_byte double"

_LETTER = regex.compile(r"\p{L}")
_PAD = b"\n\n\n"  # context of a text's first bytes
_CHUNK = 1 << 19


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its three predecessors as one integer; text boundaries.

    Boundaries are pairs (first byte, end) of each text among the integers.
    """
    raw = np.frombuffer(_PAD + _PAD.join(texts), np.uint8).astype(np.uint32)
    codes = raw[3:] | raw[2:-1] << 8 | raw[1:-2] << 16 | raw[:-3] << 24
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    end = np.cumsum(size + len(_PAD)) - len(_PAD)
    return codes, np.stack([end - size, end], 1)


class LanguageModel:
    """Code lengths of bytes in context, for several languages at once."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray]):
        """``grams`` and ``counts``: per language, the four-byte sequences seen and how often."""
        self.languages = languages
        width = len(languages)
        shorter = np.full((256, width), 8.0)  # below the empty context all bytes are alike
        self._levels = []
        for order in range(4 if languages else 0):
            bits = 8 * (order + 1)
            keep = np.uint64((1 << bits) - 1)
            own = []
            for g, n in zip(grams, counts, strict=True):
                keys, at = np.unique(g.astype(np.uint64) & keep, return_inverse=True)
                own.append((keys, np.bincount(at, n, len(keys))))
            keys = np.unique(np.concatenate([k for k, _ in own]))
            contexts = np.unique(keys >> np.uint64(8))
            escape = np.zeros((len(contexts) + 1, width))
            cost = np.full((len(keys), width), np.nan)
            for i, (k, n) in enumerate(own):
                seen, at = np.unique(k >> np.uint64(8), return_inverse=True)
                if not len(seen):
                    continue
                kinds, total = np.bincount(at), np.bincount(at, n)
                escape[np.searchsorted(contexts, seen), i] = np.log2((total + kinds) / kinds)
                cost[np.searchsorted(keys, k), i] = np.log2((total + kinds)[at] / n)
            context_of = np.searchsorted(contexts, keys >> np.uint64(8))
            below = self._cost(order - 1, keys) if order else shorter[keys.astype(np.int64)]
            cost = np.where(np.isnan(cost), escape[context_of] + below, cost)
            self._levels.append((KeyIndex(keys), cost.astype(np.float32), KeyIndex(contexts), escape.astype(np.float32)))

    def _cost(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Bits of each code's last byte after its ``order`` bytes of context, by language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        index, cost, contexts, escape = self._levels[order]
        keys = codes & codes.dtype.type((1 << 8 * (order + 1)) - 1)
        at = index.find(keys)
        out = cost[at] if len(cost) else np.empty((len(codes), len(self.languages)), np.float32)
        if len(new := np.flatnonzero(at < 0)):
            out[new] = escape[contexts.find(keys[new] >> codes.dtype.type(8))] + self._cost(order - 1, codes[new])
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each whole text under each language."""
        codes, bounds = _codes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(codes), _CHUNK):
            cost = self._cost(3, codes[start:start + _CHUNK])
            own = np.clip(bounds - start, 0, len(cost))
            some = np.flatnonzero(own[:, 0] < own[:, 1])
            cost = np.concatenate([cost, np.zeros((1, cost.shape[1]), np.float32)])
            total[some] += np.add.reduceat(cost, own[some].ravel(), dtype=np.float64)[::2] if len(some) else 0
        return total

    def classify(self, texts: pa.Array) -> pa.StructArray:
        words = ["" if t is None else t for t in texts.to_pylist()]
        raw = [t.encode().lower() for t in words]
        lettered = np.fromiter((bool(_LETTER.search(t)) for t in words), bool, len(words))
        if not self.languages:
            lettered[:] = False
            bits = np.zeros((len(words), 1))
        else:
            bits = self.code_lengths(raw)
        best = bits.argmin(1)
        least = bits.min(1)
        score = np.where(lettered, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1), 0.0)
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        lang = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(np.where(lettered, least / np.maximum(size, 1), 8.0))],
            names=["lang", "score", "bits_per_byte"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = 1000, max_bytes: int = 20_000) -> LanguageModel:
    """Learn the context trees from a bounded sample of labelled rows.

    Rows without text or language, and texts over ``max_bytes`` bytes, are not
    used.  Of the others, about ``docs_per_language`` rows of each language
    are drawn by a hash of ``key``, so a rerun draws the same ones.  Without
    any usable row the model knows no language and answers ``und``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.octet_length("text").between(1, max_bytes))
    # One row for each language; texts are then chosen where they lie, without a shuffle.
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share")).collect()
    if not shares:
        return LanguageModel([], [], [])
    share = F.create_map(*(F.lit(x) for r in shares for x in (r["lang"], r["share"])))[F.col("lang")]
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for name, t in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.setdefault(name, []).append(t.encode().lower())
            for name, own in texts.items():
                codes, bounds = _codes(own)
                inside = np.concatenate([codes[a:b] for a, b in bounds])
                grams, n = np.unique(inside, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

    counts = (sample.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts["lang"].to_pylist(), object)
    grams, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    languages = sorted(set(names))
    return LanguageModel(languages, [grams[names == x] for x in languages], [n[names == x] for x in languages])


def identify(text: Column | str, model: LanguageModel, docs: DataFrame) -> Column:
    """Column of (lang, score, bits_per_byte) for whole texts.

    ``score`` is the winner's probability among the languages, given equal
    odds before reading.  Null, empty and letterless texts give ``und`` with
    score 0 and 8 bits per byte.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(RESULT)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([shared.value.classify(part) for part in slices(texts)])

    return apply.asNondeterministic()(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Rows whose text is in a learned language, with their columns unchanged.

    Rejected are texts without letters and texts that every language codes in
    eight bits a byte or more, no better than no model at all.
    """
    found = identify(text, model, docs)
    return docs.where(found["bits_per_byte"] < 8)
