"""Byte-pair encoding by depth-first traversal of a trie of distinct words.

The encoding of a word is fixed by one state per prefix: the last token of the
prefix's own encoding.  The token before it ends where the last one starts, so
the states along a trie path spell the encoding of every word on it.  Words
that share a prefix share its states, which are computed once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# The split pattern of byte-level vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words never cross from a visible character to white space, so a text can be
# cut there first.  White space is spelled out as the vocabulary's library has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_SLICE = 4 << 20  # bytes of text encoded together
_DEEP = 400  # bytes
_GROUP = 1 << 17  # stretches looked up together
_KEPT = 400_000  # encoded words and stretches that a worker holds


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordTrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary file."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the text of a tokenizer's JSON file."""
        spec = json.loads(vocabulary)
        if spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        letters = byte_letters()
        raw = lambda word: bytes(letters[c] for c in word)
        vocab = spec["model"]["vocab"]
        self._ids = {raw(w): i for w, i in vocab.items() if all(c in letters for c in w)}
        merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])}
        self._merges = {pair: rank for pair, (rank, _) in merges.items()}
        self._made = {merged: (pair, rank) for pair, (rank, merged) in merges.items()}
        self._tokens = {w: i for w, i in self._ids.items() if len(w) == 1 or i in self._made}
        self._longest = max(map(len, self._tokens))
        text = {i: w for w, i in self._ids.items()}
        self._size = {i: len(w) for i, w in text.items()}
        self._letters = {i: np.uint32(i).tobytes() for i in text}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        text |= {i: w.encode() for w, i in added.items()}
        self._special = {w: np.uint32(i).tobytes() for w, i in added.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self._split = regex.compile(SPLIT)
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._stretches = dict(self._special)
        self._table = pa.array([text.get(i, b"") for i in range(max(text) + 1)], pa.large_binary())

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged.

        Each comes with the rank of the merge that ends it; side 0 is left, 1 right.
        """
        if (edge := self._edges[side].get(token)) is None:
            edge, end = [(token, len(self._merges))], token
            while end in self._made:
                pair, rank = self._made[end]
                end = pair[side]
                edge.append((end, rank))
            self._edges[side][token] = edge
        return edge

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together.

        They do unless some merge across their border comes before the merges
        that end its two parts; of equal ranks the leftmost merge comes first.
        """
        merges, never = self._merges, len(self._merges)
        return not any(rank < ends and rank <= ended
                       for a, ends in self._edge(left, 1) for b, ended in self._edge(right, 0)
                       if (rank := merges.get((a, b), never)) < never)

    def _learn(self, words: set[str]) -> None:
        """Encode distinct words by walking their trie depth first.

        Sorted order visits the trie depth first: ``last`` holds the states
        from the root to the current node, -1 where none was needed yet.
        """
        tokens, fits, size, letters, longest = self._tokens, self._fits, self._size, self._letters, self._longest
        path, last = b"", [-1]

        def state(end: int) -> int:
            """Last token of the path's first ``end`` bytes, from the states before it."""
            for start in range(max(0, end - longest), end):
                token = tokens.get(path[start:end])
                if token is None:
                    continue
                if start:
                    if (left := last[start]) < 0:
                        left = state(start)
                    pair = (left, token)
                    if (fit := fits.get(pair)) is None:
                        fit = fits[pair] = self._fit(left, token)
                    if not fit:
                        continue
                last[end] = token
                return token
            raise ValueError("the vocabulary lacks a byte")

        for key, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(path, key):
                if a != b:
                    break
                shared += 1
            path = key
            last[shared + 1:] = [-1] * (len(key) - shared)
            if len(key) > _DEEP:  # no deep recursion: every state in turn
                for end in range(shared + 1, len(key)):
                    state(end)
            if last[len(key)] < 0:
                state(len(key))
            ids, end = [], len(key)
            while end:
                ids.append(letters[last[end]])
                end -= size[last[end]]
            ids.reverse()
            self._words[word] = b"".join(ids)

    def _stretches_of(self, text: str) -> Iterator[list[str]]:
        """The stretches of a whole text, in lists of bounded length."""
        parts = self._cut.split(text) if any(w in text for w in self._special) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield [part]
            elif len(part) <= _GROUP:
                yield _STRETCH.findall(part)
            else:
                matches = _STRETCH.finditer(part)
                while own := [m[0] for m in islice(matches, _GROUP)]:
                    yield own

    def _encode_stretches(self, lists: list[list[str]]) -> list[bytes]:
        if new := set().union(*lists).difference(self._stretches):
            if len(self._stretches) + len(new) > _KEPT:
                self._stretches = dict(self._special)
                new = set().union(*lists).difference(self._stretches)
            split = {s: self._split.findall(s) for s in new}
            words = {w for own in split.values() for w in own}
            if len(self._words) + len(words) > _KEPT:
                self._words = {}
                self._fits = self._fits if len(self._fits) < _KEPT else {}
            self._learn(words.difference(self._words))
            known = self._words
            self._stretches |= {s: known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own))
                                for s, own in split.items()}
        return [b"".join(map(self._stretches.__getitem__, own)) for own in lists]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts as little-endian 32-bit integers; none for null.

        Strings of special tokens become those tokens, as in the vocabulary's own library.
        """
        out: list[list[bytes]] = [[] for _ in texts]
        owners, lists, size = [], [], 0

        def settle() -> None:
            for d, ids in zip(owners, self._encode_stretches(lists), strict=True):
                out[d].append(ids)
            owners.clear()
            lists.clear()

        for d, text in enumerate(texts):
            for own in self._stretches_of(text or ""):
                owners.append(d)
                lists.append(own)
                size += len(own)
                if size > _GROUP:
                    settle()
                    size = 0
        settle()
        return [b"".join(ids) for ids in out]

    def slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """An array in parts of a few megabytes, at least one text each."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _SLICE
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Id lists of an array of texts."""
        ids = self.encode(texts.to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Texts of id lists; bytes that are not UTF-8 become U+FFFD."""
        flat = ids.flatten()
        lengths = np.fromiter((0 if x is None else x for x in ids.value_lengths().to_pylist()), np.int64, len(ids))
        words = self._table.take(flat)
        size = words.buffers()[1] and np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = words.buffers()[2]
        ends = np.cumsum(np.concatenate([[0], lengths]))
        raw = memoryview(data) if data is not None and len(flat) else b""
        edges = size[ends] if len(flat) else ends
        return pa.array([bytes(raw[a:b]).decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])], pa.string())


def share(docs: DataFrame, path: str):
    """The encoder for a vocabulary file, sent to the executors: ``.value.get()`` in a task."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(_Lazy(file.read()))


class _Lazy:
    """Builds the encoder once in each Python worker, from the file's text."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.encoder = None

    def get(self) -> WordTrieEncoder:
        if self.encoder is None:
            self.encoder = WordTrieEncoder(self.vocabulary)
        return self.encoder


def encode(text: Column | str, path: str, docs: DataFrame) -> Column:
    """Column with the token ids of whole texts; an empty list for null and empty texts."""
    shared = share(docs, path)

    @arrow_udf("array<int>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoder = shared.value.get()
            yield from map(encoder.encode_all, encoder.slices(texts))

    return apply.asNondeterministic()(text)


def decode(ids: Column | str, path: str, docs: DataFrame) -> Column:
    """Column with the texts of token ids; an empty text for null and empty lists."""
    shared = share(docs, path)

    @arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in batches:
            yield shared.value.get().decode_all(part)

    return apply.asNondeterministic()(ids)
