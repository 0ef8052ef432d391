"""SentencePiece BPE encoding by backtracking over whole pieces.

A sequence of pieces is what merging gives if and only if merging the text of
every two neighbours gives just these two.  So no text is merged as a whole:
the longest piece that starts at a place is tried first, then shorter ones,
each checked against its left neighbour.  Places from which no way leads on
are marked and never tried again.  Pieces at every place come
from one Aho-Corasick pass over a word.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from cinemetry.llm.lookup import Remembered

SPACE = "▁"  # stands for a blank inside pieces

_SLICE = 4 << 20  # bytes of text encoded together
_KEPT = 400_000  # checked neighbours that a worker holds
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceEncoder:
    """Encodes and decodes texts with a BPE model file that falls back to bytes."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        kinds = {p.type for p in spec.pieces}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or spec.trainer_spec.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}):
            raise ValueError("only BPE models with byte fallback and unchanged texts are supported")
        self.end_id = spec.trainer_spec.eos_id
        pieces = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that reach over two words are not supported")
        self._score = {p: score for p, (_, score) in pieces.items()}
        self._bytes = [0] * 256
        text = [b""] * len(spec.pieces)
        for i, p in enumerate(spec.pieces):
            if p.type == _BYTE:
                value = int(p.piece[1:-1], 16)
                self._bytes[value], text[i] = i, bytes([value])
            elif p.type == _NORMAL:
                text[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == _UNKNOWN:
                text[i] = spec.trainer_spec.unk_surface.encode()
        self._text = pa.array(text, pa.large_binary())
        self._first = pa.array([-1 if p.type == _CONTROL else int(p.piece.startswith(SPACE)) for p in spec.pieces], pa.int8())
        self._ids = {p: np.uint32(i).tobytes() for p, (i, _) in pieces.items()}
        self._matches = ahocorasick.Automaton()
        for p in pieces:
            if len(p) > 1:
                self._matches.add_word(p, (len(p) - 1, p))
        self._matches.make_automaton()
        # The longest piece that begins each piece, or its first character.
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in pieces), p[0]) for p in pieces if len(p) > 1}
        self._edges: dict[str, tuple[list, list] | None] = {}
        self._stays: dict[tuple[str, str], bool] = {}
        self._words = Remembered(self._learn)

    def _merge(self, parts: list[str]) -> float | None:
        """Make the next merge, of the best score and of equals the leftmost; its score, or None if there is none."""
        score = self._score
        best = max(((score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score), default=None)
        if best is None:
            return None
        at = -best[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return best[0]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text, merged as a whole."""
        parts = list(text)
        while self._merge(parts) is not None:
            pass
        return parts

    def _edges_of(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of a piece while it is merged.

        Each comes with the score of the merge that ends it.  None if scores
        rise from one merge to the next, as edges then don't tell the order.
        """
        parts, left, right, before = list(piece), [], [], math.inf
        while True:
            first, last = parts[0], parts[-1]
            if (score := self._merge(parts)) is None:
                return [*left, (first, -math.inf)], [*right, (last, -math.inf)]
            if score > before:
                return None
            if parts[0] != first:
                left.append((first, score))
            if parts[-1] != last:
                right.append((last, score))
            before = score

    def _stay(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when their text is merged anew.

        Only merges over their border can part them, so both are merged again
        along it, the better score first.
        """
        for piece in (left, right):
            if piece not in self._edges:
                self._edges[piece] = self._edges_of(piece)
        if self._edges[left] is None or self._edges[right] is None:
            return self.merged(left + right) == [left, right]
        ours, theirs = iter(self._edges[left][1]), iter(self._edges[right][0])
        (a, a_ends), (b, b_ends) = next(ours), next(theirs)
        while True:
            if a_ends < self._score.get(a + b, -math.inf) >= b_ends:
                return False
            if a_ends == b_ends == -math.inf:
                return True
            if a_ends >= b_ends:
                a, a_ends = next(ours)
            else:
                b, b_ends = next(theirs)

    def _fits(self, pair: tuple[str, str]) -> bool:
        if len(self._stays) > _KEPT:
            self._stays.clear()
        stays = self._stays[pair] = self._stay(*pair)
        return stays

    def split(self, word: str) -> list[str]:
        """Pieces of a whole word; characters without a piece stand for themselves."""
        if not word:
            return []
        longest = list(word)
        for end, (before, piece) in self._matches.iter(word):
            longest[end - before] = piece  # matches come by their end, so longer ones later
        shorter, known, fits = self._shorter.get, self._stays.get, self._fits
        size, failed = len(word), bytearray(len(word) + 1)
        at, last, done, piece = 0, "", [], longest[0]
        while True:
            end = at + len(piece)
            if not failed[end] and (not at or (fits((last, piece)) if (fit := known((last, piece))) is None else fit)):
                done.append(piece)
                if end == size:
                    return done
                at, last, piece = end, piece, longest[end]
                continue
            while (piece := shorter(piece)) is None:
                failed[at] = 1
                piece = done.pop()
                at -= len(piece)
                last = done[-1] if done else ""

    def _learn(self, words: list[str]) -> list[bytes]:
        ids = self._ids
        return [b"".join([ids[p] if p in ids else self._as_bytes(p) for p in self.split(w)]) for w in words]

    def _as_bytes(self, letter: str) -> bytes:
        return np.array([self._bytes[b] for b in letter.encode()], "<u4").tobytes()

    def encode(self, texts: list[str | None], end: bool = False) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers, with the end id on request.

        A blank goes before each text, unless it is empty; null counts as
        empty.  No piece reaches from a letter to a blank or over a line end,
        so texts are cut there and each distinct word is encoded once.
        """
        words = []
        for text in texts:
            marked = (SPACE + text.replace(" ", SPACE)).replace(SPACE, " " + SPACE).replace("\n", " \n ") if text else ""
            if f"{SPACE} {SPACE}" in marked:  # several blanks belong to one word
                marked = marked.replace(f"{SPACE} {SPACE}", SPACE * 2).replace(f"{SPACE} {SPACE}", SPACE * 2)
            words.append(marked.split(" "))
        known = self._words.prepare(set().union(*words))
        last = np.uint32(self.end_id).tobytes() if end else b""
        return [b"".join(map(known.__getitem__, own)) + last for own in words]

    def encode_all(self, texts: pa.Array, end: bool = False) -> pa.Array:
        """Id lists of an array of texts."""
        ids = self.encode(texts.to_pylist(), end)
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Texts of id lists, without the blank that encoding put first.

        Start and end ids have no text; each byte that is not UTF-8 becomes U+FFFD.
        """
        flat = ids.flatten()
        words = self._text.take(flat)
        ends = np.cumsum([0, *pc.fill_null(ids.value_lengths(), 0).to_pylist()])
        at = np.frombuffer(words.buffers()[1], np.int64)[ends] if len(flat) else ends
        raw = memoryview(words.buffers()[2]) if len(flat) else b""
        first = self._first.take(flat).to_numpy(zero_copy_only=False)
        seen = np.append(np.flatnonzero(first >= 0), len(first))
        seen = seen[np.searchsorted(seen, ends[:-1])]  # first id with a text
        blank = [b > i and first[i] > 0 for i, b in zip(seen, ends[1:])]
        return pa.array([bytes(raw[a + drop:b]).decode("utf-8", "replace-each-byte")
                         for a, b, drop in zip(at, at[1:], blank)], pa.string())


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """An array in parts of a few megabytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _SLICE
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


class _Lazy:
    """Builds the encoder once in each Python worker, from the file's content."""

    def __init__(self, model: bytes):
        self.model = model
        self.encoder: PieceEncoder | None = None

    def get(self) -> PieceEncoder:
        if self.encoder is None:
            self.encoder = PieceEncoder(self.model)
        return self.encoder


def share(docs: DataFrame, path: str) -> Broadcast:
    """The encoder for a model file, sent to the executors: ``.value.get()`` in a task."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(_Lazy(file.read()))


def encode(text: Column | str, path: str, docs: DataFrame, end: bool = False) -> Column:
    """Column with the ids of whole texts; null and empty texts have none but the end id."""
    shared = share(docs, path)

    @arrow_udf("array<int>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([shared.value.get().encode_all(part, end) for part in slices(texts)])

    return apply.asNondeterministic()(text)


def decode(ids: Column | str, path: str, docs: DataFrame) -> Column:
    """Column with the texts of ids; an empty text for null and empty lists."""
    shared = share(docs, path)

    @arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in batches:
            yield shared.value.get().decode_all(part)

    return apply.asNondeterministic()(ids)
