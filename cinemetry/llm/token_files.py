"""Token ids in binary blocks, readable one document at a time.

A folder of token files holds ``dictionary``, one row with a zstandard
dictionary and its hash, and ``blocks``, Parquet rows in ascending key order.
A block's ``payload`` is the documents' ids as little-endian integers of
``width`` bytes, each document compressed on its own with the dictionary.
``keys``, ``n_tokens`` and ``offsets`` say where each document lies, so a
short document is read without its neighbours.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product
from operator import or_
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetry.llm.lookup import Remembered

BLOCKS = ("part int, block int, first_key long, last_key long, keys array<long>, n_tokens array<int>, "
          "offsets array<long>, width int, dictionary string, payload binary")
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCS = 1000  # documents that the dictionary is trained on, about
SAMPLE_TEXT_BYTES = 20_000  # and the longest text among them

_KEPT_WORDS = 690_000
_KEPT_PIECES = 340_000
_TOGETHER_BYTES = 1_000_000
_TOGETHER_PIECES = 512  # the library takes over a hundred bytes for each letter of a text
_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_LETTERS = "".join(c for c in map(chr, range(97, 256)) if c.isalpha() and c.islower() and c not in "\xaa\xb5\xba")
_WORD_ENDS = re.compile(f"(?<=[{_LETTERS}])(?=[{re.escape(_PUNCTUATION)}])")


class TextEncoder:
    """Ids of whole texts by the tokenizers library.

    A vocabulary that drops white space never joins what it parts, so each
    distinct stretch between blanks is encoded once and looked up afterwards.
    One that also ignores case and parts words from the punctuation after them
    needs to encode only the distinct lower-case pieces of new stretches.
    """

    def __init__(self, vocabulary: str, end_id: int | None):
        self._library = Tokenizer.from_str(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        self._merges = self._library.model
        self._end = b"" if end_id is None else np.uint32(end_id).tobytes()
        self._marks = [t.content.encode().lower() for t in self._library.get_added_tokens_decoder().values()]
        self._drops_blanks = not self._ids([" \n\t"])[0] and not any(len(m.split()) != 1 for m in self._marks)
        glued = [f"{a.upper() if a.isascii() else a}x{a}{p}" for a in _LETTERS for p in _PUNCTUATION]
        parted = [f"{w[:-1].lower()} {w[-1]}" for w in glued]
        self._has_pieces = self._drops_blanks and self._ids([" ".join(glued)]) == self._ids([" ".join(parted)])
        self._split_letters = self._can_split_letters()
        self._zero = np.frombuffer(self._ids(["0"])[0], "<u4")
        self._pieces = Remembered(self._learn_pieces, _KEPT_PIECES)
        self._words = Remembered(self._learn_words, _KEPT_WORDS)
        self.width = 2 if self._library.get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else 4

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _can_split_letters(self) -> bool:
        """Whether words of the letters a to z reach the vocabulary's merges whole and unchanged."""
        word, known = "".join(map("".join, product(ascii_lowercase, repeat=2))), self._library
        same = known.normalizer is None or known.normalizer.normalize_str(word) == word
        whole = known.pre_tokenizer is not None and [w for w, _ in known.pre_tokenizer.pre_tokenize_str(word)] == [word]
        return same and whole and not any(m.isalpha() for m in self._marks)

    def _merge_letters(self, word: str) -> bytes:
        ids = [t.id for t in self._merges.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct lower-case pieces: of plain letters by the merges alone, of others as short texts.

        These texts have a zero between the pieces.  No other character gives the
        id of a zero, so pieces that hold one are encoded apart.
        """
        found = {p: self._merge_letters(p) for p in pieces if p.isascii() and p.isalpha()} if self._split_letters else {}
        others = [p for p in pieces if p not in found]
        own = [p for p in others if "0" in p]
        found.update(zip(own, self._ids(own), strict=True))
        rest = [p for p in others if "0" not in p]
        for at in range(0, len(rest), _TOGETHER_PIECES):
            some = rest[at:at + _TOGETHER_PIECES]
            ids = np.frombuffer(self._ids([" 0 ".join(some)])[0], "<u4")
            ends = np.append(np.flatnonzero(ids == self._zero[0]), len(ids)).tolist()
            found.update(zip(some, (ids[a:b].tobytes() for a, b in zip([0, *(e + 1 for e in ends)], ends)), strict=True))
        return [found[p] for p in pieces]

    def _learn_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct stretches; those with a special token in them are encoded as they are."""
        if not self._has_pieces or len(self._zero) != 1:
            return self._ids([w.decode() for w in words])
        together = b"\n".join(words).lower()
        marks = [m for m in self._marks if m in together]
        special = {w for w in words if any(m in w.lower() for m in marks)} if marks else set()
        found = dict(zip(special, self._ids([w.decode() for w in special]), strict=True))
        plain = [w for w in words if w not in special] if special else words
        text = _WORD_ENDS.sub(" ", (b"\n".join(plain).lower() if special else together).decode())
        ids = self._pieces.prepare(set(text.replace("\n", " ").split(" "))) if plain else {}
        found.update((w, b"".join([ids[p] for p in line.split(" ")]) if " " in line else ids[line])
                     for w, line in zip(plain, text.split("\n")))
        return [found[w] for w in words]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, with the end id; null counts as empty.

        Texts are taken together up to a megabyte, so that the words new to
        all of them are learned at once.
        """
        if not self._drops_blanks:
            yield from (self._ids([text or ""])[0] + self._end for text in texts)
            return
        taken, size = [], 0
        for text in texts:
            taken.append((text or "").encode())
            size += len(taken[-1])
            if size >= _TOGETHER_BYTES:
                yield from self._look_up(taken)
                taken, size = [], 0
        yield from self._look_up(taken)

    def _look_up(self, texts: list[bytes]) -> Iterator[bytes]:
        words = [text.split() for text in texts]
        known = self._words.prepare(set().union(*words))
        return (b"".join(map(known.__getitem__, own)) + self._end for own in words)


class _Setup:
    """What the tasks need; each Python worker builds the encoder once."""

    def __init__(self, vocabulary: str, end_id: int | None, dictionary: bytes = b""):
        self.vocabulary, self.end_id, self.dictionary = vocabulary, end_id, dictionary
        self._encoder = None

    def encoder(self) -> TextEncoder:
        if self._encoder is None:
            self._encoder = TextEncoder(self.vocabulary, self.end_id)
        return self._encoder


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _train(docs: DataFrame, vocabulary: str, end_id: int | None) -> bytes:
    """A dictionary from the id arrays of a bounded, repeatable sample of short documents."""
    share = SAMPLE_DOCS / max(1, docs.count())
    draw = F.pmod(F.xxhash64("key", F.lit("dictionary sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = docs.where((draw < share) & (F.octet_length("text") <= SAMPLE_TEXT_BYTES)).select("text")

    shared = docs.sparkSession.sparkContext.broadcast(_Setup(vocabulary, end_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in batches:
            ids = [_narrow(i, encoder.width) for i in encoder.encode_all(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    samples = sorted(sample.mapInArrow(encode, "ids binary").toArrow()["ids"].to_pylist())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to learn from: they serve as they are
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them to a new folder, in ascending order of an integer key.

    Null texts count as empty; an empty document has only the end id.  Rows
    with equal keys are all written, next to each other; null keys come first.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spark = docs.sparkSession
    dictionary = _train(docs, vocabulary, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast(_Setup(vocabulary, end_id, dictionary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, own = shared.value.encoder(), shared.value.dictionary
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(own)) if own else zstandard.ZstdCompressor()
        part, block = TaskContext.get().partitionId(), 0
        keys, counts, frames, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [k for k in keys if k is not None]
            row = {"part": part, "block": block, "first_key": min(known, default=None), "last_key": max(known, default=None),
                   "keys": keys, "n_tokens": counts, "offsets": offsets, "width": encoder.width,
                   "dictionary": digest, "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_schema())

        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for k, ids in zip(batch["key"].to_pylist(), encoder.encode_all(texts), strict=True):
                keys.append(k)
                counts.append(len(ids) // 4)
                frames.append(packer.compress(_narrow(ids, encoder.width)))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield full()
                    block += 1
                    keys, counts, frames, size = [], [], [], 0
        if keys:
            yield full()

    spark.createDataFrame([(digest, dictionary)], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    docs.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks")


def _schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()),
                      ("keys", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64())),
                      ("width", pa.int32()), ("dictionary", pa.string()), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: part, block, start_in_block, key, n_tokens, ids.

    ``ids`` are little-endian 32-bit integers.  With ``keys``, only blocks that
    may hold one of them are read and only those documents decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if keys is not None:
        near = ((F.col("first_key") <= k) & (F.col("last_key") >= k) for k in keys)
        blocks = blocks.where(reduce(or_, near, F.lit(False)))
    known = {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").toLocalIterator()}
    shared = spark.sparkContext.broadcast(known)
    wanted = None if keys is None else set(keys)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = shared.value[row["dictionary"]]
                if row["dictionary"] not in readers:
                    if hashlib.sha256(own).hexdigest() != row["dictionary"]:
                        raise ValueError("the dictionary does not match its hash")
                    readers[row["dictionary"]] = (
                        zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own)) if own else zstandard.ZstdDecompressor())
                reader, payload, at = readers[row["dictionary"]], memoryview(row["payload"]), row["offsets"]
                starts = np.cumsum([0, *row["n_tokens"]])
                some = [i for i, k in enumerate(row["keys"]) if wanted is None or k in wanted]
                ids = [np.frombuffer(reader.decompress(payload[at[i]:at[i + 1]]), f"<u{row['width']}").astype("<u4").tobytes() for i in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(some), pa.int32()), pa.array([row["block"]] * len(some), pa.int32()),
                     pa.array(starts[some] if some else [], pa.int64()), pa.array([row["keys"][i] for i in some], pa.int64()),
                     pa.array([row["n_tokens"][i] for i in some], pa.int64()), pa.array(ids, pa.binary())],
                    names=["part", "block", "start_in_block", "key", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "part int, block int, start_in_block long, key long, n_tokens long, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids in all blocks before each block: part, block, start.

    Totals of the parts, one row for each written file, are summed in one
    window; blocks are then numbered within their part.
    """
    sizes = spark.read.parquet(f"{path}/blocks").select(
        "part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = sizes.withColumn("in_part", F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n"))
    return inside.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"))
