"""Jobs over the document, vector, benchmark and chat tables of a folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.llm import bpe, chat, decontaminate, language, licenses, pii, repeats, sentence_pieces, simhash, token_files, vectors
from cinemetry.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify("text", model, docs).alias("r")).select(
        "doc_id", "held_out", F.col("r.lang").alias("lang_pred"), F.col("r.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and which."""
    found = decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = table(spark, data_dir, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shared = bpe.share(docs, vocabulary("byte_bpe_50k.json"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get()
        for batch in batches:
            at = 0
            for texts in encoder.slices(batch["text"]):
                ids = encoder.encode_all(texts)
                flat, ends = np.ascontiguousarray(ids.flatten().to_numpy()), ids.offsets.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(ends).astype(np.int64)),
                     pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                     pa.array([hashlib.sha256(t.as_py().encode()).hexdigest() for t in encoder.decode_all(ids)], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(texts)

    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, end id included, and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shared = sentence_pieces.share(docs, vocabulary("piece_bpe_32k.model"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get()
        hashed = lambda texts: pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())
        for batch in batches:
            at = 0
            for texts in sentence_pieces.slices(batch["text"]):
                ids = encoder.encode_all(texts, end=True)
                numbers = pa.ListArray.from_arrays(ids.offsets, ids.flatten().cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), ids.value_lengths().cast(pa.int64()),
                     hashed(pc.binary_join(numbers, " ")), hashed(encoder.decode_all(ids))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(texts)

    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return vectors.nearest(vectors.build_index(table(spark, data_dir, "embeddings")), F.col("key") % 50 == 0)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and describe what reading them back gives."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    found = token_files.read_token_files(spark, path).select(
        "part", "block", "start_in_block", "key", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(token_files.block_starts(spark, path), ["part", "block"]).select(
        F.col("key").alias("doc_id"), (F.col("start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32")


def describe_formatted(rows: DataFrame) -> DataFrame:
    """Digests of every conversation and of its trained part, read back from the formatted text.

    ``rows`` holds conv_id, turn, role and text; turns follow each other.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = rows.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text", F.lit(0.0).alias("score"))
    found = chat.conversations(messages.withColumn("parent", F.col("node") - 1))
    turns = chat.read_turns(F.col("text"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = found.select("tree", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                        F.array_join(chat.read_loss(F.col("text"), F.col("loss")), "").alias("loss"),
                        F.length("text").cast("long").alias("formatted_chars"))
    return read.select(F.col("tree").alias("conv_id"), "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are, as a whole, the text of a known licence."""
    return licenses.scan(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_shared")
