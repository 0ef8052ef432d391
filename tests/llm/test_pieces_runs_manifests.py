"""SentencePiece encoding, periodic runs and manifests against their libraries and brute force.

All texts and rows here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from cinemetry.llm import merkle, periodic_runs, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "a", "a" * 3000, "\n\n x", "  中 文 a   b", " " * 40 + "x", "\x00a", "▁a b", "<0x41></s><s>", "naïve 🙂\r\n\t"]


def test_pieces_match_the_library_and_round_trip(spark):
    library, r = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(1)
    texts = ODD_TEXTS + ["".join(r.choice("ab the in er.,'é中執န🙂\n ▁09X") for _ in range(r.randrange(60))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pieces string").repartition(3)
    ids = docs.select("doc_id", sentence_pieces.encode("text", MODEL, docs, end=True).alias("ids"))
    for row in ids.select("*", sentence_pieces.decode("ids", MODEL, docs).alias("back")).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.back == library.decode(row.ids) == (texts[row.doc_id] or "").replace("▁", " ")


def test_neighbours_fit_as_merging_them_anew_says():
    with open(MODEL, "rb") as file:
        encoder = sentence_pieces.PieceEncoder(file.read())
    r, pieces = random.Random(2), list(encoder._score)
    for _ in range(5000):
        left, right = r.choice(pieces[:4000]), r.choice(pieces[:4000])
        assert encoder._stay(left, right) == (encoder.merged(left + right) == [left, right])
    assert encoder.decode_all(pa.array([[198, 35, 227], [], None], pa.list_(pa.int32()))).to_pylist() == ["� �", "", ""]


def brute_runs(words, min_words, periods):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            own = words[start:i + q]
            if i > start and len(own) >= max(min_words, periods * q) and all(own[p:] != own[:-p] for p in range(1, q)):
                found.append((start, len(own), q))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(r):
    words = [r.randrange(r.choice([1, 2, 3, 40])) for _ in range(r.randrange(60))]
    if words and r.random() < 0.7:
        a = r.randrange(len(words))
        p = 1 + r.randrange((len(words) - a) // 3 + 1)
        words = words[:a] + [words[a + i % p] for i in range(len(words) - a)] + [r.randrange(3) for _ in range(r.randrange(9))]
    return words


def test_runs_match_brute_force():
    r = random.Random(3)
    for _ in range(4000):
        words, (least, periods) = random_words(r), r.choice([(6, 4), (2, 2), (3, 2), (10, 3)])
        assert periodic_runs.find_runs(np.array(words, np.int32), least, periods) == brute_runs(words, least, periods)


def test_repeated_words_are_collapsed(spark):
    texts = {1: "so no no no no no no yes", 2: None, 3: "", 4: " a\tb\n", 5: "a b a b a b a b a c", 6: "no " * 5}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x.doc_id: x for x in docs.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).select("doc_id", "r.*").collect()}
    assert [(found[i].n_words, found[i].collapsed) for i in texts] == [(8, "so no yes"), (0, ""), (0, ""), (2, "a b"), (10, "a b c"), (5, "no no no no no")]
    assert [tuple(x) for x in found[1].runs] == [(1, 6, 1)] and found[6].runs == []


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def fold(nodes):
    return nodes[0] if len(nodes) == 1 else fold([digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)])


def test_manifest_finds_changed_and_missing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 50)
    groups = {None: 1, "": 16, "a": 700, "b": 17, "é": 3}
    names = [g for g, n in groups.items() for _ in range(n)]
    rows = [(i, g, None if i % 7 == 0 else f"text {i}") for i, g in enumerate(names)]
    docs = spark.createDataFrame(rows, "id long, hash string, text string").repartition(5)
    path = str(tmp_path / "manifest")
    merkle.write_manifest(docs, path, "id", "hash", ["id", "text"])
    leaf = lambda i, t: digest(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t)}:{t}")
    tops = {g: fold([leaf(i, t) for i, h, t in rows if h == g]) for g in groups}
    root = fold(list(tops.values()))
    assert merkle.read_root(spark, path) == root
    now = docs.where("id != 100").withColumn("text", F.when(F.col("id") == 200, "changed").otherwise(F.col("text")))
    found = {x.id: x for x in merkle.check_rows(now, path, "id", ["id", "text"]).collect()}
    assert len(found) == len(rows) and {i for i, x in found.items() if not x.verified} == {100, 200}
    assert found[100].folded_root is None and found[200].folded_root not in (None, root)
    for i, g, t in rows:
        assert (found[i].leaf, found[i].subroot, found[i].root) == (leaf(i, t), tops[g], root)


def test_manifest_of_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], "id long, source string")
    merkle.write_manifest(docs, str(tmp_path / "m"), "id", "source", ["id"])
    assert merkle.read_root(spark, str(tmp_path / "m")) is None
    assert merkle.check_rows(docs, str(tmp_path / "m"), "id", ["id"]).count() == 0
