"""Vector search against brute force, and chats against their messages.

All vectors and chat turns here are made up for the tests.
"""

import numpy as np
from pyspark.sql import functions as F

from cinemetry.llm import chat, vectors


def test_nearest_vectors_match_brute_force(spark):
    own = np.random.default_rng(1).standard_normal((600, 48))
    own[100:140] = own[50]
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    rows += [(900, None), (901, [0.0] * 48), (902, [float("nan")] * 48), (903, [1.0]), (904, [None] * 48), (905, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vectors.nearest(vectors.build_index(table), F.col("key") % 50 == 0).collect()
    unit = own / np.linalg.norm(own, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        cosine = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(600), -cosine)) if i != q][:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        hits += len(set(want) & set(got))
    assert len(found) == 60 and hits >= 57


def test_blocks_of_queries_and_lengths_miss_no_vector(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    own = {i: rng.standard_normal(8 if i % 3 else 5) for i in range(60)} | {60: rng.standard_normal(3)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in own.items()], "vec_id long, embedding array<double>")
    found = vectors.nearest(vectors.build_index(table), F.col("key") % 2 == 0, k=40).collect()
    cosine = lambda a, b: float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))
    for q in range(0, 62, 2):
        alike = [i for i in own if q in own and i != q and len(own[i]) == len(own[q])]
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert len(got) == min(40, len(alike))
        np.testing.assert_allclose([r.score for r in got], sorted((cosine(own[q], own[i]) for i in alike), reverse=True)[:40])


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vectors.nearest(vectors.build_index(empty), F.col("key") % 50 == 0).count() == 0


def test_reply_trees_give_every_branch(spark):
    rows = [(1, 1, None, "user", "hi <|im_end|>", 0.0), (1, 2, 1, "assistant", "<\\|x", 1.0), (1, 3, 1, "assistant", None, 3.0),
            (1, 4, 2, "us\ner", "a\nb", 0.0), (1, 5, 4, "assistant", "<n|ok", 5.0), (2, 1, None, None, "alone", None), (3, 1, 9, "user", "lost", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    text = {(t, n): (r or "", x or "") for t, n, _, r, x, _ in rows}
    want = {(1, 3): [1, 3], (1, 5): [1, 2, 4, 5], (2, 1): [1], (3, 1): [1]}
    found = chat.conversations(messages)
    read = found.select("*", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("trained")).collect()
    assert {(r.tree, r.leaf) for r in read} == set(want)
    for r in read:
        turns = [text[r.tree, n] for n in want[r.tree, r.leaf]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.trained == [t for role, t in turns if role == "assistant"]
    assert [r.leaf for r in chat.conversations(messages, branches=1).where("tree = 1").collect()] == [3]
    assert chat.conversations(messages.limit(0)).count() == 0
