"""Text operators against brute force, the vocabulary's own library and round trips.

All texts, numbers and addresses here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetry.llm import bpe, decontaminate, language, licenses, pii, repeats, simhash, token_files

ODD_TEXTS = [None, "", " ", "\n\n x", "a", "a" * 3000, "naïve café", "x\x1cy\x85z\xa0q", "<|endoftext|> b", "don't  WE'LL"]


def random_text(r, n, letters="abcdefgh é,\n"):
    return "".join(r.choice(letters) for _ in range(n))


def documents(spark, texts):
    """Documents with an extra column that clashes with the operators' own names."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)


def test_bpe_matches_the_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, r = Tokenizer.from_file(path), random.Random(1)
    texts = ODD_TEXTS + [random_text(r, r.randrange(80), "abTHE'st 09.-é中🙂\n\t") for _ in range(500)]
    docs = documents(spark, texts)
    ids = docs.select("doc_id", bpe.encode("text", path, docs).alias("ids"))
    for row in ids.select("*", bpe.decode("ids", path, docs).alias("back")).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.back == (texts[row.doc_id] or "")


def test_personal_data_matches_plain_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and pii.luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)}
    r = random.Random(2)
    for _ in range(5000):
        text = random_text(r, r.randrange(60), "a.@+-1 0(25)%b4:")
        want = [(kind, *m.span()) for kind, (p, ok) in patterns.items() for m in re.finditer(p, text)
                if ok(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [s[:3] for s in pii.find_spans(text) if s.kind in patterns] == want
    assert pii.find_spans(None) == pii.find_spans("") == []


def test_weak_kinds_need_context_and_redaction_hides_spans():
    assert pii.find_spans("number 123-45-6789") == []
    assert [s.kind for s in pii.find_spans("his SSN is 123-45-6789")] == ["ssn"]
    assert [s.kind for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.redact("mail a.b@c.example now") == "mail [EMAIL] now"


def brute_passages(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 25, 200])
def test_passages_match_brute_force_in_one_block_or_many(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    r = random.Random(3)
    items = [(str(i), random_text(r, n, "ab é ")) for i, n in enumerate([60, 60, 9, 4, 0])]
    texts = ODD_TEXTS + [random_text(r, 30, "ab ") + r.choice(items)[1][r.randrange(20):] + ", B" for _ in range(40)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts)
    for row in decontaminate.find_passages(docs, bench).collect():
        got = row.n_words, sum(h["last"] - h["first"] for h in row.hits), row["items"]
        assert got == brute_passages(texts[row.doc_id], items)
    left = decontaminate.without_passages(docs, bench)
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.where("text is null").collect()} == {0}


def test_repeats_match_brute_force(spark):
    r = random.Random(4)
    a, b = random_text(r, 900), random_text(r, 430)
    texts = ODD_TEXTS + [a + random_text(r, 300) + a, b, b[5:] + "x", b[:390], "ab" * 600, random_text(r, 2000)]
    texts += [random_text(r, r.randrange(200)) + a[r.randrange(300):][:r.randrange(380, 600)] + "q" for _ in range(20)]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    for row in repeats.without_repeats(documents(spark, texts)).collect():
        t = raw[row.doc_id]
        gone = {i + k for i in range(len(t) - 399) if seen[t[i:i + 400]] > 1 for k in range(400)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(t) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(t), len(gone))


def test_passages_shorter_than_a_window_are_counted(spark):
    r = random.Random(6)

    def words(n):
        return [random_text(r, r.randrange(3, 7), "abcdefgh") for _ in range(n)]

    def around(passage, blank=" "):
        return " ".join(words(r.randrange(90))) + " " + blank.join(passage) + " " + " ".join(words(r.randrange(90)))

    shared, short, own = [words(repeats.PASSAGE) for _ in range(20)], words(repeats.STRETCH - 1), words(repeats.PASSAGE)
    texts = [around(p, blank) for p in shared for blank in (" ", "\n")]
    clean = [None, "", around(short), around(short), " ".join(own + words(60) + own), " ".join(words(500))]
    found = {x.doc_id: x for x in repeats.without_repeats(documents(spark, texts + clean)).collect()}
    assert [found[i].n_shared > 0 for i in range(len(found))] == [True] * len(texts) + [False] * len(clean)
    assert all(found[i].n_removed == 0 for i in range(len(texts)))


def test_simhash_groups_match_all_pairs(spark):
    r = random.Random(5)
    base = [random_text(r, 1500, "abcdefg ") for _ in range(12)]
    texts = ODD_TEXTS + [t + " tail" * k for t in base for k in range(4)] + base[:3]
    marks = [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(marks):
            root[i] = min(root[j] for j, y in enumerate(marks) if (x ^ y).bit_count() <= 4)
    found = simhash.near_duplicates(documents(spark, texts))
    assert {x.doc_id: x.component_id for x in found.collect()} == dict(enumerate(root))
    assert marks[0] == marks[1] == marks[2] == 0
    assert simhash.one_of_each_group(documents(spark, texts)).count() == len(set(root))


@pytest.mark.parametrize("at_once", [1 << 21, 1 << 10])
def test_links_in_one_step_or_many_match_all_pairs(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_VARIANTS_AT_ONCE", at_once)
    r = random.Random(8)
    marks = [r.getrandbits(54) for _ in range(30)]
    for mark in marks[:]:
        for _ in range(4):
            marks.append(mark := mark ^ sum(1 << b for b in r.sample(range(54), r.randrange(1, 7))))
    marks = sorted(set(marks))
    root = list(range(len(marks)))
    for _ in marks:
        root = [min(root[j] for j, y in enumerate(marks) if (x ^ y).bit_count() <= 4) for x in marks]
    found = simhash._collide(np.array(marks, np.uint64), np.full(len(marks), 2), 54, 4)
    assert dict(found.T.tolist()) == {marks[i]: marks[j] for i, j in enumerate(root) if i != j}


def test_language_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held))
    right = docs.where(held).select((language.identify("text", model, docs)["lang"] == F.col("lang")).alias("ok"))
    assert right.agg(F.avg(F.col("ok").cast("int"))).first()[0] > 0.9
    odd = model.classify(pa.array([None, "", "123 !?", "\u00bd \u00b2 \u2460 \u2167", "of the and"])).to_pylist()
    assert [x["lang"] for x in odd[:4]] == ["und"] * 4 and odd[4]["lang"] == "en"
    nothing = language.train(docs.limit(0))
    assert nothing.classify(pa.array(["text"])).to_pylist()[0]["lang"] == "und"


def test_token_files_round_trip_and_single_documents(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, r, path = Tokenizer.from_file(file), random.Random(6), str(tmp_path / "tokens")
    texts = ODD_TEXTS + [random_text(r, r.randrange(200), "abTHE'st 09.-é中\n") for _ in range(300)]
    token_files.write_token_files(documents(spark, texts), path, file, end_id=2)
    whole = token_files.read_token_files(spark, path).join(token_files.block_starts(spark, path), ["part", "block"])
    before = 0
    for row in whole.orderBy("key").collect():
        ids = library.encode(texts[row.key] or "", add_special_tokens=False).ids + [2]
        assert memoryview(bytes(row.ids)).cast("I").tolist() == ids
        assert row.start + row.start_in_block == before and row.n_tokens == len(ids)
        before += len(ids)
    assert [x.key for x in token_files.read_token_files(spark, path, keys=[7]).collect()] == [7]


def test_words_encoded_in_pieces_match_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library, encoder, r = Tokenizer.from_str(vocabulary), token_files.TextEncoder(vocabulary, None), random.Random(7)
    encoder._words._kept = encoder._pieces._kept = 500  # so that words are forgotten and learned again
    parts = [*"abSTREvmld'\u20190190 .,!?-\u2026<|>\n\u0301\u0323\u00e9\u1e9e\u00df\u00c9\u00d7\u00aa\u00ba\u00b5\u0130\u03c3\u03a3\u4e2d\u2163\u212a\xa0\x85\x1c_", "<|endoftext|>", "<|ENDOFTEXT|>", "..."]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(40)))
        assert memoryview(next(encoder.encode_all([text]))).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_words_reach_the_library_in_short_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, taken = token_files.TextEncoder(vocabulary, None), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: taken.extend(map(len, texts)) or encode(texts))
    text = " ".join(f"\u00e9{i:b}".replace("0", "a").replace("1", "b") for i in range(20_000))
    assert memoryview(next(encoder.encode_all([text]))).cast("I").tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert max(taken) < 20_000 < len(text)


def test_licenses_are_found_whatever_their_form(spark):
    mit = licenses.KNOWN["MIT"]
    texts = ["MIT Licence" + mit, "Copyright (c) 2001 A. Nobody\n\n" + mit.upper().replace("\n", "  \n"),
             mit.replace("sublicense", "sub-license"), mit + " more", *ODD_TEXTS]
    found = licenses.scan(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [x.license for x in found] == [None, "MIT", "MIT", None] + [None] * len(ODD_TEXTS)


def test_licenses_are_found_below_their_title_and_holders(spark):
    heads = ["MIT License\n\nCopyright (c) 2020 A. Nobody\n\n", "The MIT License (MIT)\r\n=====\r\n\r\n", "(The MIT License)\n\n",
             "Copyright Nobody Foundation and other contributors\n\n", "# MIT\n\nCopyright A. Nobody\nCopyright B. Nobody\n",
             "Not the MIT License\n\n", "MIT License for friends only\n\n"]
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
    texts = [head + mit for head in heads] + ["BSD 3-Clause License\n\n" + licenses.KNOWN["BSD-3-Clause"]]
    found = licenses.scan(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [x.license for x in found] == ["MIT"] * 5 + [None, None, "BSD-3-Clause"]


def test_long_licenses_are_found(spark):
    files = {"CC0-1.0": os.path.join(os.path.dirname(pyspark.__file__), "licenses", "LICENSE-CC0.txt")}
    common = "/usr/share/common-licenses"  # on Debian and its kin
    if os.path.isdir(common):
        files |= {name: os.path.join(common, file) for name, file in {
            "Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3",
            "MPL-2.0": "MPL-2.0", "GFDL-1.3": "GFDL-1.3", "Artistic-1.0-Perl": "Artistic"}.items()}
    texts = []
    for path in files.values():
        with open(path, encoding="utf-8") as file:
            texts.append(file.read())
    texts.append("Licensed under the Apache License, Version 2.0.")  # a notice, not the licence
    found = licenses.scan(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [x.license for x in found] == [*files, None]
