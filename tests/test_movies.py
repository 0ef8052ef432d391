"""Shredding movie documents agrees with Python's JSON parser."""

import json

from cinemetry.operators import movies
from cinemetry.sources.tables import read_table

NUMERIC = {"movie_id": int, "budget": float, "gross": float, "list_price": float,
           "year": int, "views": int, "runtime": int}
STRINGS = ("title", "sku", "main_subject", "summary")
ARRAYS = ("genre", "cast", "studio", "awards", "nominations")


def py_number(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None
    if isinstance(v, (int, float)):
        return kind(v)
    return None


def py_shred(doc):
    if not doc.strip() or not doc.lstrip().startswith("{"):
        return None
    try:
        d = json.loads(doc)
    except ValueError:
        return None
    out = {k: py_number(d.get(k), t) for k, t in NUMERIC.items()}
    for k in STRINGS:
        out[k] = d.get(k) if isinstance(d.get(k), str) else None
    for k in ARRAYS:
        out[k] = d.get(k) if isinstance(d.get(k), list) else None
    return out


def test_shred_matches_python_parser(spark, odd):
    docs = read_table(spark, odd, "movie_docs")
    want = [r for r in (py_shred(row.doc) for row in docs.collect() if row.doc is not None) if r]
    got = [r.asDict() for r in movies.shred(docs).collect()]
    assert len(got) == len(want)
    key = lambda r: (r["movie_id"] or -1, r["views"] or -1, r["title"] or "", r["summary"] or "")
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for k in w:
            if isinstance(w[k], float) and g[k] is not None:
                assert abs(g[k] - w[k]) < 1e-6, k
            else:
                assert g[k] == w[k], (k, g[k], w[k])


def test_single_crew_entry_gives_one_element_array(spark):
    # A made-up document with one producer.
    doc = '{"movie_id": 1, "crew": [{"job": "producer", "names": ["A B"]}], "views": 3}'
    df = spark.createDataFrame([(doc,)], "doc string")
    row = movies.movie_producers(movies.corpus(df)).collect()[0]
    assert row.producers == ["A B"]
