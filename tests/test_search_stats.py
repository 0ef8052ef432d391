"""Search scores against a direct computation; exact median; approximate recall."""

import math
import re
import statistics

from pyspark.sql import functions as F

from cinemetry.operators import movies, search, stats
from cinemetry.sources.tables import read_table

TOKEN = re.compile(r"[^\W_]+")


def toks(s):
    return [t.lower() for t in TOKEN.findall(s or "")]


def test_fielded_search_equals_direct_scoring(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    rows = corpus.collect()
    q = [("genre", "drama", 1.0, "g1"), ("title", "river", 1.0, "g2"), ("summary", "island", 0.5, "g3"),
         ("year", "1990", 1.0, "g4"), ("year", "1991", 0.5, "g4")]

    def elems(r, f):
        if f == "year":
            return [] if r.year is None else [str(r.year)]
        if f in ("title", "summary"):
            return [] if getattr(r, f) is None else [getattr(r, f)]
        return list(getattr(r, f) or [])

    def tf(r, f, phrase):
        p = toks(phrase)
        n = 0
        for e in elems(r, f):
            t = toks(e)
            n += sum(1 for i in range(len(t) - len(p) + 1) if t[i:i + len(p)] == p)
        return n

    N = len(rows)
    want = {}
    for f, p, w, g in q:
        df = sum(1 for r in rows if tf(r, f, p) > 0)
        if df == 0:
            continue
        idf = round(1 + math.log10(N / df), 3)
        for r in rows:
            v = w * tf(r, f, p) * idf
            if v > 0:
                want.setdefault(r.movie_id, {}).setdefault(g, 0)
                want[r.movie_id][g] = max(want[r.movie_id][g], v)
    want = {m: sum(gs.values()) for m, gs in want.items()}
    query = spark.createDataFrame(q, "field string, phrase string, weight double, grp string")
    got = {r.movie_id: r.score for r in search.fielded_search(corpus, query).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) < 1e-9 for m in want)


def test_approximate_top10_recall(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    exact = search.similar_movies_batch(corpus).collect()
    approx = search.similar_movies_approx(corpus).collect()
    ex, ap = {}, {}
    for r in exact:
        ex.setdefault(r.seed_id, []).append(r)
    for r in approx:
        ap.setdefault(r.seed_id, {})[r.movie_id] = r.score
    recalls = []
    for seed, rs in ex.items():
        top = {r.movie_id for r in rs}
        recalls.append(len(top & set(ap.get(seed, {}))) / len(top))
        exact_scores = {r.movie_id: r.score for r in rs}
        for m, s in ap.get(seed, {}).items():
            if m in exact_scores:
                assert abs(s - exact_scores[m]) < 1e-9
    assert statistics.mean(recalls) >= 0.9


def test_similar_movies_by_title_and_unknown_seed(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    first = corpus.orderBy("movie_id").first()
    by_id = search.similar_movies(corpus, movie_id=first.movie_id).collect()
    by_title = search.similar_movies(corpus, title=first.title).collect()
    lowest = corpus.where(F.col("title") == first.title).agg(F.min("movie_id")).first()[0]
    if lowest == first.movie_id:
        assert by_id == by_title
    assert all(r.movie_id != first.movie_id for r in by_id)
    assert search.similar_movies(corpus, movie_id=-5).count() == 0


def test_table_function_matches_direct_ranking(spark, sf001):
    from cinemetry.plans import movies as movie_jobs
    movie_jobs.register_similar_movies_function(spark, sf001)
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    direct = [tuple(r) for r in search.similar_movies(corpus, movie_id=17).collect()]
    via_sql = [tuple(r) for r in spark.sql("SELECT * FROM similar_movies(seed_id => 17) ORDER BY rank").collect()]
    assert sorted(direct) == via_sql
    title = corpus.where("movie_id = 17").first().title
    by_title = [tuple(r) for r in spark.sql(
        f"SELECT * FROM similar_movies(seed_title => '{title}') ORDER BY rank").collect()]
    lowest = corpus.where(F.col("title") == title).agg(F.min("movie_id")).first()[0]
    if lowest == 17:
        assert by_title == via_sql
    assert spark.sql("SELECT * FROM similar_movies(seed_id => -1)").count() == 0


def test_similar_movies_equal_direct_scoring(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    rows = corpus.collect()
    seed = next(r for r in rows if r.movie_id == 17)

    def elems(r, f):
        if f == "year":
            return [] if r.year is None else [str(r.year)]
        if f == "title":
            return [] if r.title is None else [r.title]
        if f == "crew":
            return [n for e in (r.crew or []) for n in (e.names or [])]
        return list(getattr(r, f) or [])

    def tf(r, f, p):
        return sum(sum(1 for i in range(len(toks(e)) - len(p) + 1) if toks(e)[i:i + len(p)] == p)
                   for e in elems(r, f))

    query = []
    if seed.year is not None:
        for off, w in ((-2, .05), (-1, .1), (0, .2), (1, .1), (2, .04)):
            query.append(("year", toks(str(seed.year + off)), w, "year"))
    if seed.title:
        query.append(("title", toks(seed.title), 1.0, "title"))
    for f in ("genre", "cast", "crew"):
        for i, e in enumerate(elems(seed, f)):
            query.append((f, toks(e), 1.0, f"{f}{i}"))
    query = [q for q in query if q[1]]
    N = len(rows)
    scores = {}
    for f, p, w, g in query:
        df = sum(1 for r in rows if tf(r, f, p) > 0)
        if not df:
            continue
        idf = round(1 + math.log10(N / df) + 1e-12, 3)
        for r in rows:
            v = w * tf(r, f, p) * idf
            if v > 0 and r.movie_id != 17:
                best = scores.setdefault(r.movie_id, {})
                best[g] = max(best.get(g, 0), v)
    ranked = sorted(((sum(g.values()), m) for m, g in scores.items()), key=lambda x: (-round(x[0], 9), x[1]))[:10]
    got = search.similar_movies(corpus, movie_id=17).orderBy("rank").collect()
    assert [r.movie_id for r in got] == [m for _, m in ranked]
    assert all(abs(r.score - s) < 1e-9 for r, (s, _) in zip(got, ranked))


def test_pruned_candidates_keep_exact_scores(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    exact = {(r.seed_id, r.movie_id): r.score for r in search.similar_movies_batch(corpus).collect()}
    approx = search.similar_movies_approx(corpus, max_df_fraction=0.02).collect()
    per_seed = {}
    for r in approx:
        per_seed.setdefault(r.seed_id, []).append(r)
    assert all(len(v) <= 10 for v in per_seed.values())
    full = search.score_queries(search.seed_queries(corpus), search.element_tokens(corpus, search.SEED_FIELDS),
                                corpus.count(), exclude_self=True)
    truth = {(r.query_id, r.movie_id): r.score for r in full.collect()}
    assert all(abs(truth[(r.seed_id, r.movie_id)] - r.score) < 1e-9 for r in approx)
    assert all(abs(exact[k] - truth[k]) < 1e-9 for k in exact)


def test_exact_medians(spark):
    many = [float(x) for x in [5, 1, 9, 3, 3, 7, 8, 2]] * 7000
    cases = {
        "odd": [*many, 4.0], "even": many, "one": [3.5], "two": [1.0, 2.0],
        "dominant": [5.0] * 60000 + [float(i) for i in range(1000)] + [1e6 + i for i in range(3000)],
        "nearly all equal": [7.0] * 50000 + [1.0, 2.0, 9.0],
        "between two halves": [1.0] * 20000 + [4.0] * 20000,
        "distinct": [float(i * 7919 % 30011) for i in range(30000)],
    }
    rows = [(name, v) for name, values in cases.items() for v in values] + [("odd", None), ("none", None)]
    found = stats.exact_medians(spark.createDataFrame(rows, "column_name string, value double"))
    assert {r.column_name: r["median"] for r in found.collect()} == {n: statistics.median(v) for n, v in cases.items()}


def test_exact_medians_of_rows_that_count_several_times(spark):
    cases = {"odd": [(5.0, 3), (1.0, 2)], "between two values": [(1.0, 2), (1.5, 0), (4.0, 1), (2.0, 1)],
             "one dominates": [(float(i), 1) for i in range(500)] + [(900.0, 10000)]}
    rows = [(name, v, n) for name, values in cases.items() for v, n in values] + [("odd", None, 9)]
    found = stats.exact_medians(spark.createDataFrame(rows, "column_name string, value double, n int"), "n")
    assert {r.column_name: r["median"] for r in found.collect()} == {
        name: statistics.median([v for v, n in values for _ in range(n)]) for name, values in cases.items()}


def test_summary_of_no_rows(spark):
    empty = spark.createDataFrame([], "a long, b double")
    assert sorted(tuple(r) for r in stats.summary_stats(empty, ["a", "b"]).collect()) == [
        ("a", 0, None, None, None, None, None), ("b", 0, None, None, None, None, None)]
