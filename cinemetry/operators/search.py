"""Fielded phrase search and similar-movie ranking over the movie corpus.

The corpus is indexed as token positions per (movie, field, element).  A
query is a table of phrases ``(query_id, field, ptoks, weight, grp)``; its
phrases are matched by an equi-join on (field, first token) followed by a
check of the following tokens, so no text is scanned per query and no pair
of movies is compared unless they share a phrase.  Scores are tf-idf with
weights and idf rounded to thousandths and summed as exact decimals, so the
result does not depend on the order of the sum.

Fields: year (its decimal text), title, genre, cast, crew (all crew names)
and summary.  The catalogue is bounded (it does not grow with the sales),
so the all-seeds job's pair count is bounded by the catalogue too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.functions.text import tokens
from cinemetry.session import materialize
from cinemetry.operators.movies import crew_names

ARRAY_FIELDS = ("genre", "cast", "crew")
TEXT_FIELDS = ("year", "title", "summary")

# Year-offset weights of a seed query: offsets -2..+2 (one alternative group).
YEAR_WEIGHTS = ((-2, 0.05), (-1, 0.1), (0, 0.2), (1, 0.1), (2, 0.04))


def search_corpus(corpus: DataFrame) -> DataFrame:
    """Genre, cast and crew names flattened to text beside year, title, summary."""
    def flat(arr: Column) -> Column:
        return F.when(arr.isNotNull(), F.concat(F.lit(" "), F.array_join(arr, ",")))
    names = crew_names(F.col("crew"))
    crew_text = F.when(F.col("crew").isNotNull() & (F.size(names) > 0), flat(names))
    return corpus.select("movie_id", "year", "title", "summary",
                         flat(F.col("genre")).alias("genre"), flat(F.col("cast")).alias("cast"),
                         crew_text.alias("crew"))


SEED_FIELDS = ("year", "title", "genre", "cast", "crew")


def field_elements(corpus: DataFrame, fields=None) -> DataFrame:
    """(movie_id, field, elem, text): one row per element of each field.

    ``fields`` limits the fields indexed (all six by default).
    """
    def arr(name: str, values: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), values.alias("vals"))
    single = lambda c: F.when(c.isNotNull(), F.array(c))
    available = {
        "year": lambda: arr("year", single(F.col("year").cast("string"))),
        "title": lambda: arr("title", single(F.col("title"))),
        "summary": lambda: arr("summary", single(F.col("summary"))),
        "genre": lambda: arr("genre", F.col("genre")),
        "cast": lambda: arr("cast", F.col("cast")),
        "crew": lambda: arr("crew", crew_names(F.col("crew"))),
    }
    wanted = fields or tuple(available)
    per_field = corpus.select("movie_id", F.explode(F.array(*[available[f]() for f in wanted])).alias("f")).select(
        "movie_id", "f.field", "f.vals")
    return per_field.select("movie_id", "field", F.posexplode("vals").alias("elem", "text"))


def element_tokens(corpus: DataFrame, fields=None) -> DataFrame:
    """(movie_id, field, elem, toks) for every field element with tokens."""
    return (field_elements(corpus, fields).select("movie_id", "field", "elem", tokens(F.col("text")).alias("toks"))
            .where(F.size("toks") > 0))


def field_postings(corpus: DataFrame) -> DataFrame:
    """Term occurrences per (movie_id, field, term)."""
    return (element_tokens(corpus).select("movie_id", "field", F.explode("toks").alias("term"))
            .groupBy("movie_id", "field", "term").agg(F.count(F.lit(1)).alias("tf")))


def phrase_matches(elem_toks: DataFrame, phrases: DataFrame) -> DataFrame:
    """Occurrences of each phrase (field, ptoks) per movie, as ``tf``.

    A phrase occurs where its tokens appear consecutively within one
    element.  Elements are cut into runs of the lengths that the field's
    phrases have, and whole runs are looked up, so phrases that begin with a
    common word meet only their own occurrences.
    """
    wanted = phrases.where(F.size("ptoks") > 0).select(
        "field", phrase_key("ptoks").alias("pkey"), F.size("ptoks").alias("length")).distinct()
    lengths = wanted.groupBy("field").agg(F.collect_set("length").alias("lengths"))
    runs = (elem_toks.join(lengths, "field")
            .select("movie_id", "field", "toks", F.explode("lengths").alias("length"))
            .where(F.size("toks") >= F.col("length"))
            .select("movie_id", "field", "toks", "length",
                    F.explode(F.sequence(F.lit(1), F.size("toks") - F.col("length") + 1)).alias("start"))
            .select("movie_id", "field", phrase_key(F.slice("toks", F.col("start"), F.col("length"))).alias("pkey")))
    return (runs.join(wanted, ["field", "pkey"], "left_semi").groupBy("field", "pkey", "movie_id")
            .agg(F.count(F.lit(1)).alias("tf")))


def phrase_key(ptoks) -> Column:
    """A phrase's tokens as one text key (tokens never contain a space)."""
    return F.array_join(F.col(ptoks) if isinstance(ptoks, str) else ptoks, " ")


def corpus_size(corpus: DataFrame) -> int:
    """Number of corpus movies (one small aggregate)."""
    return corpus.count()


def score_queries(queries: DataFrame, elem_toks: DataFrame, n_docs: int,
                  exclude_self: bool = False,
                  candidates: DataFrame | None = None,
                  matches: DataFrame | None = None) -> DataFrame:
    """Score movies against queries; keeps score > 0.

    ``queries``: (query_id, field, ptoks, weight, grp).  A match is worth
    weight * tf * idf with idf = 1 + log10(N / df); weight and idf are
    rounded to thousandths first.  Each group counts its best match and the
    score is the sum over groups.  ``candidates`` (query_id, movie_id)
    limits the scored pairs; ``exclude_self`` drops movie_id == query_id.
    ``matches`` may pass phrase matches already computed for these queries.
    """
    matches = matches if matches is not None else phrase_matches(elem_toks, queries)
    dfs = matches.groupBy("field", "pkey").agg(F.count(F.lit(1)).alias("df"))
    # Weight and idf rounded to thousandths are carried as integer
    # thousandths, so products and sums are exact integers (millionths).
    idf = dfs.select("field", "pkey", F.round(
        (1 + F.log10(F.lit(float(n_docs)) / F.col("df"))) * 1000).cast("long").alias("idf_milli"))
    q = queries.select("query_id", "field", phrase_key("ptoks").alias("pkey"), "grp",
                       F.round(F.col("weight").cast("double") * 1000).cast("long").alias("w_milli"))
    hits = q.join(matches, ["field", "pkey"])
    if exclude_self:
        hits = hits.where(F.col("movie_id") != F.col("query_id"))
    if candidates is not None:
        hits = hits.join(candidates, ["query_id", "movie_id"], "left_semi")
    valued = hits.join(idf, ["field", "pkey"]).select(
        "query_id", "movie_id", "grp",
        (F.col("w_milli") * F.col("tf") * F.col("idf_milli")).alias("value"))
    best = valued.groupBy("query_id", "movie_id", "grp").agg(F.max("value").alias("value"))
    scored = best.groupBy("query_id", "movie_id").agg(F.sum("value").alias("score_micro"))
    return (scored.where(F.col("score_micro") > 0)
            .select("query_id", "movie_id", (F.col("score_micro") / 1e6).alias("score")))


def query_frame(spark, rows) -> DataFrame:
    """DataFrame of (query_id, field, ptoks, weight, grp) from phrase texts."""
    df = spark.createDataFrame(rows, "query_id long, field string, phrase string, weight double, grp string")
    return df.select("query_id", "field", tokens(F.col("phrase")).alias("ptoks"), "weight", "grp")


def fielded_search(corpus: DataFrame, query: DataFrame) -> DataFrame:
    """Movies scoring above 0 for one query of (field, phrase, weight, group)."""
    q = query.select(F.lit(1).cast("long").alias("query_id"), "field",
                     tokens(F.col("phrase")).alias("ptoks"), "weight", F.col("grp").cast("string"))
    scored = score_queries(q, element_tokens(corpus), corpus_size(corpus))
    return scored.select("movie_id", "score")


def seed_queries(corpus: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """The similarity query of each seed movie (query_id = seed movie_id).

    Years seed-2..seed+2 with weights .05, .1, .2, .1, .04 form one group;
    each genre, cast name and crew name is its own group, repeats included;
    the title is one group.  NULL arrays add nothing.
    """
    base = corpus if seeds is None else corpus.join(seeds.select("movie_id"), "movie_id", "left_semi")
    year_rows = F.array(*[F.struct(F.lit(off).alias("off"), F.lit(w).alias("w"))
                          for off, w in YEAR_WEIGHTS])
    years = (base.where(F.col("year").isNotNull())
             .select("movie_id", "year", F.explode(year_rows).alias("y"))
             .select(F.col("movie_id").alias("query_id"), F.lit("year").alias("field"),
                     tokens((F.col("year") + F.col("y.off")).cast("string")).alias("ptoks"),
                     F.col("y.w").alias("weight"), F.lit("year").alias("grp")))
    titles = (base.where(F.col("title").isNotNull())
              .select(F.col("movie_id").alias("query_id"), F.lit("title").alias("field"),
                      tokens(F.col("title")).alias("ptoks"), F.lit(1.0).alias("weight"),
                      F.lit("title").alias("grp")))
    arrays = F.array(
        F.struct(F.lit("genre").alias("field"), F.col("genre").alias("vals")),
        F.struct(F.lit("cast").alias("field"), F.col("cast").alias("vals")),
        F.struct(F.lit("crew").alias("field"), crew_names(F.col("crew")).alias("vals")))
    elems = (base.select("movie_id", F.explode(arrays).alias("f"))
             .select("movie_id", "f.field", F.posexplode("f.vals").alias("i", "text"))
             .select(F.col("movie_id").alias("query_id"), "field",
                     tokens(F.col("text")).alias("ptoks"), F.lit(1.0).alias("weight"),
                     F.concat_ws(":", F.col("field"), F.col("i").cast("string")).alias("grp")))
    return years.unionByName(titles).unionByName(elems).where(F.size("ptoks") > 0)


def top_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """Best k movies per query: rank 1 highest, ties to the lower movie_id."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def resolve_seed(corpus: DataFrame, movie_id: int | None = None,
                 title: str | None = None) -> DataFrame:
    """The seed movie row by id, or the lowest movie_id with an exact title."""
    if movie_id is not None:
        return corpus.where(F.col("movie_id") == movie_id).select("movie_id")
    return (corpus.where(F.col("title") == title).groupBy()
            .agg(F.min("movie_id").alias("movie_id")).where(F.col("movie_id").isNotNull()))


def similar_movies(corpus: DataFrame, movie_id: int | None = None,
                   title: str | None = None, k: int = 10) -> DataFrame:
    """The k movies most similar to one seed: rank, movie_id, title, score."""
    seed = resolve_seed(corpus, movie_id, title)
    queries = seed_queries(corpus, seed)
    scored = score_queries(queries, element_tokens(corpus, SEED_FIELDS), corpus_size(corpus),
                           exclude_self=True)
    best = top_k(scored, k)
    titles = corpus.select("movie_id", "title")
    return best.join(titles, "movie_id").select("rank", "movie_id", "title", "score")


def similar_movies_batch(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Top k similar movies for every corpus movie as seed."""
    elem_toks = element_tokens(corpus, SEED_FIELDS)
    scored = score_queries(seed_queries(corpus), elem_toks, corpus_size(corpus), exclude_self=True)
    return top_k(scored, k).select(F.col("query_id").alias("seed_id"), "rank", "movie_id", "score")


def similar_movies_approx(corpus: DataFrame, k: int = 10, max_df_fraction: float = 0.2) -> DataFrame:
    """Approximate top k for every seed: candidates only via uncommon phrases.

    Pairs are proposed only through phrases held by at most
    ``max_df_fraction`` of the corpus, which removes the quadratic pairs of
    common genres and years; every proposed pair is then scored in full, so
    returned scores are exact.
    """
    elem_toks = element_tokens(corpus, SEED_FIELDS)
    n = corpus_size(corpus)
    queries = seed_queries(corpus)
    # Matches feed both the document-frequency test and the scoring; they
    # are bounded by the catalogue and stored once.
    matches = materialize(phrase_matches(elem_toks, queries))
    dfs = matches.groupBy("field", "pkey").agg(F.count(F.lit(1)).alias("df"))
    cap = max(1, int(max_df_fraction * n))
    rare = dfs.where(F.col("df") <= cap)
    rare_matches = matches.join(rare.select("field", "pkey"), ["field", "pkey"], "left_semi")
    candidates = (queries.withColumn("pkey", phrase_key("ptoks"))
                  .join(rare_matches, ["field", "pkey"])
                  .where(F.col("movie_id") != F.col("query_id"))
                  .select("query_id", "movie_id").distinct())
    scored = score_queries(queries, elem_toks, n, exclude_self=True, candidates=candidates,
                           matches=matches)
    return top_k(scored, k).select(F.col("query_id").alias("seed_id"), "rank", "movie_id", "score")


def similar_movies_json(similar: DataFrame) -> DataFrame:
    """One row: the ranked similar movies as a JSON array of objects."""
    obj = F.struct("score", "movie_id", "title")
    agg = similar.groupBy().agg(F.sort_array(F.collect_list(F.struct("rank", obj.alias("o")))).alias("a"))
    return agg.select(F.to_json(F.transform("a", lambda e: e["o"])).alias("similar"))


def register_similar_movies_function(spark, corpus: DataFrame, batch: DataFrame,
                                     name: str = "similar_movies") -> None:
    """Register a SQL table function ``name(seed_id => ..., seed_title => ...)``.

    The function looks up the precomputed top-k of every seed (``batch``,
    as returned by :func:`similar_movies_batch`), so each call is a small
    filtered read.  A title seed takes the lowest movie_id with that exact
    title; an unknown seed returns no rows.
    """
    batch.join(corpus.select("movie_id", "title"), "movie_id").createOrReplaceTempView(f"{name}_ranked")
    corpus.select("movie_id", "title").createOrReplaceTempView(f"{name}_titles")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(seed_id BIGINT DEFAULT NULL,
                                                   seed_title STRING DEFAULT NULL)
        RETURNS TABLE (rank INT, movie_id BIGINT, title STRING, score DOUBLE)
        RETURN SELECT r.rank, r.movie_id, r.title, r.score
        FROM {name}_ranked r
        JOIN (SELECT min(t.movie_id) AS seed FROM {name}_titles t
              WHERE (seed_id IS NOT NULL AND t.movie_id = seed_id)
                 OR (seed_id IS NULL AND t.title = seed_title)) k
        ON r.seed_id = k.seed""")
