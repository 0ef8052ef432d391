"""Movie catalogue jobs: shredding, crew queries, search index and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import audience, movies, search
from cinemetry.session import materialize, table_path
from cinemetry.sources.json_lines import load_json_collection
from cinemetry.sources.sinks import replace_table
from cinemetry.sources.tables import Tables

# The example fielded query: (field, phrase, weight, alternative group).
EXAMPLE_QUERY = (
    ("genre", "drama", 1.0, "g1"),
    ("title", "river", 1.0, "g2"),
    ("summary", "island", 0.5, "g3"),
    ("year", "1990", 1.0, "g4"),
    ("year", "1991", 0.5, "g4"),
)

SEED_MOVIE = 17


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated catalogue, stored once in the checkpoint folder.

    Search jobs read it from several branches of one plan; storing it avoids
    re-parsing and re-deduplicating the documents in each branch.  Its size
    is bounded by the number of titles.
    """
    return materialize(movies.corpus(Tables(spark, data_dir).movie_docs).drop("doc"))


def shred_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-column movie table, written and read back."""
    df = movies.shred(Tables(spark, data_dir).movie_docs)
    return replace_table(df, table_path(spark, "movie"))


def load_movie_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored movie collection with the valid landing lines."""
    lines = Tables(spark, data_dir).movie_docs
    return load_json_collection(lines, table_path(spark, "movie_collection"),
                                table_path(spark, "movie_collection_quarantine"))


def check_movie_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie lines that are neither blank nor valid JSON."""
    return movies.invalid_documents(Tables(spark, data_dir).movie_docs)


def distinct_crew_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.distinct_crew_jobs(movies.shred(Tables(spark, data_dir).movie_docs))


def crew_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.crew_by_role(_corpus(spark, data_dir))


def movie_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.movie_producers(_corpus(spark, data_dir))


def movie_objects_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.movie_objects_json(_corpus(spark, data_dir))


def movie_search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searchable flat text per movie, written and read back."""
    df = search.search_corpus(_corpus(spark, data_dir))
    return replace_table(df, table_path(spark, "movie_search_corpus"))


def field_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term occurrences per movie and field, written and read back."""
    df = search.field_postings(_corpus(spark, data_dir))
    return replace_table(df, table_path(spark, "movie_postings"))


def fielded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    query = spark.createDataFrame(list(EXAMPLE_QUERY),
                                  "field string, phrase string, weight double, grp string")
    return search.fielded_search(_corpus(spark, data_dir), query)


def similar_movies(spark: SparkSession, data_dir: str, movie_id: int | None = None,
                   title: str | None = None) -> DataFrame:
    """Ten movies most similar to a seed given by id or exact title."""
    if movie_id is None and title is None:
        movie_id = SEED_MOVIE
    return search.similar_movies(_corpus(spark, data_dir), movie_id=movie_id, title=title)


def similar_movies_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten similar movies of every movie, written and read back."""
    df = search.similar_movies_batch(_corpus(spark, data_dir))
    return replace_table(df, table_path(spark, "similar_movies"))


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from shared audiences for every movie, written and read back."""
    t = Tables(spark, data_dir)
    return replace_table(audience.also_watched(t.custsales, movies.shred(t.movie_docs)), table_path(spark, "also_watched"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen movies for every customer, from shared audiences."""
    return audience.recommend_movies(Tables(spark, data_dir).custsales, also_watched(spark, data_dir))


def similar_movies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.similar_movies_approx(_corpus(spark, data_dir))


def similar_movies_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.similar_movies_json(similar_movies(spark, data_dir))


def register_similar_movies_function(spark: SparkSession, data_dir: str,
                                     name: str = "similar_movies") -> DataFrame:
    """Store every seed's top ten and register the SQL table function ``name``.

    Afterwards ``SELECT * FROM similar_movies(seed_id => 17)`` or
    ``similar_movies(seed_title => 'Wild')`` works in Spark SQL.  Returns the
    stored all-seeds table.
    """
    corpus = _corpus(spark, data_dir)
    stored = replace_table(search.similar_movies_batch(corpus), table_path(spark, "similar_movies"))
    search.register_similar_movies_function(spark, corpus, stored, name)
    return stored


def similar_movies_title(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Ten movies most similar to the one with an exact title, by the SQL table function.

    Without a title, the one that most movies share is taken.
    """
    register_similar_movies_function(spark, data_dir)
    if title is None:
        shared = _corpus(spark, data_dir).where(F.col("title").isNotNull()).groupBy("title").count()
        top = shared.orderBy(F.col("count").desc(), "title").first()
        title = top and top["title"]
    return spark.sql("SELECT rank, movie_id, title, score FROM similar_movies(seed_title => :title)", args={"title": title})
