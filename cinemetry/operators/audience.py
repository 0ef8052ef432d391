"""Movies that share their audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.operators.relational import few
from cinemetry.session import materialize


# So many of the customers with the most movies are counted as bits of a number.
BUSIEST = 8

# Sales whose recommendations are added up in one task.
PART_ROWS = 200_000


def also_watched(sales: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` others whose audience overlaps most with its own.

    Similarity is the share of customers of either movie who watched both.
    Each customer's distinct movies come together once and give their pairs
    there, counted before they are shuffled.  An account that has seen most of
    the catalogue would pair nearly all movies with each other, so the few
    busiest customers give no pairs: each movie carries a bit for each of them,
    and two movies share as many of these customers as they have bits in common.
    """
    watched = materialize(sales.join(movies.select("movie_id").distinct(), "movie_id", "left_semi").groupBy("cust_id").agg(
        F.sort_array(F.collect_set("movie_id")).alias("seen")))
    busiest = (watched.select("cust_id", F.size("seen").alias("n")).orderBy(F.desc("n"), "cust_id").limit(BUSIEST)
               .select("cust_id", F.expr("shiftleft(1L, row_number() OVER (ORDER BY n DESC, cust_id) - 1)").alias("bit")))
    flagged = watched.join(F.broadcast(busiest), "cust_id", "left")
    sizes = materialize(flagged.select(F.explode("seen").alias("movie_id"), "bit").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bit"), F.lit(0)).alias("bits")))
    pairs = (flagged.where("bit IS NULL").select("seen", F.posexplode("seen").alias("at", "a"))
             .select("a", F.explode(F.slice("seen", F.col("at") + 2, F.size("seen"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")))
    both = F.col("both") + F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    similar = (pairs.join(_side(sizes, "a"), "a").join(_side(sizes, "b"), "b")
               .select("a", "b", both.alias("both"), "n_a", "n_b"))
    directed = similar.select(F.inline(F.array(
        F.struct(F.col("a").alias("seed_id"), F.col("b").alias("movie_id")),
        F.struct(F.col("b").alias("seed_id"), F.col("a").alias("movie_id")))), "both", "n_a", "n_b")
    # A pair found both ways is listed twice among few rows; its full count is the greater one.
    found = _closest(directed, k).unionByName(_shared_by_busiest(sizes, k)).groupBy("seed_id", "movie_id").agg(
        F.max("both").alias("both"), F.max("similarity").alias("similarity"))
    return _ranked(found, k).select("seed_id", "rank", "movie_id", "both", "similarity")


def _side(sizes: DataFrame, side: str) -> DataFrame:
    return sizes.select(F.col("movie_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("seed_id").orderBy(F.col("similarity").desc(), "movie_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _closest(directed: DataFrame, k: int) -> DataFrame:
    similarity = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    return _ranked(directed.select("seed_id", "movie_id", "both", similarity.alias("similarity")), k).drop("rank")


def _shared_by_busiest(sizes: DataFrame, k: int) -> DataFrame:
    """The closest movies of each movie as far as the busiest customers tell.

    Of movies that share equally many of these customers with a seed, those with
    the smallest audience are closest.  So the first ``k`` (and one, as the seed
    may be among them) are enough, and they are the same for all seeds with the
    same bits, of which there are at most 2 ** BUSIEST.
    """
    marked = sizes.where("bits > 0")
    smallest = Window.partitionBy("bits").orderBy("n", "movie_id")
    first = marked.withColumn("at", F.row_number().over(smallest)).where(F.col("at") <= k + 1).drop("at")
    shared = F.bit_count(F.col("seed_bits").bitwiseAND(F.col("bits")))
    by_shared = Window.partitionBy("seed_bits", "both").orderBy("n", "movie_id")
    near = (marked.select(F.col("bits").alias("seed_bits")).distinct().crossJoin(F.broadcast(first))
            .withColumn("both", shared.cast("long")).where("both > 0")
            .withColumn("at", F.row_number().over(by_shared)).where(F.col("at") <= k + 1)
            .select("seed_bits", "movie_id", "both", F.col("n").alias("n_b")))
    seeds = marked.select(F.col("movie_id").alias("seed_id"), F.col("n").alias("n_a"), F.col("bits").alias("seed_bits"))
    return _closest(seeds.join(F.broadcast(near), "seed_bits").where("seed_id <> movie_id"), k)


def recommend_movies(sales: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` unseen movies to which most of a customer's seen movies point.

    ``related`` holds movies ranked from 1 to 10 for each seed, as :func:`also_watched`
    gives them.  A rank is worth 11 points less the rank; ``because_of`` is the seen
    movie that gave the most, the lower id where several did.

    Each customer's seen movies come together once, and the points are dealt out
    and added up there, in parts small enough for the memory of a task.
    """
    parts = sales.count() // PART_ROWS + 1
    lists = few(materialize(related.groupBy(F.col("seed_id").alias("seen_id")).agg(
        F.collect_list(F.struct("movie_id", "rank")).alias("related"))))
    seen = (sales.select("cust_id", F.col("movie_id").alias("seen_id")).repartition(parts, "cust_id").distinct()
            .join(lists, "seen_id", "left"))
    # The seen movie itself joins its list without a rank, which spares a second join to leave it out.
    own = F.array(F.struct(F.col("seen_id").alias("movie_id"), F.lit(None).cast("int").alias("rank")))
    pointed = seen.select("cust_id", "seen_id", F.inline(F.concat(own, F.coalesce("related", F.array().cast("array<struct<movie_id:bigint,rank:int>>")))))
    scored = pointed.groupBy("cust_id", "movie_id").agg(
        F.sum(11 - F.col("rank")).alias("score"), F.count_if(F.col("rank").isNull()).alias("seen"),
        F.coalesce(*[F.min(F.when(F.col("rank") == r, F.col("seen_id"))) for r in range(1, 11)]).alias("because_of"))
    best = Window.partitionBy("cust_id").orderBy(F.desc("score"), "movie_id")
    return scored.where("seen = 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "cust_id", "rank", "movie_id", "score", "because_of")
