"""Movie documents: validation, shredding to a typed table, crew queries.

The catalogue is parsed once into VARIANT and read member by member, so one
malformed document never fails the job: it reads as NULL and is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.functions.json import (is_blank, json_object, member_array,
                                      member_number, member_string)

CREW_TYPE = "struct<job:string,names:array<string>>"

MOVIE_COLUMNS = (
    "movie_id", "title", "budget", "gross", "list_price", "genre", "sku",
    "year", "opening_date", "views", "cast", "crew", "studio",
    "main_subject", "awards", "nominations", "runtime", "summary",
)

# Crew roles listed by crew_by_role, in output order.
CREW_ROLES = ("producer", "director", "screenwriter", "executive producer")


def valid_documents(docs: DataFrame, col: str = "doc") -> DataFrame:
    """Rows whose text is a JSON object, with the parsed VARIANT in ``v``."""
    text = F.col(col)
    return (docs.where(text.isNotNull() & ~is_blank(text))
            .withColumn("v", json_object(text))
            .where(F.col("v").isNotNull()))


def invalid_documents(docs: DataFrame, col: str = "doc") -> DataFrame:
    """Non-blank rows whose text is not valid JSON at all."""
    text = F.col(col)
    return docs.where(text.isNotNull() & ~is_blank(text)
                      & F.try_parse_json(text).isNull())


def shred(docs: DataFrame, keep_doc: bool = False) -> DataFrame:
    """One typed movie row per valid document (18 columns)."""
    v = F.col("v")
    cols = [
        member_number(v, "$.movie_id", "bigint").alias("movie_id"),
        member_string(v, "$.title").alias("title"),
        member_number(v, "$.budget", "double").alias("budget"),
        member_number(v, "$.gross", "double").alias("gross"),
        member_number(v, "$.list_price", "double").alias("list_price"),
        member_array(v, "$.genre").alias("genre"),
        member_string(v, "$.sku").alias("sku"),
        member_number(v, "$.year", "bigint").alias("year"),
        F.try_to_date(member_string(v, "$.opening_date"), "yyyy-MM-dd").alias("opening_date"),
        member_number(v, "$.views", "bigint").alias("views"),
        member_array(v, "$.cast").alias("cast"),
        member_array(v, "$.crew", CREW_TYPE).alias("crew"),
        member_array(v, "$.studio").alias("studio"),
        member_string(v, "$.main_subject").alias("main_subject"),
        member_array(v, "$.awards").alias("awards"),
        member_array(v, "$.nominations").alias("nominations"),
        member_number(v, "$.runtime", "bigint").alias("runtime"),
        member_string(v, "$.summary").alias("summary"),
    ]
    if keep_doc:
        cols.append(F.col("doc"))
    return valid_documents(docs).select(*cols)


def corpus(docs: DataFrame) -> DataFrame:
    """One movie per movie_id: the document with the most views, then the
    greatest text.  Keeps the source text in ``doc``."""
    movies = shred(docs, keep_doc=True).where(F.col("movie_id").isNotNull())
    w = Window.partitionBy("movie_id").orderBy(
        F.col("views").desc_nulls_last(), F.col("doc").desc())
    return (movies.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def crew_names(crew: F.Column) -> F.Column:
    """All names of all crew elements, in order, repeats kept."""
    return F.flatten(F.transform(crew, lambda e: F.coalesce(e["names"], F.array().cast("array<string>"))))


def role_names(crew: F.Column, role: str) -> F.Column:
    """Names of the crew elements whose job is exactly ``role``, in order."""
    picked = F.filter(crew, lambda e: e["job"] == role)
    return F.flatten(F.transform(picked, lambda e: F.coalesce(e["names"], F.array().cast("array<string>"))))


def distinct_crew_jobs(movies: DataFrame) -> DataFrame:
    """Distinct non-NULL crew job texts over every crew element."""
    return (movies.select(F.explode("crew").alias("e"))
            .select(F.col("e.job").alias("job"))
            .where(F.col("job").isNotNull()).distinct())


def crew_by_role(movies: DataFrame, roles=CREW_ROLES) -> DataFrame:
    """Producers, directors, screenwriters and executive producers as one text."""
    crew = F.col("crew")
    joined = F.array_join(F.concat(*[role_names(crew, r) for r in roles]), ",")
    return movies.select(
        "movie_id", "title", "year",
        F.when(crew.isNotNull() & (joined != ""), joined).alias("crew"))


def movie_producers(movies: DataFrame) -> DataFrame:
    """Producer names per movie; empty when none, NULL when crew is missing."""
    return movies.select("movie_id", role_names(F.col("crew"), "producer").alias("producers"))


def movie_objects_json(movies: DataFrame) -> DataFrame:
    """One JSON object per movie with id, title and year; nulls kept."""
    obj = F.to_json(F.struct("movie_id", "title", "year"), {"ignoreNullFields": "false"})
    return movies.select("movie_id", obj.alias("doc"))
