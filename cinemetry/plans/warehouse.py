"""Warehouse load and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import churn, movies, quality
from cinemetry.session import table_path
from cinemetry.sources.manifest import load_warehouse as load_from_manifest
from cinemetry.sources.sinks import replace_table, write_month_partitioned
from cinemetry.functions.columns import actual_price
from cinemetry.sources.tables import Tables


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with actual_price, written partitioned by month_start."""
    sales = Tables(spark, data_dir).custsales.withColumn("actual_price", actual_price())
    return write_month_partitioned(sales, table_path(spark, "custsales"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of movies in the cleaned catalogue, replacing the stored sales table."""
    t = Tables(spark, data_dir)
    catalogue = movies.shred(t.movie_docs).select("movie_id").distinct()
    df = t.custsales.join(catalogue, "movie_id", "left_semi").select(*churn.SALES_COLUMNS)
    return replace_table(df, table_path(spark, "custsales_cleaned"))


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of customers who responded to a promotion, written."""
    t = Tables(spark, data_dir)
    promo = t.customer_contact.where(F.col("promotion_response") == 1).select("cust_id").distinct()
    df = t.custsales.join(promo, "cust_id", "left_semi").select(*churn.SALES_COLUMNS)
    return replace_table(df, table_path(spark, "custsales_promotions"))


def check_sales_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(Tables(spark, data_dir).custsales,
                                  ["cust_id", "movie_id", "day_id"])


def check_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(Tables(spark, data_dir).customer_contact, ["cust_id"])


def check_sales_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales key values with no parent movie, customer or genre."""
    t = Tables(spark, data_dir)
    sales = t.custsales
    movie_ids = movies.shred(t.movie_docs).select("movie_id")
    cust_ids = t.customer_contact.select("cust_id").join(
        t.customer_extension.select("cust_id"), "cust_id", "left_semi")
    genre_ids = t.genre.select("genre_id")
    parts = []
    for ref, parent in (("movie_id", movie_ids), ("cust_id", cust_ids), ("genre_id", genre_ids)):
        missing = quality.missing_parent_keys(sales, parent, ref, ref)
        parts.append(missing.select(F.lit(ref).alias("ref"), F.col(ref).alias("key_value"), "n"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every manifest dataset, write it as a table, report violations."""
    return load_from_manifest(spark, data_dir, table_path(spark, "warehouse"))
