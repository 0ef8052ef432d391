"""Declared schemas of the warehouse's raw tables and a reader for them.

Tables are read with these schemas, never inferred, so a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "custsales": (
        "day_id timestamp_ntz, genre_id bigint, movie_id bigint, cust_id bigint, "
        "app string, device string, os string, payment_method string, "
        "list_price double, discount_type string, discount_percent double"
    ),
    "customer_contact": (
        "cust_id bigint, last_name string, first_name string, email string, "
        "street_address string, postal_code string, city string, "
        "state_province string, country string, country_code string, "
        "continent string, yrs_customer bigint, promotion_response bigint, "
        "loc_lat double, loc_long double"
    ),
    "customer_extension": (
        "cust_id bigint, last_name string, first_name string, email string, "
        "age bigint, commute_distance double, credit_balance double, "
        "education string, full_time string, gender string, "
        "household_size bigint, income double, income_level string, "
        "insuff_funds_incidents bigint, job_type string, "
        "late_mort_rent_pmts bigint, marital_status string, "
        "mortgage_amt double, num_cars bigint, num_mortgages bigint, "
        "pet string, rent_own string, segment_id bigint, "
        "work_experience bigint, yrs_current_employer bigint, "
        "yrs_residence bigint"
    ),
    "customer_segment": "segment_id bigint, name string, short_name string",
    "genre": "genre_id bigint, name string",
    "movie_docs": "doc string",
    "pizza_location": (
        "pizza_loc_id bigint, lat double, lon double, chain_id bigint, "
        "chain string, address string, city string, state string, "
        "postal_code string, county string"
    ),
    "usage_snapshots": (
        "acct_name string, usage_payload string, month_end_date date, "
        "loaded_at timestamp_ntz"
    ),
    "rate_card": (
        "resource_name string, sku string, unit string, "
        "cross_charge_price decimal(18,6), list_price decimal(18,6), "
        "site_list_price decimal(18,6)"
    ),
    "database_metrics": (
        "collection_ts timestamp_ntz, fk_region_key string, tenant_id string, "
        "tenant_uid string, pdb_name string, pdb_service_type string, "
        "lifecycle_state string, pdb_cpu_count_used double, "
        "pdb_current_db_cpu double, pdb_rsrc_cpu_count double, "
        "pdb_current_db_cpu_utilization double, pdb_max_size_bytes bigint, "
        "base_storage_tb double, pdb_current_db_storage_utilization double, "
        "pdb_current_size_bytes bigint, autoscalable string, "
        "autoscalable_storage string, autoscaled_cpu_count double, "
        "autoscaled_cpu_updated timestamp_ntz, free_tier string, "
        "disabled string, internal string, pdb_last_activity timestamp_ntz, "
        "created timestamp_ntz, deleted timestamp_ntz, closed timestamp_ntz"
    ),
    "dataset_manifest": (
        "table_name string, seq int, source_uri string, "
        "format map<string,string>, sql string, constraints string, "
        "post_load_proc string, description string, dependencies array<string>"
    ),
}


def table_file(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def scan_parquet(spark: SparkSession, glob: str, schema_from: str = "first",
                 schema: str | None = None) -> DataFrame:
    """Read Parquet files with the schema of the first file or of all files.

    ``schema_from="all"`` merges the schemas of every file; ``"first"``
    takes the schema Spark reads from the first file and applies it to all
    of them.  An explicit ``schema`` wins over both.
    """
    reader = spark.read
    if schema:
        return reader.schema(schema).parquet(glob)
    if schema_from == "all":
        return reader.option("mergeSchema", "true").parquet(glob)
    files = sorted(spark.read.parquet(glob).inputFiles())
    first = spark.read.parquet(files[0]).schema
    return spark.read.schema(first).parquet(glob)


def register_external_table(spark: SparkSession, name: str, path: str,
                            fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Name files as a catalog table queried in place (files are not moved)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema:
        from pyspark.sql.types import StructType
        spark.catalog.createTable(name, path=path, source=fmt, schema=StructType.fromDDL(schema))
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)
