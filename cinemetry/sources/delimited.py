"""Delimited text with declared schemas and the manifest's cleaning rules.

Fields are read as text and cleaned with built-ins: quotes removed, blanks
trimmed, empty fields NULL, text cut to its declared width and numbers cast
with ``try_cast``.  Short rows are padded with NULLs and blank lines skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Declared text widths of customer contact fields.
CONTACT_WIDTHS = {
    "last_name": 200, "first_name": 200, "email": 500, "street_address": 400,
    "postal_code": 10, "city": 100, "state_province": 100, "country": 400,
    "country_code": 2, "continent": 400,
}


def read_delimited(spark: SparkSession, glob: str, schema: StructType | str,
                   widths: dict | None = None, sep: str = ",", header: bool = True,
                   date_format: str | None = None) -> DataFrame:
    """Read delimited files with a declared schema, cleaning each field."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    widths = widths or {}
    text_schema = StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])
    opts = {"sep": sep, "header": str(header).lower(), "quote": '"', "escape": '"',
            "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "multiLine": "false"}
    raw = spark.read.options(**opts).schema(text_schema).csv(glob)
    cols = []
    for f in schema.fields:
        v = F.trim(F.col(f.name))
        v = F.when(v != "", v)
        if isinstance(f.dataType, StringType):
            if f.name in widths:
                v = F.substring(v, 1, widths[f.name])
        elif date_format and f.dataType.simpleString() == "date":
            v = F.try_to_date(v, date_format)
        else:
            v = v.try_cast(f.dataType)
        cols.append(v.alias(f.name))
    out = raw.select(*cols)
    # A blank or white-space-only line reads as a row of NULLs: skip it.
    any_value = F.greatest(*[F.col(f.name).isNotNull().cast("int") for f in schema.fields])
    return out.where(any_value == 1)
