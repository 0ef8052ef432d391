"""Manifest-driven warehouse load.

The manifest is a small table of dataset definitions (one row per dataset):
name, load order, source file, format options, declared schema, declared
constraints and dependencies.  Loading walks the entries in order, reads
each source with a declared schema (or derives it from loaded datasets),
writes it as a named table and reports row counts and constraint
violations.  Constraints are checked, never enforced.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import marts, movies, quality
from cinemetry.sources.tables import SCHEMAS, read_table

_PK = re.compile(r"primary\s+key\s*\(([^)]*)\)", re.I)
_FK = re.compile(r"foreign\s+key\s*\(([^)]*)\)\s*references\s+(\w+)\s*\(([^)]*)\)", re.I)
_JSON = re.compile(r"^\s*(\w+)\s+is\s+json\s*$", re.I)
_WIDTH = re.compile(r"\bstring\s*\(\s*\d+\s*\)", re.I)

# Datasets without a source file, derived from loaded ones.
DERIVED = {
    "MOVIE": lambda loaded: movies.shred(loaded["MOVIE_DOCS"]),
    "CUSTOMER": lambda loaded: marts.build_customer(loaded["CUSTOMER_CONTACT"],
                                                    loaded["CUSTOMER_EXTENSION"]),
}


def parse_constraints(text: str | None) -> dict:
    """Primary key, foreign keys and JSON columns declared in a constraint text."""
    out = {"pk": None, "fks": [], "json": []}
    for part in (text or "").split(";"):
        part = part.strip()
        if not part:
            continue
        if m := _PK.search(part):
            out["pk"] = [c.strip() for c in m.group(1).split(",")]
        elif m := _FK.search(part):
            out["fks"].append((m.group(1).strip(), m.group(2).upper(), m.group(3).strip()))
        elif m := _JSON.match(part):
            out["json"].append(m.group(1))
    return out


def declared_schema(entry) -> str | None:
    """Spark DDL of an entry's declared schema; text widths become strings."""
    if entry["sql"] and entry["source_uri"]:
        return _WIDTH.sub("string", entry["sql"])
    return SCHEMAS.get(entry["table_name"].lower())


def load_order(entries: list[dict]) -> list[dict]:
    """Entries by ascending seq, each after its dependencies (names ignore case)."""
    by_name = {e["table_name"].upper(): e for e in entries}
    done: list[dict] = []
    placed: set[str] = set()
    visiting: set[str] = set()

    def visit(e):
        name = e["table_name"].upper()
        if name in placed:
            return
        if name in visiting:
            raise ValueError(f"dependency cycle at {name}")
        visiting.add(name)
        for dep in sorted(e["dependencies"] or [], key=lambda d: (by_name.get(d.upper(), {}).get("seq", 0), d.upper())):
            if dep.upper() in by_name:
                visit(by_name[dep.upper()])
        visiting.discard(name)
        placed.add(name)
        done.append(e)

    for e in sorted(entries, key=lambda e: (e["seq"], e["table_name"].upper())):
        visit(e)
    return done


def _read_source(spark: SparkSession, data_dir: str, entry) -> DataFrame:
    fmt = dict(entry["format"] or {})
    kind = fmt.get("type", "parquet").lower()
    path = f"{data_dir.rstrip('/')}/{entry['source_uri']}"
    schema = declared_schema(entry)
    if kind == "parquet":
        reader = spark.read.option("mergeSchema", str(fmt.get("schema") == "all").lower())
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if kind in ("csv", "tsv"):
        from cinemetry.sources.delimited import read_delimited
        return read_delimited(spark, path, schema, sep=fmt.get("delimiter", "," if kind == "csv" else "\t"))
    if kind == "json":
        return spark.read.text(path).withColumnRenamed("value", "doc")
    raise ValueError(f"unsupported format {kind}")


def database_of(target: str) -> str:
    """Name of the catalog database that holds the tables loaded into ``target``."""
    return f"loaded_{hashlib.sha256(target.rstrip('/').encode()).hexdigest()[:12]}"


def load_warehouse(spark: SparkSession, data_dir: str, target: str,
                   manifest: DataFrame | None = None) -> DataFrame:
    """Load every manifest dataset into ``target``; report rows and violations.

    The tables are named in a database of their own for each target folder
    (see ``database_of``), so no other table is ever replaced.
    """
    database = database_of(target)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    manifest = manifest if manifest is not None else read_table(spark, data_dir, "dataset_manifest")
    entries = [r.asDict() for r in manifest.collect()]
    loaded: dict[str, DataFrame] = {}
    ordered = load_order(entries)
    for entry in ordered:
        name = entry["table_name"].upper()
        if entry["source_uri"]:
            df = _read_source(spark, data_dir, entry)
        elif name in DERIVED:
            df = DERIVED[name](loaded)
        else:
            raise ValueError(f"no source or derivation for {name}")
        path = f"{target.rstrip('/')}/{name.lower()}"
        df.write.mode("overwrite").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name.lower()}")
        spark.catalog.createTable(f"{database}.{name.lower()}", path=path, source="parquet")
        loaded[name] = spark.read.parquet(path)
    # Constraints are checked once every dataset is stored, so a foreign key
    # may reference a dataset loaded later in the same step.
    report = []
    for entry in ordered:
        name = entry["table_name"].upper()
        stored = loaded[name]
        cons = parse_constraints(entry["constraints"])
        pk = quality.count_primary_key_violations(stored, cons["pk"]) if cons["pk"] else 0
        refs = [(c, loaded[t].select(F.col(pc)), pc) for c, t, pc in cons["fks"] if t in loaded]
        fk = quality.count_foreign_key_violations(stored, refs)
        js = sum(quality.invalid_json_rows(stored, col).count() for col in cons["json"])
        report.append((entry["table_name"], entry["seq"], stored.count(), pk, fk, js))
    return spark.createDataFrame(
        report, "table_name string, seq int, rows long, pk_violations long, "
                "fk_violations long, json_violations long")
