"""Relational building blocks with exact SQL meaning: samples, NOT IN, latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.functions.columns import keyed_uniform


FEW_ROWS = 1_000_000


def few(df: DataFrame) -> DataFrame:
    """A stored list of narrow rows, marked for broadcast unless it is long.

    Joined to a marked list, a large table stays where it is.  Spark's own
    estimate of a computed list is often far too high for it to see this.
    """
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


def keyed_sample(df: DataFrame, percent: float, seed: int, step: str,
                 keys=("cust_id",)) -> DataFrame:
    """Rows kept with probability percent/100, decided per key value.

    The decision is a hash of (seed, step, key), so it does not depend on the
    partitioning, rows sharing a key share the decision, and different steps
    draw independently.
    """
    u = keyed_uniform(seed, step, *keys)
    return df.where(u < percent / 100.0)


def not_in(df: DataFrame, other: DataFrame, col: str, other_col: str | None = None) -> DataFrame:
    """SQL ``col NOT IN (select other_col from other)``.

    A NULL in ``other`` empties the result and a NULL ``col`` is never kept.
    The NULL test is a small aggregate; the filter itself is an anti-join
    on non-NULL keys, which Spark may run as a shuffle or broadcast join.
    """
    from cinemetry.session import materialize
    other_col = other_col or col
    # The distinct keys are computed once and stored in the checkpoint folder:
    # both the NULL test and the anti-join read the stored set.
    keys = materialize(other.select(F.col(other_col).alias("_k")).distinct())
    has_null = keys.where(F.col("_k").isNull()).limit(1).count() > 0
    if has_null:
        return df.limit(0)
    return (df.where(F.col(col).isNotNull())
            .join(few(keys), F.col(col) == F.col("_k"), "left_anti"))


def latest_load(df: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Rows whose load falls on the latest calendar date of ``ts_col``."""
    day = F.to_date(F.col(ts_col))
    last = df.agg(F.max(day).alias("_last"))
    return df.join(F.broadcast(last), day == F.col("_last"), "left_semi")


def update_where(df: DataFrame, cond, assignments: dict) -> DataFrame:
    """Multi-column update: where ``cond`` holds, set columns to new values.

    Every right-hand side sees the old row (one projection), as in SQL
    ``UPDATE ... SET a = .., b = ..``.  A NULL condition leaves the row as is.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Rows that SQL ``DELETE ... WHERE cond`` would keep (NULL keeps the row)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def semi_join_any(df: DataFrame, others, key: str) -> DataFrame:
    """``key IN (a) OR key IN (b) ...`` without duplicating rows.

    The key sets are unioned and deduplicated, then joined once.
    """
    keys = None
    for o in others:
        k = o.select(F.col(key)).where(F.col(key).isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    return df.join(keys.distinct(), key, "left_semi")


def semi_join_where(df: DataFrame, other: DataFrame, on, cond) -> DataFrame:
    """Correlated ``IN``: rows with a match in ``other`` on keys and ``cond``.

    ``cond`` may refer to columns of both sides (as df[...] and other[...]).
    """
    keys = [df[k] == other[k] for k in on]
    predicate = keys[0]
    for k in keys[1:]:
        predicate = predicate & k
    return df.join(other, predicate & cond, "left_semi")


def random_row(df: DataFrame, seed: int, keys) -> DataFrame:
    """One row chosen by a keyed draw (the same row for the same seed)."""
    from cinemetry.functions.columns import keyed_uniform
    return df.orderBy(keyed_uniform(seed, "random_row", *keys), *keys).limit(1)


def top_rows(df: DataFrame, order, k: int, tie_break) -> DataFrame:
    """Best k rows by ``order`` columns, ties broken by ``tie_break`` columns."""
    return df.orderBy(*order, *tie_break).limit(k)
