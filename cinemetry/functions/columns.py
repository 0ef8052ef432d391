"""Reusable column expressions: prices, months, bands, exact rounding, draws.

All of them are JVM-side built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetry.config import AGE_BANDS


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def actual_price(list_price: Column | str = "list_price",
                 discount: Column | str = "discount_percent") -> Column:
    """Price paid: list price less the discount fraction (NULL if either is)."""
    lp, dp = col_or(list_price), col_or(discount)
    return lp - lp * dp


def month_number(d: dt.date) -> int:
    """Months since year 0 of a calendar date, as an integer key."""
    return d.year * 12 + d.month - 1


def month_index(ts: Column | str) -> Column:
    """Integer month key of a date or timestamp column (year*12 + month-1)."""
    c = col_or(ts)
    return F.year(c) * 12 + F.month(c) - 1


def month_offset(ts: Column | str, anchor: dt.date) -> Column:
    """1 for the anchor month, 2 for the month before, and so on."""
    return F.lit(month_number(anchor) + 1) - month_index(ts)


def age_band(age: Column | str) -> Column:
    """Generation band of an age; NULL below the youngest band or for NULL."""
    a = col_or(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = a >= lo if hi is None else a.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, exactly.

    Works on whole decimals, so no floating-point step can move a value across
    a rounding boundary and large counts do not overflow.  NULL when ``den`` is 0 or NULL.
    """
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    factor = 10 ** scale
    scaled = F.abs(n) * (2 * factor) + d
    step = d * 2
    q = F.call_function("div", scaled, F.when(step != 0, step)) * F.when(n < 0, -1).otherwise(1)
    value = q.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal(18,{scale})"))


def count_ratio(num: Column, den: Column) -> Column:
    """The same as :func:`rounded_ratio` with two decimals, for counts of rows.

    Counts are never negative and fit into 64 bits with room to spare, so whole
    numbers do, which are several times faster than wide decimals.
    """
    n, d = num.cast("long"), den.cast("long")
    hundredths = F.call_function("div", n * 200 + d, F.when(d != 0, d * 2))
    return (hundredths.cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def rounded_ratio_difference(n1: Column, d1: Column, n2: Column, d2: Column,
                             scale: int = 2) -> Column:
    """n1/d1 - n2/d2 rounded half away from zero, exactly (one denominator)."""
    n1, d1, n2, d2 = (c.cast("decimal(19,0)") for c in (n1, d1, n2, d2))
    return rounded_ratio(n1 * d2 - n2 * d1, d1 * d2, scale)


def exact_product(quantity: Column, price: Column) -> Column:
    """decimal(28,10) times decimal(18,6) with all 16 decimals.

    One product of these types would be rounded to fit 38 digits, so the whole
    part and the fraction are multiplied apart.
    """
    q, p = quantity.cast("decimal(28,10)"), price.cast("decimal(18,6)")
    whole = F.floor(q)
    fraction = (q - whole).cast("decimal(11,10)")
    return ((whole * p).cast("decimal(37,16)") + (fraction * p).cast("decimal(37,16)")).cast("decimal(38,16)")


def keyed_uniform(seed: int, step: str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) from a hash of (seed, step, keys).

    The same keys always draw the same value, whatever the partitioning, and
    different ``step`` names give independent draws.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(step), *[col_or(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def keyed_int(seed: int, step: str, lo: int, hi: int, *keys: Column | str) -> Column:
    """Uniform integer in [lo, hi] keyed like :func:`keyed_uniform`."""
    u = keyed_uniform(seed, step, *keys)
    return (F.floor(u * (hi - lo + 1)) + lo).cast("int")


def shift_months(ts: Column | str, months: Column | int) -> Column:
    """Move a timestamp by whole calendar months, keeping the time of day.

    A day past the end of the target month becomes its last day, and a month
    end stays a month end (30 November minus one month is 31 October).
    """
    c = col_or(ts)
    m = months if isinstance(months, Column) else F.lit(int(months))
    day = F.to_date(c)
    moved = F.add_months(day, m)
    moved = F.when(day == F.last_day(day), F.last_day(moved)).otherwise(moved)
    return F.timestamp_add("DAY", F.datediff(moved, day), c)


def list_text(arr: Column | str, lead: str = " ", trail: str = "", sep: str = ",") -> Column:
    """Array of strings as one text: lead + elements joined by sep + trail."""
    a = col_or(arr)
    return F.when(a.isNotNull(), F.concat(F.lit(lead), F.array_join(a, sep), F.lit(trail)))


def count_text(arr: Column | str, needle: str) -> Column:
    """Occurrences of an exact text across the elements of an array, 0 if NULL."""
    a = col_or(arr)
    per = F.transform(a, lambda e: F.coalesce(
        (F.length(e) - F.length(F.replace(e, F.lit(needle), F.lit("")))) / len(needle),
        F.lit(0)))
    total = F.aggregate(per, F.lit(0.0), lambda acc, x: acc + x)
    return F.coalesce(total.cast("long"), F.lit(0).cast("long"))


def concat_text(*cols: Column | str) -> Column:
    """Concatenation that treats NULL as empty and gives NULL for empty text."""
    joined = F.concat_ws("", *[col_or(c) for c in cols])
    return F.when(joined != "", joined)


def count_pattern(text: Column | str, pattern: str) -> Column:
    """Number of regex matches in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(col_or(text), F.lit(pattern)), F.lit(0)).cast("long")


def month_key(d: Column | str) -> Column:
    """Month of a date as text ``yyyy-MM``."""
    return F.date_format(col_or(d), "yyyy-MM")


def month_from_key(text: Column | str) -> Column:
    """First day of the month named by ``yyyy-MM`` text (NULL if not a month)."""
    return F.try_to_date(col_or(text), "yyyy-MM")


def load_stamp(at=None) -> Column:
    """Load time for stamping rows: now, or a fixed moment for replays."""
    return F.current_timestamp() if at is None else F.lit(at)
