"""Customer profiles that go with churn."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.functions.columns import age_band

TEXTS = ("education", "gender", "job_type", "marital_status", "rent_own")


def churn_profiles(labels: DataFrame, extension: DataFrame, attributes: int = 3, min_share: float = 0.1) -> DataFrame:
    """Combinations of up to ``attributes`` attributes with their churn rate and lift.

    Kept are combinations that at least one churner and at least ``min_share``
    of all churners share.  Customers are first counted by all attributes at once;
    combinations are made from these counts, whose number depends on the values
    that attributes can take and not on the number of customers.
    """
    values = {name: F.lower(F.trim(name)) for name in TEXTS} | {
        "age_range": age_band("age"),
        "new_job": (F.col("yrs_current_employer") < 4).cast("string"),
        "experienced": (F.col("work_experience") > 5).cast("string"),
        "new_home": (F.col("yrs_residence") < 6).cast("string"),
        "short_of_money": (F.col("insuff_funds_incidents") > 0).cast("string"),
    }
    named = extension.select("cust_id", *(F.concat(F.lit(f"{name}="), value).alias(f"_{name}") for name, value in values.items()))
    parts = [f"_{name}" for name in sorted(values)]
    alike = labels.join(named, "cust_id").groupBy(*parts).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_churner") == 1).alias("churners"))
    # The empty combination stands for all customers; one with a missing value is NULL.
    profiles = [F.lit("")] + [_joined(chosen) for n in range(1, attributes + 1) for chosen in combinations(parts, n)]
    counted = (alike.select(F.explode(F.array_compact(F.array(*profiles))).alias("profile"), "customers", "churners")
               .groupBy("profile").agg(F.sum("customers").alias("customers"), F.sum("churners").alias("churners")))
    everyone = F.max(F.when(F.col("profile") == "", F.struct("customers", "churners"))).over(Window.partitionBy(F.lit(1)))
    rate = F.col("churners") / F.col("customers")
    return (counted.withColumn("all", everyone)
            .where((F.col("profile") != "") & (F.col("churners") > 0) & (F.col("churners") / F.col("all.churners") >= min_share))
            .select("profile", "customers", "churners", rate.alias("churn_rate"),
                    (rate / (F.col("all.churners") / F.col("all.customers"))).alias("lift")))


def _joined(parts):
    first, *others = (F.col(p) for p in parts)
    return F.concat(first, *(x for other in others for x in (F.lit("; "), other)))
