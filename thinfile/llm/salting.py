"""Join group aggregates back to their rows, salting the join key so that skewed groups are spread across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    *agg_exprs: Column,
    having: Column | None = None
) -> DataFrame:
    """Add the per-`key` aggregates `agg_exprs` to each row, keeping only the groups that satisfy `having`.

    Unlike a window function, this splits each group by a hash of `salt_by`. Aggregates are computed before the join
    and replicated only to the salt values present in their group. Rows with a null key are dropped.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    aggregated = salted.groupBy(key).agg(
        *agg_exprs, F.collect_set("salt").alias("salt")
    )
    if having is not None:
        aggregated = aggregated.filter(having)
    return salted.join(
        aggregated.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")
