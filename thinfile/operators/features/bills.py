"""Payment discipline features from borrowers' bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.numeric import (
    PAISE_PER_RUPEE,
    count_true,
    paise,
    round_half_up,
    stability_score,
    stability_score_agg,
)

# The bill types that count towards a streak.
UTILITIES = ("electricity", "water", "gas")


def build_bill_features(bills: DataFrame, year_aware: bool = False) -> DataFrame:
    """Compute the four bill features for each borrower in a single pass over the bills.

    - `bill_payment_timeliness_score`: the fraction of bills paid on time.
    - `upi_bill_regularity`: the stability score of the monthly amount paid.
    - `rent_payment_consistency`: the on-time rate for rent, times the stability score of the rent amount.
    - `utility_payment_streak`: the highest on-time bill count for any one utility, not necessarily consecutive.

    A feature is null if the borrower has no relevant bills.
    """
    amount = F.col("paise")
    bill_type = F.col("bill_type")
    is_on_time = F.col("is_on_time")
    is_rent = bill_type == "rent"
    monthly_df = (
        bills.filter(F.col("user_id").isNotNull())
        .withColumn("paise", paise(F.col("bill_amount")))
        .groupBy("user_id", *(["year", "month"] if year_aware else ["month"]))
        .agg(
            F.count("*").alias("bills"),
            count_true(is_on_time).alias("on_time"),
            F.sum(F.when(F.col("is_paid"), amount)).alias("paid"),
            F.count_if(is_rent).alias("rents"),
            F.sum(F.when(is_rent, amount)).alias("rent_total"),
            F.var_pop(F.when(is_rent, amount)).alias("rent_variance"),
            *(
                count_true(F.when(bill_type == type_name, is_on_time)).alias(
                    f"{type_name}_on_time"
                )
                for type_name in ("rent", *UTILITIES)
            ),
        )
    )
    rent_count = F.sum("rents")
    rent_total = F.sum("rent_total")
    # Total variance is within-month plus between-month variance. A raw sum of squares would lose too much precision.
    user_window = Window.partitionBy("user_id")
    mean_diff = F.try_divide("rent_total", "rents") - F.try_divide(
        rent_total.over(user_window), rent_count.over(user_window)
    )
    monthly_df = monthly_df.withColumn(
        "rent_spread", F.col("rents") * (F.col("rent_variance") + mean_diff * mean_diff)
    )
    rent_stddev = F.sqrt(F.try_divide(F.sum("rent_spread"), rent_count - 1))
    rent_stability = stability_score(
        rent_stddev, F.try_divide(rent_total, rent_count), PAISE_PER_RUPEE
    )
    rent_timeliness = F.try_divide(F.sum("rent_on_time"), rent_count)
    regularity = F.when(
        F.count("paid") > 0, stability_score_agg("paid", PAISE_PER_RUPEE)
    )
    return monthly_df.groupBy("user_id").agg(
        round_half_up(F.sum("on_time") / F.sum("bills"), 4).alias(
            "bill_payment_timeliness_score"
        ),
        round_half_up(regularity, 4).alias("upi_bill_regularity"),
        round_half_up(rent_timeliness * rent_stability, 4).alias(
            "rent_payment_consistency"
        ),
        F.greatest(*(F.sum(f"{utility}_on_time") for utility in UTILITIES)).alias(
            "utility_payment_streak"
        ),
    )


def summarize_bill_payments(bills: DataFrame) -> DataFrame:
    """Compute each borrower's bill counts and longest streak of consecutive on-time months for any one utility.

    A month is on time if it has bills for that utility and all were paid on time. A month with no bill ends the streak.
    """
    is_dated_utility = F.col("bill_type").isin(*UTILITIES) & F.col("month").between(
        1, 12
    )
    monthly_df = (
        bills.filter(F.col("user_id").isNotNull())
        .groupBy(
            "user_id",
            F.when(is_dated_utility, F.col("bill_type")).alias("utility"),
            F.when(
                is_dated_utility, F.col("year").cast("bigint") * 12 + F.col("month")
            ).alias("period"),
        )
        .agg(
            F.count("*").alias("total_bills"),
            F.count_if("is_on_time").alias("on_time_count"),
            F.count_if("is_paid").alias("paid_count"),
        )
        .withColumn(
            "good",
            F.col("period").isNotNull()
            & (F.col("on_time_count") == F.col("total_bills")),
        )
    )
    # Gaps and islands: the period minus the running count of on-time months is constant only within a streak.
    running_window = Window.partitionBy("user_id").orderBy("utility", "period")
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("total_bills", "on_time_count", "paid_count")
    ]
    return (
        monthly_df.withColumn(
            "run", F.col("period") - F.count_if("good").over(running_window)
        )
        .groupBy("user_id", "utility", "run")
        .agg(*count_aggs, F.count_if("good").alias("length"))
        .groupBy("user_id")
        .agg(*count_aggs, F.max("length").alias("longest_on_time_streak"))
    )
