"""Cash flow and counterparty features derived from UPI transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.numeric import (
    PAISE_PER_RUPEE,
    count_true,
    paise,
    round_half_up,
    stability_score_agg,
)


def is_debit() -> Column:
    """Return a condition that matches debits. Reversals and unknown types are outflows, but not debits."""
    return F.col("txn_type") == "debit"


def _aggregate_monthly_totals(transactions: DataFrame, year_aware: bool) -> DataFrame:
    """Aggregate transaction counts and cash flows (in paise) by borrower and `period`."""
    period = F.trunc("txn_date", "month") if year_aware else F.col("month")
    amount = paise(F.col("amount"))
    is_credit = F.col("is_credit")
    return (
        transactions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", period.alias("period"))
        .agg(
            F.count("*").alias("txn_count"),
            count_true("is_nighttime").alias("night_count"),
            F.sum(F.when(is_credit, amount).otherwise(0.0)).alias("inflow"),
            F.sum(F.when(~is_credit, amount).otherwise(0.0)).alias("outflow"),
        )
        .withColumn("net", F.col("inflow") - F.col("outflow"))
    )


def monthly_cashflow(transactions: DataFrame, year_aware: bool = False) -> DataFrame:
    """Return each borrower's monthly transaction count, inflow, outflow and net flow. Supports streaming input.

    Rows are keyed by `month` (1 to 12), or by the `month_start` date if `year_aware` is set.
    """
    return _aggregate_monthly_totals(transactions, year_aware).select(
        "user_id",
        F.col("period").alias("month_start" if year_aware else "month"),
        "txn_count",
        *(
            (F.col(flow) / PAISE_PER_RUPEE).alias(f"monthly_{flow}")
            for flow in ("inflow", "outflow", "net")
        ),
    )


def build_cashflow_features(
    transactions: DataFrame, year_aware: bool = False
) -> DataFrame:
    """Build each borrower's cash flow features from monthly totals.

    - `income_stability_cv`, `seasonal_stability`: the stability of monthly and quarterly inflow.
    - `savings_ratio`, `expense_to_income_ratio`: net flow and outflow as fractions of inflow.
    - `cashflow_trend`: the least-squares slope of net flow, in rupees per active month.
    - `emergency_buffer_months`: the number of months of spending that savings would cover.
    - `nighttime_txn_ratio`: the share of transactions made at night.

    Denominators are at least one rupee, so a borrower without income gets large values instead of nulls.
    """
    quarter = (
        F.trunc("period", "quarter") if year_aware else F.ceil(F.col("period") / 3)
    )
    quarter_window = Window.partitionBy("user_id", "quarter")
    rank = F.col("rank")
    monthly_totals = (
        _aggregate_monthly_totals(transactions, year_aware)
        .withColumn(
            "rank",
            F.row_number()
            .over(Window.partitionBy("user_id").orderBy("period"))
            .cast("double"),
        )
        .withColumn("quarter", quarter)
        .withColumn(
            "quarter_inflow",
            F.when(
                rank == F.min(rank).over(quarter_window),
                F.sum("inflow").over(quarter_window),
            ),
        )
    )
    n = F.count("*")
    inflow = F.sum("inflow")
    outflow = F.sum("outflow")
    net = F.sum("net")
    one_rupee = F.lit(PAISE_PER_RUPEE)
    one_rupee_per_month = n * PAISE_PER_RUPEE
    slope_denominator = F.greatest(
        n * F.sum(rank * rank) - F.sum(rank) * F.sum(rank), F.lit(1)
    )
    slope = (n * F.sum(rank * F.col("net")) - F.sum(rank) * net) / (
        slope_denominator * one_rupee
    )
    buffer_months = (
        n * F.greatest(net, F.lit(0)) / F.greatest(outflow, one_rupee_per_month)
    )
    return monthly_totals.groupBy("user_id").agg(
        round_half_up(stability_score_agg("inflow", PAISE_PER_RUPEE), 4).alias(
            "income_stability_cv"
        ),
        round_half_up(net / F.greatest(inflow, one_rupee), 4).alias("savings_ratio"),
        round_half_up(slope, 2).alias("cashflow_trend"),
        round_half_up(outflow / F.greatest(inflow, one_rupee_per_month), 4).alias(
            "expense_to_income_ratio"
        ),
        round_half_up(buffer_months, 2).alias("emergency_buffer_months"),
        round_half_up(stability_score_agg("quarter_inflow", PAISE_PER_RUPEE), 4).alias(
            "seasonal_stability"
        ),
        round_half_up(F.sum("night_count") / F.sum("txn_count"), 4).alias(
            "nighttime_txn_ratio"
        ),
    )


def build_counterparty_features(transactions: DataFrame) -> DataFrame:
    """Build each borrower's payer and payee features.

    - `merchant_diversity_index`: the entropy of debits over merchant categories; null without debits.
    - `p2p_vs_merchant_ratio`: the share of debits that are peer-to-peer; null without debits.
    - `income_diversification`: the number of distinct payers; null without credits.

    Credits are grouped by payer and debits by category in the same pass.
    """
    is_credit = F.col("is_credit")
    counterparty = F.when(is_credit, F.col("merchant_name")).otherwise(
        F.col("merchant_category")
    )
    counterparty_counts = (
        transactions.filter(F.col("user_id").isNotNull() & (is_credit | is_debit()))
        .groupBy("user_id", "is_credit", counterparty.alias("counterparty"))
        .agg(F.count("*").alias("payments"), count_true("is_p2p").alias("to_people"))
    )
    debit_count = F.when(~is_credit, F.col("payments"))
    entropy = F.log(F.sum(debit_count)) - F.sum(
        debit_count * F.log(debit_count)
    ) / F.sum(debit_count)
    p2p_debit_count = F.sum(F.when(~is_credit, F.col("to_people")))
    return counterparty_counts.groupBy("user_id").agg(
        round_half_up(entropy, 4).alias("merchant_diversity_index"),
        round_half_up(p2p_debit_count / F.sum(debit_count), 4).alias(
            "p2p_vs_merchant_ratio"
        ),
        count_true(F.when(is_credit, F.col("counterparty").isNotNull())).alias(
            "income_diversification"
        ),
    )
