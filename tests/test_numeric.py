import math
import random
from datetime import datetime
from fractions import Fraction

from pyspark.sql import functions as F

from tests.building import table
from tests.comparing import assert_same_rows
from thinfile.functions.numeric import paise, round_half_up, round_to_int
from thinfile.functions.scores import probability_to_score
from thinfile.operators.cleaning import classify_bills, clean_transactions
from thinfile.operators.features.bills import build_bill_features
from thinfile.operators.features.transactions import build_cashflow_features
from thinfile.session import create_small_df


def round_half_up_exact(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_round_to_int_matches_exact_rounding_for_three_decimal_probabilities(spark):
    scores_df = spark.range(1001).select("id", round_to_int(F.col("id") / 1000 * 900))
    assert dict(scores_df.collect()) == {
        n: round_half_up_exact(Fraction(900 * n, 1000), 0) for n in range(1001)
    }


def test_probability_just_below_tie_rounds_down(spark):
    probabilities_df = create_small_df(
        spark,
        [(0.565,), (0.564999999999,), (0.0,), (1e-300,), (1.0,), (None,)],
        "chance double",
    )
    scores = probabilities_df.select(probability_to_score(F.col("chance"))).collect()
    assert [row[0] for row in scores] == [509, 508, 0, 0, 900, None]


def test_rent_consistency_is_numerically_stable_for_many_equal_large_amounts(spark):
    rent = {"bill_type": "rent", "bill_amount": 45_000.37}
    rows = [{**rent, "is_on_time": i < 425, "month": i % 12 + 1} for i in range(800)]
    features_df = build_bill_features(
        classify_bills(table(spark, "bill_payments", rows))
    )
    assert features_df.first()["rent_payment_consistency"] == 0.5313


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    rounded_df = spark.range(-2000, 2000).select(
        "id", round_half_up(1 - (1 - F.col("id") * 0.00005), 4)
    )
    assert dict(rounded_df.collect()) == {
        n: round_half_up_exact(Fraction(n, 20000), 4) for n in range(-2000, 2000)
    }


def test_cashflow_ratios_match_exact_arithmetic_with_frequent_rounding_ties(spark):
    rng = random.Random(8)
    cashflows_by_user = {
        f"U{i}": [
            (
                Fraction(rng.choice([800, 1600, 3200])),
                Fraction(rng.randrange(1, 400_000), 100),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for i in range(1500)
    }
    rows = [
        {
            "user_id": user_id,
            "timestamp": datetime(2025, month, 1),
            "txn_type": txn_type,
            "amount": float(amount),
        }
        for user_id, monthly_flows in cashflows_by_user.items()
        for month, amounts in enumerate(monthly_flows, 1)
        for txn_type, amount in zip(("credit", "debit"), amounts, strict=True)
    ]
    expected = []
    for user_id, monthly_flows in cashflows_by_user.items():
        inflow, outflow = map(sum, zip(*monthly_flows, strict=True))
        offsets = [
            i - Fraction(len(monthly_flows) - 1, 2) for i in range(len(monthly_flows))
        ]
        covariance = sum(
            offset * (credit - debit)
            for offset, (credit, debit) in zip(offsets, monthly_flows, strict=True)
        )
        slope = covariance / (sum(offset**2 for offset in offsets) or 1)
        ratios = (
            round_half_up_exact(1 - outflow / inflow, 4),
            round_half_up_exact(outflow / inflow, 4),
        )
        expected.append((user_id, *ratios, round_half_up_exact(slope, 2)))
    features_df = build_cashflow_features(
        clean_transactions(table(spark, "upi_transactions", rows))
    )
    assert_same_rows(
        features_df.select(
            "user_id", "savings_ratio", "expense_to_income_ratio", "cashflow_trend"
        ),
        expected,
    )


def test_paise_sum_is_exact_regardless_of_partitioning(spark):
    amounts = random.Random(1).choices(range(1, 10**9), k=5000)
    rupees_df = create_small_df(
        spark, [(amount / 100,) for amount in amounts], "amount double"
    )
    for num_partitions in (1, 7):
        assert rupees_df.repartition(num_partitions).agg(
            F.sum(paise(F.col("amount")))
        ).first()[0] == sum(amounts)


def test_paise_preserves_fractional_and_very_large_amounts(spark):
    rupees_df = create_small_df(spark, [(0.125,), (1e300,)], "amount double")
    assert [row[0] for row in rupees_df.select(paise(F.col("amount"))).collect()] == [
        12.5,
        1e300 * 100,
    ]
