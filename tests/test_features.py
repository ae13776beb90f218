from datetime import date, datetime, timedelta

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import DEFAULT_TIMESTAMP, make_cleaned_tables, table, make_input_df
from tests.comparing import assert_same_rows, index_by_key
from thinfile.operators import cleaning
from thinfile.operators.features import (
    assets,
    bills,
    devices,
    literacy,
    store,
    transactions,
)
from thinfile.sources.schemas import UPLOADS


def payments(spark, rows):
    return cleaning.clean_transactions(table(spark, "upi_transactions", rows))


def credit(user_id, month, amount, year=2025):
    return {
        "user_id": user_id,
        "txn_type": "credit",
        "amount": amount,
        "timestamp": datetime(year, month, 1),
    }


def test_late_payment_resets_streak_but_not_utility_count(spark):
    late_in_march_df = make_input_df(
        spark, "bill_payments", month=[1, 2, 3, 4], is_on_time=[True, True, False, True]
    )
    bills_df = cleaning.classify_bills(late_in_march_df)
    assert bills.build_bill_features(bills_df).first()["utility_payment_streak"] == 3
    assert tuple(bills.summarize_bill_payments(bills_df).first()) == ("u", 4, 3, 4, 2)


def test_payment_streak_spans_year_boundary_but_resets_on_missing_or_mixed_month(spark):
    rows = [
        *(
            {"user_id": "new year", "year": year, "month": month}
            for year, month in [(2024, 12), (2025, 1), (2025, 1)]
        ),
        *({"user_id": "missing", "month": month} for month in (1, 3, 5)),
        *({"user_id": "mixed", "month": month} for month in (1, 2, 3)),
        {"user_id": "mixed", "month": 2, "is_on_time": None},
        {"user_id": "two utilities", "month": 1},
        {"user_id": "two utilities", "month": 2, "bill_type": "gas"},
        {"user_id": "rent only", "bill_type": "rent"},
    ]
    summary_df = bills.summarize_bill_payments(
        cleaning.classify_bills(table(spark, "bill_payments", rows))
    )
    streaks = dict(summary_df.select("user_id", "longest_on_time_streak").collect())
    assert streaks == {
        "new year": 2,
        "missing": 1,
        "mixed": 1,
        "two utilities": 1,
        "rent only": 0,
    }


def test_constant_rent_consistency_equals_on_time_rate_rounded_half_up(spark):
    rows = [
        {
            "bill_type": "rent",
            "bill_amount": 4500.1,
            "month": n % 12,
            "is_on_time": n == 0,
        }
        for n in range(32)
    ]
    features = bills.build_bill_features(
        cleaning.classify_bills(table(spark, "bill_payments", rows))
    ).first()
    assert features["rent_payment_consistency"] == 0.0313
    assert features["utility_payment_streak"] is None


def test_cashflow_features(spark):
    rows = [
        *(
            credit("steady", month, amount)
            for month, amount in [(7, 100.0), (8, 200.0), (9, 300.0)]
        ),
        *(
            credit("gaps", month, amount)
            for month, amount in [(7, 10.0), (8, 30.0), (11, 50.0)]
        ),
        {"user_id": "spender", "amount": 500.0},
    ]
    features = index_by_key(transactions.build_cashflow_features(payments(spark, rows)))
    assert features["steady"]["income_stability_cv"] == 0.5
    assert features["steady"]["seasonal_stability"] == 0
    assert features["gaps"]["cashflow_trend"] == 20
    assert (
        features["spender"]["savings_ratio"],
        features["spender"]["cashflow_trend"],
    ) == (-500, 0)


def test_cashflow_ignores_year_unless_year_aware(spark):
    txns_df = payments(spark, [credit("u", 12, 10.0, year=2024), credit("u", 1, 30.0)])
    assert (
        transactions.build_cashflow_features(txns_df).first()["cashflow_trend"] == -20
    )
    assert (
        transactions.build_cashflow_features(txns_df, year_aware=True).first()[
            "cashflow_trend"
        ]
        == 20
    )
    assert_same_rows(
        transactions.monthly_cashflow(txns_df, year_aware=True),
        [
            ("u", date(2024, 12, 1), 1, 10.0, 0.0, 10.0),
            ("u", date(2025, 1, 1), 1, 30.0, 0.0, 30.0),
        ],
    )


def test_counterparty_features(spark):
    debits = [
        {"merchant_category": name, "is_p2p": name is None}
        for name in ("food", "food", "fuel", None)
    ]
    credits = [
        {**credit("earner", 7, 1.0), "merchant_name": name}
        for name in ("A", "A", "a", None)
    ]
    features_df = transactions.build_counterparty_features(
        payments(spark, [*debits, *credits, {"txn_type": "reversal"}])
    )
    assert_same_rows(
        features_df, [("u", 1.0397, 0.25, None), ("earner", None, None, 2)]
    )


def test_selects_most_valuable_property_per_user(spark):
    records_df = make_input_df(
        spark,
        "land_records",
        record_id=["a", "c", "b", "d"],
        estimated_value_inr=[None, 600_000.0, 600_000.0, 1.0],
        ownership_status=["owned", "leased", "joint", "owned"],
    )
    (selected,) = assets.select_most_valuable_property(
        cleaning.clean_land_records(records_df)
    ).collect()
    assert (selected["ownership_score"], selected["property_value_score"]) == (0.7, 0.5)


def test_single_app_session_has_zero_regularity(spark):
    logs_df = table(
        spark,
        "device_logs",
        [{"location_lat": 18.5, "location_lon": 73.2, "session_duration_seconds": 60}],
    )
    assert_same_rows(
        devices.build_device_features(cleaning.clean_device_logs(logs_df)),
        [("u", 1.0, 0, 0.0, 0.0)],
    )


def test_retakes_count_as_completions_and_declining_score_counts_as_trajectory(spark):
    sessions_df = make_input_df(
        spark, "literacy_engagement", quiz_score=[90, 60], module_id=["M", "M"]
    )
    features = literacy.build_awareness_features(
        cleaning.clean_literacy(sessions_df)
    ).first()
    assert (
        features["modules_completed_count"],
        features["improvement_trajectory"],
    ) == (2, 1)
    assert features["credit_topic_mastery"] is None


@pytest.mark.parametrize("hot_rows", [10_000, 20], ids=["one window", "slices"])
def test_learning_streak_continues_across_same_day_sessions_and_short_gaps(
    spark, hot_rows
):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    day_offsets = [0] * 300 + [2] * 100 + [5] * 50
    rows = [
        {
            "engagement_id": f"{i:03d}",
            "session_timestamp": DEFAULT_TIMESTAMP + timedelta(days=offset),
        }
        for i, offset in enumerate(day_offsets)
    ]
    sessions_df = cleaning.clean_literacy(
        table(
            spark_session,
            "literacy_engagement",
            [*rows, *rows[:9], {"user_id": "other"}],
        )
    )
    streaks_df = literacy.compute_learning_streaks(sessions_df, hot_rows=hot_rows)
    *user_rows, other_row = sorted(
        streaks_df.collect(), key=lambda row: row["engagement_id"]
    )
    assert (other_row["user_id"], other_row["gap_days"], other_row["streak"]) == (
        "other",
        None,
        1,
    )
    assert [row["streak"] for row in user_rows] == [*range(1, 401), *range(1, 51)]
    assert [row["gap_days"] for row in user_rows] == [
        None,
        *[0] * 299,
        2,
        *[0] * 99,
        3,
        *[0] * 49,
    ]


def test_feature_group_requires_its_primary_dataset(spark):
    tables = make_cleaned_tables(
        spark,
        user_profiles=[{"pan_linked": True, "bank_account_vintage_months": 9}],
        upi_transactions=[
            {"is_p2p": True, "timestamp": datetime(2025, 7, 1, 3)},
            {"user_id": "no profile"},
        ],
    )
    (row,) = store.feature_store(tables).collect()
    assert (
        row["p2p_vs_merchant_ratio"],
        row["nighttime_txn_ratio"],
        row["savings_ratio"],
    ) == (0, 0, -100)
    assert (
        row["pan_verified_flag"],
        row["account_age_months"],
        row["data_completeness"],
    ) == (None, None, 0)


def test_data_completeness_is_computed_before_filling_nulls(spark):
    tables = make_cleaned_tables(
        spark,
        user_profiles=[{}],
        bill_payments=[{"payment_date": None, "is_on_time": False}],
        land_records=[{"property_type": "none"}],
        device_logs=[{}],
    )
    assert_same_rows(
        store.data_completeness(tables),
        [("u", True, False, True, True, False, 0.6, "Medium")],
    )


def test_features_do_not_depend_on_row_order_or_on_other_borrowers(spark):
    rows_by_table = {
        name: records
        for name, records in generate_edge_case_tables().items()
        if name in UPLOADS
    }
    all_features = index_by_key(
        store.feature_store(make_cleaned_tables(spark, **rows_by_table))
    )
    subset_ids = set(list(all_features)[::2])
    reordered = {
        name: [row for row in reversed(records) if row["user_id"] in subset_ids]
        for name, records in rows_by_table.items()
    }
    assert index_by_key(
        store.feature_store(make_cleaned_tables(spark, **reordered))
    ) == {user_id: all_features[user_id] for user_id in subset_ids}
