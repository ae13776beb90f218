from datetime import date, datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import table, make_input_df
from tests.comparing import assert_same_rows, column
from thinfile.operators import cleaning
from thinfile.operators.frames import build_hot_key_condition


def values(df, col_name):
    return [row[col_name] for row in df.collect()]


def test_profiles_are_deduplicated_and_dropped_only_without_id_or_income(spark):
    rows = [
        {
            "user_id": "odd",
            "age": 140,
            "segment": "student",
            "aadhaar_linked": True,
            "pan_linked": False,
        },
        {"user_id": "twice", "pan_linked": True},
        {"user_id": "twice", "pan_linked": True},
        {"user_id": "broke", "monthly_income_actual": 0.0},
        {"user_id": "unknown", "monthly_income_actual": None},
        {"user_id": None},
    ]
    cleaned_df = cleaning.clean_profiles(table(spark, "user_profiles", rows))
    assert_same_rows(
        cleaned_df.select("user_id", "kyc_completeness"),
        [("odd", 0.5), ("twice", None)],
    )


def test_amount_bucket_lower_bounds_are_inclusive(spark):
    transactions_df = make_input_df(
        spark, "upi_transactions", amount=[99.99, 100.0, 500.0, 2000.0, 10000.0]
    )
    buckets = values(cleaning.clean_transactions(transactions_df), "amount_bucket")
    assert buckets == ["micro", "small", "medium", "large", "very_large"]


def test_time_features_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        dst_gap_timestamp,
        datetime(2025, 3, 8, 5, 59),
        datetime(2025, 3, 8, 6),
        None,
    ]
    cleaned_df = cleaning.clean_transactions(
        make_input_df(session, "upi_transactions", timestamp=timestamps)
    )
    assert [
        tuple(row)
        for row in cleaned_df.select(
            "hour_of_day", "day_of_week", "is_nighttime"
        ).collect()
    ] == [
        (2, 1, True),
        (5, 7, True),
        (6, 7, False),
        (None, None, None),
    ]


def test_bills_are_classified_by_reported_days_from_due_date(spark):
    paid_bills = [
        {"days_before_after_due": days} for days in (-3.0, 0.0, 7.0, 8.0, None)
    ]
    cleaned_df = cleaning.classify_bills(
        table(spark, "bill_payments", [*paid_bills, {"payment_date": None}])
    )
    categories = values(cleaned_df, "payment_category")
    assert categories == [
        "early",
        "on_time",
        "slightly_late",
        "very_late",
        "very_late",
        "unpaid",
    ]


def test_days_late_is_derived_from_payment_and_due_dates(spark):
    rows = [
        {"payment_date": date(2025, 1, 8)},
        {"payment_date": None},
        {"due_date": None},
    ]
    assert values(
        cleaning.classify_bills(table(spark, "bill_payments", rows)), "days_late"
    ) == [-2, 999, None]


def test_running_count_never_resets_and_is_equal_within_a_month(spark):
    bills_df = make_input_df(
        spark,
        "bill_payments",
        bill_id=list("abcdef"),
        month=[None, 1, 2, 3, 4, 4],
        is_on_time=[None, True, True, False, True, True],
    )
    assert column(
        cleaning.clean_bills(bills_df), "on_time_cumsum", order="bill_id"
    ) == [None, 1, 2, 2, 4, 4]


def test_running_count_ignores_year_unless_year_aware(spark):
    bills_df = make_input_df(
        spark, "bill_payments", year=[2024, 2025], month=[12, 1], user_id=[None, None]
    )
    assert column(cleaning.clean_bills(bills_df), "on_time_cumsum", order="year") == [
        2,
        1,
    ]
    assert column(
        cleaning.clean_bills(bills_df, year_aware=True), "on_time_cumsum", order="year"
    ) == [1, 2]


@pytest.mark.parametrize("year_aware", [False, True])
def test_hot_key_plan_matches_default_running_count(spark, year_aware):
    bills_df = cleaning.classify_bills(
        table(spark, "bill_payments", generate_edge_case_tables()["bill_payments"])
    )
    is_hot_key = build_hot_key_condition(bills_df, ["user_id", "bill_type"], hot_rows=5)
    assert not bills_df.filter(~is_hot_key).isEmpty()
    assert not bills_df.filter(is_hot_key).filter("user_id IS NULL").isEmpty()
    assert_same_rows(
        cleaning.with_on_time_running_count(bills_df, year_aware, hot_rows=5),
        cleaning.with_on_time_running_count(bills_df, year_aware),
    )


def test_land_records_get_value_bucket_and_property_age(spark):
    records_df = make_input_df(
        spark,
        "land_records",
        estimated_value_inr=[0.0, -1.0, 500_000.0, 1_500_000.0, 5_000_000.0, None],
        registration_year=[None, 2000.0, 2031.0, 2030.0, 2030.0, 2030.0],
    )
    cleaned_df = cleaning.clean_land_records(records_df, as_of_year=2030)
    assert values(cleaned_df, "value_bucket") == [
        "none",
        "0-5L",
        "5-15L",
        "15-50L",
        "50L+",
        "50L+",
    ]
    assert values(cleaned_df, "property_age_years")[:3] == [0, 30, -1]


def test_malformed_log_timestamps_become_null_without_dropping_rows(spark):
    # Synthetic timestamps, deliberately malformed.
    malformed = [
        "2025-11-31T10:00:00",
        "2025-07-01T25:00:00",
        "01-07-2025 06:35:03",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    logs_df = make_input_df(
        spark,
        "device_logs",
        timestamp=["2025-07-01T06:35:03", "2025-07-01 06:35:03", *malformed],
    )
    assert (
        values(cleaning.clean_device_logs(logs_df), "timestamp")
        == [datetime(2025, 7, 1, 6, 35, 3)] * 2 + [None] * 6
    )


def test_literacy_sessions_drop_invalid_scores_and_derive_category_and_minutes(spark):
    sessions_df = make_input_df(
        spark,
        "literacy_engagement",
        quiz_score=[100, 60, 40, 0, 101, -1, None],
        time_spent_seconds=[9, 87, 0, None, 1, 1, 1],
    )
    cleaned_df = cleaning.clean_literacy(sessions_df)
    assert values(cleaned_df, "score_category") == [
        "excellent",
        "good",
        "fair",
        "needs_improvement",
    ]
    assert values(cleaned_df, "time_spent_minutes") == [0.2, 1.5, 0.0, None]
