"""Test the report and audit queries against hand-computed results for a small synthetic lender dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.building import DEFAULT_TIMESTAMP, write_tables
from tests.comparing import assert_same_rows
from thinfile.cli import QUERIES

PAYMENT = "payment_discipline_score"
AWARENESS = "financial_awareness_score"
LOW = "Needs Improvement"
LOWEST = "Insufficient Data"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def commit_timestamp(version: int) -> datetime:
    return datetime(2025, 8, 1 + version)


# User a is duplicated, c has a null default flag, and d is filtered out for having zero income.
PROFILES = rows(
    "user_id segment monthly_income_actual monthly_income_range default_flag default_probability pan_linked",
    *[("a", "gig_worker", 10_000.0, "10K-20K", False, 0.1, True)] * 2,
    ("b", "gig_worker", 9_999.0, "10K-20K", True, 0.3, False),
    ("c", None, 50_000.0, None, None, None, None),
    ("d", "gig_worker", 0.0, None, True, 0.9, True),
)
SCORES = rows(
    f"user_id segment credit_score data_completeness {PAYMENT} {AWARENESS}",
    ("a", "gig_worker", 750, 0.8, 175, 30),
    ("b", "gig_worker", 500, 0.6, 100, 20),
    ("c", None, 550, 0.4, 176, 150),
    ("d", "gig_worker", 200, 1.0, 49, 0),
)
CHANGES = rows(
    f"user_id commit_version change_type credit_score {AWARENESS}",
    ("a", 0, "insert", 400, 10),
    ("b", 0, "insert", 450, 70),
    ("gone", 0, "insert", 700, 60),
    ("a", 8, "update_preimage", 400, 10),
    *[("a", 8, "update_postimage", 420, 25)] * 2,
    ("gone", 9, "delete", 700, 60),
)
LENDER_TABLES = {
    "user_profiles": [{**profile, "aadhaar_linked": True} for profile in PROFILES],
    "issued_scores": SCORES,
    "score_changes": [
        {**change, "commit_timestamp": commit_timestamp(change["commit_version"])}
        for change in CHANGES
    ],
    "upi_transactions": rows("user_id", ("a",), ("a",), (None,)),
    "bill_payments": rows("bill_type", ("gas",), ("Gas",), (None,)),
    "land_records": rows("property_type", ("none",), ("house",), (None,), ("None",)),
    "device_logs": [],
    "literacy_engagement": rows(
        "user_id quiz_score completion_flag",
        ("a", 80, True),
        ("a", 101, True),
        ("b", 0, False),
    ),
    "lesson_modules": [{"topic": "credit", "quiz": [{"answer": 0}, {"answer": 1}]}],
    "quiz_sheets": rows(
        "sheet_id user_id answers time_spent_seconds",
        *[(1, "a", [0, 0], 3000)] * 2,
        (2, "x", [0], 1),
    ),
    "model_predictions": rows(
        "user_id model_version probability",
        ("a", 1, 0.5),
        ("b", 1, 0.5),
        ("a", 2, 0.9),
        ("b", 2, 0.2),
        ("c", 2, 0.1),
    ),
}

# Expected rows by query name. For "name: SQL" keys, the SQL is applied to the query result before comparing.
EXPECTED = {
    "dataset_profile": [
        ("user_profiles", "row_count", 5.0),
        ("user_profiles", "distinct_segments", 1.0),
        ("user_profiles", "default_rate", 0.5),
        ("upi_transactions", "row_count", 3.0),
        ("upi_transactions", "distinct_users", 1.0),
        ("bill_payments", "row_count", 3.0),
        ("bill_payments", "distinct_bill_types", 2.0),
        ("land_records", "row_count", 4.0),
        ("land_records", "owner_count", 3.0),
        ("land_records", "owner_share", 0.75),
        ("device_logs", "row_count", 0.0),
        ("device_logs", "distinct_users", 0.0),
        ("literacy_engagement", "row_count", 3.0),
        ("literacy_engagement", "distinct_users", 2.0),
    ],
    "income_range_audit": [
        ("a", "10K-20K", "10K-20K", True),
        ("b", "10K-20K", "5K-10K", False),
        ("c", None, "50K+", None),
    ],
    "component_breakdown: SELECT user_id, score_pct, tier FROM {result} WHERE component = 'payment_discipline'": [
        ("a", 70.0, "amber"),
        ("b", 40.0, "red"),
        ("c", 70.4, "green"),
        ("d", 19.6, "red"),
    ],
    # For user a, the asset and awareness components tie at 20% of their maximum scores.
    "borrower_report_cards: SELECT * EXCEPT (name, occupation, state) FROM {result}": [
        ("a", 750, "Excellent", "High", "asset_verification", 400, 350),
        ("b", 500, "Fair", "Medium", "financial_awareness", 450, 50),
        ("c", 550, "Fair", "Low", "asset_verification", None, None),
    ],
    "literacy_ablation": [(2, 0.5, 1.0, 0.5, "significant")],
    # Awareness = 0.375 * (65 + 50) + 5 + 2.25 + 22.5 * 0.7; credit score = 170.1 + 112.32 + 30.6 + 46.8 + 87.12.
    "quiz_to_score": [("a", 1, 0, 750, 66, 447, -303, LOW)],
    "changed_users: SELECT user_id, credit_score, last_changed_version FROM {result}": [
        ("a", 750, 8)
    ],
    "version_history": [
        (0, commit_timestamp(0), "WRITE", 3, 0, 0),
        (8, commit_timestamp(8), "MERGE", 0, 1, 0),
        (9, commit_timestamp(9), "DELETE", 0, 0, 1),
    ],
    "score_journey": [
        ("a", 0, commit_timestamp(0), 1, 400, 10, None, None),
        ("a", 8, commit_timestamp(8), 2, 420, 25, 20, 15),
        ("b", 0, commit_timestamp(0), 1, 450, 70, None, None),
        ("gone", 0, commit_timestamp(0), 1, 700, 60, None, None),
    ],
    "change_activity": [
        ("module_completed", 1, DEFAULT_TIMESTAMP),
        ("score_recalculated", 1, commit_timestamp(8)),
        ("recommendation_generated", 2, commit_timestamp(8)),
        ("portfolio_refreshed", 3, commit_timestamp(9)),
    ],
    "band_migration": [
        (LOW, "Excellent", 1, 0.5, 350.0),
        (LOW, "Fair", 1, 0.5, 50.0),
        ("Good", "Unscored", 1, 1.0, None),
        ("Unscored", "Fair", 1, 0.5, None),
        ("Unscored", LOWEST, 1, 0.5, None),
    ],
    "segment_portfolio": [
        ("gig_worker", 2, 10_000.0, 0.2, 1, 0.75, None, None, 0.5),
        (None, 1, 50_000.0, None, None, None, None, None, None),
    ],
    "segment_band_crosstab": [
        ("gig_worker", "Excellent", 1),
        ("gig_worker", "Fair", 1),
        ("gig_worker", LOWEST, 1),
        (None, "Fair", 1),
    ],
    "band_distribution": [
        ("Excellent", 1, 750.0, 750, 750),
        ("Fair", 2, 525.0, 500, 550),
        (LOWEST, 1, 200.0, 200, 200),
    ],
    "score_statistics: SELECT * FROM {result} WHERE score_name IN ('credit_score', 'digital_trust_score')": [
        ("credit_score", 500.0, 200, 750, math.sqrt((250**2 + 50**2 + 300**2) / 3)),
        ("digital_trust_score", 65.0, 65, 65, 0.0),
    ],
    "component_averages: SELECT avg_score FROM {result}": [
        (125.0,),
        (120.0,),
        (30.0,),
        (65.0,),
        (50.0,),
    ],
    "band_default_rate": [("Excellent", 1, 0, 0.0, 0.1), ("Fair", 2, 1, 1.0, 0.3)],
    "component_separation": [
        ("payment_discipline", 175.0, 100.0, 75.0),
        ("financial_stability", 120.0, 120.0, 0.0),
        ("asset_verification", 30.0, 30.0, 0.0),
        ("digital_trust", 65.0, 65.0, 0.0),
        ("financial_awareness", 30.0, 20.0, 10.0),
    ],
    "approval_curve: SELECT * FROM {result} WHERE cutoff IN (500, 525, 750, 775)": [
        (500, 3, 100.0, 50.0, 0.0),
        (525, 2, 200 / 3, 0.0, -50.0),
        (750, 1, 100 / 3, 0.0, -50.0),
        (775, 0, 0.0, 0.0, -50.0),
    ],
    "portfolio_kpis": [(3, 600.0, 100.0, 50.0, 100 / 3, 2, 200 / 3, 0.0, -50.0)],
    "literacy_default_effect": [
        ("gig_worker", 1, 1, 0, 0.0, 0.5),
        ("gig_worker", 0, 1, 1, 1.0, 0.5),
        (None, 0, 1, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently, since a single query leaves most cores idle."""
    input_dir = write_tables(tmp_path_factory.mktemp("lender"), LENDER_TABLES)

    def run_query(case: str) -> list:
        query_name, _, select_sql = case.partition(": ")
        result_df = QUERIES[query_name](spark, input_dir)
        return (
            spark.sql(select_sql, result=result_df) if select_sql else result_df
        ).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_query, case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
