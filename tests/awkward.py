"""Small synthetic tables that cover the edge cases allowed in the input data.

They include boundary values, frequent nulls in nullable columns, duplicate rows and ids, and malformed strings.
Every activity table is skewed, with one borrower accounting for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from thinfile.policy import COMPONENTS, SEGMENTS

USER_IDS = [f"U{number:02d}" for number in range(40)] + ["", "ü", "\U0001f600"]
SEGMENT_VALUES = [*SEGMENTS, "", "Gig_Worker", " shg_woman"]
TEXTS = [
    "",
    " ",
    "Shop",
    "shop",
    "shop ",
    'say "hi", ok',
    "back\\",
    "café",
    "café",
    "दुकान",
    "a\nb",
]
COMPONENT_PERCENTAGES = [0, 19, 20, 39, 40, 70, 71, 100]
MODULES = ["LIT_001", "LIT_002", "LIT_003", "LIT_004", "LIT_005"]
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    *(
        datetime(2025, month, 6, hour, 59)
        for month in (7, 8, 10, 11)
        for hour in (0, 5, 6)
    ),
    *(
        datetime(2025, 11, 20) + timedelta(days=days)
        for days in (0, 1, 3, 6, 11, 12, 30)
    ),
]
MESSAGES = [
    "",
    "  ",
    "What is my SCORE?",
    "how to improve my rating",
    "a better credit",
    "slow cibil",
    "teach me EMI",
    "explain budget",
    "tell me about upi",
    "what is a rate",
    "what  is this",
    "learn\n",
    "menu \U0001f64f",
    "update {x} 100%",
    "नमस्ते",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def make_row(**choices) -> dict:
        return {
            name: None if rng.random() < 0.12 else rng.choice(values)
            for name, values in choices.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 6)
        return rng.sample(rows, len(rows))

    def make_activity_rows(count: int, id_col: str, **choices) -> list[dict]:
        skewed_user_ids = USER_IDS[3:] + ["stranger"] + ["U05"] * 20
        ids = [f"id{number}" for number in range(count)]
        return add_duplicates(
            [
                make_row(**{id_col: ids}, user_id=skewed_user_ids, **choices)
                for _ in range(count)
            ]
        )

    def make_score_row(user_id: str) -> dict:
        return {
            "user_id": user_id,
            "credit_score": rng.choice(
                [0, 299, 300, 499, 500, 549, 550, 649, 650, 749, 750, 900]
            ),
            **{
                component.column: component.max_score
                * rng.choice(COMPONENT_PERCENTAGES)
                // 100
                for component in COMPONENTS
            },
            "data_completeness": rng.choice([0.0, 0.4, 0.6, 0.8, 1.0]),
            **make_row(segment=SEGMENT_VALUES),
        }

    def make_embedding() -> list | None:
        valid = [rng.gauss(0, 1) for _ in range(32)]
        return rng.choice(
            [valid] * 12 + [None, [], valid[:31], [0.0] * 32, [*valid[:31], None]]
        )

    def make_module(module_id: str, chunk_count: int, question_count: int) -> dict:
        chunk_texts = [
            "One. Two. Three.",
            "No full stop",
            "Ends twice..",
            ".",
            "A.\t spaced  . B",
            "%s {q}.",
            "",
        ]
        options = [[], ["a", None], ['"q"', "₹"]]
        return {
            "module_id": module_id,
            **make_row(title=TEXTS, topic=["credit", "savings"], difficulty=[1, 5]),
            "chunks": [
                {**make_row(text=chunk_texts), "embedding": make_embedding()}
                for _ in range(chunk_count)
            ],
            "quiz": [
                make_row(question=TEXTS, options=options, answer=[0, 0, 0, 1])
                for _ in range(question_count)
            ],
        }

    modules = [
        make_module(*spec)
        for spec in zip(MODULES, (110, 8, 0, 4, 0), (3, 5, 1, 0, 0), strict=True)
    ]
    modules[1]["chunks"] += [None, *modules[0]["chunks"][:40]]
    modules[1]["quiz"][4] = None
    modules[4].update(chunks=None, quiz=None)
    flags = [True, False]
    dates = [date(2025, 1, 10), date(2025, 1, 3), date(2025, 2, 1)]
    return {
        "user_profiles": add_duplicates(
            [
                {
                    "user_id": user_id,
                    **make_row(
                        name=TEXTS,
                        age=[17, 18, 70, 71],
                        segment=SEGMENT_VALUES,
                        monthly_income_range=["5K-10K", "10K-20K", "20k-50k", "50K+"],
                        monthly_income_actual=[
                            0.0,
                            0.5,
                            9999.99,
                            10000.0,
                            20000.0,
                            25000.0,
                            49999.5,
                            50000.0,
                        ],
                        aadhaar_linked=flags,
                        pan_linked=flags,
                        bank_account_vintage_months=[0, 7, 120],
                        address_stability_years=[0.5, 2.2, 10.1],
                        savings_ratio=[0.15, 0.16],
                        bill_payment_timeliness=[0.85, 0.9],
                        income_cv=[0.5, 0.6],
                        nighttime_txn_ratio=[0.15, 0.2],
                        default_flag=flags,
                        default_probability=[0.0101, 0.2, 0.3336],
                    ),
                }
                for user_id in [None, *USER_IDS[1:]]
            ]
        ),
        "upi_transactions": make_activity_rows(
            500,
            "txn_id",
            amount=[-1.0, 0.0, 0.01, 0.125, 0.1, 99.99, 100.0, 500.0, 2000.0, 10000.0],
            merchant_name=TEXTS,
            merchant_category=["income", "food", "fuel", ""],
            txn_type=["credit", "credit", "debit", "debit", "CREDIT", "reversal"],
            timestamp=TIMES,
            is_p2p=flags,
        ),
        "bill_payments": make_activity_rows(
            700,
            "bill_id",
            bill_type=[
                "electricity",
                "electricity",
                "water",
                "gas",
                "rent",
                "rent",
                "Rent",
                " gas",
                "dth",
            ],
            bill_amount=[0.0, 0.3, 450.5, 450.5, 1200.0, 8000.0],
            due_date=dates,
            payment_date=dates,
            days_before_after_due=[-3.0, -2.5, 0.0, 0.5, 7.0, 8.0],
            is_on_time=[True] * 5 + [False],
            month=[0, 1, 1, 2, 3, 11, 12, 12, 13],
            year=[2024, 2025, 2025],
        ),
        "land_records": make_activity_rows(
            90,
            "record_id",
            property_type=["house", "none", "None"],
            ownership_status=["owned", "joint", "family", "leased", "Owned"],
            estimated_value_inr=[-1.0, 0.0, 499999.0, 500000.0, 1500000.0, 5000000.0],
            registration_year=[2000.0, 2031.0],
            encumbrance_flag=flags,
        ),
        "device_logs": make_activity_rows(
            160,
            "log_id",
            timestamp=[
                "2025-07-01T06:35:03",
                "2024-02-29 23:59:59",
                "2025-02-29T00:00:00",
                "2025-07-01T24:00:00",
                "2025-07-01T06:35:60",
                "2025-07-01T06:35:03Z",
                "2025-07-01T06:35:03\n",
                " 2025-07-01T06:35:03",
                "2025-7-1T06:35:03",
                "2025-07-01",
                "01/07/2025 06:35",
                "",
            ],
            device_id=["a", "b", ""],
            device_change_flag=flags,
            location_lat=[18.5, 18.501, 18.507],
            location_lon=[73.2, 73.203],
            session_duration_seconds=[-1, 0, 200, 300, 2**31 - 1],
        ),
        "literacy_engagement": make_activity_rows(
            260,
            "engagement_id",
            module_id=[*MODULES, "nope"],
            topic_category=["credit", "loans", "interest_rates", "savings", "Credit"],
            quiz_score=[-1, 0, 39, 40, 50, 60, 61, 80, 100, 101],
            completion_flag=flags,
            time_spent_seconds=[-9, 0, 9, 18, 1854, 40000],
            attempts=[1, 2, 3],
            session_timestamp=TIMES,
        ),
        "lesson_modules": modules,
        "quiz_sheets": add_duplicates(
            [
                {
                    "sheet_id": sheet_id,
                    **make_row(
                        user_id=USER_IDS,
                        module_id=[*MODULES, "lit_001"],
                        answers=[
                            [],
                            [0],
                            [0, 0, 0],
                            [0, None, 0, 0, 0],
                            [0] * 9,
                            [1, 7, 0],
                            [None] * 5,
                        ],
                        time_spent_seconds=[60, 9000],
                    ),
                }
                for sheet_id in range(120)
            ]
        ),
        "utterances": add_duplicates(
            [
                {
                    "utterance_id": utterance_id,
                    "received_at": rng.choice(TIMES),
                    "embedding": make_embedding(),
                    **make_row(
                        text=MESSAGES,
                        english_text=MESSAGES + [None] * 15,
                        language_code=["en", "hi", "or", "bn", "ur", "ml", "HI", ""],
                        literacy_level=["low", "medium", "high", "High"],
                    ),
                }
                for utterance_id in range(120)
            ]
        ),
        "issued_scores": [
            {**make_score_row(user_id), "score_timestamp": rng.choice(TIMES)}
            for user_id in USER_IDS[:30] + USER_IDS[34:]
        ],
        "score_changes": add_duplicates(
            [
                {
                    **make_score_row(user_id),
                    "change_type": change_type,
                    "commit_version": version,
                    "commit_timestamp": rng.choice(TIMES),
                }
                for version, change_types in enumerate(
                    [["insert"], ["delete"], ["update_preimage"], ["delete", "insert"]]
                    + [["delete", "insert", "update_preimage", "update_postimage"]] * 6
                )
                for user_id in USER_IDS[2:]
                for change_type in change_types
                if rng.random() < 0.3
            ]
        ),
        "model_predictions": add_duplicates(
            [
                {
                    "user_id": user_id,
                    "experiment": experiment,
                    "model_name": name,
                    "model_version": version,
                    **make_row(probability=[0.0, 0.005, 0.015, 0.5, 0.565, 0.8, 1.0]),
                }
                for experiment, name, version, user_ids in [
                    ("meta", "meta", 1, USER_IDS[:35]),
                    ("meta", "meta", 2, USER_IDS[4:]),
                    ("meta", "Meta", 2, USER_IDS),
                    ("components", "digital_trust", 1, ["stranger"]),
                    ("components", "digital_trust", 3, USER_IDS[7:8]),
                ]
                for user_id in user_ids
            ]
        ),
    }
