"""Scoring policy: component definitions, segment weights, and score band and confidence thresholds."""

from dataclasses import dataclass

MAX_SCORE = 900


@dataclass(frozen=True)
class ScoreComponent:
    """One of the five sub-scores and the input features of its model."""

    name: str
    max_score: int
    features: tuple[str, ...]

    @property
    def column(self) -> str:
        return f"{self.name}_score"


# The five score components, each with its maximum score and model input features.
PAYMENT = ScoreComponent(
    "payment_discipline",
    250,
    (
        "bill_payment_timeliness_score",
        "upi_bill_regularity",
        "rent_payment_consistency",
        "utility_payment_streak",
        "merchant_diversity_index",
        "p2p_vs_merchant_ratio",
    ),
)
STABILITY = ScoreComponent(
    "financial_stability",
    250,
    (
        "income_stability_cv",
        "savings_ratio",
        "cashflow_trend",
        "expense_to_income_ratio",
        "income_diversification",
        "emergency_buffer_months",
        "seasonal_stability",
    ),
)
ASSETS = ScoreComponent(
    "asset_verification",
    150,
    (
        "land_ownership_flag",
        "property_value_score",
        "ownership_score",
        "aadhaar_linked_flag",
        "pan_verified_flag",
        "bank_account_vintage_months",
        "address_stability_years",
    ),
)
DIGITAL = ScoreComponent(
    "digital_trust",
    100,
    (
        "device_consistency_score",
        "location_stability_score",
        "app_engagement_regularity",
        "nighttime_txn_ratio",
        "account_age_months",
    ),
)
AWARENESS = ScoreComponent(
    "financial_awareness",
    150,
    (
        "overall_literacy_score",
        "credit_topic_mastery",
        "modules_completed_count",
        "time_investment_hours",
        "improvement_trajectory",
    ),
)
COMPONENTS = (PAYMENT, STABILITY, ASSETS, DIGITAL, AWARENESS)
COMPONENT_COLUMNS = tuple(component.column for component in COMPONENTS)

# Component weights per borrower segment, in the order of COMPONENTS.
SEGMENT_WEIGHTS = {
    "salaried_urban": (0.30, 0.30, 0.15, 0.10, 0.15),
    "gig_worker": (0.25, 0.35, 0.10, 0.10, 0.20),
    "rural_farmer": (0.20, 0.20, 0.30, 0.05, 0.25),
    "shg_woman": (0.25, 0.20, 0.15, 0.05, 0.35),
    "small_vendor": (0.30, 0.25, 0.15, 0.10, 0.20),
}
SEGMENTS = tuple(SEGMENT_WEIGHTS)
DEFAULT_SEGMENT = "salaried_urban"

# Component weights applied to all segments when a score is refreshed between training runs.
REFRESH_WEIGHTS = (0.27, 0.26, 0.17, 0.08, 0.22)

# Weight of the meta-model in a trained score; the segment-weighted components make up the rest.
META_MODEL_WEIGHT = 0.4

# Minimum score for each band, in descending order.
BAND_THRESHOLDS = {"Excellent": 750, "Good": 650, "Fair": 500, "Needs Improvement": 300}
LOWEST_BAND = "Insufficient Data"

# Minimum data completeness for each confidence level, in descending order.
CONFIDENCE_THRESHOLDS = {"High": 0.8, "Medium": 0.6}
LOWEST_CONFIDENCE = "Low"

# Borrowers at or above this score count as approved in portfolio metrics.
APPROVAL_THRESHOLD = BAND_THRESHOLDS["Fair"]
