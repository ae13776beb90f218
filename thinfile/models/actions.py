"""Recommend the actions that would increase each borrower's score the most."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.numeric import round_to_int, sigmoid
from thinfile.functions.scores import segment_multiplier
from thinfile.models.components import ComponentModels, repayment_log_odds


@dataclass(frozen=True)
class Action:
    """A borrower action that increases one feature by `step`, capped at `goal`."""

    name: str
    component: policy.ScoreComponent
    feature: str
    step: float
    goal: float


# Actions that a borrower can complete within a few months.
ACTIONS = (
    Action(
        "pay_bills_on_time", policy.PAYMENT, "bill_payment_timeliness_score", 0.2, 1
    ),
    Action(
        "keep_up_a_utility_account", policy.PAYMENT, "utility_payment_streak", 3, 12
    ),
    Action("save_more_of_income", policy.STABILITY, "savings_ratio", 0.1, 0.15),
    Action(
        "build_an_emergency_buffer", policy.STABILITY, "emergency_buffer_months", 1, 3
    ),
    Action("link_national_id", policy.ASSETS, "aadhaar_linked_flag", 1, 1),
    Action("link_tax_id", policy.ASSETS, "pan_verified_flag", 1, 1),
    Action("complete_lessons", policy.AWARENESS, "modules_completed_count", 3, 6),
    Action("study_credit_topics", policy.AWARENESS, "credit_topic_mastery", 20, 80),
)


def improvement_actions(
    features: DataFrame,
    models: ComponentModels,
    k: int = 3,
    actions: Sequence[Action] = ACTIONS,
) -> DataFrame:
    """Return each borrower's top `k` actions by `weighted_score_gain`, evaluating each action independently.

    The gain is in points of the segment-weighted score, which makes up 60% of the credit score. The component
    models capture correlation with repayment, not causation. Actions with no positive gain are excluded.
    """

    def score_action(action: Action) -> Column:
        component = action.component
        coefficient = float(
            models[component].coefficients[component.features.index(action.feature)]
        )
        gap_to_goal = action.goal - F.col(action.feature).cast("double")
        log_odds_delta = F.when(
            gap_to_goal > 0, F.least(gap_to_goal, F.lit(action.step)) * coefficient
        )
        probability_gain = sigmoid(F.col(component.name) + log_odds_delta) - sigmoid(
            F.col(component.name)
        )
        score_gain = round_to_int(
            probability_gain * component.max_score * segment_multiplier(component)
        )
        name_cols = (
            F.lit(action.name).alias("action"),
            F.lit(component.name).alias("component"),
        )
        return F.struct((-score_gain).alias("order"), *name_cols)

    log_odds = {
        component.name: repayment_log_odds(component, model)
        for component, model in models.items()
    }
    actions_with_gain = F.filter(
        F.array(*map(score_action, actions)), lambda entry: entry["order"] < 0
    )
    return (
        features.withColumns(log_odds)
        .select(
            "user_id",
            F.posexplode(F.slice(F.sort_array(actions_with_gain), 1, k)).alias(
                "position", "entry"
            ),
        )
        .select(
            "user_id",
            (F.col("position") + 1).alias("action_rank"),
            "entry.action",
            "entry.component",
            (-F.col("entry.order")).alias("weighted_score_gain"),
        )
    )
