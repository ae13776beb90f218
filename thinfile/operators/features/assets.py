"""Asset and identity features from property records and borrower profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import lookup

# Score for each property value bucket.
PROPERTY_VALUE_SCORES = {
    "none": 0.0,
    "0-5L": 0.25,
    "5-15L": 0.5,
    "15-50L": 0.75,
    "50L+": 1.0,
}


def select_most_valuable_property(records: DataFrame) -> DataFrame:
    """Return the features of each borrower's most valuable property, breaking ties by lowest `record_id`.

    Remaining ties are broken by the feature values, so the result never depends on row order.
    """
    value = F.col("estimated_value_inr")
    features = F.struct(
        F.col("has_property").alias("land_ownership_flag"),
        "value_bucket",
        "ownership_score",
        "property_age_years",
        "encumbrance_flag",
    )
    sort_key = F.struct(value.isNull(), -value, "record_id", features.alias("features"))
    return (
        records.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("best"))
        .select("user_id", "best.features.*")
        .withColumn(
            "property_value_score", lookup(F.col("value_bucket"), PROPERTY_VALUE_SCORES)
        )
    )


def build_identity_features(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each borrower's identity features, plus the profile columns in `extra_cols`."""
    return profiles.select(
        "user_id",
        F.col("aadhaar_linked").alias("aadhaar_linked_flag"),
        F.col("pan_linked").alias("pan_verified_flag"),
        "bank_account_vintage_months",
        "address_stability_years",
        F.col("bank_account_vintage_months").alias("account_age_months"),
        *extra_cols,
    )
