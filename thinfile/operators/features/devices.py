"""Device, location and engagement features derived from app session logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.numeric import round_half_up, stability_score_agg

# Location spread in degrees (about 1 km) at which the location stability score drops to zero.
LOCATION_SPREAD_LIMIT = 0.01


def build_device_features(logs: DataFrame) -> DataFrame:
    """Compute each borrower's device count and 0-1 stability scores for device, location and session duration."""
    primary_device_ratio = F.count_if(~F.col("device_change_flag")) / F.count("*")
    location_spread = F.sqrt(F.var_samp("location_lat") + F.var_samp("location_lon"))
    location_stability = 1 - F.least(
        location_spread / LOCATION_SPREAD_LIMIT, F.lit(1.0)
    )
    return (
        logs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            round_half_up(primary_device_ratio, 4).alias("device_consistency_score"),
            F.count_distinct("device_id").alias("unique_devices"),
            round_half_up(location_stability, 4).alias("location_stability_score"),
            round_half_up(stability_score_agg("session_duration_seconds"), 4).alias(
                "app_engagement_regularity"
            ),
        )
    )
