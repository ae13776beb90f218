"""Data quality rules for the six raw datasets, and table profiling reports."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.rows import explode_records
from thinfile.operators.frames import union_all
from thinfile.policy import SEGMENTS
from thinfile.session import create_small_df


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition that rows should satisfy. If `drops` is true, failing rows are dropped during cleaning."""

    name: str
    condition: str
    drops: bool = True

    def fails(self) -> Column:
        """Return whether a row fails the rule. A null condition counts as a failure."""
        return F.expr(f"({self.condition}) IS NOT TRUE")


# Primary key column of each raw dataset.
PRIMARY_KEYS = {
    "user_profiles": "user_id",
    "upi_transactions": "txn_id",
    "bill_payments": "bill_id",
    "land_records": "record_id",
    "device_logs": "log_id",
    "literacy_engagement": "engagement_id",
}

# Allowed values and ranges for each raw dataset.
VALUE_RULES = {
    "user_profiles": (
        QualityRule("valid_segment", f"segment IN {SEGMENTS}", drops=False),
        QualityRule("valid_age", "age BETWEEN 18 AND 70", drops=False),
        QualityRule("valid_income", "monthly_income_actual > 0"),
    ),
    "upi_transactions": (
        QualityRule("valid_amount", "amount > 0"),
        QualityRule("valid_type", "txn_type IN ('credit', 'debit')", drops=False),
    ),
    "bill_payments": (QualityRule("valid_amount", "bill_amount > 0"),),
    "land_records": (),
    "device_logs": (),
    "literacy_engagement": (
        QualityRule("valid_quiz_score", "quiz_score BETWEEN 0 AND 100"),
    ),
}

_OWNER_COUNT_SQL = "count_if(property_type IS DISTINCT FROM 'none')"
_PROFILE_METRICS = {
    "user_profiles": {
        "distinct_segments": "count(DISTINCT segment)",
        "default_rate": "avg(int(default_flag))",
    },
    "upi_transactions": {"distinct_users": "count(DISTINCT user_id)"},
    "bill_payments": {"distinct_bill_types": "count(DISTINCT bill_type)"},
    "land_records": {
        "owner_count": _OWNER_COUNT_SQL,
        "owner_share": f"try_divide({_OWNER_COUNT_SQL}, count(*))",
    },
    "device_logs": {"distinct_users": "count(DISTINCT user_id)"},
    "literacy_engagement": {"distinct_users": "count(DISTINCT user_id)"},
}


def get_expectations(dataset: str) -> tuple[QualityRule, ...]:
    """Return the rules tracked when a dataset is loaded: a non-null primary key check and its value rules."""
    key = PRIMARY_KEYS[dataset]
    return (QualityRule(f"valid_{key}", f"{key} IS NOT NULL"), *VALUE_RULES[dataset])


def get_validation_rules(dataset: str) -> tuple[QualityRule, ...]:
    """Return the rules a dataset must pass besides key uniqueness. Only profiles require a non-null key."""
    return (
        get_expectations(dataset)
        if dataset == "user_profiles"
        else VALUE_RULES[dataset]
    )


def passes_drop_rules(dataset: str) -> Column:
    """Return whether a raw row passes every rule with `drops=True`."""
    return F.expr(
        " AND ".join(
            f"({rule.condition})" for rule in get_expectations(dataset) if rule.drops
        )
    )


def build_expectation_report(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count passing, failing and failing-but-retained rows per dataset and rule, scanning each dataset once."""
    return union_all(
        _count_expectations(dataset, df) for dataset, df in raw_dfs.items()
    )


def _count_expectations(dataset: str, df: DataFrame) -> DataFrame:
    counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count_if(~rule.fails()).alias("pass_count"),
            F.count_if(rule.fails()).alias("fail_count"),
            F.count_if(rule.fails() & passes_drop_rules(dataset)).alias(
                "kept_fail_count"
            ),
        )
        for rule in get_expectations(dataset)
    ]
    return df.agg(F.array(*counts).alias("rules")).select(
        F.lit(dataset).alias("dataset"), F.inline("rules")
    )


def gate_violations(dataset: str, df: DataFrame) -> DataFrame:
    """Return one row of violation counts: extra rows per key for `unique_key`, and failing rows for each rule."""
    rules = get_validation_rules(dataset)
    per_key = df.groupBy(PRIMARY_KEYS[dataset]).agg(
        (F.count("*") - 1).alias("unique_key"),
        *(F.count_if(rule.fails()).alias(rule.name) for rule in rules),
    )
    return per_key.agg(
        *(F.zeroifnull(F.sum(check)).alias(check) for check in per_key.columns[1:])
    )


def dataset_profile(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return summary metrics for the raw datasets, with one row per dataset and metric."""

    def compute_metrics(dataset: str, df: DataFrame) -> DataFrame:
        metrics = {"row_count": "count(*)", **_PROFILE_METRICS[dataset]}
        wide_df = df.agg(
            *(
                F.expr(sql_expr).cast("double").alias(name)
                for name, sql_expr in metrics.items()
            )
        )
        return wide_df.select(
            explode_records(
                {"dataset": dataset, "metric": name, "value": F.col(name)}
                for name in metrics
            )
        )

    return union_all(compute_metrics(dataset, df) for dataset, df in raw_dfs.items())


def compute_table_stats(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return the row and column counts of each table. Tables that are None are reported as not present."""
    schema = "table_name string, present boolean, row_count bigint, column_count int"
    missing_rows = [
        (name, False, None, None) for name, df in tables.items() if df is None
    ]
    stats_dfs = [
        df.agg(F.count("*").alias("row_count")).withColumns(
            {
                "table_name": F.lit(name),
                "present": F.lit(True),
                "column_count": F.lit(len(df.columns)),
            }
        )
        for name, df in tables.items()
        if df is not None
    ]
    return union_all([create_small_df(spark, missing_rows, schema), *stats_dfs])


def _count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each value in each column. Columns are numbered consecutively across tables.

    All tables share one shuffle. Values are unpivoted into one `<type>_value` column per type to preserve types.
    """
    dtypes = sorted(
        {"string", *(dtype for df in tables.values() for _, dtype in df.dtypes)}
    )
    value_cols = [f"`{dtype}_value`" for dtype in dtypes]
    col_ids = itertools.count()

    def unpivot(df: DataFrame) -> DataFrame:
        stack_args = (
            ", ".join(
                [
                    str(next(col_ids)),
                    *(
                        f"`{name}`" if dtype == col_type else f"NULL::{dtype}"
                        for dtype in dtypes
                    ),
                ]
            )
            for name, col_type in df.dtypes
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (number, {', '.join(value_cols)})"
        )

    counts = (
        union_all(map(unpivot, tables.values())).groupBy("number", *value_cols).count()
    )
    is_filled = F.coalesce(
        F.col("string_value") != "",
        F.expr(" OR ".join(f"{col} IS NOT NULL" for col in value_cols)),
    )
    return counts.select(
        "number",
        "count",
        is_filled.alias("is_filled"),
        F.length("string_value").alias("length"),
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, filled count, distinct count and total text length per table and column.

    Compare these metrics before and after a load to check for data loss. Empty strings count as missing.
    """
    columns = [
        (dataset, name, dtype == "string")
        for dataset, df in tables.items()
        for name, dtype in df.dtypes
    ]
    indexed_columns = [(col_id, *column) for col_id, column in enumerate(columns)]
    metrics = {
        "row_count": F.sum("count"),
        "filled_count": F.sum(F.when(F.col("is_filled"), F.col("count"))),
        "distinct_count": F.count_if("is_filled"),
        "text_length": F.sum(F.col("length") * F.col("count")),
    }
    stats_df = (
        _count_column_values(tables)
        .groupBy("number")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return (
        create_small_df(
            spark,
            indexed_columns,
            "number int, dataset string, column_name string, is_text boolean",
        )
        .join(stats_df, "number", "left")
        .fillna(0, list(metrics))
        .withColumn("text_length", F.when(F.col("is_text"), F.col("text_length")))
        .drop("number", "is_text")
    )


def compute_user_coverage(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows and distinct users in each table. `user_count` is null for tables without `user_id`."""
    tables_without_user_id = [
        name for name, df in tables.items() if "user_id" not in df.columns
    ]
    user_dfs = [
        df.select(
            F.lit(name).alias("table_name"),
            (
                F.lit(None).cast("string").alias("user_id")
                if name in tables_without_user_id
                else "user_id"
            ),
            F.lit(1).alias("rows"),
        )
        for name, df in tables.items()
    ]
    # Zero-count placeholder rows keep empty tables in the result.
    placeholders = create_small_df(
        spark,
        [(name, None, 0) for name in tables],
        "table_name string, user_id string, rows int",
    )
    return (
        union_all([placeholders, *user_dfs])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn(
            "user_count",
            F.when(
                ~F.col("table_name").isin(tables_without_user_id), F.col("user_count")
            ),
        )
    )
