"""Build CASE WHEN expressions from threshold and lookup mappings."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value for the first true condition, or `otherwise` if none is true."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def bucket_below(
    value: Column, upper_bounds: Mapping[Any, float], otherwise: Any
) -> Column:
    """Return the first label where `value` < its upper bound, or `otherwise` for null or unmatched values."""
    return case_when(
        ((value < bound, label) for label, bound in upper_bounds.items()), otherwise
    )


def bucket_at_most(
    value: Column, upper_bounds: Mapping[Any, float], otherwise: Any
) -> Column:
    """Return the first label where `value` <= its upper bound, or `otherwise` for null or unmatched values."""
    return case_when(
        ((value <= bound, label) for label, bound in upper_bounds.items()), otherwise
    )


def bucket_at_least(
    value: Column, lower_bounds: Mapping[Any, float], otherwise: Any
) -> Column:
    """Return the first label where `value` >= its lower bound, or `otherwise` for null or unmatched values."""
    return case_when(
        ((value >= bound, label) for label, bound in lower_bounds.items()), otherwise
    )


def lookup(key: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up `key` in `mapping` by exact match, returning `otherwise` for null or unmatched keys."""
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), otherwise
    )
