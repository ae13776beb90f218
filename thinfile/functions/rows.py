"""Expressions for generating output rows and audit columns."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per record. Each record maps output column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def audit_timestamp(now: datetime | None = None) -> Column:
    """Return a `timestamp_ntz` audit column set to `now`, defaulting to the query start time."""
    return (
        F.localtimestamp()
        if now is None
        else F.lit(now.isoformat()).cast("timestamp_ntz")
    )
