"""Expressions for embeddings stored as numeric arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Return whether `vector` is a nonzero vector with exactly `dimension` finite, non-null elements."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null rather than false if the value is absent and any element is null.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_valid = (
        (F.size(vector) == dimension)
        & has_no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return F.coalesce(is_valid, F.lit(False))
