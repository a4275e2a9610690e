"""Array checks for feature vectors, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(arr: Column) -> Column:
    """True when no element is null, NaN or infinite."""
    return ~F.exists(arr, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def vector_problem(arr: Column, width: int) -> Column:
    """Why a vector is unusable ('null_features', 'bad_length', 'non_finite'), or null if usable."""
    return (
        F.when(arr.isNull(), F.lit("null_features"))
        .when(F.size(arr) != width, F.lit("bad_length"))
        .when(~all_finite(arr), F.lit("non_finite"))
    )


def usable_vector(arr: Column, width: int) -> Column:
    """Non-null, exactly ``width`` values, all finite."""
    return vector_problem(arr, width).isNull()
