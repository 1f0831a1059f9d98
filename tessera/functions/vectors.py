"""Conversions between ``array<double>`` columns and ML vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of


def as_doubles(c) -> Column:
    """Any numeric array (for example ``array<float>``) as ``array<double>``."""
    return F.transform(col_of(c), lambda x: x.cast("double"))


def to_vector(c) -> Column:
    return array_to_vector(as_doubles(c))


def to_array(c) -> Column:
    return vector_to_array(col_of(c), "float64")


def dot(a, b) -> Column:
    """Dot product of two equal-length numeric arrays, in double precision."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)
