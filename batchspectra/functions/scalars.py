"""Column expressions for missing values, schema conformance and the holdout split."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null and non-finite values with 0."""
    return finite_or_null(value).otherwise(0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the names, types and order of ``schema``."""
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return df.selectExpr(*casts)


def is_holdout(
    sample_id: Column | str = "id", seed: int = 1, n_buckets: int = 5
) -> Column:
    """Assign about one in ``n_buckets`` ids to the holdout set by the MD5 hash of ``seed:id``.

    The split is deterministic and independent of other rows, row order and partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(sample_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_buckets == 0
