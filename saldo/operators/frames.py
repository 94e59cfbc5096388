"""Small shared helpers for grouped operators."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default grouping: one result per account.  ``keys=()`` pools all accounts.
ACCOUNT = ("account_id",)


def money_sum(c: Column) -> Column:
    """Exact decimal sum that is 0, not NULL, over an empty or all-NULL group."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def cond_sum(cond: Column, value: Column) -> Column:
    """Zero-filled sum of ``value`` over rows where ``cond`` holds."""
    return money_sum(F.when(cond, value))


def exact_mean(c: Column) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided once,
    instead of ``avg``'s decimal result rounded to six places.  NULL when the
    group holds no value."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def as_list(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_empty_columns(df, placeholder: str = r"_c\d+|Unnamed.*"):
    """Drop columns with no non-NULL value, and unnamed placeholder columns.

    One aggregate pass counts the non-NULL values of every column (partially
    aggregated, a single row reaches the driver); then a projection keeps the
    rest.  Placeholder columns are those a CSV reader names for blank headers
    (``_c3`` in Spark, ``Unnamed: 3`` elsewhere).
    """
    from pyspark.sql import functions as F

    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    keep = [
        c
        for i, c in enumerate(df.columns)
        if counts[i] > 0 and not re.fullmatch(placeholder, c)
    ]
    return df.select(*[F.col(f"`{c}`") for c in keep])
