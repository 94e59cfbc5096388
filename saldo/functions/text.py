"""Text keys derived from transaction descriptions.

All are built-in Spark string and regex functions (JVM-side, whole-stage
codegen).  Java's ``\\s`` and ``\\d`` are ASCII-only, so white space and digits
are made Unicode-aware: the descriptions are Polish and a few values use other
scripts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between the counterparty, title and details parts of a description.
DESCRIPTION_SEPARATOR = " | "

# Unicode white space ((?U) makes Java's \s the White_Space property; it is
# also the fastest spelling) and decimal digits.
WHITE_SPACE = r"(?U)\s"
DIGIT = r"\p{Nd}"

# Characters that split a description into merchant tokens (runs of them).
MERCHANT_SEPARATORS = r" /,*;:\-"
# First and second token of two or more characters (the scan stops there).
_TWO_LONG_TOKENS = (
    rf"(?:^|[{MERCHANT_SEPARATORS}])([^{MERCHANT_SEPARATORS}]{{2,}})"
    rf"(?:.*?[{MERCHANT_SEPARATORS}]([^{MERCHANT_SEPARATORS}]{{2,}}))?"
)
_FIRST_TOKEN = rf"^[{MERCHANT_SEPARATORS}]*([^{MERCHANT_SEPARATORS}]+)"


def build_description(*parts: Column) -> Column:
    """Join the text parts with `` | ``, skipping NULLs; ``''`` when all are NULL.

    Empty strings are kept as (empty) parts.
    """
    return F.concat_ws(DESCRIPTION_SEPARATOR, *parts)


def collapse_space(c: Column) -> Column:
    """Replace every run of (Unicode) white space by one space and trim."""
    return F.trim(F.regexp_replace(c, WHITE_SPACE + "+", " "))


def _merchant_parts(no_ids: Column) -> tuple[Column, Column, Column]:
    return (
        F.coalesce(F.regexp_extract(no_ids, _TWO_LONG_TOKENS, 1), F.lit("")),
        F.coalesce(F.regexp_extract(no_ids, _TWO_LONG_TOKENS, 2), F.lit("")),
        F.coalesce(F.regexp_extract(no_ids, _FIRST_TOKEN, 1), F.lit("")),
    )


def _without_ids(collapsed: Column) -> Column:
    return F.regexp_replace(collapsed, DIGIT + "{3,}", "")


def _merchant_choice(collapsed: Column, first_long: Column, second_long: Column, first_token: Column) -> Column:
    return F.upper(
        F.when(first_long != "", F.concat_ws(" ", first_long, F.when(second_long != "", second_long)))
        .when(first_token != "", first_token)
        .otherwise(collapsed)
    )


def extract_merchant(description: Column) -> Column:
    """A short, stable merchant name from a description.

    White space is collapsed, runs of three or more digits are deleted, and the
    rest is split into tokens on runs of space and ``/,*;:-``.  The result is
    the first two tokens with at least two characters, joined by a space, or
    the first token when none is that long, or, without any token, the
    collapsed text itself; upper-cased.  NULL gives ``''``.

    As one expression; :func:`with_merchant` computes the same with each
    intermediate evaluated once.
    """
    s = collapse_space(F.coalesce(description, F.lit("")))
    return _merchant_choice(s, *_merchant_parts(_without_ids(s)))


def with_merchant(df: DataFrame, source: str = "description", out: str = "merchant") -> DataFrame:
    """Add ``out`` = :func:`extract_merchant` of ``source``.

    The collapsed text and the token lists are staged as columns of their own
    projections, so each regular expression runs once per row.
    """
    staged = df.withColumn("_m_text", collapse_space(F.coalesce(F.col(source), F.lit(""))))
    staged = staged.withColumn("_m_no_ids", _without_ids(F.col("_m_text")))
    first_long, second_long, first_token = _merchant_parts(F.col("_m_no_ids"))
    staged = staged.withColumns({"_m_l1": first_long, "_m_l2": second_long, "_m_t1": first_token})
    return staged.withColumn(
        out, _merchant_choice(F.col("_m_text"), F.col("_m_l1"), F.col("_m_l2"), F.col("_m_t1"))
    ).drop("_m_text", "_m_no_ids", "_m_l1", "_m_l2", "_m_t1")


def normalize_description(description: Column) -> Column:
    """Grouping key for repeated payments.

    NULL becomes ``''``; then lower-case, delete every digit, collapse white
    space runs (tabs and no-break spaces included) to one space, and trim.
    """
    s = F.lower(F.coalesce(description, F.lit("")))
    s = F.regexp_replace(s, DIGIT, "")
    return collapse_space(s)
