"""Typing of raw bank text: dates and Polish-formatted amounts.

Both parsers are plain Spark expressions, so they run inside whole-stage
codegen in the scan stage, and both are total: text that does not parse
becomes NULL instead of failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date layouts banks use in their exports, with the regular expression
# each whole (trimmed) text must match before it is handed to the parser.
# Day and month take one or two digits, the year exactly four.
DATE_FORMATS = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d.M.yyyy", r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
)

_WS = r"\s"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included.

    Spark's ``trim`` removes only the ASCII space character.
    """
    return F.regexp_replace(c, f"(?U)^{_WS}+|{_WS}+$", "")


def date_from_stripped(t: Column) -> Column:
    """:func:`parse_date` of text already stripped of edge white space."""
    return F.coalesce(
        *[F.when(t.rlike(rx), F.try_to_date(t, fmt)) for fmt, rx in DATE_FORMATS]
    )


def parse_date(raw: Column) -> Column:
    """Raw date text in any of the bank layouts -> ``DateType``, else NULL.

    Impossible calendar dates (``2024-02-30``) and junk (``brak``) give NULL.
    """
    return date_from_stripped(strip_space(raw))


def clean_number_text(raw: Column) -> Column:
    """Keep what a Polish amount text means numerically: ``,`` becomes ``.``,
    then everything except ASCII digits, ``.`` and ``-`` is deleted (spaces,
    no-break spaces, currency suffixes, parentheses, the U+2212 minus)."""
    return F.regexp_replace(F.translate(raw, ",", "."), r"[^0-9.\-]", "")


_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_amount(raw: Column) -> Column:
    """Raw amount text -> ``decimal(18,2)``, rounded half away from zero.

    ``-1 234,56 zł`` gives -1234.56.  Text whose cleaned form is not an
    optional leading minus followed by digits with at most one dot gives NULL,
    so ``1.234,56`` (two dots) and ``5,00-`` (trailing minus) are NULL, while
    ``(12,00)`` and a U+2212 minus lose their sign and give 12.00.
    """
    return amount_from_clean(clean_number_text(raw))


def amount_from_clean(s: Column) -> Column:
    """:func:`parse_amount` of text already passed through :func:`clean_number_text`."""
    # The third decimal place decides the rounding; a cast would round the others into it.
    point = F.instr(s, ".")
    short = F.when(point > 0, F.substring(s, F.lit(1), point + 3)).otherwise(s)
    return F.when(
        s.rlike(_NUMBER),
        F.round(short.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"),
    )


def flow_type(amount: Column) -> Column:
    """``income`` for a positive amount, otherwise ``expense`` (zero and NULL too)."""
    return F.when(amount > 0, F.lit("income")).otherwise(F.lit("expense"))
