"""Inputs shared by the jobs: the tables of a data folder and the ledger plan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.ledger import build_ledger, lines_of_period
from saldo.session import read_table
from saldo.sources.rules import overrides_table, rules_for

STANDARD_RULES = "standard"
# The tables that a ledger is made from.
LEDGER_TABLES = ("statement_lines", "rule_documents", "manual_overrides")
# Lines loaded from this instant on are new to a ledger or model kept from before.
MERGE_CUTOFF = "2025-01-01 00:00:00"


def ledger_plan(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = STANDARD_RULES,
    keep_rule_category: bool = False,
    loads: Callable[[Column], Column] | None = None,
    whole_lines: bool = False,
    period: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Lazy ledger over ``statement_lines``: rule set ``rule_set``, then overrides.

    ``loads`` chooses lines by their load time, ``period`` by their ``date``,
    ``year`` and ``month``.  ``whole_lines`` says that most columns of most lines
    are wanted (see :func:`build_ledger`).
    """
    lines = read_table(spark, data_dir, "statement_lines")
    if loads:
        # Compared as the column's own type (wall-clock, no time zone), so that a
        # cut-off does not move with the session's time zone.
        lines = lines.where(loads(F.col("loaded_at")))
    if period:
        lines = lines_of_period(lines, period)
    rules = rules_for(read_table(spark, data_dir, "rule_documents"), rule_set)
    overrides = overrides_table(read_table(spark, data_dir, "manual_overrides"))
    return build_ledger(lines, rules, overrides, keep_rule_category=keep_rule_category, whole_lines=whole_lines)


# ---------------------------------------------------------------------------
# The ledger stated in DuckDB SQL over the raw tables, used to test the Spark
# plans: ``LEDGER_SQL`` is a WITH-list ending in a ``ledger`` relation (plus
# ``typed`` before categories and ``rules``); report SQL appends its SELECT.
# ---------------------------------------------------------------------------

# White space as Java's Unicode-aware \s sees it (RE2's \s is ASCII only).
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_strip(x: str) -> str:
    """DuckDB text: edge white space removed."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_date(x: str) -> str:
    """DuckDB text: a raw date in the bank layouts, else NULL."""
    t = sql_strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%m-%Y')::DATE END)"
    )


def sql_amount(x: str) -> str:
    """DuckDB text: a raw Polish amount as decimal(18,2), else NULL."""
    s = f"regexp_replace(replace({x}, ',', '.'), '[^0-9.\\-]', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(round(TRY_CAST(regexp_replace({s}, '([.][0-9]{{3}})[0-9]+$', '\\1') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)"
    )


def sql_merchant(x: str) -> str:
    """DuckDB text: the merchant name of a description."""
    s = f"trim(regexp_replace(coalesce({x}, ''), '{_WS}+', ' ', 'g'))"
    nonum = f"regexp_replace({s}, '\\p{{Nd}}{{3,}}', '', 'g')"
    toks = f"list_filter(regexp_split_to_array({nonum}, '[ /,*;:\\-]+'), lambda x: x <> '')"
    longt = f"list_filter({toks}, lambda x: length(x) >= 2)"
    return (
        f"upper(CASE WHEN len({toks}) = 0 THEN {s} WHEN len({longt}) = 0 THEN {toks}[1] "
        f"ELSE array_to_string({longt}[1:2], ' ') END)"
    )


def sql_desc_norm(x: str) -> str:
    """DuckDB text: the recurring-payment key of a description."""
    s = f"regexp_replace(lower(coalesce({x}, '')), '\\p{{Nd}}', '', 'g')"
    return f"trim(regexp_replace({s}, '{_WS}+', ' ', 'g'))"


def sql_position(file_name: str, line_no: str) -> str:
    """DuckDB text: a line's position in its file in account order."""
    return f"(CASE WHEN starts_with({file_name}, 'rvb/') THEN -{line_no} ELSE {line_no} END)"


RULES_SQL = """
rule_keys AS (
  SELECT rule_set, document, unnest(range(1, len(json_keys(document)) + 1)) AS priority FROM rule_documents
),
rule_lists AS (
  SELECT rule_set, CAST(priority AS INTEGER) AS priority, json_keys(document)[priority] AS category,
         CAST(json_extract(document, '$."' || json_keys(document)[priority] || '"') AS VARCHAR[]) AS kws
  FROM rule_keys
),
rules AS (
  SELECT rule_set, priority, category,
         CAST(unnest(range(1, len(kws) + 1)) AS INTEGER) AS keyword_pos, unnest(kws) AS keyword
  FROM rule_lists
)"""

LEDGER_SQL = f"""WITH {RULES_SQL},
lines AS (
  SELECT * FROM statement_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) = 1
),
typed AS (
  SELECT account_id, file_name, line_no,
         {sql_date('data_transakcji')} AS date,
         {sql_date('data_ksiegowania')} AS posting_date,
         concat_ws(' | ', dane_kontrahenta, tytul, szczegoly) AS description,
         {sql_amount('kwota_transakcji')} AS amount,
         {sql_amount('saldo_po_transakcji')} AS balance,
         waluta AS currency
  FROM lines
),
rule_hits AS (
  SELECT t.file_name, t.line_no, max_by(r.category, r.priority) AS category_rules
  FROM typed t JOIN rules r
    ON r.rule_set = 'standard' AND r.keyword <> '' AND contains(lower(t.description), lower(r.keyword))
  GROUP BY t.file_name, t.line_no
),
overrides AS (
  SELECT line_no AS priority, {sql_strip('substring')} AS substring, {sql_strip('category')} AS category
  FROM manual_overrides WHERE substring IS NOT NULL AND category IS NOT NULL
),
override_hits AS (
  SELECT t.file_name, t.line_no, max_by(o.category, o.priority) AS category
  FROM typed t JOIN overrides o
    ON o.substring <> '' AND o.category <> '' AND contains(lower(t.description), lower(o.substring))
  GROUP BY t.file_name, t.line_no
),
ledger AS (
  SELECT t.account_id, t.file_name, t.line_no, t.date, t.posting_date, t.description,
         {sql_merchant('t.description')} AS merchant,
         t.amount, t.balance, t.currency,
         CASE WHEN t.amount > 0 THEN 'income' ELSE 'expense' END AS type,
         CAST(year(t.date) AS INTEGER) AS year,
         CAST(date_trunc('month', t.date) AS DATE) AS month,
         coalesce(o.category, r.category_rules, 'Uncategorized') AS category,
         coalesce(r.category_rules, 'Uncategorized') AS category_rules,
         coalesce(t.date, DATE '9999-12-31') AS ord_date,
         {sql_position('t.file_name', 't.line_no')} AS ord_pos
  FROM typed t
  LEFT JOIN rule_hits r USING (file_name, line_no)
  LEFT JOIN override_hits o USING (file_name, line_no)
)"""

BUILD_LEDGER_SQL = LEDGER_SQL + """
SELECT account_id, file_name, line_no, date, posting_date, description, merchant, amount, balance,
       currency, type, year, month, category FROM ledger"""
