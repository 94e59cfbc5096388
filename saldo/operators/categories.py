"""Keyword categorisation and manual overrides.

A line matches a keyword when its lower-cased description contains the
lower-cased keyword as a literal substring (no word boundaries, no pattern
characters); among matching keywords the one of highest priority wins.

Rules and overrides are lists that people keep, so they are collected once and
compiled into a column, in batch jobs and on streams alike.  No shuffle is added
and the ledger is never joined to the rules.  The column comes in two forms with
equal results:

* up to ``CHAIN_LIMIT`` keywords, one CASE expression of ``contains`` tests in
  descending priority (whole-stage codegen, stops at the first hit);
* above it, an Aho-Corasick automaton in an Arrow-batched pandas UDF, which
  costs one pass over each description whatever the number of keywords.  Every
  worker holds it, at about 300 bytes a keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.parsing import strip_space

UNCATEGORIZED = "Uncategorized"

# Keyword count up to which the CASE form is used.
CHAIN_LIMIT = 256

def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compile_matcher(
    text_col: str,
    entries: Sequence[tuple[int, str, str]],
    default_sql: str = "CAST(NULL AS STRING)",
    force: str | None = None,
    folded: bool = False,
) -> Column:
    """Column giving the value of the highest-priority entry whose keyword occurs
    in column ``text_col`` (case-insensitive, literal), else ``default_sql``.

    ``entries`` are ``(priority, value, keyword)``; empty keywords never match.
    ``force`` selects ``"chain"`` or ``"automaton"`` instead of the size rule;
    ``folded`` says that the text is already lower-cased.  The CASE form is
    generated as SQL text and parsed once: one expression, whatever the number
    of keywords.
    """
    usable = [(p, v, k) for p, v, k in entries if k is not None and k != ""]
    if not usable:
        return F.expr(default_sql)
    mode = force or ("chain" if len(usable) <= CHAIN_LIMIT else "automaton")
    text = f"`{text_col}`" if folded else f"lower(`{text_col}`)"
    if mode == "chain":
        # Group keywords by (priority, value); test the highest priority first.
        groups: dict[tuple[int, str], list[str]] = {}
        for p, v, k in usable:
            groups.setdefault((p, v), []).append(k)
        branches = []
        for (p, v), kws in sorted(groups.items(), key=lambda g: -g[0][0]):
            cond = " OR ".join(f"contains({text}, lower({sql_literal(k)}))" for k in dict.fromkeys(kws))
            branches.append(f"WHEN {cond} THEN {sql_literal(v)}")
        return F.expr(f"CASE {' '.join(branches)} ELSE {default_sql} END")
    low = F.col(text_col) if folded else F.lower(F.col(text_col))
    return F.coalesce(_automaton_udf(usable)(low), F.expr(default_sql))


def _automaton_udf(entries: Sequence[tuple[int, str, str]]):
    """pandas UDF: best (highest-priority) value among keywords found in each text.

    Keywords are lower-cased here with Python's Unicode rules, the same rules
    the JVM ``lower`` applies to the text.
    """
    import ahocorasick

    best: dict[str, tuple[int, str]] = {}
    for p, v, k in entries:
        key = k.lower()
        if key not in best or p > best[key][0]:
            best[key] = (p, v)
    payload = sorted(best.items())

    built: dict = {}

    def automaton():
        # Built once per deserialised function (per task), reused across batches.
        if "a" not in built:
            auto = ahocorasick.Automaton()
            for kw, pv in payload:
                auto.add_word(kw, pv)
            auto.make_automaton()
            built["a"] = auto
        return built["a"]

    @F.pandas_udf(T.StringType())
    def match(texts: pd.Series) -> pd.Series:
        auto = automaton()
        out = []
        for s in texts:
            top = None
            if s is not None:
                for _, (p, v) in auto.iter(s):
                    if top is None or p > top[0]:
                        top = (p, v)
            out.append(None if top is None else top[1])
        return pd.Series(out, dtype=object)

    return match


def _usable_overrides(overrides: DataFrame) -> DataFrame:
    return overrides.select(
        "priority",
        strip_space(F.col("substring")).alias("substring"),
        strip_space(F.col("category")).alias("category"),
    ).where((F.col("substring") != "") & (F.col("category") != ""))


def ledger_entries(rules: DataFrame, overrides: DataFrame) -> tuple[list, list]:
    """Rule and override entries, collected in one job."""
    both = rules.select(
        F.lit(True).alias("is_rule"), F.col("priority").cast("bigint"), F.col("category").alias("v"), F.col("keyword").alias("k")
    ).unionByName(
        _usable_overrides(overrides).select(
            F.lit(False).alias("is_rule"), F.col("priority").cast("bigint"), F.col("category").alias("v"), F.col("substring").alias("k")
        )
    )
    rows = both.collect()
    rule = [(int(r.priority), r.v, r.k) for r in rows if r.is_rule]
    over = [(int(r.priority), r.v, r.k) for r in rows if not r.is_rule]
    return rule, over


def rule_entries(rules: DataFrame) -> list[tuple[int, str, str]]:
    """A rules_table as (priority, category, keyword)."""
    return [(int(r.priority), r.category, r.keyword) for r in rules.select("priority", "category", "keyword").collect()]


def override_entries(overrides: DataFrame) -> list[tuple[int, str, str]]:
    """Usable overrides: both fields trimmed, blank ones dropped."""
    return [(int(r.priority), r.category, r.substring) for r in _usable_overrides(overrides).collect()]


def categorize(
    ledger: DataFrame,
    rules: DataFrame,
    text_col: str = "description",
    out_col: str = "category_rules",
    force: str | None = None,
    folded: bool = False,
    entries: list | None = None,
) -> DataFrame:
    """Add ``out_col``: the category of the highest-priority matching keyword,
    ``Uncategorized`` when none matches (empty descriptions included).
    ``entries`` may carry the rules already collected."""
    entries = rule_entries(rules) if entries is None else entries
    return ledger.withColumn(
        out_col, compile_matcher(text_col, entries, sql_literal(UNCATEGORIZED), force, folded)
    )


def apply_overrides(
    ledger: DataFrame,
    overrides: DataFrame,
    text_col: str = "description",
    base_col: str = "category_rules",
    out_col: str = "category",
    force: str | None = None,
    folded: bool = False,
    entries: list | None = None,
) -> DataFrame:
    """Add ``out_col``: the category of the highest-priority matching override,
    else ``base_col``.  With no usable override it equals ``base_col``.
    ``entries`` may carry the overrides already collected."""
    entries = override_entries(overrides) if entries is None else entries
    return ledger.withColumn(
        out_col, compile_matcher(text_col, entries, f"`{base_col}`", force, folded)
    )
