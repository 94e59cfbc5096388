"""What each keyword of the category rules does, to find the useless ones.

A keyword can match lines and still decide none, because a later category wins
on all of them, or decide lines that would get the same category without it.
One pass of a keyword automaton over the descriptions finds all of that for
every rule set; only the numbers of the rules that a line touches are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.categories import UNCATEGORIZED
from saldo.operators.ledger import LINE_KEY, distinct_lines

RULE_SCHEMA = "rule_set string, priority int, keyword_pos int, category string, keyword string"

# How far a rule goes on a line that it matches.
MATCHED, WON, NEEDED = range(3)


def rule_roles(rules: Sequence[tuple[str, int, str]], touched: Sequence[int]) -> Iterator[tuple[int, int]]:
    """(rule, role) of the rules in ``touched``, those whose keywords one line holds.

    ``rules`` are (rule_set, priority, category).  In each rule set the highest
    priority wins.  A winner is needed if it alone has that priority and the next
    one down, or no rule at all, would give another category.
    """
    by_set = defaultdict(list)
    for rule in touched:
        by_set[rules[rule][0]].append(rule)
    for found in by_set.values():
        top = max(rules[r][1] for r in found)
        winners = [r for r in found if rules[r][1] == top]
        others = [r for r in found if rules[r][1] < top]
        fallback = rules[max(others, key=lambda r: rules[r][1])][2] if others else UNCATEGORIZED
        needed = len(winners) == 1 and rules[winners[0]][2] != fallback
        yield from ((r, MATCHED) for r in others)
        yield from ((r, NEEDED if needed else WON) for r in winners)


def _role_codes(listed: Sequence[tuple]) -> Callable:
    """pandas UDF: for each lower-cased text, rule number * 3 + role of every rule it touches."""
    rules = [(rule_set, priority, category) for rule_set, priority, _, category, _ in listed]
    holders = defaultdict(list)
    for number, rule in enumerate(listed):
        if rule[4]:
            holders[rule[4].lower()].append(number)

    @F.pandas_udf("array<int>")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for keyword in holders:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()

        @lru_cache(maxsize=10_000)  # many lines hold the same keywords
        def of(keywords: frozenset[str]) -> list[int]:
            return [rule * 3 + role for rule, role in rule_roles(rules, [r for k in keywords for r in holders[k]])]

        for texts in batches:
            yield texts.map(lambda text: of(frozenset(k for _, k in automaton.iter(text or ""))))

    return codes


def rule_usage(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``rules`` (a rules_table, any number of rule sets) with three counts
    of distinct ledger lines (file_name, line_no, description):

    * matched: the description contains the keyword, in any case;
    * won: and the line's category comes from this rule's priority;
    * needed: and the line would change category if this row alone were removed.

    Empty and null keywords count nothing.  Manual overrides play no part.
    """
    spark = lines.sparkSession
    listed = [tuple(r) for r in rules.select("rule_set", "priority", "keyword_pos", "category", "keyword").collect()]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(listed)], f"{RULE_SCHEMA}, rule int")
    if any(r[4] for r in listed):
        used = lines.select(*LINE_KEY, _role_codes(listed)(F.lower("description")).alias("codes"))
        codes = distinct_lines(used).select(F.explode("codes").alias("code"))
    else:  # an automaton needs a keyword
        codes = spark.createDataFrame([], "code int")
    role = F.col("code") % 3
    counts = codes.groupBy(F.expr("code div 3").cast("int").alias("rule")).agg(
        F.count("code").alias("matched"), F.count(F.when(role >= WON, 1)).alias("won"), F.count(F.when(role == NEEDED, 1)).alias("needed")
    )
    return table.join(counts, "rule", "left").na.fill(0, ["matched", "won", "needed"]).drop("rule")
