"""What each keyword does, on small made-up lines, against a trial without it."""

from __future__ import annotations

from builders import lines, rule_docs
from saldo.operators.ledger import typed_lines
from saldo.operators.rule_usage import rule_usage
from saldo.sources.rules import rules_table

RULES = {"Food": ["shop", "SHOP", "", "bread"], "Fun": ["cinema"], "Food again": ["cinema bar"], "Uncategorized": ["fee"]}
TEXTS = ["corner Shop", "shop bread", "bread", "cinema", "cinema bar", "fee", "nothing", None]


def category(text: str, rules: list[tuple[int, str, str]]) -> str:
    found = [(priority, name) for priority, name, keyword in rules if keyword and keyword.lower() in text.lower()]
    return max(found)[1] if found else "Uncategorized"


def test_counts_equal_a_trial_without_each_rule(spark):
    import json

    table = rules_table(rule_docs(spark, {"standard": json.dumps(RULES), "empty": '{"None": [""]}'}))
    typed = typed_lines(lines(spark, [{"counterparty": t, "line_no": i} for i, t in enumerate(TEXTS)] * 2))  # each delivered twice
    got = {(r.rule_set, r.priority, r.keyword_pos): (r.matched, r.won, r.needed) for r in rule_usage(typed, table).collect()}
    flat = [(i, name, k) for i, (name, keywords) in enumerate(RULES.items(), 1) for k in keywords]
    places = [(i, j) for i, keywords in enumerate(RULES.values(), 1) for j in range(1, len(keywords) + 1)]
    want = {("empty", 1, 1): (0, 0, 0)}
    for n, ((priority, name, keyword), place) in enumerate(zip(flat, places)):
        matched = [t or "" for t in TEXTS if keyword and keyword.lower() in (t or "").lower()]
        without = flat[:n] + flat[n + 1:]
        want["standard", *place] = (
            len(matched),
            sum(category(t, flat) == name for t in matched),
            sum(category(t, flat) != category(t, without) for t in matched),
        )
    assert got == want


def test_no_rules_and_no_lines(spark):
    none = rules_table(rule_docs(spark, {"standard": "{}"}))
    assert rule_usage(typed_lines(lines(spark, [{}])), none).count() == 0
    one = rules_table(rule_docs(spark, {"standard": '{"Fun": ["cinema"]}'}))
    assert [tuple(r)[-3:] for r in rule_usage(typed_lines(lines(spark, [])), one).collect()] == [(0, 0, 0)]
