"""Keyword rules and overrides: precedence, literal matching, both matchers."""

from __future__ import annotations

import json

import pytest

from builders import lines, overrides, rule_docs
from saldo.operators.categories import apply_overrides, categorize
from saldo.operators.ledger import build_ledger
from saldo.sources.rules import overrides_table, rules_for, rules_table

# Made-up rule set: later categories win; note the keyword with a leading
# space, the empty keyword, the '*' keyword and the upper-case keyword.
RULES = json.dumps(
    {
        "Groceries": ["mlynek", "wrobelek"],
        "Restaurants": ["turbodania", "rowerek food"],
        "Transport": ["turbo", "rowerek", " przejazd"],
        "Rent": ["rent", ""],
        "Shopping": ["*shop", "KRAMIK", "o'neil\\x"],
    }
)

CASES = [
    ("MLYNEK SOPOT", "Groceries"),
    ("TURBODANIA 771", "Transport"),
    ("PARENT CLUB", "Rent"),
    ("komunikacja przejazd", "Transport"),
    ("przejazd miesięczny", "Uncategorized"),
    ("PAYPAL *SHOPRO", "Shopping"),
    ("paypal shopro", "Uncategorized"),
    ("kramik 123", "Shopping"),
    ("O'NEIL\\X 1", "Shopping"),
    ("", "Uncategorized"),
]


@pytest.mark.parametrize("force", ["chain", "automaton"])
def test_rules_last_match_wins(spark, force):
    docs = rule_docs(spark, {"standard": RULES})
    df = spark.createDataFrame([(d,) for d, _ in CASES], "description string")
    got = {r.description: r.category_rules for r in categorize(df, rules_for(docs, "standard"), force=force).collect()}
    assert [got[d] for d, _ in CASES] == [c for _, c in CASES]


def test_rules_table_positions(spark):
    docs = rule_docs(spark, {"standard": RULES})
    rows = rules_table(docs).orderBy("priority", "keyword_pos").collect()
    assert [(r.priority, r.category, r.keyword_pos, r.keyword) for r in rows][:3] == [
        (1, "Groceries", 1, "mlynek"),
        (1, "Groceries", 2, "wrobelek"),
        (2, "Restaurants", 1, "turbodania"),
    ]
    assert (4, "Rent", 2, "") in [(r.priority, r.category, r.keyword_pos, r.keyword) for r in rows]
    assert sorted({r.priority for r in rows}) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("force", ["chain", "automaton"])
def test_overrides(spark, force):
    ov = overrides(
        spark,
        [
            (1, "mlynek", "Food"),
            (2, "sopot", "Trips"),
            (3, None, "Misc"),
            (4, "   ", "Blank"),
            (5, "paypal *shopro | x", "Software"),
            (6, "  parent ", "  Family "),
            (7, "kino", None),
        ],
    )
    table = overrides_table(ov).orderBy("priority").collect()
    assert [r.priority for r in table] == [1, 2, 4, 5, 6]
    df = spark.createDataFrame(
        [("MLYNEK SOPOT", "Groceries"), ("MLYNEK GDYNIA", "Groceries"), ("PAYPAL *SHOPRO | X", "Shopping"),
         ("PARENT CLUB", "Rent"), ("kino", "Uncategorized")],
        "description string, category_rules string",
    )
    got = {r.description: r.category for r in apply_overrides(df, overrides_table(ov), force=force).collect()}
    assert [got[d] for d in ["MLYNEK SOPOT", "MLYNEK GDYNIA", "PAYPAL *SHOPRO | X", "PARENT CLUB", "kino"]] == [
        "Trips", "Food", "Software", "Family", "Uncategorized"]


def test_no_usable_override_is_noop(spark):
    ov = overrides(spark, [(1, " ", "x"), (2, None, "y")])
    df = spark.createDataFrame([("abc", "Rent")], "description string, category_rules string")
    assert apply_overrides(df, overrides_table(ov)).first().category == "Rent"


def test_ledger_keeps_bad_rows_and_dedupes(spark):
    rows = [
        {"line_no": 2, "date": "2024-01-05", "amount": "-10,00", "counterparty": "MLYNEK"},
        {"line_no": 2, "date": "2024-01-05", "amount": "-10,00", "counterparty": "MLYNEK"},
        {"line_no": 3, "date": "brak", "amount": "abc", "counterparty": None, "title": None},
        {"line_no": 4, "date": "2024-01-06", "amount": "5,00", "title": "", "details": "turbo"},
    ]
    docs = rule_docs(spark, {"standard": RULES})
    led = build_ledger(lines(spark, rows), rules_for(docs, "standard"), overrides_table(overrides(spark, [(1, "x", "y")])))
    got = {r.line_no: r for r in led.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[3].date is None and got[3].amount is None and got[3].description == ""
    assert got[3].type == "expense" and got[3].year is None and got[3].category == "Uncategorized"
    assert got[4].description == " | turbo" and got[4].category == "Transport" and got[4].type == "income"
    assert str(got[2].month) == "2024-01-01" and got[2].merchant == "MLYNEK"


def test_stream_with_many_keywords_equals_batch(spark, tmp_path):
    """300,000 made-up keywords, most of which occur in no text."""
    from pyspark.sql import functions as F

    from saldo.streaming import ledger_stream as LS

    ids = spark.range(300_000)
    rules = ids.select((F.col("id") + 1).cast("int").alias("priority"), F.concat(F.lit("c"), "id").alias("category"), F.concat(F.lit("Kw"), "id", F.lit("x")).alias("keyword"))
    names = ["kw7x", "KW299999X kw5x", "kw12", "about kw123456x here", None]
    table = lines(spark, [{"date": "2024-01-05", "amount": "-1,00", "counterparty": n} for n in names])
    table.write.parquet(f"{tmp_path}/in/load")
    over = overrides_table(overrides(spark, [(1, "here", "There")]))
    batch = sorted((r.line_no, r.category) for r in build_ledger(table, rules, over).collect())
    assert [c for _, c in batch] == ["c7", "c299999", "Uncategorized", "There", "Uncategorized"]
    stream = LS.ledger_stream(LS.statement_stream(spark, f"{tmp_path}/in/*", table.schema), rules, over)
    LS.start_ledger_ingest(stream, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    assert sorted((r.line_no, r.category) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == batch
