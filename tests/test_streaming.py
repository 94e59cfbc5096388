"""Streaming ledger jobs: arrival in load order, late and repeated files,
restarts; the final tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import LINE_SCHEMA, lines, overrides, rule_docs
from saldo.operators import ledger as L
from saldo.operators.ledger import build_ledger
from saldo.operators.reports import monthly_cashflow
from saldo.operators.series import daily_balance
from saldo.plans import streams
from saldo.sources.rules import overrides_table, rules_for
from saldo.streaming import ledger_stream as LS


def _rows(prefix, month, n, loaded):
    return [
        {"file_name": f"{prefix}/acct_1/{month}.csv", "line_no": i + 2, "loaded_at": loaded,
         "date": f"{month}-{i + 1:02d}", "amount": f"-{i + 1},00", "balance": f"{100 - i},00", "counterparty": "kino"}
        for i in range(n)
    ]


def test_stream_restart_late_and_repeated(spark):
    docs = rule_docs(spark, {"standard": '{"Fun": ["kino"]}'})
    rules = rules_for(docs, "standard")
    ov = overrides_table(overrides(spark, [(1, "zzz", "Z")]))
    t = dt.datetime(2024, 3, 1)
    batches = [
        _rows("nbk", "2024-01", 3, t),
        _rows("rvb", "2024-02", 2, t + dt.timedelta(days=30)),
        _rows("nbk", "2024-01", 3, t + dt.timedelta(days=40)),  # repeated delivery
        _rows("nbk", "2023-01", 2, t + dt.timedelta(days=400)),  # very late file
    ]
    landing = tempfile.mkdtemp(prefix="saldo-landing-")
    out = tempfile.mkdtemp(prefix="saldo-stream-")
    schema = lines(spark, batches[0]).schema
    LS.use_rocksdb_state(spark)
    for i, b in enumerate(batches):
        lines(spark, b).coalesce(1).write.parquet(f"{landing}/load_{i:03d}")
        for _ in range(2):  # every arrival run, then a restart with nothing new
            src = LS.statement_stream(spark, f"{landing}/*", schema)
            led = LS.ledger_stream(src, rules, ov)
            LS.start_ledger_ingest(led, f"{out}/ledger", f"{out}/ck_ledger").awaitTermination()
            src = LS.statement_stream(spark, f"{landing}/*", schema)
            agg = LS.monthly_cashflow_stream(LS.ledger_stream(src, rules, ov))
            LS.start_versioned_aggregate(agg, f"{out}/monthly", f"{out}/ck_monthly").awaitTermination()
            src = LS.statement_stream(spark, f"{landing}/*", schema)
            bal = LS.daily_balance_stream(LS.ledger_stream(src, rules, ov))
            LS.start_versioned_aggregate(bal, f"{out}/balance", f"{out}/ck_balance").awaitTermination()
    all_lines = spark.read.schema(LINE_SCHEMA).parquet(f"{landing}/*")
    batch = build_ledger(all_lines, rules, ov)
    got = spark.read.parquet(f"{out}/ledger")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))
    m = LS.latest_versions(spark, f"{out}/monthly", ["account_id", "month"])
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, monthly_cashflow(batch).select(*m.columns).collect()))
    b = LS.latest_versions(spark, f"{out}/balance", ["account_id", "date"])
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, daily_balance(batch).select(*b.columns).collect()))


def test_descriptions_are_lower_cased_once_for_all_keywords(spark):
    rules = rules_for(rule_docs(spark, {"standard": '{"Fun": ["kino", "teatr"], "Food": ["bar"]}'}), "standard")
    ov = overrides_table(overrides(spark, [(1, "zzz", "Z"), (2, None, "Y"), (3, "Opera", "Music")]))
    rows = [{"line_no": n, "counterparty": c} for n, c in ((2, "KINO"), (2, "KINO"), (3, None), (4, "opera bar"), (5, ""))]
    ledger = LS.ledger_stream(lines(spark, rows), rules, ov)
    assert ledger._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
    assert sorted((r.line_no, r.category) for r in ledger.collect()) == [(2, "Fun"), (3, "Uncategorized"), (4, "Music"), (5, "Uncategorized")]


def test_rules_are_collected_once_for_all_loads(spark, sf0001, monkeypatch):
    collected, collect = [], L.ledger_entries
    monkeypatch.setattr(L, "ledger_entries", lambda *tables: collected.append(1) or collect(*tables))
    assert streams.stream_ledger_ingest(spark, sf0001).count() > 0
    assert len(collected) == 1
