"""End-to-end jobs on the smallest tables: the laws their results must obey,
and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saldo.operators.ledger import LEDGER_COLUMNS
from saldo.operators.maintenance import merge_ledger
from saldo.plans import ledger_jobs, maintenance, recurring, reports, series, streams


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(map(tuple, df.select(*cols).collect()), key=lambda r: tuple(str(x) for x in r))


def test_merge_equals_full_build(spark, sf0001):
    merged = maintenance.ledger_merge_new_loads(spark, sf0001)
    full = ledger_jobs.build_ledger(spark, sf0001)
    assert rows(merged, LEDGER_COLUMNS) == rows(full, LEDGER_COLUMNS)


def test_new_loads_are_worked_out_once_for_all_merges(spark, sf0001, monkeypatch):
    plans, write = [], maintenance.write_ledger

    def noted(ledger, path):
        plans.append(ledger._jdf.queryExecution().optimizedPlan().toString())
        write(ledger, path)

    monkeypatch.setattr(maintenance, "write_ledger", noted)
    maintenance.ledger_merge_new_loads(spark, sf0001)
    assert ["data_transakcji" in plan for plan in plans] == [True, False, False]


def test_merge_replaces_rows_of_a_key_and_keeps_rows_without_one(spark):
    table = "file_name string, line_no int, amount int"
    old = spark.createDataFrame([("a", 2, 1), ("a", 3, 1), ("a", 3, 1), (None, 2, 1), ("b", None, 1)], table)
    new = spark.createDataFrame([("a", 2, 5), ("a", 2, 5), (None, 2, 5), ("c", 2, None)], table)
    merged = [("a", 2, 5), ("a", 2, 5), ("a", 3, 1), ("a", 3, 1), (None, 2, 1), (None, 2, 5), ("b", None, 1), ("c", 2, None)]
    assert rows(merge_ledger(old, new)) == sorted(merged, key=lambda r: tuple(str(x) for x in r))
    assert rows(merge_ledger(old, new.limit(0))) == rows(old)


def test_written_reports_equal_queries(spark, sf0001):
    got = {r.report: r.rows for r in maintenance.write_reports(spark, sf0001).collect()}
    assert got == {
        "monthly_income_expense": reports.monthly_income_expense(spark, sf0001).count(),
        "monthly_category_breakdown": reports.monthly_category_breakdown(spark, sf0001).count(),
        "top_expenses": recurring.top_expenses(spark, sf0001).count(),
        "find_recurring": recurring.find_recurring(spark, sf0001).count(),
    }


@pytest.mark.parametrize(
    "stream,batch",
    [
        (streams.stream_ledger_ingest, ledger_jobs.build_ledger),
        (streams.stream_monthly_cashflow, reports.monthly_cashflow),
        (streams.stream_daily_balance, series.daily_balance),
    ],
)
def test_streams_equal_batch(spark, sf0001, stream, batch):
    a, b = stream(spark, sf0001), batch(spark, sf0001)
    assert rows(a, b.columns) == rows(b)


def test_laws(spark, sf0001):
    monthly = reports.monthly_cashflow(spark, sf0001)
    flows = series.cumulative_net(spark, sf0001)
    totals = reports.totals(spark, sf0001)
    ledger = ledger_jobs.build_ledger(spark, sf0001)
    dated = ledger.where(F.col("date").isNotNull()).groupBy("account_id").agg(F.sum("amount").alias("s"))
    by_month = {r.account_id: r.s for r in monthly.groupBy("account_id").agg(F.sum("net").alias("s")).collect()}
    last_cum = {r.account_id: r.cum_net for r in flows.groupBy("account_id").agg(F.max_by("cum_net", "date").alias("cum_net")).collect()}
    for r in dated.collect():
        assert by_month[r.account_id] == r.s and last_cum[r.account_id] == r.s
    net = {r.account_id: r.net for r in totals.collect()}
    for r in ledger.groupBy("account_id").agg(F.sum("amount").alias("s")).collect():
        assert net[r.account_id] == (r.s or 0)
    w = reports.heatmap_weekday(spark, sf0001).groupBy("account_id").agg(F.sum("spend").alias("s"))
    d = reports.heatmap_day_of_month(spark, sf0001).groupBy("account_id").agg(F.sum("spend").alias("s"))
    assert rows(w) == rows(d)
    listing = recurring.ledger_listing(spark, sf0001).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("asc_pos").alias("a"), F.max("desc_pos").alias("d"),
        F.count_distinct("asc_pos").alias("ua"), F.count_distinct("desc_pos").alias("ud"),
    )
    assert all(r.n == r.a == r.d == r.ua == r.ud for r in listing.collect())


def _physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.monthly_cashflow, series.metric_series, recurring.find_recurring, recurring.top_expenses,
     recurring.ledger_listing, ledger_jobs.categorize],
)
def test_plans_stay_in_the_jvm_and_windows_are_keyed(spark, sf0001, job):
    plan = _physical(job(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if line.strip().startswith("+- Window [") or line.strip().startswith("Window ["):
            assert "windowspecdefinition(account_id" in line, line


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _physical(reports.monthly_cashflow(spark, sf0001))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "statement_lines" in ln][0]
    assert "szczegoly" not in scan and "dane_kontrahenta" not in scan


@pytest.mark.parametrize("rule_set", ["standard", "extended"])
def test_matchers_agree(spark, sf0001, rule_set):
    from saldo.operators.categories import categorize
    from saldo.operators.ledger import distinct_lines, typed_lines
    from saldo.session import read_table
    from saldo.sources.rules import rules_for

    lines = typed_lines(distinct_lines(read_table(spark, sf0001, "statement_lines"))).select("file_name", "line_no", "description")
    rules = rules_for(read_table(spark, sf0001, "rule_documents"), rule_set)
    results = [
        rows(categorize(lines, rules, force=mode).select("file_name", "line_no", "category_rules"))
        for mode in ("chain", "automaton")
    ]
    assert results[0] == results[1]


def test_results_survive_repartition(spark, sf0001):
    from saldo.operators import recurring as RC
    from saldo.operators import series as S
    from saldo.operators.ledger import build_ledger
    from saldo.session import read_table
    from saldo.sources.rules import overrides_table, rules_for

    lines = read_table(spark, sf0001, "statement_lines")
    rules = rules_for(read_table(spark, sf0001, "rule_documents"), "standard")
    ov = overrides_table(read_table(spark, sf0001, "manual_overrides"))
    a = build_ledger(lines, rules, ov)
    b = build_ledger(lines.repartition(13, "waluta").sortWithinPartitions("szczegoly"), rules, ov)
    assert rows(a) == rows(b)
    for op in (RC.find_recurring, S.metric_series, RC.ledger_listing):
        assert rows(op(a)) == rows(op(b))


def test_approximate_queries_obey_their_bounds(spark, sf001):
    import math

    from saldo.operators import recurring as RC
    from saldo.operators import series as S
    from saldo.plans.common import ledger_plan

    ledger = ledger_plan(spark, sf001)
    intervals = RC.payment_intervals(ledger)
    approx = {(r.account_id, r.month): r.distinct_desc for r in RC.approx_distinct_descriptions(intervals).collect()}
    exact = {
        (r.account_id, r.month): r.n
        for r in intervals.where(F.col("date").isNotNull())
        .groupBy("account_id", F.trunc("date", "MM").alias("month"))
        .agg(F.count_distinct("desc_norm").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1

    flows = S.daily_flows(ledger)
    values = {}
    for r in flows.select("account_id", "expense_abs").collect():
        values.setdefault(r.account_id, []).append(float(r.expense_abs))
    for r in S.approx_daily_spend_quantiles(flows).collect():
        vals = sorted(values[r.account_id])
        assert r.days == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9
