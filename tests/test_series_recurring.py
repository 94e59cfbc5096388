"""Recurring payments, forecasts, daily series, trends and listings on small
hand-built ledgers, each checked against hand-derived or brute-force values."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.operators import forecast as FC
from saldo.operators import recurring as RC
from saldo.operators import series as S
from saldo.operators import trend as TR
from saldo.operators.maintenance import merge_overrides

D = decimal.Decimal
LEDGER = (
    "account_id bigint, file_name string, line_no int, date date, description string, merchant string, "
    "amount decimal(18,2), balance decimal(18,2), type string, month date, category string"
)


def ledger(spark, rows):
    """rows: (account, file, line, date or None, description, amount, balance)."""
    out = []
    for acc, f, ln, d, desc, amt, bal in rows:
        amt = None if amt is None else D(str(amt))
        bal = None if bal is None else D(str(bal))
        month = d.replace(day=1) if d else None
        typ = "income" if amt is not None and amt > 0 else "expense"
        out.append((acc, f, ln, d, desc, desc.upper(), amt, bal, typ, month, "Bills"))
    return spark.createDataFrame(out, LEDGER)


def series_from_gaps(acc, desc, gaps, start=dt.date(2024, 1, 5), undated=0):
    d = start
    rows = [(acc, "nbk/a/2024.csv", 100, d, desc, -20, None)]
    for i, g in enumerate(gaps):
        d = d + dt.timedelta(days=g)
        rows.append((acc, "nbk/a/2024.csv", 101 + i, d, desc, -20, None))
    for j in range(undated):
        rows.append((acc, "nbk/a/2024.csv", 200 + j, None, desc, -20, None))
    return rows


@pytest.mark.parametrize(
    "gaps,undated,found",
    [
        ([31, 28], 0, True),
        ([26, 26], 0, True),
        ([34, 34], 0, True),
        ([25, 25], 0, False),
        ([35, 35], 0, False),
        ([1, 59], 0, True),
        ([30, 0, 30], 0, False),
        ([30], 0, False),
        ([30], 1, True),
    ],
)
def test_recurring_limits(spark, gaps, undated, found):
    df = ledger(spark, series_from_gaps(1, "Netflix 12", gaps, undated=undated))
    got = RC.find_recurring(df).collect()
    assert bool(got) == found
    if found:
        r = got[0]
        assert r.n_payments == len(gaps) + 1 + undated
        assert r.mean_interval_days == pytest.approx(sum(gaps) / len(gaps))
        assert r.std_interval_days == pytest.approx(float(np.std(gaps)))
        assert r.desc_norm == "netflix"


def test_payment_gaps_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        acc = rnd.choice([1, 2])
        d = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(90))
        f = rnd.choice(["nbk/x/1.csv", "rvb/x/2.csv", "hlb/x/3.csv"])
        rows.append((acc, f, i + 2, d, rnd.choice(["Rent 1", "rent 22", "Gym", "gym  "]), -rnd.randrange(1, 50), None))
    df = ledger(spark, rows)
    got = {(r.file_name, r.line_no): r.gap_days for r in RC.payment_intervals(df).collect()}

    def key(r):
        pos = -r[2] if r[1].startswith("rvb/") else r[2]
        return (r[3] is None, r[3] or dt.date.max, r[1], pos)

    want = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], " ".join("".join(c for c in r[4].lower() if not c.isdigit()).split())), []).append(r)
    for members in groups.values():
        prev = None
        for r in sorted(members, key=key):
            if r[3] is None:
                want[(r[1], r[2])] = None
                continue
            want[(r[1], r[2])] = None if prev is None else (r[3] - prev).days
            prev = r[3]
    assert got == want


def pos(r):
    return -r[2] if r[1].startswith("rvb/") else r[2]


def test_listing_positions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        d = None if rnd.random() < 0.1 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(20))
        rows.append((rnd.choice([1, 2]), rnd.choice(["nbk/a.csv", "rvb/b.csv"]), i + 2, d, "x", -1, None))
    got = {(r.file_name, r.line_no): (r.asc_pos, r.desc_pos) for r in RC.ledger_listing(ledger(spark, rows)).collect()}
    for acc in (1, 2):
        mine = [r for r in rows if r[0] == acc]
        dated = sorted([r for r in mine if r[3]], key=lambda r: (r[3], r[1], pos(r)))
        undated = sorted([r for r in mine if not r[3]], key=lambda r: (r[1], pos(r)))
        asc = dated + undated
        desc = list(reversed(dated)) + list(reversed(undated))
        for i, r in enumerate(asc):
            assert got[(r[1], r[2])][0] == i + 1
        for i, r in enumerate(desc):
            assert got[(r[1], r[2])][1] == i + 1


def test_daily_series_example(spark):
    j1, j4 = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    df = ledger(
        spark,
        [(1, "nbk/a.csv", 2, j1, "a", 100, 100), (1, "nbk/a.csv", 3, j1, "b", -30, 70),
         (1, "nbk/a.csv", 4, j1, "c", -5, None), (1, "nbk/a.csv", 5, j4, "d", -15, 50)],
    )
    flows = {r.date: r for r in S.cumulative_net(S.daily_flows(df)).collect()}
    assert (flows[j1].net, flows[j4].net) == (D("65.00"), D("-15.00"))
    assert (flows[j1].cum_net, flows[j4].cum_net) == (D("65.00"), D("50.00"))
    bal = {r.date: r.balance for r in S.daily_balance(df).collect()}
    assert bal == {j1: D("70.00"), j4: D("50.00")}
    ms = S.metric_series(df)
    lvl = {r.metric: r for r in S.level_stats(ms).collect()}
    assert lvl["balance"].change == D("-20.00")
    fl = {r.metric: r for r in S.flow_stats(ms).collect()}
    assert fl["net"].mean == pytest.approx(25.0) and fl["net"].days == 2
    slope = {r.metric: r.slope for r in TR.trend_slope(ms).collect()}
    assert slope["balance"] == pytest.approx(-20 / 3)
    assert TR.poly_trend(ms.where(F.col("metric") == "balance"), 2).count() == 0


def test_histogram_bins(spark):
    vals = [0, 1, 2, 3, 10, 10, 5]
    rows = [(1, "net", False, dt.date(2024, 1, 1) + dt.timedelta(days=i), D(v)) for i, v in enumerate(vals)]
    rows += [(1, "income", False, dt.date(2024, 1, 1) + dt.timedelta(days=i), D(7)) for i in range(3)]
    ms = spark.createDataFrame(rows, "account_id bigint, metric string, is_level boolean, date date, value decimal(28,2)")
    got = {(r.metric, r.bin): r.days for r in S.flow_histogram(ms).collect()}
    want = {}
    for v in vals:
        b = 30 if v == 10 else 1 + (30 * v) // 10
        want[("net", b)] = want.get(("net", b), 0) + 1
    want[("income", 1)] = 3
    assert got == want


@pytest.mark.parametrize("degree", [1, 2, 3, 6])
def test_poly_fit_matches_numpy(spark, degree):
    rnd = np.random.default_rng(degree)
    days = np.sort(rnd.choice(np.arange(0, 400), size=60, replace=False))
    vals = np.round(1000 + 3 * days - 0.01 * days**2 + rnd.normal(0, 50, size=60), 2)
    x0 = dt.date(2023, 1, 1)
    rows = [(1, "balance", True, x0 + dt.timedelta(days=int(d)), D(str(v))) for d, v in zip(days, vals)]
    ms = spark.createDataFrame(rows, "account_id bigint, metric string, is_level boolean, date date, value decimal(28,2)")
    fit = TR.poly_fits(ms, degree).first()
    xs = days - days[0]
    ref = np.polyval(np.polyfit(xs, vals, degree), xs)
    mine = np.polynomial.polynomial.polyval(xs, fit.coefficients)
    assert np.max(np.abs(mine - ref)) / (vals.max() - vals.min()) < 1e-6
    curve = TR.trend_curve(TR.poly_fits(ms, degree)).orderBy("i").collect()
    assert len(curve) == 200 and curve[0].at.date() == x0 + dt.timedelta(days=int(days[0]))
    assert curve[-1].fitted == pytest.approx(np.polynomial.polynomial.polyval(xs[-1], fit.coefficients))


def test_forecast_cases(spark):
    m = "account_id bigint, month date, income decimal(28,2), expense decimal(28,2), net decimal(28,2)"
    one = spark.createDataFrame([(1, dt.date(2024, 1, 1), D(1), D(0), D(1))], m)
    assert FC.forecast_seasonal(one).count() == 0
    two = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), D(0), D(0), D(100)), (1, dt.date(2024, 2, 1), D(0), D(0), D(300))], m
    )
    got = FC.forecast_seasonal(two).orderBy("month").collect()
    assert [str(r.month) for r in got] == [f"2024-{k:02d}-01" for k in range(3, 9)]
    assert all(r.net == pytest.approx(200.0) and r.income is None for r in got)
    seasonal = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), D(0), D(0), D(100)), (1, dt.date(2024, 12, 1), D(0), D(0), D(400))], m
    )
    got = FC.forecast_seasonal(seasonal, periods=2, min_history=2).orderBy("month").collect()
    assert [(str(r.month), r.net) for r in got] == [("2025-01-01", 100.0), ("2025-02-01", 250.0)]


def test_override_merge_matches_sequential_edits(spark):
    base = [(2, "kornik", "Groceries"), (5, "kino", "Fun"), (9, "kornik", "Food")]
    edits = [
        (1, dt.datetime(2025, 1, 1, 10), "kornik", "Shops"),
        (2, dt.datetime(2025, 1, 1, 11), "PARENTIS", "Kids"),
        (3, dt.datetime(2025, 1, 1, 12), "parentis", "Kids2"),
        (4, dt.datetime(2025, 1, 1, 13), "PARENTIS", "Child"),
        (5, dt.datetime(2025, 1, 1, 13), "zoo", "Fun"),
        (6, dt.datetime(2025, 1, 1, 9), "zoo", "Early"),
    ]
    table = [list(r) for r in base]
    for _, _, sub, cat in sorted(edits, key=lambda e: (e[1], e[0])):
        hit = [r for r in table if r[1] == sub]
        if hit:
            for r in hit:
                r[2] = cat
        else:
            table.append([max(r[0] for r in table) + 1, sub, cat])
    ov = spark.createDataFrame(base, "priority bigint, substring string, category string")
    ed = spark.createDataFrame(edits, "edit_id bigint, edited_at timestamp, substring string, category string")
    got = sorted(tuple(r) for r in merge_overrides(ov, ed).collect())
    assert got == sorted(tuple(r) for r in table)
