"""Transfers between a customer's own accounts against a plain search, and the cash flow without them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators import customers as CU
from saldo.plans import customers as jobs
from saldo.session import read_table

HOLDERS = {1: (10, "PLN"), 2: (10, "PLN"), 3: (10, "EUR"), 4: (20, "PLN"), 5: (10, "PLN")}


def search(lines, holders):
    """Each debit in order takes the first fitting credit that is still free."""
    order = sorted((r for r in lines if r[3] and r[4] and r[2] in holders), key=lambda r: (r[3], r[0], r[1]))
    credits: dict = {}
    for r in order:
        if r[4] > 0:
            credits.setdefault((holders[r[2]], r[4]), []).append(r)
    pairs = set()
    for out in (r for r in order if r[4] < 0):
        free = credits.get((holders[out[2]], -out[4]), [])
        hit = next((c for c in free if c[2] != out[2] and 0 <= (c[3] - out[3]).days <= 3), None)
        if hit:
            free.remove(hit)
            pairs.add((out[0], out[1], hit[0], hit[1]))
    return pairs


def found(pairs):
    return {tuple(r) for r in pairs.select("out_file", "out_line", "in_file", "in_line").collect()}


def test_pairs_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        day = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(60)) if rng.random() > 0.03 else None
        amount = rng.choice([None, Decimal("0.00"), *[s * Decimal(a) for s in (1, -1) for a in ("5.00", "20.00", "7.31")] * 4])
        rows.append((f"f{rng.randrange(30)}", i, rng.randrange(1, 7), day, amount))
    lines = spark.createDataFrame(rows, "file_name string, line_no int, account_id bigint, date date, amount decimal(18,2)")
    holders = spark.createDataFrame([(a, *h) for a, h in HOLDERS.items()], "account_id bigint, customer_id bigint, currency string")
    expected = search(rows, HOLDERS)
    assert len(expected) > 100
    assert found(CU.own_transfers(lines, holders)) == expected
    assert CU.own_transfers(lines.limit(0), holders).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    holders = read_table(spark, data_dir, "customer_accounts")
    lines = jobs._first_loads(spark, data_dir).select("file_name", "line_no", "account_id", "date", "amount")
    rows = [tuple(r) for r in lines.collect()]
    who = {r.account_id: (r.customer_id, r.currency) for r in holders.collect()}
    pairs = jobs.own_transfers(spark, data_dir)
    assert found(pairs) == search(rows, who)

    flow = jobs.customer_cashflow(spark, data_dir).collect()
    totals: dict = {}
    for _, _, account, date, amount in rows:
        if date:
            key = (*who.get(account, (None, None)), date.replace(day=1))
            totals[key] = totals.get(key, 0) + (amount or 0)
    assert {(r.customer_id, r.currency, r.month): r.net + r.own_in + r.own_out for r in flow} == totals
    own = pairs.agg(F.sum("amount")).first()[0] or 0
    assert sum(r.own_in for r in flow) == own == -sum(r.own_out for r in flow)
    assert all(r.income >= 0 >= r.expense for r in flow)
