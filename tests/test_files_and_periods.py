"""Reports from files on the command line, unusual files, and views of one period
of a stored ledger.  All file contents are made up for the tests."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import functions as F

from saldo.__main__ import main
from saldo.functions.parsing import parse_amount
from saldo.operators import reports as R
from saldo.plans import dashboard, exports
from saldo.sources import exports as X
from saldo.sources.rules import read_overrides_file

HEADER = "Data transakcji;Data księgowania;Dane kontrahenta;Tytuł;Szczegóły;Kwota transakcji (waluta rachunku);Saldo po transakcji;Waluta"


@pytest.fixture
def upload(tmp_path):
    """Two months of one account, a stray file, rules and overrides."""
    folder = tmp_path / "exports" / "landing" / "nbk" / "acct_77"
    folder.mkdir(parents=True)
    for month in (1, 2, 3):
        rows = [f"2024-0{month}-05;;Kino Gwiazda;bilet;;-{month}0,00;;PLN", f"2024-0{month}-10;;Praca;pensja;;1 000,00;;PLN"]
        (folder / f"2024-0{month}.csv").write_text("\r\n".join([HEADER, *rows]) + "\r\n")
    (tmp_path / "exports" / "notes.txt").write_text("not an export\nat all\n")
    (tmp_path / "rules.json").write_text(json.dumps({"Fun": ["kino"]}))
    (tmp_path / "overrides.csv").write_text("substring,category\npensja,Salary\n")
    return tmp_path


def test_command_writes_four_reports(spark, upload, capsys):
    main(["reports_from_files", f"{upload}/exports", f"{upload}/out", "--rules", f"{upload}/rules.json", "--overrides", f"{upload}/overrides.csv", "--top", "2"])
    assert len(capsys.readouterr().out.split()) == 4
    got = exports.read_reports(spark, f"{upload}/out").where("account_id = 77").collect()
    assert {(str(r.month), r.item, r.amount) for r in got if r.report == "monthly_income_expense" and r.item != "net"} == {
        (f"2024-0{m}-01", item, amount) for m in (1, 2, 3) for item, amount in (("income", 1000.0), ("expense", -10.0 * m))
    }
    assert [(r.item, r.amount) for r in got if r.report == "top_expenses"] == [("1", -30.0), ("2", -20.0)]
    assert {r.item for r in got if r.report == "monthly_category_breakdown"} == {"Fun"}
    assert [r.item for r in got if r.report == "find_recurring"] == ["kino gwiazda | bilet"]


def test_stray_file_is_named_and_stops_nothing(spark, upload):
    lines, encodings = X.folder_lines(spark, f"{upload}/exports")
    assert X.typed_rows(lines).where("account_id = 77").count() == 6
    errors = {r.path: r.error for r in X.layout_report(encodings, lines).collect()}
    assert errors.pop("notes.txt") == "no account number in the path" and set(errors.values()) == {None}


def test_unreadable_overrides_count_as_none(spark, tmp_path):
    broken = tmp_path / "overrides.csv.gz"
    broken.write_bytes(gzip.compress(b"substring,category\na,b\n" * 500)[:40])
    for path in (str(broken), "", str(tmp_path / "missing.csv")):
        assert read_overrides_file(spark, path).collect() == []


def test_locale_reader_takes_only_paths_that_start_with_the_prefix(spark):
    content = (HEADER + "\r\n2024-01-05;2024-01-06;Żabka;;;-1,00;;PLN\r\n").encode("cp1250")
    paths = ["landing/nbk/acct_1/a.csv", "archive/landing/nbk/acct_1/a.csv", "landing/nbkx/acct_1/a.csv"]
    files = spark.createDataFrame([(p, bytearray(content)) for p in paths], "path string, content binary")
    assert [r.path for r in X.locale_rows(files).collect()] == paths[:1]


def test_amounts_are_rounded_once(spark):
    rows = {"0,0049999999999": 0.0, "0,005": 0.01, "-0,0050000000001": -0.01, "12,": 12.0, ",5": 0.5, "1,9949999999999999999999": 1.99, "7": 7.0}
    got = spark.createDataFrame([(r,) for r in rows], "raw string").select("raw", parse_amount(F.col("raw")).cast("double").alias("v")).collect()
    assert {r.raw: r.v for r in got} == rows


def test_raw_table_has_the_columns_that_files_bring(spark):
    texts = {
        "landing/nbk/acct_1/a.csv": " Data ;Waluta;Waluta;;Pusta\r\n1;PLN; ;x;\r\n2;;EUR;;\r\n",
        "landing/rvb/acct_2/b.csv": 'data,Waluta\r\n"a,b",CHF,extra\r\n\r\nc\r\n',
        "landing/nbk/acct_3/c.csv": "Only;Header\r\n",
        "landing/nbk/acct_4/d.csv": "",
    }
    files = spark.createDataFrame([(p, bytearray(t.encode())) for p, t in texts.items()], "path string, content binary")
    table, columns = X.raw_table(X.file_lines(files))
    assert list(columns.values()) == [("Data", 1), ("Waluta", 1), ("Waluta", 2), ("data", 1)]
    assert {tuple(r)[1:] for r in table.collect()} == {(2, "1", "PLN", " ", None), (3, "2", None, "EUR", None), (2, None, "CHF", None, "a,b"), (4, None, None, None, "c")}
    none = X.raw_table(X.file_lines(files.where("path like '%d.csv'")))
    assert none[0].collect() == [] and none[1] == {}


def test_raw_table_finds_filled_columns_on_few_rows(spark, monkeypatch):
    judged, judge = [], X.drop_empty_columns
    monkeypatch.setattr(X, "drop_empty_columns", lambda df, **how: judged.append(df.count()) or judge(df, **how))
    text = "Data;Pusta;Data;Waluta\n" + "1;;2;PLN\n" * 40 + "1;;;\n" * 40
    files = spark.createDataFrame([("landing/nbk/acct_1/a.csv", bytearray(text.encode()))], "path string, content binary")
    table, columns = X.raw_table(X.file_lines(files))
    assert judged == [2]
    assert list(columns.values()) == [("Data", 1), ("Data", 2), ("Waluta", 1)]
    assert table.count() == 80 and table.where("`2 Data` = '2'").count() == 40
    assert table._jdf.queryExecution().optimizedPlan().toString().count("(?U)") == 1  # names are trimmed once a file


def test_raw_table_of_odd_files(spark):
    """Made-up files: one path twice with different headers, no path, a blank header line, blank names only."""
    one, other = "landing/nbk/acct_1/a.csv", "landing/nbk/acct_2/b.csv"
    texts = [(one, "A;B\n1;2\n"), (one, "B\n3\n"), (None, "A\n1\n"), ("x", "\n1;2\n"), (other, ";;\n1;2;3\n")]
    files = spark.createDataFrame([(p, bytearray(t.encode())) for p, t in texts], "path string, content binary")
    table, columns = X.raw_table(X.file_lines(files))
    assert columns == {"1 A": ("A", 1), "2 B": ("B", 1)}
    assert sorted(map(str, (tuple(r) for r in table.collect()))) == sorted(map(str, [
        (one, 2, "1", "2"), (one, 2, None, "1"), (one, 2, "3", None), (one, 2, None, "3"), (other, 2, None, None),
    ]))
    blank, none = X.raw_table(X.file_lines(files.where(F.col("path") == other)))
    assert none == {} and [tuple(r) for r in blank.collect()] == [(other, 2)]


def test_raw_exports_have_equally_many_rows_a_line(spark, sf0001):
    got = exports.land_raw_exports(spark, sf0001)
    per_line = got.groupBy("path", "line_no").count()
    assert per_line.select("count").distinct().count() == 1
    assert per_line.count() == exports.ingest_bank_exports(spark, sf0001).count()


def test_only_whole_years_filter(spark):
    ledger = spark.sql("SELECT year, make_date(year, 3, 1) AS month FROM VALUES (2023), (2024), (null) AS t(year)")
    counts = {repr(y): R.filter_period(ledger, y).count() for y in (2024, "2024", 2024.0, 2024.7, "2024.7", "x", "", None, float("nan"))}
    assert counts == {"2024": 1, "'2024'": 1, "2024.0": 1, "2024.7": 3, "'2024.7'": 3, "'x'": 3, "''": 3, "None": 3, "nan": 3}
    assert [R.filter_period(ledger, None, m).count() for m in ("2024-03", "2024-04", "2024-13", "03-2024")] == [1, 0, 0, 0]


def test_period_reads_its_own_year_of_the_kept_ledger(spark, sf0001, monkeypatch):
    ledger = dashboard.kept_ledger(spark, sf0001)
    for view in (R.filter_period(ledger, 2024), R.filter_period(ledger, None, "2024-03")):
        plan = view._jdf.queryExecution().executedPlan().toString()
        filters = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert "year" in filters and "2024" in filters

    def builds(*args, **kwargs):
        raise AssertionError("built again")

    monkeypatch.setattr(dashboard, "ledger_plan", builds)
    assert dashboard.kept_ledger(spark, sf0001).count() == ledger.count()


def test_dashboard_totals_agree(spark, sf0001):
    got = {(r.report, r.account_id): r.total for r in dashboard.dashboard_reports(spark, sf0001).collect()}
    accounts = {a for _, a in got}
    assert {r for r, _ in got} == set(dashboard.TOTALS) and accounts
    for a in accounts:
        assert got["totals", a] == pytest.approx(got["filter_period", a])
        assert got.get(("heatmap_weekday", a), 0) == pytest.approx(got.get(("heatmap_day_of_month", a), 0))
        assert got.get(("heatmap_weekday", a), 0) == pytest.approx(-got.get(("monthly_category_breakdown", a), 0))
    march = dashboard.dashboard_reports(spark, sf0001, year=None, month="2024-03")
    assert 0 < march.where("report = 'filter_period'").agg(F.sum("rows")).first()[0] < 2000


def test_lines_of_other_periods_are_not_shuffled(spark, sf0001):
    """The period is chosen on the raw lines, before repeats are dropped, and changes no row."""
    from saldo.operators import reports as R
    from saldo.plans import reports
    from saldo.plans.common import ledger_plan
    from saldo.session import read_table

    got = reports.filter_period(spark, sf0001)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and "Filter" not in plan[: plan.index("Aggregate")]
    want = R.filter_period(ledger_plan(spark, sf0001), 2024, "2024-03").select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
    assert got.count() < read_table(spark, sf0001, "statement_lines").count()
