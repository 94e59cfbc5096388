"""Raw export decoding, header mapping and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from builders import lines, overrides, rule_docs
from saldo.operators.ledger import build_ledger
from saldo.plans.maintenance import read_ledger_csv, write_ledger_csv
from saldo.sources import exports as X
from saldo.sources.rules import overrides_table, rules_for

D = decimal.Decimal
HEAD = [
    "Data transakcji", "Data księgowania", "Dane kontrahenta", "Tytuł", "Szczegóły",
    "Kwota transakcji (waluta rachunku)", "Saldo po transakcji", "Waluta",
]


def csv(rows, sep=";"):
    return "\r\n".join(sep.join(r) for r in rows) + "\r\n"


def files(spark, items):
    stamp = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(p, stamp, len(b), b) for p, b in items], "path string, modified timestamp, length bigint, content binary"
    )


def test_decoding_and_mapping(spark):
    nbk = csv([HEAD, ["2024-01-05", "2024-01-06", "ŻABKA 12", "Płatność", "", "-1 234,56 zł", "5 000,00", "PLN"]])
    # Made-up rvb file: UTF-8 with BOM, comma delimiter, quoted decimal commas.
    rvb = "﻿" + csv([HEAD, ["05.01.2024", "06.01.2024", '"A, B"', "x", "y", '"-12,50"', '"1,00"', "EUR"]], ",")
    hlb = csv([HEAD[1:], ["6/1/2024", "ŚWIATŁO", "t", "d", "-3.00", "", "PLN"]])
    mangled = ["Data transakcji", "Data ksi�gowania", "Dane kontrahenta", "Tytu�", "Szczeg�y",
               "Kwota transakcji (waluta rachunku)", "Saldo po transakcji", "Waluta", "Kategoria", "Waluta"]
    utf = csv([mangled, ["2024-01-07", "", "Q", "T", "S", "-1,00", "", "", "", "USD"]])
    df = files(
        spark,
        [
            ("landing/nbk/acct_11/2024-01.csv", nbk.encode("cp1250")),
            ("landing/rvb/acct_22/2024-01.csv", rvb.encode("utf-8")),
            ("landing/hlb/acct_33/2024-01.csv", hlb.encode("iso8859_2")),
            ("landing/nbk/acct_44/2024-01.csv", utf.encode("utf-8")),
            ("landing/nbk/acct_55/empty.csv", b""),
            ("landing/nbk/acct_55/header_only.csv", csv([HEAD]).encode("cp1250")),
            ("landing/rvb/acct_66/bad.csv", b"\xff\xfe\x00garbage"),
        ],
    )
    rows = {r.path.split("/")[2]: r for r in X.export_rows(df).collect()}
    assert sorted(rows) == ["acct_11", "acct_22", "acct_33", "acct_44"]
    a = rows["acct_11"]
    assert (a.account_id, str(a.date), a.description, a.amount, a.balance) == (
        11, "2024-01-05", "ŻABKA 12 | Płatność", D("-1234.56"), D("5000.00"))
    b = rows["acct_22"]
    assert (b.description, b.amount, b.balance, b.currency) == ("A, B | x | y", D("-12.50"), D("1.00"), "EUR")
    c = rows["acct_33"]
    assert (str(c.date), str(c.posting_date), c.description, c.amount, c.balance) == (
        "2024-01-06", "2024-01-06", "ŚWIATŁO | t | d", D("-3.00"), None)
    d = rows["acct_44"]
    assert d.currency == "USD" and d.description == "Q | T | S" and d.line_no == 2
    mapping = {(r.path.split("/")[2], r.position): r.standard for r in X.header_map(X.file_lines(df)).collect()}
    assert mapping[("acct_44", 8)] is None and mapping[("acct_44", 10)] == "currency"
    assert mapping[("acct_44", 2)] is None and mapping[("acct_44", 4)] == "title"
    assert mapping[("acct_33", 1)] == "posting_date"
    report = {r.path.split("/")[-1]: r for r in X.file_report(df).collect()}
    assert report["bad.csv"].encoding is None and report["bad.csv"].error
    assert report["2024-01.csv"].encoding in {"cp1250", "utf-8", "iso8859_2"}


def test_locale_reader(spark):
    nbk = csv([HEAD, ["2024-01-05", "", "ŻABKA", "t", "", "-1,00", "", "PLN"]])
    no_post = csv([[h for h in HEAD if h != "Data księgowania"], ["2024-01-05", "A", "t", "", "-2,00", "", "PLN"]])
    df = files(spark, [("landing/nbk/acct_1/a.csv", nbk.encode("cp1250")),
                       ("landing/nbk/acct_1/b.csv", no_post.encode("cp1250")),
                       ("landing/hlb/acct_1/c.csv", nbk.encode("iso8859_2"))])
    got = {r.path[-5:]: r for r in X.locale_rows(df).collect()}
    assert sorted(got) == ["a.csv", "b.csv"]
    assert got["a.csv"].date is None and str(got["a.csv"].txn_date) == "2024-01-05"
    assert str(got["b.csv"].date) == "2024-01-05" and got["b.csv"].counterparty == "A"


def test_csv_round_trip(spark):
    # Made-up lines with delimiters, quotes, a line break and Polish letters.
    rows = [
        {"line_no": 2, "date": "2024-01-05", "amount": "-10,00", "counterparty": 'SKLEP "Ala", Łódź'},
        {"line_no": 3, "date": "brak", "amount": None, "counterparty": "line\nbreak", "title": ""},
        {"line_no": 4, "date": "2024-02-01", "amount": "7,5", "balance": "1,00", "details": "  padded  "},
    ]
    docs = rule_docs(spark, {"standard": '{"Shops": ["sklep"]}'})
    led = build_ledger(lines(spark, rows), rules_for(docs, "standard"), overrides_table(overrides(spark, [(1, "x", "y")])))
    path = tempfile.mkdtemp(prefix="saldo-csv-") + "/out"
    write_ledger_csv(led, path)
    back = {r.line_no: r for r in read_ledger_csv(spark, path).collect()}
    orig = {str(r.line_no): r for r in led.collect()}
    assert set(back) == set(orig)
    for k, r in orig.items():
        b = back[k]
        assert b.description == r.description
        assert b.amount == (None if r.amount is None else f"{r.amount:.2f}")
        assert b.month == (None if r.month is None else r.month.strftime("%Y-%m"))
        assert b.date == (None if r.date is None else r.date.isoformat())


def _py_rows(path, content):
    """Independent reading of one export with Python's codecs and csv module."""
    import csv
    import re as _re

    body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        codec = {"nbk": "cp1250", "hlb": "iso8859_2"}.get(path.split("/")[1])
        if codec is None:
            return []
        try:
            text = body.decode(codec)
        except UnicodeDecodeError:
            return []
    lines = _re.split(r"\r?\n", text)
    if not lines or lines[0] == "":
        return []
    delim = ";" if ";" in lines[0] else ","
    parsed = [(i + 1, next(csv.reader([ln], delimiter=delim))) for i, ln in enumerate(lines) if ln != ""]
    header, data = parsed[0][1], parsed[1:]
    filled = {p for _, f in data for p, v in enumerate(f) if v != ""}
    pos = {}
    for p, h in enumerate(header):
        for std, names in X.HEADER_ALIASES.items():
            if h.strip() in names and p in filled and std not in pos:
                pos[std] = p

    def field(f, std):
        p = pos.get(std)
        v = f[p] if p is not None and p < len(f) else None
        return v if v != "" else None

    def date(raw):
        if raw is None:
            return None
        t = raw.strip()
        for rx, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy"),
                          (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"), (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy")):
            m = _re.fullmatch(rx, t, flags=_re.ASCII)
            if m:
                a, b, c = map(int, m.groups())
                y, mo, d = (a, b, c) if order == "ymd" else (c, b, a)
                try:
                    return dt.date(y, mo, d)
                except ValueError:
                    return None
        return None

    def amount(raw):
        if raw is None:
            return None
        s = _re.sub(r"[^0-9.\-]", "", raw.replace(",", "."))
        if not _re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", s, flags=_re.ASCII):
            return None
        return D(s).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)

    out = []
    for line_no, f in data:
        raw_date = field(f, "date") if "date" in pos else field(f, "posting_date")
        parts = [field(f, c) for c in ("counterparty", "title", "details")]
        out.append((path, line_no, int(_re.search(r"acct_(\d+)", path).group(1)), date(raw_date),
                    date(field(f, "posting_date")), " | ".join(p for p in parts if p is not None),
                    amount(field(f, "amount")), amount(field(f, "balance")), field(f, "currency")))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exports_match_python_reader(spark, request, which):
    import pyarrow.parquet as pq

    data_dir = request.getfixturevalue(which)
    table = pq.read_table(f"{data_dir}/export_files.parquet", columns=["path", "content"]).to_pylist()
    want = sorted((r for t in table for r in _py_rows(t["path"], t["content"])), key=lambda r: (r[0], r[1]))
    files_df = spark.read.parquet(f"{data_dir}/export_files.parquet")
    got = sorted((tuple(r) for r in X.export_rows(files_df).collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    assert got == want


def _py_decoded(path, content):
    body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        codec = {"nbk": "cp1250", "hlb": "iso8859_2"}.get(path.split("/")[1])
        try:
            return body.decode(codec) if codec else None
        except UnicodeDecodeError:
            return None


def _py_split(text, delim):
    import csv
    import re as _re

    lines = _re.split(r"\r?\n", text)
    return [(i + 1, next(csv.reader([ln], delimiter=delim))) for i, ln in enumerate(lines) if ln != ""]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_header_map_matches_python(spark, request, which):
    import pyarrow.parquet as pq

    data_dir = request.getfixturevalue(which)
    want = []
    for t in pq.read_table(f"{data_dir}/export_files.parquet", columns=["path", "content"]).to_pylist():
        text = _py_decoded(t["path"], t["content"])
        if not text or text.split("\n")[0].rstrip("\r") == "":
            continue
        first = text.split("\n")[0]
        parsed = _py_split(text, ";" if ";" in first else ",")
        header, data = parsed[0][1], parsed[1:]
        filled = {p for _, f in data for p, v in enumerate(f) if v != ""}
        taken = {}
        for p, h in enumerate(header):
            std = next((s for s, names in X.HEADER_ALIASES.items() if h.strip() in names), None)
            if std is not None and p in filled and std not in taken:
                taken[std] = p
        inverse = {p: s for s, p in taken.items()}
        want += [(t["path"], p + 1, h, inverse.get(p)) for p, h in enumerate(header)]
    got = [tuple(r) for r in X.header_map(X.file_lines(spark.read.parquet(f"{data_dir}/export_files.parquet"))).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_locale_reader_matches_python(spark, sf001):
    import pyarrow.parquet as pq

    want = []
    for t in pq.read_table(f"{sf001}/export_files.parquet", columns=["path", "content"]).to_pylist():
        if not t["path"].startswith("landing/nbk/"):
            continue
        try:
            t["content"].decode("utf-8")
            continue
        except UnicodeDecodeError:
            pass
        parsed = _py_split(t["content"].decode("cp1250", errors="replace"), ";")
        if not parsed:
            continue
        header, data = parsed[0][1], parsed[1:]
        pos = {}
        for key, name in X.LOCALE_COLUMNS.items():
            hits = [p for p, h in enumerate(header) if h.strip() == name]
            pos[key] = hits[0] if hits else None
        for line_no, f in data:
            def fld(key):
                p = pos[key]
                v = f[p] if p is not None and p < len(f) else None
                return v if v != "" else None
            want.append((t["path"], line_no, fld("counterparty"), fld("title"), fld("details"), fld("currency"),
                         pos["post_date"] is not None))
    rows = X.locale_rows(spark.read.parquet(f"{sf001}/export_files.parquet")).collect()
    got = [(r.path, r.line_no, r.counterparty, r.title, r.details, r.currency, r.date == r.post_date or (r.date is None and r.post_date is None)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
