"""Raw bank CSV exports (a binary-file table) decoded and split in Spark.

Input: one row per file, ``(path, content)``, as Spark's ``binaryFile``
source or a stored copy of it gives.  Each file is decoded, split into lines
and fields, and its header mapped to the ledger's bank columns, all with
built-in column functions; the only per-file aggregation is the check which
columns hold any value, which runs as an ordinary grouped aggregate.

Decoding: UTF-8 when the bytes after an optional BOM are valid UTF-8;
otherwise the bank's code page (cp1250 for ``nbk``, ISO-8859-2 for ``hlb``).
Spark's ``decode`` has no Windows code pages, so bytes are read as ISO-8859-1
and the upper 128 characters translated through the code page's table.
Files that no rule can decode are reported by path and yield no rows.
"""

from __future__ import annotations

import codecs
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.parsing import parse_amount, parse_date, strip_space
from saldo.functions.text import build_description
from saldo.operators.frames import drop_empty_columns
from saldo.session import cut_lineage
from saldo.sources.large_files import csv_records

# The ledger columns a bank export feeds, with every accepted header spelling
# (after trimming).  The U+FFFD spellings come from files re-saved as UTF-8
# after their accented letters were lost.
HEADER_ALIASES = {
    "date": ("Data transakcji",),
    "posting_date": ("Data księgowania", "Data ksi�gowania"),
    "counterparty": ("Dane kontrahenta",),
    "title": ("Tytuł", "Tytu�"),
    "details": ("Szczegóły", "Szczeg�y"),
    "amount": ("Kwota transakcji (waluta rachunku)",),
    "balance": ("Saldo po transakcji",),
    "currency": ("Waluta",),
}
STANDARD_COLUMNS = tuple(HEADER_ALIASES)

# Code page used for a bank's files that are not valid UTF-8.
BANK_CODE_PAGES = {"nbk": "cp1250", "hlb": "iso8859_2"}

_UPPER_LATIN1 = "".join(chr(b) for b in range(128, 256))


def _code_page_table(codec: str) -> str:
    """The 128 characters bytes 0x80-0xFF stand for in ``codec`` (U+FFFD where undefined)."""
    return bytes(range(128, 256)).decode(codecs.lookup(codec).name, errors="replace")


def _undefined_bytes(codec: str) -> str:
    table = _code_page_table(codec)
    return "".join(chr(128 + i) for i, ch in enumerate(table) if ch == "�")


BOM = b"\xef\xbb\xbf"


def bank_of(path: Column) -> Column:
    """The bank code: the folder after ``landing/``, wherever that folder lies."""
    return F.regexp_extract(path, r"(?:^|/)landing/([^/]+)/", 1)


def account_of(path: Column) -> Column:
    """Account id: the digits after ``acct_`` in the path, NULL without them."""
    return F.regexp_extract(path, r"acct_([0-9]+)", 1).try_cast("bigint")


def _undefined(latin1: Column, codec: str) -> Column:
    """True if a byte of the text stands for nothing in the code page."""
    bad = "".join(f"\\x{{{ord(c):x}}}" for c in _undefined_bytes(codec))
    return latin1.rlike(f"[{bad}]") if bad else F.lit(False)


def _encoding(path: Column, is_utf8: Column, undefined: dict[str, Column]) -> Column:
    """The encoding of a file, NULL when undecodable."""
    found = F.when(is_utf8, F.lit("utf-8"))
    for bank, codec in BANK_CODE_PAGES.items():
        found = found.when((bank_of(path) == bank) & ~undefined[codec], F.lit(codec))
    return found


def _decoded(content: Column, encoding: Column) -> Column:
    latin1 = F.decode(content, "ISO-8859-1")
    text = F.when(encoding == "utf-8", F.decode(content, "UTF-8"))
    for codec in BANK_CODE_PAGES.values():
        text = text.when(encoding == codec, F.translate(latin1, _UPPER_LATIN1, _code_page_table(codec)))
    return text


def _without_bom(content: Column) -> Column:
    return F.when(F.substring(content, 1, 3) == F.lit(BOM), F.substring(content, F.lit(4), F.length(content))).otherwise(content)


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``encoding`` (``utf-8``, ``cp1250``, ``iso8859_2`` or NULL when
    undecodable) and ``text`` to a table of ``(path, content)``."""
    body = F.col("body")
    undefined = {codec: _undefined(F.decode(body, "ISO-8859-1"), codec) for codec in BANK_CODE_PAGES.values()}
    with_body = files.withColumn("body", _without_bom(F.col("content")))
    coded = with_body.withColumn("encoding", _encoding(F.col("path"), F.is_valid_utf8(body), undefined))
    return coded.withColumn("text", _decoded(body, F.col("encoding"))).drop("body")


# Possessive quantifiers keep the patterns from recursing over long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def split_records(text: Column, delim: Column) -> Column:
    """CSV records of a file by the line they start on: line breaks inside
    quotes belong to the field, and the lines they fill are left as ``''``."""

    def parts(d: str) -> Column:
        return F.regexp_extract_all(text, F.lit(rf"((?:(?<![^{d}\n]){_QUOTED}|[^\n\"]++|\")*+)(?:\n|$)"), F.lit(1))

    def lines(record: Column) -> Column:
        whole = F.when(record.endswith("\r"), F.substring(record, F.lit(1), F.length(record) - 1)).otherwise(record)
        breaks = F.length(record) - F.length(F.replace(record, F.lit("\n"), F.lit("")))
        return F.concat(F.array(whole), F.array_repeat(F.lit(""), breaks))

    return F.flatten(F.transform(F.when(delim == ";", parts(";")).otherwise(parts(",")), lines))


def _split_pattern(delim: str) -> str:
    return f"{delim}({_QUOTED}|[^{delim}]*+)"


def split_fields(line: Column, delim: Column) -> Column:
    """CSV fields of one record: quoted fields unquoted (doubled quotes undone),
    empty fields as ``''``.  The delimiter is ``;`` or ``,``."""

    def parts(d: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(_split_pattern(d)), 1)

    raw = F.when(delim == ";", parts(";")).otherwise(parts(","))
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Every line of every decodable file: ``(path, encoding, delimiter,
    line_no, fields)``.  The header (line 1) decides the delimiter: ``;`` when
    it holds one, else ``,``.  Blank lines are dropped; numbering counts them.

    Lines are hash-partitioned by file before fields are split, so the regular
    expressions run in parallel tasks and each file's lines sit together for
    :func:`file_layout`.
    """
    decoded = decode_files(files).where(F.col("encoding").isNotNull())
    header = F.substring_index("text", "\n", 1)
    decoded = decoded.withColumn(
        "delimiter", F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))
    ).withColumn("lines", split_records(F.col("text"), F.col("delimiter")))
    exploded = decoded.select(
        "path", "encoding", "delimiter", F.posexplode("lines").alias("pos", "line")
    ).where(F.col("line") != "")
    return exploded.repartition("path").select(
        "path",
        "encoding",
        "delimiter",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        split_fields(F.col("line"), F.col("delimiter")).alias("fields"),
    )


def folder_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The lines of every file below ``folder`` as :func:`file_lines` gives them, and
    (path, encoding) of all files; ``path`` is relative to the folder.

    A large file is read and split in many tasks.  Its records are stored once,
    as its encoding depends on all of them.
    """
    root = unquote(spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()).rstrip("/") + "/"

    def relative(path: Column) -> Column:
        return F.substring(path, F.locate(root, path) + len(root), F.length(path))

    # File paths of text lines come as URIs, in which a plus sign is just that.
    plain = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    records = csv_records(spark, folder).withColumn("path", relative(plain))
    content = F.when(F.col("line_no") == 1, _without_bom(F.col("record"))).otherwise(F.col("record"))
    records = cut_lineage(records.withColumn("record", content), spark, "csv_records")
    latin1 = F.decode("record", "ISO-8859-1")
    seen = records.groupBy("path").agg(
        F.every(F.is_valid_utf8("record")).alias("utf8"), *[F.some(_undefined(latin1, c)).alias(c) for c in BANK_CODE_PAGES.values()]
    )
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(relative(F.col("path")).alias("path"))
    undefined = {c: F.coalesce(c, F.lit(False)) for c in BANK_CODE_PAGES.values()}
    encodings = files.join(seen, "path", "left").select("path", _encoding(F.col("path"), F.coalesce("utf8", F.lit(True)), undefined).alias("encoding"))
    line = F.regexp_replace(_decoded(F.col("record"), F.col("encoding")), "\r$", "")
    lines = records.join(encodings.where("encoding is not null"), "path").select(
        "path", "encoding", "delimiter", F.col("line_no").cast("int").alias("line_no"), split_fields(line, F.col("delimiter")).alias("fields")
    )
    return lines, encodings


def raw_table(lines: DataFrame) -> tuple[DataFrame, dict[str, tuple[str, int]]]:
    """All data lines of :func:`file_lines` as one table of text columns: path,
    line_no and a column for every header that any file brings and any line fills.

    Headers are trimmed and compared exactly; a name that a file repeats gives
    further columns.  Also returned is which (header, occurrence) a column holds.
    Blank names are left out; empty fields are NULL.
    """
    heads = lines.where("line_no = 1").select("path", F.transform("fields", strip_space).alias("names"))
    so_far = F.slice("names", F.lit(1), F.col("pos") + 1)
    occurrence = F.size(F.filter(so_far, lambda n: n == F.col("header"))).alias("occurrence")
    named = heads.select("names", F.posexplode("names").alias("pos", "header")).where("header <> ''")
    # As many rows as there are different headers: they become the table's columns.
    found = named.select("header", occurrence).distinct().orderBy("header", "occurrence").collect()
    columns = {f"{i} {h.header}": (h.header, h.occurrence) for i, h in enumerate(found, 1)}  # some differ in case alone

    def place(header: str, occurrence: int) -> Column:
        return F.get(F.array_compact(F.transform("names", lambda n, i: F.when(n == header, i))), F.lit(occurrence - 1))

    places = heads.select("path", F.array(*[place(*key) for key in columns.values()]).alias("places"))

    def spread(rows: DataFrame, empty: str | bool) -> DataFrame:
        """``fields`` of each row under the table's columns, where its file's header puts them."""
        cells = [F.nullif(F.get("fields", F.get("places", F.lit(i))), F.lit(empty)).alias(c) for i, c in enumerate(columns)]
        return rows.join(places, "path").select(*[c for c in rows.columns if c != "fields"], *cells)

    data = lines.where("line_no > 1").select("path", "line_no", "fields")
    # Which columns are filled shows in the few ways in which a file's lines are.
    ways = data.select("path", F.transform("fields", lambda f: f != "").alias("fields")).distinct()
    filled = drop_empty_columns(spread(ways, False).drop("path"), placeholder="").columns if columns else []
    return spread(data, "").select("path", "line_no", *[F.col(f"`{c}`") for c in filled]), {c: columns[c] for c in filled}


def _is_standard(name: str, header: Column) -> Column:
    return strip_space(header).isin(*HEADER_ALIASES[name])


def file_layout(lines: DataFrame) -> DataFrame:
    """Add each file's header, its non-empty positions and, per ledger column,
    the position feeding it (``pos_<column>``) to every line.

    A position feeds a column when its trimmed header is a known spelling, the
    column holds a non-empty value in the file, and no earlier position feeds
    that column.  The layout is aggregated once per file (partial aggregation
    keeps one row per file and task) and joined back on ``path``, the key the
    lines are already partitioned by.
    """
    nonempty = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("fields"), F.lit(1))),
        lambda p: F.coalesce(F.get(F.col("fields"), p - 1), F.lit("")) != "",
    )
    per_file = lines.groupBy("path").agg(
        F.min_by("fields", "line_no").alias("header"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("line_no") > 1, nonempty)))).alias("filled"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
    )
    header_positions = F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1)))

    def feeds(name: str):
        def test(p: Column) -> Column:
            head = F.coalesce(F.get(F.col("header"), p - 1), F.lit(""))
            return _is_standard(name, head) & F.array_contains(F.col("filled"), p)

        return test

    per_file = per_file.withColumns(
        {f"pos_{name}": F.array_min(F.filter(header_positions, feeds(name))) for name in STANDARD_COLUMNS}
    )
    return lines.join(per_file, "path")


def header_map(lines: DataFrame) -> DataFrame:
    """One row per header position of each file: ``(path, position, header,
    standard)``; ``standard`` is the ledger column the position feeds (see
    :func:`file_layout`), NULL for unknown, blank, empty or repeated columns.
    In files without a transaction-date column the posting-date column feeds
    ``posting_date`` (and the ledger date falls back to it)."""
    heads = file_layout(lines).where(F.col("line_no") == 1)
    exploded = heads.select(
        "path", *[f"pos_{c}" for c in STANDARD_COLUMNS], F.posexplode("header").alias("pos", "header")
    ).withColumn("position", (F.col("pos") + 1).cast("int"))
    standard = None
    for c in STANDARD_COLUMNS:
        cond = F.col("position") == F.col(f"pos_{c}")
        standard = F.when(cond, F.lit(c)) if standard is None else standard.when(cond, F.lit(c))
    return exploded.select("path", "position", "header", standard.alias("standard"))


def _field(name: str) -> Column:
    v = F.get(F.col("fields"), F.col(f"pos_{name}") - 1)
    return F.when(v != "", v)


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of every data line of :func:`file_lines`.

    Columns: path, line_no, account_id, date, posting_date, description,
    amount, balance, currency.  Empty fields count as missing; the date falls
    back to the posting date in files without a transaction-date column.
    """
    data = file_layout(lines).where(F.col("line_no") > 1)
    date_raw = F.when(F.col("pos_date").isNotNull(), _field("date")).otherwise(_field("posting_date"))
    return data.select(
        "path",
        "line_no",
        account_of(F.col("path")).alias("account_id"),
        parse_date(date_raw).alias("date"),
        parse_date(_field("posting_date")).alias("posting_date"),
        build_description(_field("counterparty"), _field("title"), _field("details")).alias("description"),
        parse_amount(_field("amount")).alias("amount"),
        parse_amount(_field("balance")).alias("balance"),
        _field("currency").alias("currency"),
    )


def layout_report(encodings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file of ``encodings`` (path, encoding), whose lines are ``lines``: encoding used (NULL when undecodable), delimiter, data lines,
    the header mapping as ``column -> position`` and an error text."""
    heads = file_layout(lines).where(F.col("line_no") == 1)
    mapping = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(s).alias("k"), F.col(f"pos_{s}").alias("v")) for s in STANDARD_COLUMNS]),
            lambda e: e["v"].isNotNull(),
        )
    )
    info = heads.select("path", "delimiter", "data_lines", mapping.alias("mapping"))
    return encodings.join(info, "path", "left").select(
        "path",
        "encoding",
        "delimiter",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        "mapping",
        F.when(F.col("encoding").isNull(), F.lit("undecodable: not UTF-8 and no code page fits"))
        .when(account_of(F.col("path")).isNull(), F.lit("no account number in the path"))
        .alias("error"),
    )


def export_rows(files: DataFrame) -> DataFrame:
    """:func:`typed_rows` of a table of files (path, content)."""
    return typed_rows(file_lines(files))


def file_report(files: DataFrame) -> DataFrame:
    """:func:`layout_report` of a table of files (path, content)."""
    return layout_report(decode_files(files).select("path", "encoding"), file_lines(files))


# Header names of the upload path (one known dialect, names trimmed).
LOCALE_COLUMNS = {
    "txn_date": "Data transakcji",
    "post_date": "Data księgowania",
    "counterparty": "Dane kontrahenta",
    "title": "Tytuł",
    "details": "Szczegóły",
    "amount": "Kwota transakcji (waluta rachunku)",
    "balance": "Saldo po transakcji",
    "currency": "Waluta",
}


def locale_rows(files: DataFrame, prefix: str = "landing/nbk/", code_page: str = "cp1250", delimiter: str = ";") -> DataFrame:
    """Bulk read of one known dialect, as the upload path reads a file.

    Only files whose path starts with ``prefix`` and whose bytes are not valid UTF-8
    are read (in a full path the landing folder may lie anywhere), as ``code_page`` text with ``delimiter``.  Columns are found by trimmed header
    name (first occurrence).  ``date`` is the posting date whenever the file has
    a posting-date column, even where its value is missing, else the
    transaction date.  Text columns stay raw (empty fields missing).
    """
    full = F.col("path").rlike("^([A-Za-z][A-Za-z0-9+.-]*:|/)") & F.col("path").contains("/" + prefix)
    chosen = files.where((F.col("path").startswith(prefix) | full) & ~F.is_valid_utf8(F.col("content")))
    text = F.translate(F.decode(F.col("content"), "ISO-8859-1"), _UPPER_LATIN1, _code_page_table(code_page))
    lines = chosen.select("path", F.posexplode(split_records(text, F.lit(delimiter))).alias("pos", "line")).where(
        F.col("line") != ""
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), split_fields(F.col("line"), F.lit(delimiter)).alias("fields"))
    heads = lines.where(F.col("line_no") == 1).select(
        "path", F.posexplode("fields").alias("pos", "header")
    )
    trimmed = strip_space(F.col("header"))
    positions = heads.groupBy("path").agg(
        *[F.min(F.when(trimmed == name, F.col("pos") + 1)).alias(f"pos_{key}") for key, name in LOCALE_COLUMNS.items()]
    )
    data = lines.where(F.col("line_no") > 1).join(positions, "path")

    def fld(key: str) -> Column:
        v = F.get(F.col("fields"), F.col(f"pos_{key}") - 1)
        return F.when(v != "", v)

    txn, post = parse_date(fld("txn_date")), parse_date(fld("post_date"))
    return data.select(
        "path",
        "line_no",
        F.when(F.col("pos_post_date").isNotNull(), post).otherwise(txn).alias("date"),
        txn.alias("txn_date"),
        post.alias("post_date"),
        fld("counterparty").alias("counterparty"),
        fld("title").alias("title"),
        fld("details").alias("details"),
        parse_amount(fld("amount")).alias("amount"),
        parse_amount(fld("balance")).alias("balance"),
        fld("currency").alias("currency"),
    )
