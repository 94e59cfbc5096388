"""Personal data in texts: exact patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
form are found by exact patterns.  Looser patterns propose further spans, such
as local phone numbers and disguised addresses.  Regex, gazetteer and context
labellers vote on every proposal; expectation-maximisation estimates how far
each can be trusted, and a span classifier trained on the result decides.
"""

from __future__ import annotations

import bisect
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm.label_model import NO, SILENT, YES, fit_logistic, posterior
from saldo.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_DIGIT = re.compile(r"[0-9]")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A failed start in a run of digits fails from every later digit of the run too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = (
    re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT|@)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT|\.)[\])]) ?[A-Za-z0-9-]{2,63}){1,4}"),
    re.compile(r"(?<![\w.])(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3}(?![\w.])|(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    re.compile(r"(?<![\w.-])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![\w-])"),
    re.compile(r"(?<![\w.,+-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
)
#: Words that announce a kind of data, and words that announce other numbers.
_CUES = (
    re.compile(r"e-?mail|contact|write to|courriel|correo", re.I),
    re.compile(r"\bip\b|host|server|address|adresse", re.I),
    re.compile(r"card|visa|amex|credit|carte|karte|tarjeta", re.I),
    re.compile(r"phone|\btel|call|fax|mobile|mobil|handy|m[óo]vil|\+[0-9]{1,3} *$", re.I),
)
_OTHERS = re.compile(r"version|isbn|order|invoice|page|item|token|key|\bno\.|\$ *$|€ *$|§ *$|= *\"?$", re.I)
_KNOWN_ENDS = re.compile(r"\b(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|pl|eu)\Z", re.I)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the usual forms, by kind and start; matches of a
    kind are leftmost and don't overlap, and those that fail a check are left
    out without a second try."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        before = at
        while before > last and text[before - 1] in _LOCAL:
            before -= 1
        if before < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((EMAIL, before, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        found += [(IP, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found += [(CARD, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _form(kind: int, span: str) -> int:
    """The regex labeller: does the span keep the strict rules of its kind?"""
    digits = _digits(span)
    if kind == CARD:
        return YES if _luhn(digits) else NO
    if kind == PHONE:
        return YES if 7 <= len(digits) <= 15 and len(set(digits)) > 2 else NO
    if kind == IP and ":" not in span:
        return YES if all(int(p) < 256 for p in re.findall("[0-9]+", span)) else NO
    return YES


def _listed(kind: int, span: str) -> int:
    """The gazetteer labeller: known endings, number blocks and issuers."""
    digits = _digits(span)
    if kind == EMAIL:
        return YES if _KNOWN_ENDS.search(span.rstrip(")]")) else SILENT
    if kind == IP:
        return NO if digits.startswith("0") else SILENT
    if kind == CARD:
        return YES if re.match("4|5[1-5]|2[2-7]|3[47]|6", digits) else NO
    return YES if re.match(r"\+|\(|0", span) else SILENT


def _context(kind: int, text: str, start: int) -> int:
    """The context labeller: what the words before the span announce."""
    before = text[max(0, start - 30) : start]
    return YES if _CUES[kind].search(before) else NO if _OTHERS.search(before) else SILENT


def spans(text: str | None) -> list[tuple[int, int, int, int, bool]]:
    """(kind, start, end, votes, exact) of all exact and proposed spans.  Votes
    hold the three labellers' answers; proposals never overlap other spans."""
    if not text:
        return []
    exact = exact_spans(text)
    if not exact and not _DIGIT.search(text) and "[" not in text and "(" not in text:
        return []
    starts, ends = [], []  # what is taken, as disjoint ranges in order
    for s, e in sorted(span[1:] for span in exact):
        if ends and s < ends[-1]:
            ends[-1] = max(ends[-1], e)
        else:
            starts.append(s)
            ends.append(e)
    out = [(*span, True) for span in exact]
    for kind, pattern in enumerate(_LOOSE):
        for m in pattern.finditer(text):
            i = bisect.bisect_right(ends, m.start())
            if i == len(ends) or m.end() <= starts[i]:
                starts.insert(i, m.start())
                ends.insert(i, m.end())
                out.append((kind, *m.span(), False))
    return [(k, s, e, _form(k, text[s:e]) + 3 * _listed(k, text[s:e]) + 9 * _context(k, text, s), x) for k, s, e, x in sorted(out)]


_FOUND = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("kind", "start", "end", "votes")] + [T.StructField("exact", T.BooleanType())]))


def find_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, found) of every whole text of ``docs`` (doc_id, text), stored.
    ``found`` lists exact spans and proposals with their votes; it is empty for
    null texts and most others, so the table is small."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("found", _FOUND)])
    kind = pa.list_(pa.struct([(f.name, pa.bool_() if f.name == "exact" else pa.int32()) for f in _FOUND.elementType.fields]))
    names = _FOUND.elementType.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[dict(zip(names, s)) for s in spans(t.as_py())] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kind)], names=schema.names)

    return cut_lineage(docs.select("doc_id", "text").mapInArrow(scan, schema), spark, "personal_data")


def train(found: DataFrame) -> list[int]:
    """Fit the span classifier to what ``find_spans`` gives and return the codes
    ``27 * kind + votes`` that it accepts.

    Only the counts of distinct codes reach the driver, at most 108 rows.
    """
    code = F.expr("27 * s.kind + s.votes").alias("code")
    counts = found.select(F.explode("found").alias("s")).groupBy(code).count().toPandas()
    if not len(counts):
        return []
    codes, n = counts["code"].to_numpy(), counts["count"].to_numpy()
    votes = np.stack([codes % 27 // base % 3 for base in (1, 3, 9)], axis=1)
    likely, _ = posterior(votes, n)
    x = np.hstack([np.eye(len(KINDS))[codes // 27], votes == YES, votes == NO]).astype(np.float64)
    weights, bias = fit_logistic(x, likely, np.sqrt(n), steps=2000)
    return sorted(codes[x @ weights + bias > 0].tolist())


def accepted(found: str, codes: list[int]) -> Column:
    """The spans in column ``found`` that are exact or accepted."""
    allowed = F.array(*[F.lit(c) for c in codes]).cast("array<int>")
    return F.filter(found, lambda s: s["exact"] | F.array_contains(allowed, 27 * s["kind"] + s["votes"]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind and then start."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: str, codes: list[int]) -> Column:
    """Column ``text`` with every exact or accepted span replaced by its kind in
    brackets; null stays null."""
    allowed = set(codes)

    def clean(value: str | None) -> str | None:
        out, last = [], 0
        for kind, start, end, votes, exact in sorted(spans(value), key=lambda s: (s[1], -s[2])):
            if (exact or 27 * kind + votes in allowed) and end > last:
                out += [value[last:start], f"[{KINDS[kind].upper()}]" if start >= last else ""]
                last = end
        return value if value is None else "".join(out) + value[last:]

    @F.pandas_udf(T.StringType())
    def replace(values: pd.Series) -> pd.Series:
        return values.map(clean, na_action=None).astype(object)

    return replace(F.col(text))
