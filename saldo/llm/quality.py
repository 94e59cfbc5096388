"""Text quality from weak labels.

Simple heuristics vote on every document.  Expectation-maximisation estimates
how far each can be trusted, which gives every document a probability of being
good.  A linear scorer over hashed byte trigrams learns from these soft labels
and then judges all documents, also where the heuristics disagree or are
silent.  Abusive texts are never good, however well they are written.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm.label_model import NO, SILENT, YES, fit_logistic, posterior
from saldo.session import cut_lineage

BUCKETS = 4096
#: Texts with at least this probability of being good are kept.
ACCEPT = 0.3

#: Insults in English, German, French and Spanish, in small letters.
INSULTS = frozenset(
    """
    idiot idiots idiotic moron morons moronic imbecile imbeciles cretin cretins stupid dumb dumbass dumbasses retard retards retarded
    loser losers scum scumbag scumbags trash garbage filth filthy vermin pathetic worthless disgusting despicable clown clowns fool fools
    jerk jerks bastard bastards bitch bitches asshole assholes arsehole arseholes dickhead dickheads fuck fucking fucker fuckers
    motherfucker motherfuckers shit shitty bullshit cunt cunts whore whores slut sluts twat wanker wankers prick douchebag
    idioten idiotin idiotisch dummkopf dumm trottel depp deppen vollidiot schwachkopf blödmann arschloch arschlöcher scheiße scheisse
    schlampe hure hurensohn wichser fotze missgeburt abschaum drecksau dreckskerl mistkerl versager widerlich erbärmlich wertlos ekelhaft
    idiote idiotes imbécile imbéciles crétin crétins débile débiles abruti abrutis connard connards connasse salaud salauds salope salopes
    pute putain enculé enculés merde ordure ordures racaille minable pathétique dégoûtant
    idiota idiotas imbécil estúpido estúpida estúpidos estúpidas tonto tonta gilipollas cabrón cabrones pendejo pendejos puta puto mierda
    escoria basura patético patética asqueroso asquerosa inútil maricón zorra
    """.split()
)
_WORD = re.compile(r"\w+")


def abusive(text: str) -> bool:
    """Whether a text insults: at least twice, and with one word in 200 or more.
    A single such word may be harmless, or quoted."""
    words = _WORD.findall(text.lower())
    return sum(map(INSULTS.__contains__, words)) >= max(2, len(words) / 200)


def _among(characters: str) -> np.ndarray:
    out = np.zeros(256)
    out[list(characters.encode())] = 1
    return out


_UPPER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _among("abcdefghijklmnopqrstuvwxyz")
_LOWER[128:] = 1  # letters of other alphabets
_SPACE = _among(" \n\t\r")
_DIGIT = _among("0123456789")


def _stutter(words: list[str]) -> float:
    """Share of words that repeat the one before."""
    return sum(map(operator.eq, words, words[1:])) / max(1, len(words))


def votes(text: str) -> list[int]:
    """What each heuristic says about a text.  Most speak up only when something
    is wrong; two recognise running prose."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    visible = max(1.0, float(counts.sum() - counts @ _SPACE))
    small, capital, digits = float(counts @ _LOWER), float(counts @ _UPPER), float(counts @ _DIGIT)
    words = text.split()
    stutter, symbols = _stutter(words), visible - small - capital - digits
    lines = [x for x in text.split("\n") if x]
    sentences = max(1, text.count(". ") + text.count(".\n") + text.endswith("."))

    def wrong(sign: bool) -> int:
        return NO if sign else SILENT

    return [
        wrong(small < 0.9 * visible and len(words) > 10),  # running text is mostly small letters
        wrong(symbols > 0.08 * visible and len(words) > 10),  # with few symbols
        wrong(capital > 0.2 * (small + capital) and len(words) > 10),  # and few capitals
        wrong(stutter > 0.15),  # words aren't said again and again
        wrong(len(lines) > 3 and len(set(lines)) < 0.5 * len(lines)),  # nor lines
        YES if small > 0.93 * visible and stutter < 0.05 else SILENT,
        YES if 3 < len(words) / sentences < 40 and max(10 * stutter, symbols / visible * 10, capital / visible * 4) < 0.6 else SILENT,
    ]


def _trigrams(text: str) -> np.ndarray:
    """Hash bucket of every three neighbouring bytes."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    return (raw[:-2] * np.uint16(0x6F4F) ^ raw[1:-1] * np.uint16(0x3A95) ^ raw[2:] * np.uint16(0x9E37)) >> np.uint16(4)


def _features(text: str) -> np.ndarray:
    """Share of each trigram bucket, the share of stuttered words, and how much
    the text tells: near 0 for a few words, near 1 for a page."""
    found = _trigrams(text)
    shares = np.bincount(found, minlength=BUCKETS) / max(1, len(found))
    return np.array([*shares, _stutter(text.split()), _evidence(len(found))], np.float16)


def _evidence(trigrams: int) -> float:
    return trigrams / (trigrams + 300)


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; ``reliability`` is how often each heuristic is right."""

    weights: np.ndarray
    centre: float
    bias: float
    reliability: np.ndarray

    def probability(self, text: str | None) -> float:
        found = _trigrams(text or "")
        if not len(found) or abusive(text):
            return 0.0
        score = float(self.weights[found].mean()) + self.weights[BUCKETS] * _stutter(text.split()) - self.centre
        return float(1 / (1 + np.exp(-np.clip(_evidence(len(found)) * score + self.bias, -30, 30))))

    def column(self, text: str) -> Column:
        """The probability that the text in column ``text`` is good, as a column.
        Abusive texts get 0, as do null texts and those under three bytes, which have
        nothing to judge."""

        @F.pandas_udf(T.DoubleType())
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(self.probability, na_action=None).astype(float)

        return score(F.col(text))


def fit(spark: SparkSession, docs: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit a scorer to ``docs`` (doc_id, text).

    All documents vote and all votes count in the estimated reliabilities; the
    scorer learns from about ``sample`` documents, chosen by a hash of their
    contents.  Without documents everything is judged good.
    """
    total = docs.count()
    share = min(1.0, sample / max(1, total))
    chosen = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 30) - 1)) < int(share * (1 << 30))
    schema = T.StructType([T.StructField("pattern", T.IntegerType()), T.StructField("features", T.BinaryType())])
    base = 3 ** np.arange(len(votes("")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).to_pylist()
            pattern = [int(votes(t or "") @ base) for t in texts]
            features = [_features(t).tobytes() if t and c else None for t, c in zip(texts, b.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.int32()), pa.array(features, pa.binary())], names=schema.names)

    voted = cut_lineage(docs.select("text", chosen.alias("chosen")).mapInArrow(vote, schema), spark, "quality_votes")
    patterns = voted.groupBy("pattern").count().toPandas()
    lenient = QualityModel(np.zeros(BUCKETS + 1, np.float32), 0.0, 30.0, np.empty(0))
    if not len(patterns):
        return lenient
    said = patterns["pattern"].to_numpy()[:, None] // base % 3
    good, reliability = posterior(said, patterns["count"].to_numpy())
    rows = voted.where("features is not null").limit(2 * sample).toPandas()
    if not len(rows):
        return lenient
    x = np.frombuffer(b"".join(rows["features"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    x, evidence = x[:, :-1], x[:, -1:]
    # Rare trigrams tell as much as common ones once every feature has the same spread.
    mean, scale = x.mean(0), 1 / (x.std(0) + 1e-4)
    labels = rows["pattern"].map(dict(zip(patterns["pattern"], good))).to_numpy(np.float32)
    weights, bias = fit_logistic(evidence * (x - mean) * scale, labels, penalty=3e-3)
    weights = weights * scale
    return QualityModel(weights, float(mean @ weights), bias, reliability)
