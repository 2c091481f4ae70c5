"""Personal data in texts: exact patterns, and spans that a trained tagger adds.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Their spans are also
the labels from which a character tagger learns what such data looks like in context, in several
spellings. The tagger then finds phone numbers and others that the patterns do not cover.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table, text_or_empty
from callscope.llm.span_tagger import WINDOW, SpanTagger, char_codes

KINDS = ("email", "ip", "card", "phone")
# Documents that the tagger is fitted on, at most; they are drawn by the hash of their text.
TRAINING_DOCUMENTS = 1500
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAYBE = r"[0-9@]"


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def is_ip(text: str) -> bool:
    """Four parts of at most 255, however many zeros they begin with."""
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def is_card(text: str) -> bool:
    """12 to 19 digits with a valid Luhn checksum."""
    digits = _digits(text)[::-1]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs, so that other text costs nothing."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return spans


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) by the patterns, by start and then kind. Kinds may overlap each other."""
    found = [(0, a, b) for a, b in _emails(text)]
    for kind, pattern, valid in ((1, _IP, is_ip), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], s[0]))


_VALID = (lambda t: len(_emails(t)) == 1, lambda t: _IP.fullmatch(t) and is_ip(t), is_card, is_phone)


def _training_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans and other digits, with their tags.

    Some phone numbers lose their plus sign, so that the tagger learns them from their shape.
    """
    rng = np.random.default_rng(seed)
    codes, tags = [], []
    for text in texts:
        spans, free = [], 0
        for span in pattern_spans(text):
            if span[1] >= free:
                spans.append(span)
                free = span[2]
        marks = np.zeros(len(text), np.int64)
        keep = np.ones(len(text), bool)
        for kind, a, b in spans:
            if kind == 3 and rng.random() < 0.4:
                keep[a] = False
                a += 1
            marks[a:b] = 2 * kind + 2
            marks[a] = 2 * kind + 1
        coded, marks = char_codes(text)[keep], marks[keep]
        centres = np.flatnonzero((coded == 64) | (coded >= 48) & (coded <= 57))
        for centre in rng.choice(centres, min(3, len(centres)), replace=False) if len(centres) else []:
            start = max(0, int(centre) - int(rng.integers(8, WINDOW - 8)))
            part = slice(start, start + WINDOW)
            short = WINDOW - len(coded[part])
            codes.append(np.pad(coded[part], (0, short), constant_values=32))
            tags.append(np.pad(marks[part], (0, short)))
            # A span that the window cuts at its start goes on, so its first tag opens it.
            if tags[-1][0] and tags[-1][0] % 2 == 0:
                tags[-1][0] -= 1
    return np.array(codes), np.array(tags)


def train_tagger(docs: DataFrame, text_col: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> SpanTagger | None:
    """A tagger fitted on at most ``max_documents`` texts with a digit or an @; None if there are none."""
    rows = docs.where(F.col(text_col).rlike(_MAYBE)).select(F.col(text_col).alias("text"))
    share = int(1_000_000 * max_documents / max(1, rows.count())) + 1
    # Long texts are cut around their labels before they reach the driver.
    around = F.regexp_extract_all(F.col("text"), F.lit(r"(?s)(.{0,90}[0-9@].{0,120})"), F.lit(1))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).limit(max_documents).select(F.array_join(F.slice(around, 1, 8), " "))
    codes, tags = _training_windows([row[0] for row in rows.collect()])
    if not len(codes):
        return None
    tagger = SpanTagger(len(KINDS))
    tagger.fit(codes, tags)
    return tagger


def personal_spans(text: Column, tagger: SpanTagger | None, spark: SparkSession) -> Column:
    """All personal data of a text: kind, start, end (code points, end exclusive), and if a pattern found it.

    Spans are sorted by start and kind. The tagger adds a span only where no pattern has one, and only
    if it has the digits or the address that its kind needs. Null and empty texts have no spans.
    """
    shared = spark.sparkContext.broadcast(tagger)

    def wanted(codes: np.ndarray) -> np.ndarray:
        return (codes == 64) | (codes >= 48) & (codes <= 57)

    def find(texts: pd.Series) -> pd.Series:
        found = [[(*s, True) for s in pattern_spans(t)] for t in texts]
        for at in range(0, len(texts), 256) if shared.value else ():
            some = texts.iloc[at : at + 256].tolist()
            for k, spans in enumerate(shared.value.find(some, wanted), at):
                known = [(a, b) for _, a, b, _ in found[k]]
                for kind, a, b in spans:
                    text = texts.iloc[k]
                    # Part of a longer word or number is not a span.
                    whole = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
                    if whole and all(b <= x or a >= y for x, y in known) and _VALID[kind](text[a:b]):
                        found[k].append((kind, a, b, False))
        return pd.Series([
            [{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in sorted(spans, key=lambda s: (s[1], s[0]))]
            for spans in found
        ])

    # Every kind needs a digit or an @, so other texts need not leave the JVM.
    return F.pandas_udf(find, SPANS_TYPE)(F.when(text.rlike(_MAYBE), text).otherwise(""))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty(F.col("text")).alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text"), train_tagger(docs), spark).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["pattern"])
    return found.select(
        "doc_id", *map(of_kind, KINDS), F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
