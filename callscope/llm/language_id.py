"""Languages of a document as a mixture.

Each language is a distribution over byte trigrams, counted by Spark over all labelled documents. A
document's text is a mixture of languages: expectation-maximisation finds the proportions that
explain its segments best. A language that adds less to the likelihood than its penalty leaves the
set, so a stray phrase or name does not make a document multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table

# Trigrams are hashed to this many features, which bounds the model to 256 KB for each language.
FEATURES = 1 << 16
# Trigrams in a segment, the unit that has one language.
SEGMENT = 32
EM_STEPS = 25
# Texts handled together.
AT_ONCE = 256
# Trigrams are not independent; this share of their log-likelihood counts as evidence.
EVIDENCE = 0.25
# Log-likelihood that each further language must add, for each doubling of the text's length.
PENALTY = 2.0
NO_LANGUAGE = "und"
# Documents in which no language reaches this share are rejected by the filter.
MIN_SHARE = 0.5

_MODEL_FIELDS = "lang string, feature int, n bigint"


def trigram_features(data: np.ndarray) -> np.ndarray:
    """The feature of the trigram that starts at each byte but the last two. A-Z count as a-z."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    codes = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _bytes_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, each between spaces, and where each starts."""
    parts = [b"  " + (t or "").encode("utf-8", "surrogatepass") + b"  " for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
    return np.frombuffer(b"".join(parts), np.uint8), starts


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for at in range(0, len(texts), AT_ONCE):
                data, _ = _bytes_of(texts.iloc[at : at + AT_ONCE])
                totals[lang] = totals.get(lang, 0) + np.bincount(trigram_features(data), minlength=FEATURES)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "feature": seen.astype(np.int32), "n": counts[seen]})


class LanguageModel:
    """Log-probabilities of the features in each language."""

    def __init__(self, languages: list[str], log_probs: np.ndarray):
        self.languages = languages
        self.log_probs = log_probs

    def proportions(self, texts) -> list[np.ndarray]:
        """For each text the share of each language; shares of languages outside the set are 0."""
        data, starts = _bytes_of(texts)
        scores = self.log_probs[trigram_features(data)]
        cuts = [np.arange(a, b - 3, SEGMENT) for a, b in zip(starts[:-1], starts[1:])]
        sums = np.add.reduceat(scores, np.concatenate(cuts), axis=0).astype(np.float64) * EVIDENCE
        ends = np.cumsum([len(c) for c in cuts])
        return [self._mixture(part, b - a) for part, a, b in zip(np.split(sums, ends[:-1]), starts[:-1], starts[1:])]

    def _mixture(self, segments: np.ndarray, n_bytes: int) -> np.ndarray:
        penalty = PENALTY * np.log2(max(n_bytes, 2))
        singles = segments.sum(axis=0)
        chosen = [int(singles.argmax())]
        shares, fit = np.ones(1), singles[chosen[0]]
        # Languages join one at a time, the best one first, while they pay for themselves.
        best_fit = segments.max(axis=1).sum()
        while len(chosen) < len(self.languages) and best_fit - fit > penalty:
            others = [k for k in range(len(self.languages)) if k not in chosen]
            gains = [np.maximum(segments[:, chosen].max(axis=1), segments[:, k]).sum() for k in others]
            wider = [*chosen, others[int(np.argmax(gains))]]
            new_shares, new_fit = expectation_maximisation(segments[:, wider])
            if new_fit - fit <= penalty:
                break
            chosen, shares, fit = wider, new_shares, new_fit
        out = np.zeros(len(self.languages))
        out[chosen] = shares
        return out


def expectation_maximisation(log_likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture proportions of the columns for the given rows, and the log-likelihood they reach."""
    top = log_likelihoods.max(axis=1, keepdims=True)
    likelihoods = np.exp(log_likelihoods - top)
    shares = np.full(log_likelihoods.shape[1], 1 / log_likelihoods.shape[1])
    for _ in range(EM_STEPS):
        weighted = likelihoods * shares
        shares = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float((np.log((likelihoods * shares).sum(axis=1)) + top[:, 0]).sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of every language in ``lang_col``, from all rows with a text and a language.

    Only sums for each language and feature reach the driver.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = rows.mapInPandas(_count_features, _MODEL_FIELDS).groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((FEATURES, len(languages)), np.float64)
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    # Rare trigrams lean on their frequency over all languages, so that no single one decides.
    overall = (table.sum(axis=1, keepdims=True) + 0.5) / (table.sum() + 0.5 * FEATURES)
    smoothed = table + 1000 * overall
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0, keepdims=True)).astype(np.float32))


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of the main language, its share and the shares of all languages in the set.

    ``lang`` is "und", with score 0 and no shares, where the text is null or has no letter, or where
    the model knows no language. Of languages with equal shares the first by name wins.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.log_probs))

    def predict(texts: pd.Series) -> pd.DataFrame:
        known = LanguageModel(*shared.value)
        found = [(NO_LANGUAGE, 0.0, {})] * len(texts)
        asked = [i for i, t in enumerate(texts) if t is not None and known.languages]
        for at in range(0, len(asked), AT_ONCE):
            some = asked[at : at + AT_ONCE]
            for i, shares in zip(some, known.proportions(texts.iloc[some])):
                main = int(shares.argmax())
                every = {known.languages[k]: float(shares[k]) for k in np.flatnonzero(shares)}
                found[i] = (known.languages[main], min(1.0, float(shares[main])), every)
        return pd.DataFrame(found, columns=["lang", "score", "shares"])

    with_letter = F.when(text.rlike(r"\p{L}"), text)
    return F.pandas_udf(predict, "lang string, score double, shares map<string,double>")(with_letter)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the identifier, never used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def keep_identified(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that have a main language: one with at least ``min_share`` of the text.

    Null texts, texts without letters and texts without a main language go. Without any labelled
    document nothing can be learned and every document goes.
    """
    model = train(docs)
    found = identify(F.col("text"), model, docs.sparkSession)
    return docs.where((found["lang"] != NO_LANGUAGE) & (found["score"] >= min_share))
