"""Toxic documents, by subword vectors learned from labelled ones.

The model (``subword_bag``) is fitted on a bounded sample of labelled documents and scores every text
whole, so that misspelt and compound forms of known words count as well.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table, text_or_empty
from callscope.llm.subword_bag import BUCKETS, SubwordBag

# Labelled toxic texts that the model is fitted on, at most about so many, and clean ones for each of
# them. More clean ones than toxic ones make a false alarm count for more than a miss.
TOXIC_TEXTS, CLEAN_FOR_EACH = 1500, 2
# Longer texts are scored, but not learned from.
LONGEST_LESSON = 100_000
# Texts scored together.
AT_ONCE = 64


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the identifier, whose labels are never used."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> SubwordBag:
    """A model of the labels' ``toxic`` (1 or 0; other values don't count).

    The lessons are drawn by a hash of the identifier, so that every run draws the same ones. Labels of
    one doc_id that contradict each other teach both. With labels of one class only, the model always
    answers with that class; without labels it calls nothing toxic.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic = min(TOXIC_TEXTS, totals.get(1, TOXIC_TEXTS))
    chance = F.when(F.col("toxic") == 1, toxic / totals.get(1, 1)).otherwise(CLEAN_FOR_EACH * toxic / totals.get(0, 1))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < chance * 1_000_003)
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_LESSON)
    # The draw bounds the labels that are sent to every task.
    lessons = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text").toPandas()
    lessons = lessons.sort_values(["doc_id", "toxic", "text"])
    classes = lessons["toxic"].to_numpy(np.int64)
    if len(set(classes)) < 2:
        return SubwordBag(np.zeros(BUCKETS, np.float32), log(1e6) * (1 if len(classes) and classes[0] else -1))
    return SubwordBag.fit(list(lessons["text"]), classes)


def toxicity(text: Column, model: SubwordBag, spark: SparkSession) -> Column:
    """The probability, from 0 to 1, that a text is toxic. A null text counts as empty."""
    shared = spark.sparkContext.broadcast((model.evidence, model.bias))

    def score(texts: pd.Series) -> pd.Series:
        known = SubwordBag(*shared.value)
        odds = [known.log_odds(list(texts.iloc[at : at + AT_ONCE])) for at in range(0, len(texts), AT_ONCE)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([*odds, np.zeros(0)]), -500, 500))))

    return F.pandas_udf(score, "double")(text_or_empty(text))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
