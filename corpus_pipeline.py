"""The corpus pipeline: from raw documents to encoded training text.

``run`` applies the stages in order. Each writes its documents as Parquet to a new folder under
``spark.checkpoint.dir``, and the next stage reads them from there, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callscope.llm.bpe import encode_and_decode, read_definition
from callscope.llm.decontamination import remove_benchmark_passages
from callscope.llm.exact_dedup import drop_exact_copies
from callscope.llm.inputs import read_table
from callscope.llm.language_id import keep_identified
from callscope.llm.near_dedup import drop_near_duplicates
from callscope.workspace import run_folder

# Executors have done other stages before, whose workers still hold memory, so blocks are smaller than usual.
TOKEN_BLOCK_CHARS = 3_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a main language go."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id stays."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest doc_id stays."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out; documents that mostly consist of them go."""
    return remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as token ids, with the text that they decode to."""
    return encode_and_decode(docs, read_definition(), block_chars=TOKEN_BLOCK_CHARS)


def in_short_batches(stage: Stage) -> Stage:
    """The stage with at most a thousand rows or 4 MB in each batch that Python workers get, since documents are long."""

    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("language", in_short_batches(language)),
    ("exact_dedup", exact_dedup),
    ("near_dedup", in_short_batches(near_dedup)),
    ("benchmark_decontamination", in_short_batches(decontamination)),
    ("tokens", in_short_batches(tokens)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
