"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary choices. For each choice, every context (the last 0 to 4 bytes) keeps a
Krichevsky-Trofimov estimate from the corpus counts, and the tree weights a context's own estimate
against those of its longer contexts by how well each would have coded the corpus. The weights make
the depths one mixture. A choice that a context never met is left to its shorter contexts.

The tree is a Spark table that grows with the corpus. Documents are read in blocks, and each block
gives its distinct sequences of five bytes. One aggregation per depth weighs the contexts, and the
resulting log-probabilities are joined to the sequences of each block.

Beside this score stands a smoothed unigram score of the words, whose counts are joined to each
document by the word table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import id_and_text, read_table
from callscope.llm.word_table import BLOCK_CHARS, blocks, join_back, word_values

DEPTH = 4
# Bytes handled at a time, unless a single text is longer.
CHUNK = 1 << 22


def _framed(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as bytes, each after DEPTH zeros and closed by one, about CHUNK bytes at a time.

    With the bytes come the starts of the texts, and which bytes belong to a text or close it.
    """
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts, 1):
        parts.append(bytes(DEPTH) + text.encode("utf-8", "surrogatepass") + b"\0")
        size += len(parts[-1])
        if i == len(texts) or size >= CHUNK:
            starts = np.cumsum([0, *map(len, parts)])
            inside = np.ones(starts[-1], bool)
            inside[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
            yield np.frombuffer(b"".join(parts), np.uint8), starts[:-1], inside
            parts, size = [], 0


def _merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([c for c, _ in parts])
    order = np.argsort(codes, kind="stable")
    found, first = np.unique(codes[order], return_index=True)
    return found, np.add.reduceat(np.concatenate([n for _, n in parts])[order], first)


def _sequences(data: np.ndarray) -> np.ndarray:
    """The DEPTH + 1 bytes that end at each byte, from the first that has so many, as one number."""
    codes = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        codes = codes << 8 | data[k : k + len(codes)]
    return codes


def _count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct sequences of each block, and how often each occurs in its training texts."""
    for block, rows in blocks(batches, BLOCK_CHARS):
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for training, texts in rows.groupby("training")["text"]:
            for data, _, inside in _framed(texts):
                found, n = np.unique(_sequences(data)[inside[DEPTH:]], return_counts=True)
                parts.append((found, n * int(training)))
        found, n = _merge_counts(parts)
        yield pd.DataFrame({"block": block, "sequence": found, "n": n})


def _number_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, rows in blocks(batches, BLOCK_CHARS):
        yield rows.assign(block=block)


def _score_block(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The log10 probability of each text of a block, its end included."""
    known, log_probs = pd.Index(found["sequence"]), found["log_prob"].to_numpy()
    scores = []
    for data, starts, inside in _framed(rows["text"]):
        at = known.get_indexer(_sequences(data)[inside[DEPTH:]])
        if (at < 0).any():
            raise RuntimeError("the documents changed between two reads: write them to a table first")
        logs = np.zeros(len(data))
        logs[inside] = log_probs[at]
        scores.append(np.add.reduceat(logs, starts))
    return pd.DataFrame({"row": rows["row"].to_numpy(), "score": np.concatenate(scores)})


def _log_gamma(x: Column) -> Column:
    """Stirling's series after four steps of the recurrence; exact to about 1e-9 for x of 0.5 or more."""
    y = x + 4
    series = (y - 0.5) * F.log(y) - y + 0.5 * float(np.log(2 * np.pi)) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3))


def log_probabilities(sequences: DataFrame) -> DataFrame:
    """The log10 probability of each sequence's last byte after the others: sequence, log_prob.

    ``sequences`` has each sequence once, with its count ``n`` in the training texts, which may be 0.
    """
    # A choice is numbered by the bits of the byte before it, after a leading one.
    choices = sequences.withColumn("level", F.explode(F.array(*map(F.lit, range(8))))).select(
        "sequence", "n", F.expr("shiftright(sequence, 8)").alias("context"),
        F.expr("shiftright(256 | (sequence & 255), 8 - level)").alias("choice"),
        F.expr("shiftright(sequence & 255, 7 - level) & 1").alias("bit"),
    )
    zeros, ones = F.col("zeros"), F.col("ones")
    estimate = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - float(np.log(np.pi))
    half = float(np.log(2))
    nodes = choices.groupBy("context", "choice").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).cast("double").alias("zeros"), F.sum(F.col("n") * F.col("bit")).cast("double").alias("ones")
    )
    depths = [nodes.withColumn("weighted", estimate).withColumn("own", F.lit(1.0)).checkpoint()]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1).cast("bigint"))
        nodes = depths[-1].groupBy(shorter.alias("context"), "choice").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below")
        ).withColumn("estimate", estimate)
        both = F.greatest("estimate", "below") + F.log1p(F.exp(-F.abs(F.col("estimate") - F.col("below")))) - half
        nodes = nodes.withColumn("weighted", both).withColumn("own", F.exp(F.col("estimate") - half - F.col("weighted")))
        depths.append(nodes.drop("below", "estimate").checkpoint())

    # From the empty context down: what the shorter contexts have settled, and what is left.
    one = (ones + 0.5) / (zeros + ones + 1)
    above = None
    for depth, nodes in enumerate(reversed(depths)):
        if above is None:
            nodes = nodes.withColumns({"settled": F.lit(0.0), "left": F.lit(1.0), "before": F.lit(0.5)})
        else:
            shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * (depth - 1)) - 1).cast("bigint"))
            nodes = nodes.withColumn("shorter", shorter).join(above, ["shorter", "choice"])
        nodes = nodes.withColumn("mixed", F.when(zeros + ones > 0, F.col("settled") + F.col("left") * one).otherwise(F.col("before")))
        above = nodes.select(
            F.col("context").alias("shorter"), "choice", (F.col("settled") + F.col("left") * F.col("own") * one).alias("settled"),
            (F.col("left") * (1 - F.col("own"))).alias("left"), F.col("mixed").alias("before"),
        )
    chosen = F.log10(F.when(F.col("bit") == 1, F.col("mixed")).otherwise(1 - F.col("mixed")))
    return choices.join(nodes.select("context", "choice", "mixed"), ["context", "choice"]).groupBy("sequence").agg(F.sum(chosen).alias("log_prob"))


def _tree_scores(rows: DataFrame) -> DataFrame:
    """The log10 probability by the context tree of each text: row, score."""
    found = rows.select("training", "text").mapInPandas(_count_sequences, "block bigint, sequence bigint, n bigint").checkpoint()
    log_probs = log_probabilities(found.groupBy("sequence").agg(F.sum("n").alias("n")).checkpoint())
    values = found.select("block", "sequence").join(log_probs, "sequence")
    texts = rows.select("row", "text").mapInPandas(_number_blocks, "row bigint, text string, block bigint")
    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInPandas(_score_block, "row bigint, score double")


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both scores of every document; the models learn from the rows where ``training`` is true.

    Words are runs without ASCII white space, with A-Z in lower case; each text closes with an end
    that counts as one more token. Null texts count as empty and have only that end. Without any
    training row all tokens are unknown and every byte is equally likely.

    Columns: doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 of the words with add-one smoothing), score (log10 probability by the context
    tree) and bits_per_byte (its code length).
    """
    rows = docs.select(F.coalesce(training, F.lit(False)).alias("training"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    def split(text: str) -> list[bytes]:
        return text.encode("utf-8", "surrogatepass").lower().split()

    def counts_of(words: list[bytes], counts: np.ndarray) -> list[str]:
        return list(map(str, counts.tolist()))

    values = word_values(rows, split, counts_of, "training").checkpoint()
    buckets = values.groupBy("bucket").agg(F.first("n_counted").alias("n"), F.first("n_different").alias("v"))
    n_words, n_different = buckets.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    ends = rows.where("training").count()
    total = n_words + ends
    unit = float(np.log10(total + n_different + (ends > 0) + 1))

    def measure(texts: pd.Series) -> dict[str, np.ndarray]:
        return {"n_bytes": np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts])}

    def finish(documents: pd.DataFrame, places: list[np.ndarray], found: list[str]) -> pd.DataFrame:
        counts = np.array(found, dtype=np.int64)
        logs, known = np.log10(counts + 1.0), counts > 0
        n_tokens = np.array([len(at) + 1 for at in places])
        return documents.assign(
            n_tokens=n_tokens,
            n_known=[int(known[at].sum()) + (ends > 0) for at in places],
            train_tokens=total,
            base_score=np.array([logs[at].sum() for at in places]) + np.log10(ends + 1) - n_tokens * unit,
        )

    fields = "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, n_bytes bigint"
    scored = join_back(rows, split, values, finish, fields, (measure, "n_bytes bigint")).join(_tree_scores(rows), "row")
    bits = -F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)
    return scored.select("doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte"))


def text_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by models of those that are not held out, six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
