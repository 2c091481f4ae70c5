"""Byte-pair encoding by a table of distinct words, and decoding by a table of pieces.

The tokenizer never joins characters across white space. So every distinct word between white
space is encoded once for the whole corpus, and its ids are joined back to all its places. Decoding
looks up the piece of each id.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import id_and_text, read_table
from callscope.llm.word_table import BLOCK_CHARS, join_back, word_values

VOCABULARY_FILE = "word_bpe_49k.json"

_NO_SPACE = re.compile(r"(?:\S|[\x1c-\x1f])+")


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that lower-cases text and drops white space.

    ``definition`` is the text of its file. Its large parts are only built for those who encode or decode,
    since splitting needs none of them.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None:
            raise ValueError("not a lower-casing word tokenizer")
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._any_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._definition = definition

    @cached_property
    def _pieces(self) -> pa.Array:
        """The piece of each id."""
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        pieces = {i: piece for piece, i in vocabulary.items()} | {i: t for t, i in self._special.items()}
        return pa.array(map(pieces.get, range(max(pieces) + 1)), pa.string())

    @cached_property
    def _words(self):
        """The library's tokenizer. Text is normalised before it is split, so the library must not do it again."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(json.dumps(json.loads(self._definition) | {"normalizer": None, "added_tokens": []}))

    def split(self, text: str) -> list[str]:
        """The parts of a text between white space, in order. Special tokens come apart, each after a space."""
        if self._any_special is None or self._any_special.search(text) is None:
            return self._split_plain(text)
        parts = self._any_special.split(text)
        return [w for k, part in enumerate(parts) for w in ([" " + part] if k % 2 else self._split_plain(part))]

    def _split_plain(self, text: str) -> list[str]:
        # Each character is lower-cased by itself: a sigma has one form, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # The information separators count as white space for Python but not for the tokenizer.
        return _NO_SPACE.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word that ``split`` gave."""
        # The library's results are large, so only the ids of a few thousand words are kept at a time.
        parts = (words[at : at + 2000] for at in range(0, len(words), 2000))
        coded = [e.ids for part in parts for e in self._words.encode_batch_fast(part, add_special_tokens=False)]
        return [[self._special[w[1:]]] if w[0] == " " else ids for w, ids in zip(words, coded)]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The texts of runs of ids with the given lengths.

        A text is the pieces of its ids with a space between each two, which is how the library decodes them.
        """
        return _join_runs(self._pieces.take(pa.array(ids)), lengths)


def _join_runs(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Runs of texts with the given lengths, each joined by spaces."""
    ends = np.cumsum(lengths, dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), parts), " ")


@lru_cache(maxsize=1)
def _load(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


@lru_cache(maxsize=1)
def _tokenizer(shared: Broadcast) -> WordTokenizer:
    """The tokenizer of a shared definition. That is long, so it is compared once for each task, not for each text."""
    return _load(shared.value)


def encode_and_decode(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per document: doc_id, its token ids, and the text that they decode to.

    ``definition`` is the text of a tokenizer file. Null and empty texts have no ids and decode to an
    empty text. Rows that repeat an identifier are encoded each. Smaller blocks (``block_chars``) need less
    memory and shuffle more.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def split(text: str) -> list[str]:
        return _tokenizer(shared).split(text)

    def ids_of(words: list[bytes], counts: np.ndarray) -> list[str]:
        coded = _tokenizer(shared).encode_words([w.decode("utf-8", "surrogatepass") for w in words])
        return [" ".join(map(str, ids)) for ids in coded]

    def finish(documents: pd.DataFrame, places: list[np.ndarray], values: list[str]) -> pd.DataFrame:
        lengths = np.fromiter((v.count(" ") + 1 for v in values), np.int64, len(values))
        flat = np.fromstring(" ".join(values), np.int32, sep=" ")
        starts = np.cumsum(lengths) - lengths
        decoded = _tokenizer(shared).decode(flat, lengths)

        def ids_at(at: np.ndarray) -> np.ndarray:
            n = lengths[at]
            return flat[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]

        texts = _join_runs(decoded.take(pa.array(np.concatenate(places))), np.array(list(map(len, places))))
        return documents.assign(ids=list(map(ids_at, places)), decoded=texts.to_numpy(zero_copy_only=False))

    values = word_values(rows, split, ids_of, block_chars=block_chars)
    return join_back(rows, split, values, finish, "doc_id bigint, ids array<int>, decoded string", block_chars=block_chars)


def decode(ids: Column, definition: str, spark: SparkSession) -> Column:
    """The text of stored arrays of ids. A null array gives null."""
    shared = spark.sparkContext.broadcast(definition)

    def join_pieces(rows: pd.Series) -> pd.Series:
        decode_run = _tokenizer(shared).decode
        return rows.map(lambda row: None if row is None else decode_run(row, np.array([len(row)]))[0].as_py())

    return F.pandas_udf(join_pieces, "string")(ids)


def read_definition(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def token_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    both = encode_and_decode(read_table(spark, data_dir, "documents"), read_definition())
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
