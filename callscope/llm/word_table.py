"""Work done once for each distinct word of a corpus, and joined back to the words by position.

Documents are read in blocks. A block sends its distinct words to the word table, packed into one
row for each bucket of words, and gets their values back the same way. Its documents keep only the
places of their words in the block's list. So the shuffles carry each distinct word of a block
once, however often it occurs, and no task ever holds the vocabulary of the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from callscope.llm.inputs import shuffle_width

# Gives the words of a text, in order, all as text or all as bytes. No word may contain a line break.
Split = Callable[[str], list]
# Gives a value for each of some distinct words and how often each occurs in counted documents.
Answer = Callable[[list[bytes], np.ndarray], list[str]]
# Gives the result for the documents of a block: their rows, the places of their words, the values.
Finish = Callable[[pd.DataFrame, list[np.ndarray], list[str]], pd.DataFrame]
# Gives further columns for a block of texts, whose types stand beside it.
Measure = Callable[[pd.Series], dict[str, np.ndarray]]

# Characters of text in a block, but for a longer document. Larger blocks share more words; smaller ones need less memory.
BLOCK_CHARS = 8_000_000

_BLOCK_FIELDS = "block bigint, checksum bigint, places binary"


def _number_words(texts: pd.Series, split: Split, buckets: int) -> tuple[list[tuple[int, list[bytes]]], list[np.ndarray]]:
    """The distinct words of some texts, dealt to buckets by checksum, and the places of each text's words in that order."""
    found = [pa.array(split(text), pa.binary()) for text in texts]
    ends_of_texts = np.cumsum(list(map(len, found)))
    coded = pa.concat_arrays(found).dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    by_bucket = np.argsort(bucket, kind="stable")
    places = np.empty(len(words), np.int32)
    places[by_bucket] = np.arange(len(words))
    listed = words[by_bucket].tolist()
    ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
    dealt = [(k, listed[a:b]) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    return dealt, np.split(places[coded.indices.to_numpy()], ends_of_texts[:-1])


def blocks(batches: Iterator[pd.DataFrame], chars: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """The documents of a partition in blocks, each with a number of its own."""
    for number, rows in enumerate(_cut(batches, chars)):
        yield TaskContext.get().partitionId() << 24 | number, rows


def _cut(batches: Iterator[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    """Runs of rows with about ``chars`` characters, whatever the size of the batches."""
    held, size = [], 0
    for batch in batches:
        part = batch["text"].str.len().cumsum().to_numpy() // chars
        for _, rows in batch.groupby(part, sort=True):
            held.append(rows)
            size += int(rows["text"].str.len().sum())
            if size >= 0.8 * chars:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _pack(places: np.ndarray) -> bytes:
    """Numbers byte by byte, the lowest bytes first, since the higher ones compress well."""
    return zlib.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _checksum(words: list[tuple[int, list[bytes]]]) -> int:
    value = 0
    for _, part in words:
        value = zlib.crc32(b"\n".join(part), value)
    return value


def word_values(docs: DataFrame, split: Split, answer: Answer, counted: str | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The values of each block's distinct words, in rows of block, bucket, checksum and values.

    Each row also has the number of counted words of its bucket (``n_counted``) and of different ones
    among them (``n_different``).

    ``docs`` has a ``text`` column without nulls. ``answer`` is called with all words of a bucket
    together, each word once in the whole corpus. The counts it gets are those of the documents
    where the boolean column ``counted`` is true, or 0 without one.
    """
    buckets = 2 * shuffle_width(docs.sparkSession)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in blocks(batches, block_chars):
            words, places = _number_words(rows["text"], split, buckets)
            counts = np.zeros(sum(len(part) for _, part in words), np.int64)
            for at in compress(places, rows[counted] if counted else []):
                np.add.at(counts, at, 1)
            ends = np.cumsum([len(part) for _, part in words])
            yield pd.DataFrame({
                "block": block, "checksum": _checksum(words), "bucket": [k for k, _ in words],
                "words": [zlib.compress(b"\n".join(part), 1) for _, part in words],
                "counts": [_pack(c) if counted else b"" for c in np.split(counts, ends)[: len(words)]],
            })

    def reply(asked: pd.DataFrame) -> pd.DataFrame:
        lists = [zlib.decompress(data).split(b"\n") for data in asked["words"]]
        place: dict[bytes, int] = defaultdict(count().__next__)
        places = [np.fromiter(map(place.__getitem__, words), np.int64, len(words)) for words in lists]
        counts = np.zeros(len(place), np.int64)
        if counted:
            for at, data in zip(places, asked["counts"]):
                counts[at] += _unpack(data)
        values = np.array(answer(list(place), counts), dtype=object)
        return asked[["block", "bucket", "checksum"]].assign(
            values=[zlib.compress("\n".join(values[at]).encode(), 1) for at in places], n_counted=counts.sum(), n_different=np.count_nonzero(counts)
        )

    asked = docs.mapInPandas(ask, "block bigint, bucket int, checksum bigint, words binary, counts binary")
    return asked.groupBy("bucket").applyInPandas(
        reply, "block bigint, bucket int, checksum bigint, values binary, n_counted bigint, n_different bigint"
    )


def join_back(
    docs: DataFrame, split: Split, values: DataFrame, finish: Finish, fields: str, measure: tuple[Measure, str] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """What ``finish`` makes of each block of documents and the values of its words.

    ``finish`` gets all columns but the text, and those that ``measure`` took from the text.

    ``docs`` and ``block_chars`` must be those that ``word_values`` got, and ``docs`` must give the same rows in the same
    order when it is read again, as a scan of files does. A block that changed raises an error.
    """
    buckets = 2 * shuffle_width(docs.sparkSession)
    carried = [c for c in docs.columns if c != "text"]
    taken, taken_fields = measure or (lambda texts: {}, "")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in blocks(batches, block_chars):
            words, places = _number_words(rows["text"], split, buckets)
            yield rows[carried].assign(
                **taken(rows["text"]), block=block, checksum=_checksum(words), places=list(map(_pack, places))
            )

    def put_together(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or set(found["checksum"]) - set(rows["checksum"]):
            raise RuntimeError("the documents changed between two reads: write them to a table first")
        listed = [v for data in found.sort_values("bucket")["values"] for v in zlib.decompress(data).decode().split("\n")]
        return finish(rows.drop(columns=["block", "checksum", "places"]), [_unpack(p) for p in rows["places"]], listed)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    located = docs.mapInPandas(locate, ", ".join(filter(None, [kept, taken_fields, _BLOCK_FIELDS])))
    return located.groupBy("block").cogroup(values.groupBy("block")).applyInPandas(put_together, fields)
