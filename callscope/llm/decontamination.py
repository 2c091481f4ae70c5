"""Benchmark passages in training documents, found with a suffix automaton.

A generalised suffix automaton of all items recognises every sequence of words that occurs in any
of them. A document's words are read once; the automaton keeps the length of the longest match that
ends at each word, which shows every window of an item without trying the windows one by one.

Items are the query set: they are packed into automata of bounded size, which are broadcast. With
more than one, each scans the documents in its own tasks and the findings meet by document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import WORD_BYTES, read_table

WINDOW = 10
# Words of items in one automaton, which keeps it under about 100 MB.
AUTOMATON_WORDS = 100_000
# A document with a larger share of benchmark words is dropped; in others only the passages go.
MAX_COVERAGE = 0.5

HITS_TYPE = "array<struct<first:int,last:int>>"
FOUND_TYPE = f"n_words bigint, hits {HITS_TYPE}, items array<string>"

BENCHMARK_HITS_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS n, array_to_string(words[i:i + least(len(words), 10) - 1], ' ') AS part
    FROM item_words, unnest(range(1, greatest(len(words) - 10, 0) + 2)) AS starts(i) WHERE len(words) > 0
), sizes AS (
    SELECT DISTINCT n FROM item_windows
), found AS (
    SELECT doc_id, i, d.n, item_id
    FROM (SELECT doc_id, i, n, array_to_string(words[i:i + n - 1], ' ') AS part
          FROM doc_words, sizes, unnest(range(1, len(words) - n + 2)) AS starts(i)) AS d
    JOIN item_windows USING (n, part)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit FROM found, unnest(range(i, i + n)) AS places(position) GROUP BY doc_id
), items AS (
    SELECT doc_id, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS ids
    FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS item FROM found) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id) LEFT JOIN items USING (doc_id)
"""


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several items that knows which items each match comes from."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        self.shortest = min([window, *(len(words) for _, words in coded)])
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by the state that their windows end in, and items shorter than a window by their own.
        self.items_at: dict[int, set[str]] = {}
        self.short_at: dict[int, list[tuple[int, str]]] = {}
        for item, words in coded:
            state = 0
            for word in words:
                state = self.next[state][word]
                at = self._holding(state, window)
                if at:
                    self.items_at.setdefault(at, set()).add(item)
            if len(words) < window:
                self.short_at.setdefault(self._holding(state, len(words)), []).append((len(words), item))

    def _holding(self, state: int, length: int) -> int:
        """The state, among this one and its suffixes, of the match's last ``length`` words; 0 if it is shorter."""
        if self.length[state] < length:
            return 0
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _new_state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _clone(self, state: int, word: int, target: int) -> int:
        """Split the strings that end at ``state`` plus ``word`` off ``target``."""
        copy = self._new_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._new_state(self.length[last] + 1, 0, {})
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._clone(state, word, target)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged runs (first, last) of words inside item windows, and the items they come from."""
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        # A word that no item has ends every match, so only runs of known words can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([-1], codes, [-1])) >= 0))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                self._follow(codes[start:end].tolist(), start, hits, items)
        return hits, items

    def _follow(self, codes: list[int], offset: int, hits: list, items: set) -> None:
        state = matched = 0
        for i, word in enumerate(codes, offset):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            reach = 0
            if matched >= self.window:
                reach = self.window
                items |= self.items_at[self._holding(state, self.window)]
            above = state if self.short_at else 0
            while above:
                for length, item in self.short_at.get(above, ()):
                    if length <= matched:
                        reach = max(reach, length)
                        items.add(item)
                above = self.link[above]
            if reach:
                first = i - reach + 1
                while hits and hits[-1][1] >= first - 1:
                    first = min(first, hits.pop()[0])
                hits.append((first, i))


def _automata(items: DataFrame, window: int) -> list:
    """Broadcast automata that together hold all items, each of a bounded number of words."""
    spark = items.sparkSession
    automata, block, size = [], [], 0
    for row in items.toLocalIterator():
        words = words_of(row["text"] or "")
        if block and size + len(words) > AUTOMATON_WORDS:
            automata.append(spark.sparkContext.broadcast(ItemAutomaton(block, window)))
            block, size = [], 0
        block.append((row["item"], words))
        size += len(words)
    return [*automata, spark.sparkContext.broadcast(ItemAutomaton(block, window))]


def _scan(automaton) -> Column:
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = words_of(text or "")
            hits, items = automaton.value.find(words)
            found.append((len(words), [{"first": a, "last": b} for a, b in hits], sorted(items)))
        return pd.DataFrame(found, columns=["n_words", "hits", "items"])

    # Otherwise a filter on what was found would scan each text again, in a second worker process of the same task.
    return F.pandas_udf(scan, FOUND_TYPE).asNondeterministic()(F.col("text"))


def _merged(groups: pd.Series) -> pd.Series:
    def merge(hits) -> list[dict]:
        out: list[dict] = []
        for first, last in sorted((h["first"], h["last"]) for h in hits):
            if out and first <= out[-1]["last"] + 1:
                out[-1]["last"] = max(last, out[-1]["last"])
            else:
                out.append({"first": first, "last": last})
        return out

    return groups.map(merge)


def _without_words(texts: pd.Series, hits: pd.Series) -> pd.Series:
    """The text without the given runs of words; a line break stands in for each."""

    def cut(text, runs):
        if text is None:
            return None
        data = text.encode("utf-8", "surrogatepass")
        spaced = np.frombuffer(data.translate(WORD_BYTES), np.uint8) == 0x20
        edges = np.flatnonzero(np.diff(np.concatenate(([True], spaced, [True])))).reshape(-1, 2)
        parts, at = [], 0
        for run in runs:
            parts.append(data[at : edges[run["first"], 0]])
            at = edges[run["last"], 1]
        return b"\n".join([*parts, data[at:]]).decode("utf-8", "surrogatepass")

    return pd.Series([cut(text, runs) for text, runs in zip(texts, hits)], dtype=object)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document with the runs of its words that lie inside windows of benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Words are
    compared with A-Z in lower case, and punctuation does not count. Null and empty texts have no
    words, and items without words match nothing. Repeated items count once per identifier.

    Columns: doc_id, n_words, hits (first and last word of each run, from 0), items (identifiers as
    text, sorted).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    queries = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    )
    scans = [rows.select("doc_id", _scan(a).alias("found")).select("doc_id", "found.*") for a in _automata(queries, window)]
    if len(scans) == 1:
        return scans[0]
    every = scans[0]
    for scan in scans[1:]:
        every = every.unionByName(scan)
    return every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).withColumn("hits", F.pandas_udf(_merged, HITS_TYPE)("hits"))


def n_hit(hits: Column) -> Column:
    """Words inside the given runs."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda total, h: total + h["last"] - h["first"] + 1)


def benchmark_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and of how many items."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", n_hit(F.col("hits")).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def remove_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """The documents without benchmark passages.

    Passages are cut out of the text. A document goes as a whole if more than ``max_coverage`` of
    its words lie inside them. Other documents and columns stay as they are.
    """
    # Rows that share a doc_id are told apart by their text; rows equal in both have the same passages.
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = benchmark_matches(docs.select(row.alias("row"), "text"), items, window, id_col="row").where(F.size("hits") > 0)
    found = found.dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("_found_row"), F.col("n_words").alias("_found_words"), F.col("hits").alias("_found_hits")
    )
    # Only documents with a passage are on this side, so the join moves few rows or broadcasts them.
    marked = docs.join(found, row == F.col("_found_row"), "left")
    hits = F.col("_found_hits")
    kept = marked.where(hits.isNull() | (n_hit(hits) <= F.lit(max_coverage) * F.col("_found_words")))
    cut = F.pandas_udf(_without_words, "string")(F.when(hits.isNotNull(), F.col("text")), F.coalesce(hits, F.array()))
    return kept.select(*[F.coalesce(cut, F.col(c)).alias(c) if c == "text" else F.col(c) for c in docs.columns])
