"""The filter audit against a plain statement that applies every order to every document."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from callscope.llm import filter_audit
from callscope.llm.text_trie import TextTrie
from tests.conftest import data_root


def failing(rows):
    """The letters that each (doc_id, text, ...) row fails."""
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            letter for letter, fails in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text),
                "E": doc_id is not None and smallest[text] < doc_id,
            }.items() if fails
        }


def by_every_order(rows, labels):
    """The expected rows from (doc_id, text, source) and {doc_id: (quality, toxic)}."""
    parts = defaultdict(list)
    for row, fails in zip(rows, failing(rows)):
        parts[row[2] or ""].append((fails, labels.get(row[0], (0, 0))))
    out = []
    for part, docs in parts.items():
        shapley = defaultdict(int)
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                shapley[letter] += len(removed)
                failed = sum(letter in f for f, _ in docs)
                alone = sum(f == {letter} for f, _ in docs)
                good, toxic = (sum(marks[i] == 1 for _, marks in removed) for i in (0, 1))
                steps.append((part, "".join(order), step, len(left), len(removed), failed - len(removed), alone, good, toxic))
        out += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


# Made up for the test: nulls, copies, repeated identifiers, shared beginnings and an extra column.
LONG = " ".join(f"word{i}" for i in range(80))
ODD = [
    (1, None, "a", "x"), (2, "", "a", None), (3, LONG, "a", "x"), (4, LONG, None, "x"), (4, LONG, "b", "x"), (9, LONG + "!", "b", "x"),
    (9, LONG + "?", "b", "x"), (5, LONG + " $", "a", "x"), (6, "same " * 60_000, "a", "x"), (7, "same " * 60_000, "", "x"),
    (8, LONG.upper(), "b", "x"), (None, LONG, "b", "x"), (10, LONG[:-1], "a", "x"), (2, LONG, "a", "x"), (11, "é ü " * 70, "b", "x"),
]
MARKS = {1: (1, 0), 4: (1, 1), 7: (0, 1), 8: (None, 1), 9: (1, None)}


@pytest.mark.parametrize("trie_characters", [1, 8_000_000])
def test_odd_documents_equal_every_order(spark, monkeypatch, trie_characters):
    monkeypatch.setattr(filter_audit, "TRIE_CHARACTERS", trie_characters)
    docs = spark.createDataFrame(ODD * 3, "doc_id bigint, text string, source string, mask string")
    labels = spark.createDataFrame([(i, *m, "x") for i, m in MARKS.items()], "doc_id bigint, quality int, toxic int, part string")
    got = filter_audit.audit(filter_audit.judge(docs, labels)).collect()
    assert sorted(map(tuple, got)) == by_every_order([r[:3] for r in ODD * 3], MARKS)
    assert filter_audit.audit(filter_audit.judge(docs.limit(0), labels)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_documents_equal_every_order(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    got = filter_audit.filter_audit_query(spark, path).collect()
    assert sorted(map(tuple, got)) == by_every_order(rows, labels)


def test_trie_keeps_the_smallest_identifier_of_each_text():
    texts = ["", "a", "ab", "abc", "abd", "b", "abcdefgh", "abcdxfgh", "abcd", "é" * 50, "é" * 49 + "e"]
    trie = TextTrie()
    for i, text in enumerate(texts * 3):
        trie.insert(text, 100 - i, i)
    expected = {(text, 100 - i, i) for i, text in enumerate(texts * 3) if i >= 2 * len(texts)}
    assert set(trie.terminals()) == expected


def test_ranges_are_cut_at_the_shortest_prefix_or_by_digest():
    drawn = [("apple", 1, 10), ("apricot", 2, 10), ("same", 3, 10), ("same", 4, 10)]
    assert filter_audit.cut_ranges(drawn, 4) == [("apr", -(1 << 63)), ("s", -(1 << 63)), ("same", 4)]
    assert filter_audit.cut_ranges([], 4) == []
