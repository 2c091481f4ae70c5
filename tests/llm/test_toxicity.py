"""The toxicity model on unseen documents, unseen spellings and odd rows."""

import numpy as np
import pytest

from callscope.llm import toxicity
from callscope.llm.subword_bag import SubwordBag, subwords
from tests.conftest import data_root

SCHEMA = "doc_id bigint, text string, score string"


def test_held_out_documents(spark):
    """On English texts: the labels have only some dozens of toxic texts in any other language."""
    path = f"{data_root()}/sf0.1"
    known = spark.read.parquet(f"{path}/labels.parquet").join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id").where("lang = 'en'")
    scored = toxicity.toxicity_query(spark, path).where("held_out").join(known.select("doc_id", "toxic"), "doc_id")
    rows = [(r.toxic, r.predicted) for r in scored.collect()]
    toxic, clean = ([p for t, p in rows if t == value] for value in (1, 0))
    assert np.mean(toxic) > 0.75
    assert np.mean(clean) < 0.02


@pytest.fixture(scope="module")
def lessons():
    """Made-up words; the bad ones share stems."""
    rng = np.random.default_rng(0)
    plain = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts, classes = [], []
    for i in range(200):
        words = list(rng.choice(plain, 60))
        if i % 2:
            words[7:9] = [rng.choice(["zonkwit", "quizzlor"]) + rng.choice(["", "s", "ed"]), "zonkwit"]
        texts.append(" ".join(words))
        classes.append(i % 2)
    return texts, np.array(classes)


def test_unseen_spellings_share_vectors(lessons):
    texts, classes = lessons
    model = SubwordBag.fit(texts, classes)
    clean = texts[0]
    plain, seen, unseen, other = model.log_odds([clean, clean + " zonkwit zonkwits", clean + " ZONKWITTY! zonkwitter", clean + " habbage gaffed"])
    assert plain < 0
    assert unseen - plain > 0.5 * (seen - plain) > 2 * abs(other - plain)


def test_subwords_stay_inside_words():
    # "ab": " ab ", " ab" and "ab "; "c": " c ".
    buckets, sources = subwords(["ab c", "c, AB ab"])
    assert sorted(buckets[sources == 0]) == sorted(buckets[sources == 1])
    assert len(buckets) == 8
    assert len(subwords(["", "1 2 3"])[0]) == 0


def test_odd_documents(spark, lessons):
    texts, classes = lessons
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    odd = [(900, None, None), (901, "", "x"), (902, "zonkwit " * 40_000, "x"), (None, texts[1], "x"), (1, texts[1], "x"), (903, "123 $$ \x00", "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    marks = [(i, int(c), "x") for i, c in enumerate(classes)] + [(900, 1, "x"), (901, None, "x"), (None, 1, "x"), (902, 7, None)]
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int, text string")
    model = toxicity.train(docs, labels)
    scores = [r[0] for r in docs.select(toxicity.toxicity(docs["text"], model, spark)).collect()]
    assert len(scores) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores)
    assert np.mean((np.array(scores[:200]) >= 0.5) == classes) > 0.95
    assert docs.limit(0).select(toxicity.toxicity(docs["text"], model, spark)).count() == 0


@pytest.mark.parametrize("kept, expected", [("toxic = 1", 1.0), ("toxic = 0", 0.0), ("false", 0.0)])
def test_labels_of_one_class(spark, kept, expected):
    docs = spark.createDataFrame([(1, "one text", "x"), (2, "another", "x")], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, toxic int").where(kept)
    scores = docs.select(toxicity.toxicity(docs["text"], toxicity.train(docs, labels), spark)).collect()
    assert [round(s[0], 3) for s in scores] == [expected] * 2
