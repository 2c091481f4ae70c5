"""Operators on documents against SQL, brute force, the tokenizer library and held-out rows."""

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from callscope.llm import (
    bpe,
    components,
    context_tree,
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    personal_data,
    sharding,
    word_table,
)
from callscope.llm.components import connected_components
from callscope.llm.span_tagger import SpanTagger
from tests.conftest import data_root

# Made up for the test: nulls, empty and long texts, copies, and an extra column named like a working column.
ODD_SCHEMA = "doc_id bigint, text string, lang string, bucket string"
PASSAGE = " ".join(f"w{i}" for i in range(30))
ODD = [
    (1, None, "en", "x"), (2, "", "en", None), (3, "...", None, "x"), (4, PASSAGE, "en", "x"), (5, PASSAGE, "en", "x"),
    (6, PASSAGE + " more", "en", "x"), (7, "word " * 30_000, None, "x"), (8, "Two words", "en", "x"), (8, "Two words", "en", "x"),
    (9, "mail a.b@c.example.org or +1 (555) 123-4567, 10.0.0.1; 4111 1111 1111 1111", "de", "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


def in_duckdb(folder, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return connection.sql(statement)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (exact_dedup.exact_copies_query, exact_dedup.EXACT_COPIES_SQL),
        (decontamination.benchmark_hits_query, decontamination.BENCHMARK_HITS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, folder, query, statement):
    path = f"{data_root()}/{folder}"
    got = query(spark, path)
    expected = in_duckdb(path, statement).select(*got.columns).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_long_runs_of_copies_are_cut_and_still_one_group(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHORT_RUN", 5)
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    groups = exact_dedup.exact_copies(docs).groupBy("keep_id", "group_size").count().where("count > 1").collect()
    assert groups == [(0, 250, 250)]


def test_exact_copies_of_odd_rows(odd):
    kept = {r.doc_id for r in exact_dedup.exact_copies(odd).where("kept").collect()}
    assert kept == {1, 3, 4, 6, 7, 8, 9}
    assert exact_dedup.exact_copies(odd.limit(0)).count() == 0
    assert exact_dedup.drop_exact_copies(odd).columns == odd.columns


def test_shards_hold_whole_groups_and_near_equal_bytes(spark, odd):
    docs = spark.createDataFrame([(i, "x" * (i % 90) + str(i // 3 * 3)) for i in range(3000)], "doc_id bigint, text string")
    rows = sharding.shard_documents(docs, 7).collect()
    sizes, texts = Counter(), {}
    for row, (text,) in zip(sorted(rows), docs.select("text").collect()):
        sizes[row.shard] += row.size
        texts.setdefault(text, set()).add(row.shard)
        assert row.text_crc32 == zlib.crc32(text.encode())
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(len(shards) == 1 for shards in texts.values())
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(odd).count() == len(ODD)
    assert sharding.shard_documents(odd.limit(0)).count() == 0


@pytest.mark.parametrize("share", [1.02, 1.05, 1.09])
def test_a_group_above_the_mean_leaves_no_shard_empty(spark, share):
    copies = int(share * 9600 / (24 - share))
    docs = spark.createDataFrame([(i, "copy" if i < copies else f"{i:04}") for i in range(copies + 9600 - 400)], "doc_id bigint, text string")
    sizes = [r["sum(size)"] for r in sharding.shard_documents(docs).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 24 and min(sizes) > 0.95 * sum(sizes) / 24


def test_large_items_are_spread_over_all_bins():
    for sizes in ([1050] + [5] * 4590, [1090, 1050, 1020] + [5] * 4168, [800] * 30):
        loads = np.bincount(sharding.pack_into(sizes, 24), sizes, 24)
        assert loads.min() >= min(800, 0.99 * sum(sizes) / 24) and loads.max() <= max(1600 * (sizes[0] == 800), 1095)


def test_best_fit_decreasing_equals_a_linear_search():
    sizes = np.random.default_rng(1).integers(1, 60, 300).tolist()
    room, expected = [], {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [(r, k) for k, r in enumerate(room) if r >= sizes[i]]
        if not fits:
            room.append(100)
            fits = [(100, len(room) - 1)]
        expected[i] = min(fits)[1]
        room[expected[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 100) == [expected[i] for i in range(300)]


def test_benchmark_passages_are_cut_out(spark, monkeypatch):
    items = spark.createDataFrame([("a", PASSAGE), ("b", "tiny item"), ("c", None)], "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, f"Before this text. {' '.join(['own'] * 40)} {PASSAGE.upper()}! After."), (2, "a TINY, item of mine among others"), (3, PASSAGE), (4, None), (5, "clean")],
        "doc_id bigint, text string",
    )
    whole = decontamination.benchmark_matches(docs, items).orderBy("doc_id").collect()
    assert [r["items"] for r in whole] == [["a"], ["b"], ["a"], [], []]
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark_passages(docs, items).collect()}
    assert left == {1: f"Before this text. {' '.join(['own'] * 40)} \n! After.", 2: "a \n of mine among others", 4: None, 5: "clean"}
    # Items that need several automata give the same result.
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 3)
    assert decontamination.benchmark_matches(docs, items).orderBy("doc_id").collect() == whole


def test_a_filter_on_matches_does_not_scan_the_texts_again(spark, capsys):
    items = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    docs = spark.createDataFrame([(1, PASSAGE), (2, "clean")], "doc_id bigint, text string")
    found = decontamination.benchmark_matches(docs, items).where("size(hits) > 0")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.doc_id for r in found.collect()] == [1]


def bag(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def test_signatures_estimate_weighted_jaccard():
    texts = ["a b c d e " * 40, "a b c d e " * 60, PASSAGE, PASSAGE + " one two three", "", "one"]
    doc, hashes, counts = near_dedup.shingle_bags(texts)
    signatures = near_dedup.bag_minhash(doc, hashes, counts, len(texts), 4096)
    for i, j in combinations(range(5), 2):
        if bag(texts[i]) and bag(texts[j]):
            assert abs((signatures[i] == signatures[j]).mean() - similarity(bag(texts[i]), bag(texts[j]))) < 0.04


def classes_by_brute_force(docs):
    bags = {r.doc_id: bag(r.text) for r in docs.collect()}
    name = {i: i for i in bags}
    for i, j in combinations(sorted(bags), 2):
        if name[i] != name[j] and similarity(bags[i], bags[j]) >= 0.8:
            low, high = sorted((name[i], name[j]))
            name = {k: low if v == high else v for k, v in name.items()}
    return name


def edited_copies(n, edits):
    """Copies of a text of 200 words, each with other words in ``edits`` places; made up for the test."""
    random = np.random.default_rng(edits)
    for i in range(n):
        words = [f"w{k}" for k in range(200)]
        for k in random.choice(200, edits, replace=False):
            words[k] = f"edit{i}x{k}"
        yield " ".join(words)


@pytest.mark.parametrize("edits", [3, 4])
def test_edited_copies_are_one_class_with_their_original(spark, edits):
    texts = [*edited_copies(300, edits), *edited_copies(1, 0)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_edited_copies_without_their_original_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(edited_copies(120, 3))), "doc_id bigint, text string")
    expected = classes_by_brute_force(docs)
    assert 1 < len(set(expected.values())) < 120
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_open_buckets_hold_every_similar_pair_between_classes(spark):
    """Two versions of one text, with copies at many distances from both, all in one group; made up for the test."""
    random = np.random.default_rng(1)
    base = [f"w{k % 90}" for k in range(120)]
    second = [*base[:60], *(f"v{k}" for k in range(8)), *base[68:]]
    texts = []
    for i in range(150):
        words = list(second if i % 3 == 0 else base)
        for k in random.choice(120, random.integers(0, 6), replace=False):
            words[k] = f"edit{random.integers(0, 4)}"
        texts.append(" ".join(words[: 120 - random.integers(0, 12)]))
    docs = spark.createDataFrame(list(enumerate(dict.fromkeys(texts))), "doc_id bigint, text string")
    groups = docs.select(F.lit(0).cast("bigint").alias("hub"), F.col("doc_id").alias("id"))
    measured = near_dedup._measure_groups(docs.withColumnRenamed("doc_id", "id"), groups)
    near = {r.id for r in measured.where("excess + nearest.excess <= 0").collect()}
    home = measured.first().nearest.id
    classes = spark.createDataFrame([(i, home) for i in near | {home}], "node bigint, component bigint")
    buckets = near_dedup._open_buckets(measured, classes)

    bags = {r.doc_id: bag(r.text) for r in docs.collect()}
    met_side = F.when(F.col("side") > 0, 3 - F.col("side")).otherwise(0)
    others = buckets.select("bucket", met_side.alias("side"), *(F.col(c).alias(f"other_{c}") for c in ("id", "excess", "rest")))
    met = buckets.join(others, ["bucket", "side"]).where("id <> other_id").where(near_dedup._may_be_similar())
    pairs = {frozenset(row) for row in met.select("id", "other_id").distinct().collect()}
    similar = {frozenset(p) for p in combinations(bags, 2) if similarity(bags[p[0]], bags[p[1]]) >= 0.8}
    apart = {p for p in similar if len(p & (near | {home})) < 2}
    assert len(near) > 5 and len(apart) > 50
    assert apart <= pairs
    assert len(pairs) < len(list(combinations(bags, 2))) / 2
    assert all(similarity(bags[i], bags[home]) >= 0.8 for i in near)


def test_a_common_passage_does_not_bring_a_group_together(spark):
    """Copies with many edits, a third of which end in the same passage; made up for the test."""
    texts = [f"{text} {PASSAGE}" if i % 3 == 0 else text for i, text in enumerate(edited_copies(90, 8))]
    docs = spark.createDataFrame(list(enumerate([*texts, *edited_copies(1, 0)])), "id bigint, text string")
    measured = near_dedup._measure_groups(docs, docs.select(F.lit(0).cast("bigint").alias("hub"), "id"))
    classes = spark.createDataFrame([], "node bigint, component bigint")
    sizes = near_dedup._open_buckets(measured, classes).groupBy("bucket").count()
    assert max((r["count"] for r in sizes.collect()), default=0) < 15


def test_buckets_of_one_texts_copies_make_one_group(spark):
    buckets = {1: [0, 1, 2, 3], 2: [0, 2, 3, 4], 3: [1, 4], 4: [7, 8]}
    met = Counter()
    for ids in buckets.values():
        met.update(dict.fromkeys(ids, len(ids)))
    large = spark.createDataFrame([(i, met[i], b) for b, ids in buckets.items() for i in ids], "id bigint, met bigint, bucket bigint")
    assert sorted(map(tuple, near_dedup._groups(large).collect())) == [(3, 0), (3, 1), (3, 2), (3, 3), (3, 4), (8, 7), (8, 8)]


def test_near_duplicates_equal_brute_force(spark, odd):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == classes_by_brute_force(docs)
    assert Counter(near_dedup.near_duplicates(odd).collect())[(5, 4)] == 1
    assert near_dedup.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 7])
def test_components_of_a_long_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101)], "a bigint, b bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_languages_of_held_out_documents(spark, odd):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id.language_query(spark, f"{data_root()}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    model = language_id.train(odd)
    pred = {r.doc_id: r.found for r in odd.select("doc_id", language_id.identify(F.col("text"), model, spark).alias("found")).collect()}
    assert [pred[k].lang for k in (1, 2, 3)] == ["und"] * 3 and 0 < pred[4].score <= 1
    assert language_id.keep_identified(odd.limit(0)).count() == 0


def test_a_mixed_text_has_both_languages(spark):
    docs = spark.createDataFrame([("the cat and the dog are with them " * 30, "en"), ("der hund und die katze sind bei uns " * 30, "de")], "text string, lang string")
    model = language_id.train(docs)
    shares = dict(zip(model.languages, model.proportions([docs.first().text[:600] + "der hund und die katze sind bei uns " * 17])[0]))
    assert abs(shares["en"] - 0.5) < 0.1 and abs(shares["de"] - 0.5) < 0.1


def test_tokens_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    extra = [(20, "ΑΣ H̱ İx don't 12a3 日本 a\x1cb\x85c <|endoftext|>x <|EndOfText|>", None, None)]
    docs = odd.union(spark.createDataFrame(extra, ODD_SCHEMA))
    definition = bpe.read_definition()
    coded = bpe.encode_and_decode(docs, definition)
    texts = dict((r[0], r[1]) for r in ODD + extra)
    rows = coded.withColumn("again", bpe.decode(F.col("ids"), definition, spark)).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == row.again == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(odd.limit(0), definition).count() == 0


def test_a_definition_is_read_once_for_many_texts():
    class Shared:
        reads = 0

        @property
        def value(self):
            self.reads += 1
            return bpe.read_definition()

    shared = Shared()
    assert [bpe._tokenizer(shared).split(text) for text in ("One two", "", "two")] == [["one", "two"], [], ["two"]]
    assert shared.reads == 1


def test_places_lead_back_to_the_words():
    texts = ["b a  b", "", "c \u00e9 a"]
    dealt, places = word_table._number_words(pd.Series(texts), str.split, 3)
    listed = [word.decode() for _, words in dealt for word in words]
    assert sorted(listed) == ["a", "b", "c", "\u00e9"]
    assert [[listed[k] for k in at] for at in places] == [text.split() for text in texts]


def test_text_scores(spark, odd):
    rows = context_tree.score_documents(odd, F.col("doc_id") != 6).collect()
    counts = Counter()
    for doc_id, text, *_ in ODD:
        if doc_id != 6:
            counts.update([*(text or "").lower().split(), None])
    unit = counts.total() + len(counts) + 1
    texts = dict((r[0], r[1]) for r in ODD)
    for row in rows:
        words = [*(texts[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / unit) for w in words), rel_tol=1e-9)
    assert context_tree.score_documents(odd.limit(0), F.lit(True)).count() == 0


def test_context_tree_is_a_distribution_and_learns(spark):
    text = bytes(4) + b"abracadabra " * 50 + b"\0"
    counts = Counter(int.from_bytes(text[i : i + 5], "big") for i in range(len(text) - 4))
    contexts = {c >> 8 for c in counts} | {int.from_bytes(c, "big") for c in (b"zyxw", b"zbra", b"zzza")}
    rows = [(c << 8 | byte, counts[c << 8 | byte]) for c in contexts for byte in range(256)]
    sums = Counter()
    for row in context_tree.log_probabilities(spark.createDataFrame(rows, "sequence bigint, n bigint")).collect():
        sums[row.sequence >> 8] += 10**row.log_prob
    assert sums.keys() == contexts and np.allclose(list(sums.values()), 1, atol=1e-4)

    docs = [(1, "abracadabra " * 50), (2, "abracadabra abracadabra "), (3, "zyxwvut zyxwvut zyxwvut ")]
    scored = context_tree.score_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), F.col("doc_id") == 1)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[2] > score[3] / 5


def plain_tree_scores(training, texts):
    """Context-tree scores by dictionaries over every context."""

    def choices(text):
        data = bytes(4) + text.encode() + b"\0"
        for i in range(4, len(data)):
            for level in range(8):
                yield data[i - 4 : i], (256 | data[i]) >> (8 - level), data[i] >> (7 - level) & 1

    counts, below, own = {}, Counter(), {}
    for text in training:
        for context, choice, bit in choices(text):
            for start in range(5):
                counts.setdefault((context[start:], choice), [0, 0])[bit] += 1
    for context, choice in sorted(counts, key=lambda k: -len(k[0])):
        zeros, ones = counts[context, choice]
        weighted = estimate = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) < 4:
            weighted = np.logaddexp(estimate, below[context, choice]) - math.log(2)
        own[context, choice] = math.exp(estimate - math.log(2) - weighted)
        below[context[1:], choice] += weighted
    for text in texts:
        score = 0
        for context, choice, bit in choices(text):
            settled, left, mixed = 0, 1, 0.5
            for start in range(4, -1, -1):
                key = context[start:], choice
                if key not in counts:
                    break
                one = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
                mixed = settled + left * one
                settled, left = settled + left * own[key] * one, left * (1 - own[key])
            score += math.log10(mixed if bit else 1 - mixed)
        yield score


def test_context_tree_keeps_every_context(spark):
    # Random letters, made up for the test, have over 40,000 contexts.
    letters = "".join(map(chr, np.random.default_rng(3).integers(48, 122, 20_000)))
    texts = [letters * 2, letters[5000:5400], "never seen \u00e9", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") == 0).collect()}
    assert np.allclose([found[i] for i in range(4)], list(plain_tree_scores(texts[:1], texts)), rtol=1e-6)


def test_pattern_spans_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1.@- "), 25))
        assert [(a, b) for k, a, b in personal_data.pattern_spans(text) if k == 0] == [m.span() for m in email.finditer(text)]


def test_personal_data_of_odd_rows(spark, odd):
    docs = odd.withColumn("text", F.coalesce("text", F.lit("")))
    spans = personal_data.personal_spans(F.col("text"), personal_data.train_tagger(docs), spark)
    found = {r.doc_id: [s.kind for s in r.spans if s.pattern] for r in docs.select("doc_id", spans.alias("spans")).collect()}
    assert found[9] == ["email", "phone", "ip", "card"] and found[1] == found[7] == []


def test_tagger_gradients_equal_differences():
    tagger = SpanTagger(2, hidden=3)
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    codes = np.random.default_rng(0).integers(0, 130, (3, 7))
    tags = np.array([[0, 1, 2, 0, 3, 4, 4], [0] * 7, [1, 2, 2, 3, 4, 0, 1]])
    gradients = tagger.gradients(codes, tags)[1]
    for name, weights in tagger.weights.items():
        at = (codes[0, 2], 1) if name[0] == "x" else (0,) * weights.ndim
        weights[at] += 1e-5
        above = tagger.gradients(codes, tags)[0]
        weights[at] -= 2e-5
        below = tagger.gradients(codes, tags)[0]
        weights[at] += 1e-5
        assert math.isclose((above - below) / 2e-5, gradients[name][at], rel_tol=1e-3, abs_tol=1e-5)
