"""Rows that share an identifier, and the patterns for personal data against plain expressions."""

import random
import re

from callscope.llm import decontamination, exact_dedup, personal_data


def test_a_text_that_shares_a_dropped_id_stays(spark):
    rows = [(5, "A", "x"), (5, "B", "x"), (9, "A", "x"), (7, None, None), (8, "", "y"), (None, "C", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_sha256 string")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[2], rows[4], rows[5]], key=repr)


def test_passages_are_cut_from_their_own_text_only(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    own = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"{own} {passage} end", "x"), (1, f"{own} {passage} end", "y"), (1, own, None), (2, passage, "x"), (None, f"{passage} {own}", "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hits string")
    items = spark.createDataFrame([("b1", passage)], "item_id string, text string")
    left = decontamination.remove_benchmark_passages(docs, items)
    assert left.columns == docs.columns
    got = sorted(((r.doc_id, r.text and " ".join(r.text.split()), r.hits) for r in left.collect()), key=repr)
    assert got == sorted([(1, f"{own} end", "x"), (1, f"{own} end", "y"), (1, own, None), (None, own, "x"), (3, None, "x")], key=repr)
    assert decontamination.remove_benchmark_passages(docs.limit(0), items).count() == 0


def _luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _by_plain_expressions(text):
    def digits(t):
        return [int(c) for c in re.findall("[0-9]", t)]

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and _luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    found = [(m.start(), kind, m.end()) for kind, (p, valid) in enumerate(kinds) for m in re.finditer(p, text) if valid(m[0])]
    return [(kind, start, end) for start, kind, end in sorted(found)]


def test_patterns_equal_plain_expressions():
    draw = random.Random(7)
    # Made up for the test, from the pieces that such data has.
    pieces = ["a.b", "@", "ex", ".org", ".", "-", " ", "+", "(", ")", "0", "00", "7", "12", "255", "256", "4111 1111 1111 1111", "10.0.0.1", "é", "+49 170 1234567"]
    found = 0
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 25)))
        expected = _by_plain_expressions(text)
        assert personal_data.pattern_spans(text) == expected, text
        found += len(expected)
    assert found > 4000


def test_very_long_numbers():
    assert personal_data.pattern_spans("0" * 5000 + ".0.0.1") == [(1, 0, 5006)]
    assert personal_data.pattern_spans("9" * 5000 + ".0.0.1") == []
