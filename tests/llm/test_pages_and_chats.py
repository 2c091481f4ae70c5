"""Archives read back as written, and chat repair against every possible repair."""

import gzip
import io
import zipfile
from itertools import product

import pytest

from callscope.llm import archives, chat_repair


def test_archives_round_trip(spark, scratch):
    # Made up for the test: equal, empty and null pages, line breaks in an address, an extra column.
    pages = [(1, "http://a.example/x\r\ny", "same é", "q"), (2, None, "same é", "q"), (3, "http://b.example", None, None), (4, "u", "", "q"), (5, "u", "a\r\n\r\nb\n" * 9000, "q")]
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string, line string"), f"{scratch}/out")
    rows = {r.page_id: r for r in archives.read_archives(spark, f"{scratch}/out").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)
    }
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data) and rows[page_id].payload_digest == archives.payload_digest(data)
        assert rows[page_id].record_type == "revisit" or bytes(rows[page_id].payload) == data
    contents = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/out").where("length > 0").collect()]
    files = [zipfile.ZipFile(io.BytesIO(c)) for c in contents]
    assert all(file.testzip() is None for file in files)
    # Other readers can take the compressed records one after another.
    assert sum(gzip.decompress(file.read(archives.RECORDS)).count(b"WARC-Record-ID") for file in files) == len(pages)


def test_reader_takes_archives_of_other_writers():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        file.writestr("a.txt", b"0123456789")
    data = buffer.getvalue()
    reader = archives.ZipReader(lambda start, length: data[start : start + length], len(data))
    assert reader.read("a.txt", 3, 4) == b"3456"
    with pytest.raises(ValueError):
        archives.ZipReader(lambda start, length: b"x" * length, 100)


def test_no_pages(spark, scratch):
    archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/out")
    assert archives.read_archives(spark, f"{scratch}/out").count() == 0


def cheapest(codes):
    """The least cost over all sequences of states."""
    return min(
        sum(chat_repair._COSTS[c][a][b] for c, a, b in zip(codes, (chat_repair._START, *path), path))
        for path in product(range(3), repeat=len(codes))
    )


def test_repairs_cost_the_least_and_are_legal(spark, monkeypatch):
    names = [*chat_repair.ROLES, None]
    chats = {k: codes for k, codes in enumerate(product(range(4), repeat=4))}
    rows = [(k, turn, names[code], f"{k}.{turn}") for k, codes in chats.items() for turn, code in enumerate(codes)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    whole = chat_repair.repair_chats(messages).orderBy("conv_id", "turn").collect()
    for k, codes in chats.items():
        state, cost, turns = chat_repair._START, 0, []
        for code, row in zip(codes, whole[4 * k : 4 * k + 4]):
            new = chat_repair.ROLES.index(row.new_role)
            cost += chat_repair._COSTS[code][state][new]
            turns += [*row.inserted, *([] if row.action == "merge" else [row.new_role])]
            state = new
        assert cost == cheapest(codes)
        legal = ["user", "assistant"] * 8
        assert turns == legal[: len(turns)] or turns == ["system", *legal][: len(turns)]
    # Chunks of two turns give repairs of the same cost, which join up.
    monkeypatch.setattr(chat_repair, "CHUNK_TURNS", 2)
    cut = chat_repair.repair_chats(messages).orderBy("conv_id", "turn").collect()
    for k, codes in chats.items():
        path = [chat_repair.ROLES.index(r.new_role) for r in cut[4 * k : 4 * k + 4]]
        assert sum(chat_repair._COSTS[c][a][b] for c, a, b in zip(codes, [chat_repair._START, *path], path)) == cheapest(codes)


def test_rendering_and_odd_messages(spark):
    # Made up for the test.
    rows = [(1, 0, "user", "Hi"), (1, 1, "user", "there"), (1, 2, "assistant", None), (None, None, None, None), (2, 1, "user", "x"), (2, 1, "user", "x")]
    found = chat_repair.repair_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert found.count() == len(rows)
    text = "".join(r.rendered for r in found.where("conv_id = 1").orderBy("chunk", "place").collect())
    assert text == "<|im_start|>user\nHi\nthere<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chat_repair.repair_chats(found.sparkSession.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
