"""Web archives packed as ZIP files, written and read by Spark.

Each partition becomes one ZIP file with two stored members: ``archive/pages.warc.gz`` holds the WARC
records, each a gzip member of its own, and ``indexes/pages.cdx`` their places. A reader takes the central directory from the end of
the file, finds the members, and reads single records by their range. Nothing is extracted.

Files go through Spark's text writer, so they reach any store that Spark writes to, and a task that
runs again leaves no half-written file. That writer ends each row with a line feed. Here every line
feed belongs to the format: it closes an index line or fills a field of a header made for it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table
from callscope.workspace import run_folder

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdx"
# Records that a task holds at a time, beside the batch that Spark hands it.
AT_ONCE = 256
WARC_DATE = "1970-01-01T00:00:00Z"
RECORD_FIELDS = "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"

# Signatures and field layouts of the ZIP format, from its public specification.
_LOCAL, _CENTRAL, _END = b"PK\3\4", b"PK\1\2", b"PK\5\6"
_DESCRIPTOR, _END64, _LOCATOR64 = b"PK\7\x08", b"PK\6\6", b"PK\6\7"
_MAX32 = 0xFFFFFFFF
# A gzip header with an extra field of one byte, a line feed, which is its last byte.
_GZIP_HEAD = struct.pack("<4BI2BH2sHc", 0x1F, 0x8B, 8, 4, 0, 0, 255, 5, b"LF", 1, b"\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, first_id: int, date: str = WARC_DATE) -> bytes:
    """A response, or a revisit of ``first_id`` if that is another page. A revisit keeps only the HTTP header."""
    revisit = first_id != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <urn:page:{first_id}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple:
    """The fields of RECORD_FIELDS from one WARC record. The payload of a revisit is null."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page_id = int(fields["WARC-Record-ID"][10:-1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return page_id, fields.get("WARC-Target-URI"), "revisit", None, size, digest, int(fields["WARC-Refers-To"][10:-1])
    if len(payload) != size or payload_digest(payload) != digest:
        raise ValueError(f"the record of page {page_id} is damaged")
    return page_id, fields.get("WARC-Target-URI"), "response", payload, size, digest, None


def compressed(record: bytes) -> bytes:
    """The record as a gzip member that starts with _GZIP_HEAD."""
    deflate = zlib.compressobj(wbits=-15)
    return _GZIP_HEAD + deflate.compress(record) + deflate.flush() + struct.pack("<2I", zlib.crc32(record), len(record) & _MAX32)


class ZipLines:
    """Writes stored members as lines; each line ends with a line feed that is not part of the return value."""

    def __init__(self):
        self.offset, self._members, self._begun = 0, [], b""

    def _line(self, data: bytes, rest: bytes = b"") -> bytes:
        """What was begun and ``data``, then a line feed; ``rest`` begins the next line."""
        self.offset += len(data) + 1 + len(rest)
        line, self._begun = self._begun + data, rest
        return line

    def open(self, name: str) -> bytes:
        self._members.append([name.encode(), self.offset, 0, 0])
        # Sizes follow the data (flag 3). An extra field of one byte holds the line feed.
        head = struct.pack("<4s5H3I2H", _LOCAL, 45, 8, 0, 0, 33, 0, 0, 0, len(name), 5)
        return self._line(head + name.encode() + struct.pack("<2H", 0x4C46, 1))

    def write(self, data: bytes, feed: int = -1) -> bytes:
        """One piece of the open member; ``data`` must have a line feed at ``feed``, by default its end."""
        member = self._members[-1]
        member[2], member[3] = zlib.crc32(data, member[2]), member[3] + len(data)
        feed %= len(data)
        return self._line(data[:feed], data[feed + 1 :])

    def close_member(self) -> bytes:
        _, _, crc, size = self._members[-1]
        return self._line(struct.pack("<4sI2Q", _DESCRIPTOR, crc, size, size))

    def close(self) -> bytes:
        """The central directory, with 64-bit sizes throughout, and its end. The line feed is the file's comment."""
        start, parts = self.offset, []
        for name, offset, crc, size in self._members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, offset)
            parts.append(struct.pack("<4s6H3I5H2I", _CENTRAL, 45, 45, 8, 0, 0, 33, crc, _MAX32, _MAX32, len(name), len(extra), 0, 0, 0, 0, _MAX32) + name + extra)
        size, n = sum(map(len, parts)), len(parts)
        parts.append(struct.pack("<4sQ2H2I4Q", _END64, 44, 45, 45, 0, 0, n, n, size, start))
        parts.append(struct.pack("<4sIQI", _LOCATOR64, 0, start + size, 1))
        parts.append(struct.pack("<4s4H2IH", _END, 0, 0, n, n, _MAX32, _MAX32, 1))
        return self._line(b"".join(parts))


class ZipReader:
    """Reads stored members of a ZIP file by ranges. ``read_range(start, length)`` gives the bytes."""

    def __init__(self, read_range: Callable[[int, int], bytes], size: int):
        self._read = read_range
        tail_start = max(0, size - 65_557)
        tail = read_range(tail_start, size - tail_start)
        at = tail.rfind(_END)
        if at < 0:
            raise ValueError("not a ZIP file")
        n, length, start = struct.unpack_from("<H2I", tail, at + 10)
        if _MAX32 in (length, start) or n == 0xFFFF:
            _, _, end64, _ = struct.unpack("<4sIQI", read_range(tail_start + at - 20, 20))
            n, length, start = struct.unpack_from("<3Q", read_range(end64, 56), 32)
        self.members: dict[str, tuple[int, int]] = {}
        directory, at = read_range(start, length), 0
        for _ in range(n):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full, name_len, extra_len, comment_len = struct.unpack_from("<2I3H", directory, at + 20)
            offset, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + name_len].decode()
            extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
            while extra:
                kind, size = struct.unpack_from("<2H", extra)
                if kind == 1:
                    # Holds, in this order, only the values that do not fit their own fields.
                    wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                    full = next(wide) if full == _MAX32 else full
                    packed = next(wide) if packed == _MAX32 else packed
                    offset = next(wide) if offset == _MAX32 else offset
                extra = extra[4 + size :]
            if method == 0:
                name_size, extra_size = struct.unpack("<2H", read_range(offset + 26, 4))
                self.members[name] = (offset + 30 + name_size + extra_size, packed)
            at += 46 + name_len + extra_len + comment_len

    def read(self, member: str, start: int = 0, length: int | None = None) -> bytes:
        offset, size = self.members[member]
        return self._read(offset + start, size - start if length is None else length)


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of one ZIP file with all rows of a partition."""
    file, index, at = ZipLines(), [], 0
    for rows in (batch.iloc[k : k + AT_ONCE] for batch in batches for k in range(0, len(batch), AT_ONCE)):
        lines = [] if file.offset else [file.open(RECORDS)]
        for page_id, url, payload, first_id in rows.itertuples(index=False):
            record = compressed(warc_record(page_id, url, payload, first_id))
            index.append(b"%d %d %d\n" % (page_id, at, len(record)))
            at += len(record)
            lines.append(file.write(record, len(_GZIP_HEAD) - 1))
        yield pd.DataFrame({"line": lines})
    if file.offset:
        yield pd.DataFrame({"line": [file.close_member(), file.open(INDEX), *map(file.write, index), file.close_member(), file.close()]})


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Write every page to ZIP-packed archives in the new folder ``path``.

    Of pages with equal payloads, that with the smallest identifier is a response and the others are
    revisits of it. A null text is an empty payload; a null URL is left out. Rows without an
    identifier raise an error, since no record can name them.
    """
    rows = pages.select(
        F.coalesce(F.col(id_col), F.raise_error(F.lit("a page has no identifier")).cast("bigint")).cast("bigint").alias("page_id"),
        F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur more than once take part in the join.
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", F.coalesce("first_id", "page_id").alias("first_id"))
    rows.mapInPandas(_archive_lines, "line binary").select(F.col("line").cast("string")).write.option("lineSep", "\n").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with the columns of RECORD_FIELDS."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file = ZipReader(lambda start, length: content[start : start + length], len(content))
                places = [line.split(b" ") for line in file.read(INDEX).splitlines()]
                for at in range(0, len(places), AT_ONCE):
                    records = [read_record(gzip.decompress(file.read(RECORDS, int(a), int(n)))) for _, a, n in places[at : at + AT_ONCE]]
                    frame = pd.DataFrame(records, columns=[f.split()[0] for f in RECORD_FIELDS.split(", ")])
                    yield frame.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(read, RECORD_FIELDS)


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
