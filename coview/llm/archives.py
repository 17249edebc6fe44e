"""Web archives of pages in WARC files with dictionary compression.

Every file begins with a skippable frame that holds a Zstandard dictionary,
followed by one compressed frame per WARC record, the layout that ``.warc.zst``
readers know. The dictionary is trained on a bounded sample of the records, so
that even short pages, compressed one by one, share what they have in common.

A payload that several pages share is stored once: the page with the largest id
has the response record, and the others have revisit records that refer to it.

Spark's own text writer stores the frames, so files reach any file system that
Spark can write to and appear only when their task has finished. The line
separator it needs is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.operators.skew import lookup_join
from coview.session import load_table, new_run_dir

LEAST_REVISIT_BYTES = 1000
# Payload bytes per file, so that a reading task can hold a whole file.
FILE_BYTES = 32 << 20
# The dictionary is trained on the first bytes of this many pages.
SAMPLE_PAGES = 400
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10
RECORD_DATE = "2024-01-01T00:00:00Z"

_DICTIONARY_FRAME = 0x184D2A5D
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers but not the payload."""
    name = "none" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{name}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes | None:
    """A Zstandard dictionary of the records; None if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return None


def _compressed(dictionary: bytes | None):
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=6, dict_data=shared)
        head = [struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        frames: list[bytes] = []
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                frames += head
                head = []
                digest = hashlib.sha1(payload).hexdigest()
                numbers = [n and int(n) for n in (page_id, refers_to)]
                frames.append(compressor.compress(record_bytes(numbers[0], url, payload, digest, numbers[1])))
                if len(frames) >= 500:
                    yield pd.DataFrame({"value": frames})
                    frames = []
        if frames:
            yield pd.DataFrame({"value": frames})

    return compress


def _revisits(rows: DataFrame) -> DataFrame:
    """``(page_id, revisits)``: by digest, the page that each repeated payload refers to."""
    large = saved(
        rows.where((F.octet_length("payload") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
            "page_id", F.sha2("payload", 256).alias("digest")
        ),
        "payload-digests",
    )
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    found = lookup_join(large, repeated.where("n > 1"), "digest", size="n").where("page_id != refers_to").distinct()
    return found.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("digest", "refers_to"))).alias("revisits"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages (page_id, url, html)`` below ``path``.

    The payload is the html in UTF-8; null counts as empty. Payloads of under
    1000 bytes, and pages without an id, always have a response record. Other
    columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    sample = rows.orderBy(F.xxhash64("page_id")).select("url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
    records = [record_bytes(0, r["url"], bytes(r["payload"]), "0" * 40, None) for r in sample.limit(SAMPLE_PAGES).collect()]
    size = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    # With fewer parts than a join has by default, Spark would move the payloads twice.
    files = max(1 + size // FILE_BYTES, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    laid = rows.repartition(files, "page_id").join(_revisits(rows).repartition(files, "page_id"), "page_id", "left")
    refers_to = F.col("revisits")[F.sha2("payload", 256)]
    # Numbers travel as text: nulls would turn a batch of them into floats.
    frames = laid.select(F.col("page_id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to"))
    frames = frames.mapInPandas(_compressed(train_dictionary(records)), "value binary")
    writer = frames.select(F.col("value").cast("string")).write.option("lineSep", _EMPTY_FRAME)
    writer.option("maxRecordsPerFile", 0).text(path)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    if len(content) < 8:
        return None
    magic, size = struct.unpack_from("<II", content)
    return zstandard.ZstdCompressionDict(content[8 : 8 + size]) if magic == _DICTIONARY_FRAME else None


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one file, as rows of :data:`RECORDS`."""
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(content)).stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    stream = io.BufferedReader(reader, 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n").decode()):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        number = lambda key: None if (v := fields[key][1 + len(_ID) : -1]) == "none" else int(v)
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        yield (
            number("WARC-Record-ID"),
            fields.get("WARC-Target-URI"),
            fields["WARC-Type"],
            number("WARC-Refers-To") if revisit else None,
            size,
            digest,
            None if revisit else payload,
        )


def _parsed(columns: list[str]):
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for record in parse_archive(content):
                    rows.append(tuple(v for n, v in zip(names, record) if n in columns))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    return parse


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, see :data:`RECORDS`.

    Payloads are checked against their length and digest in any case, and left
    out of the result if ``payload`` is false. Revisits have the length and
    digest of the payload they refer to, but no payload.
    """
    schema = RECORDS if payload else RECORDS.removesuffix(", payload binary")
    columns = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_parsed(columns), schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back."""
    path = new_run_dir(spark, "archives")
    write_archives(load_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
