"""Token ids of a corpus in compressed files that can be searched.

A file holds the tokens of consecutive documents as a wavelet matrix: one plane
of bits for each binary digit of the tokens' codes, every plane sorted by the
digits before it. Counting the ones up to a position (rank) and finding the
n-th one (select) on each plane gives single tokens, counts of a token in any
range and its occurrences without unpacking the rest. Codes are numbered by
frequency, so the upper planes hold few ones and compress well.

Spark's own text writer stores the files, one for each row, so they reach any
file system that Spark can write to and appear only when their task has finished.

File layout, numbers little-endian: the eight bytes of :data:`MAGIC`; the sizes
of the sections as 64-bit numbers; the sections, each a Zstandard frame: shard
number, token count and plane count; ids of the documents and whether they have
one; tokens per document; token ids by code; then the planes. A line end follows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.llm.word_tokens import TOKENIZER, WordEncoder
from coview.session import load_table, new_run_dir

MAGIC = b"WAVETOK1"
END_ID = 2
# A file is closed once it holds this many tokens; documents are never split.
SHARD_TOKENS = 1 << 22


class BitPlane:
    """A row of bits with rank and select on arrays of positions."""

    def __init__(self, packed: np.ndarray) -> None:
        """``packed`` holds eight bits a byte, the first one lowest, and some zeros at the end."""
        self.packed = packed
        self.words = np.append(np.frombuffer(packed.tobytes() + bytes(-len(packed) % 8), dtype="<u8"), np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def bits(self, size: int) -> np.ndarray:
        return np.unpackbits(self.packed, count=size, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & mask)

    def find(self, nth: np.ndarray, bit: bool) -> np.ndarray:
        """Positions of the bits equal to ``bit`` with these numbers, from 0."""
        before = self.before if bit else 64 * np.arange(len(self.before)) - self.before
        word = np.searchsorted(before, nth, side="right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return 64 * word + np.argmax(np.cumsum(inside, axis=1) > (nth - before[word])[:, None], axis=1)


class WaveletMatrix:
    """A row of whole numbers below ``2 ** len(planes)``."""

    def __init__(self, planes: list[BitPlane], size: int) -> None:
        self.planes, self.size = planes, size
        self.zeros = [size - int(plane.before[-1]) for plane in planes]

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        planes = []
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            planes.append(BitPlane(np.packbits(bits, bitorder="little")))
            values = np.concatenate([values[~bits], values[bits]])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """All numbers, by undoing the sorting of each plane from the last one up."""
        below = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = plane.bits(self.size)
            above = np.empty_like(below)
            above[~bits] = below[:zeros]
            above[bits] = below[zeros:] | below.dtype.type(1 << level)
            below = above
        return below

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        found = np.zeros(len(at), dtype=np.int64)
        for plane, zeros in zip(self.planes, self.zeros, strict=True):
            bits, ones = plane.get(at), plane.ones(at)
            found = found << 1 | bits
            at = np.where(bits, zeros + ones, at - ones)
        return found

    def _steps(self, value: int) -> Iterator[tuple[BitPlane, int, bool]]:
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True), 1):
            yield plane, zeros, bool(value >> (len(self.planes) - level) & 1)

    def _sorted(self, value: int, at: np.ndarray) -> np.ndarray:
        """Where positions lead after the last plane if ``value`` stood there."""
        for plane, zeros, bit in self._steps(value):
            ones = plane.ones(at)
            at = zeros + ones if bit else at - ones
        return at

    def count(self, value: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` stands between the positions ``start`` and ``end`` (exclusive)."""
        return self._sorted(value, end) - self._sorted(value, start)

    def find(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        first, last = self._sorted(value, np.array([0, self.size]))
        at = np.arange(first, last)
        for plane, zeros, bit in reversed(list(self._steps(value))):
            at = plane.find(at - zeros if bit else at, bit)
        return at


class TokenFile:
    """The tokens of one file. ``ends`` are the positions after each document's last token."""

    def __init__(self, number: int, doc_ids: list[int | None], lengths: np.ndarray, alphabet: np.ndarray, matrix: WaveletMatrix):
        self.number, self.doc_ids, self.lengths, self.alphabet, self.matrix = number, doc_ids, lengths, alphabet, matrix
        self.ends = np.cumsum(lengths)

    @classmethod
    def build(cls, number: int, docs: list[tuple[int | None, np.ndarray]]) -> TokenFile:
        ids = np.concatenate([tokens for _, tokens in docs])
        counts = np.bincount(ids)
        used = np.flatnonzero(counts)
        alphabet = used[np.argsort(-counts[used], kind="stable")]
        levels = int(len(alphabet) - 1).bit_length()
        codes = np.zeros(len(counts), dtype=np.uint16 if levels <= 16 else np.uint32)
        codes[alphabet] = np.arange(len(alphabet))
        lengths = np.array([len(tokens) for _, tokens in docs], dtype=np.int64)
        return cls(number, [doc_id for doc_id, _ in docs], lengths, alphabet, WaveletMatrix.build(codes[ids], levels))

    def to_bytes(self) -> bytes:
        numbers = [
            [self.number, self.matrix.size, len(self.matrix.planes)],
            [i or 0 for i in self.doc_ids] + [int(i is not None) for i in self.doc_ids],
            self.lengths,
            self.alphabet,
        ]
        parts = [np.asarray(part, dtype="<i8").tobytes() for part in numbers]
        parts += [plane.packed.tobytes() for plane in self.matrix.planes]
        compressor = zstandard.ZstdCompressor(level=1)
        frames = [compressor.compress(part) for part in parts]
        return b"".join([MAGIC, np.array([len(frames), *map(len, frames)], dtype="<i8").tobytes(), *frames])

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        count = int(np.frombuffer(content, "<i8", 1, 8)[0])
        ends = 16 + 8 * count + np.cumsum(np.frombuffer(content, "<i8", count, 16))
        starts = [16 + 8 * count, *ends[:-1]]
        unpack = zstandard.ZstdDecompressor().decompress
        parts = [unpack(content[start:end]) for start, end in zip(starts, ends, strict=True)]
        head, docs, lengths, alphabet = (np.frombuffer(part, "<i8") for part in parts[:4])
        planes = [BitPlane(np.frombuffer(part, np.uint8)) for part in parts[4:]]
        doc_ids = [i if known else None for i, known in zip(*docs.reshape(2, -1).tolist(), strict=True)]
        return cls(int(head[0]), doc_ids, lengths, alphabet, WaveletMatrix(planes, int(head[1])))

    def code(self, token: int) -> int | None:
        """The number that stands for ``token`` in the planes, if the file has it."""
        found = np.flatnonzero(self.alphabet == token)
        return int(found[0]) if len(found) else None


def _shards(tokenizer_path: str, shard_tokens: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 32
        end = np.array([END_ID], dtype="<u4")
        docs, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                docs.append((doc_id and int(doc_id), np.concatenate([encoder(text), end])))
                size += len(docs[-1][1])
                if size >= shard_tokens:
                    yield pd.DataFrame({"value": [TokenFile.build(number, docs).to_bytes()]})
                    docs, size, number = [], 0, number + 1
        if docs:
            yield pd.DataFrame({"value": [TokenFile.build(number, docs).to_bytes()]})

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the tokens of all ``docs (doc_id, text)``, in ascending order of ids, to new files below ``path``.

    A document's tokens are its text's ids followed by id 2; a null or empty text
    has only that one. Documents without an id come first, and those that share
    an id follow each other in an order given by their texts. Other columns are
    ignored. ``tokenizer_dir`` must exist on every worker and defaults to the
    environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    # The hash splits an id that many rows share over several tasks.
    order = [F.col("doc_id").cast("long").asc(), F.xxhash64("text").asc()]
    laid = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    # Ids travel as text: nulls would turn a batch of them into floats.
    files = laid.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        _shards(tokenizer, shard_tokens), "value binary"
    )
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def from_token_files(spark: SparkSession, path: str, rows: Callable[[TokenFile], pd.DataFrame], schema: str) -> DataFrame:
    """The rows that ``rows`` makes of each token file below ``path``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                if len(content) > 8:
                    yield rows(TokenFile.from_bytes(content))

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)


def _documents(file: TokenFile) -> pd.DataFrame:
    ids = file.alphabet.astype("<u4")[file.matrix.values()]
    starts = file.ends - file.lengths
    return pd.DataFrame(
        {
            "shard": file.number,
            "doc_id": pd.array(file.doc_ids, dtype="Int64"),
            "inside": starts,
            "n_tokens": file.lengths,
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, file.ends, strict=True)],
        }
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files below ``path``: its place among all tokens, token count and checksum of its ids."""
    schema = "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long"
    docs = saved(from_token_files(spark, path, _documents, schema), "token-documents")
    # One row for each file, which holds millions of tokens.
    sizes = docs.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return docs.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_counts(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(doc_id, n)``: how often ``token`` occurs in each document that has it, by rank alone."""

    def count(file: TokenFile) -> pd.DataFrame:
        code = file.code(token)
        n = np.zeros_like(file.ends) if code is None else file.matrix.count(code, file.ends - file.lengths, file.ends)
        return pd.DataFrame({"doc_id": pd.array(file.doc_ids, dtype="Int64"), "n": n})[n > 0]

    return from_token_files(spark, path, count, "doc_id long, n long")


def token_occurrences(spark: SparkSession, path: str, token: int, context: int = 5) -> DataFrame:
    """``(doc_id, position, ids)``: every occurrence of ``token`` with up to ``context`` tokens of its document on each side."""

    def find(file: TokenFile) -> pd.DataFrame:
        code = file.code(token)
        at = np.empty(0, dtype=np.int64) if code is None else file.matrix.find(code)
        doc = np.searchsorted(file.ends, at, side="right")
        first = (file.ends - file.lengths)[doc]
        start, end = np.maximum(first, at - context), np.minimum(file.ends[doc], at + context + 1)
        sizes = end - start
        places = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = np.split(file.alphabet[file.matrix.access(places)], np.cumsum(sizes)[:-1]) if len(at) else []
        doc_ids = pd.array([file.doc_ids[d] for d in doc], dtype="Int64")
        return pd.DataFrame({"doc_id": doc_ids, "position": at - first, "ids": pd.Series(ids, dtype=object)})

    return from_token_files(spark, path, find, "doc_id long, position long, ids array<long>")


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of the whole ``documents`` table to files and list the documents read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(load_table(spark, tables_dir, "documents"), path)
    return read_token_documents(spark, path)
