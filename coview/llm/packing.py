"""Packing of documents into fixed-length token sequences, in document order.

Each shard of documents is one long token stream. Dynamic programming chooses
where to cut it into windows of at most 2048 tokens, so that the padding at the
ends of windows plus a penalty for each cut inside a document is smallest. Cuts
at the end of a document cost nothing, cuts after a sentence a little, and any
other cut much more. The best earlier cut for a position is the minimum over a
sliding range of positions, which a monotone queue yields in constant time, so
the work grows with the number of possible cuts.

Shards are ranges of ``doc_id``, cut by volume, and are read as a stream: a
bounded number of tokens is laid out at a time, and its last windows are laid
out again together with what follows.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.word_tokens import TOKENIZER, WordEncoder
from coview.session import load_table

WINDOW = 2048
END_ID = 1
# Price of a cut, in padding tokens.
SENTENCE_CUT = 24
INNER_CUT = 160
# Tokens laid out at once, and characters of text per shard.
BLOCK_TOKENS = 1 << 18
SHARD_CHARS = 64 << 20
MOST_SHARDS = 100_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_length long"
)


def choose_cuts(ends: np.ndarray, prices: np.ndarray, total: int, window: int = WINDOW) -> list[int]:
    """Ends of the windows that cover ``total`` tokens at the least cost.

    ``ends`` are the positions after which a cut is possible, increasing, the
    last one ``total``; no two neighbors may lie more than ``window`` apart.
    ``prices`` are the costs of cutting there; each window adds its padding.
    """
    cost, back = [0], [0]
    places = [0, *ends.tolist()]
    # Padding adds up to window * number of windows - total, so a window costs a constant.
    queue: deque[int] = deque([0])
    for k, (place, price) in enumerate(zip(places[1:], prices.tolist(), strict=True), 1):
        while places[queue[0]] < place - window:
            queue.popleft()
        best = queue[0]
        cost.append(cost[best] + window + price)
        back.append(best)
        while queue and cost[queue[-1]] >= cost[k]:
            queue.pop()
        queue.append(k)
    cuts, k = [], len(places) - 1
    while k:
        cuts.append(places[k])
        k = back[k]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray):
    """Positions where the stream may be cut and their prices.

    Stretches of over 64 tokens without a document or sentence end get further
    cuts at every 16th token.
    """
    price = np.full(len(ids) + 1, -1, dtype=np.int64)
    price[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_CUT
    price[doc_ends] = 0
    price[len(ids)] = 0
    natural = np.concatenate([[0], np.flatnonzero(price[1:] >= 0) + 1])
    for k in np.flatnonzero(np.diff(natural) > 64).tolist():
        inner = np.arange(natural[k] + 16, natural[k + 1], 16)
        price[inner] = INNER_CUT
    ends = np.flatnonzero(price[1:] >= 0) + 1
    return ends, price[ends]


class _Shard:
    """The open end of a shard's token stream."""

    def __init__(self, number: int, sentence_ends: np.ndarray) -> None:
        self.sentence_ends = sentence_ends
        self.sequence = number << 32
        self.parts: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def flush(self, last: bool) -> pd.DataFrame:
        """Pieces of all windows, or of all but the last four if more text follows."""
        ids = np.concatenate([p[3] for p in self.parts]) if self.parts else np.empty(0, dtype="<u4")
        ends = np.cumsum([len(p[3]) for p in self.parts], dtype=np.int64)
        cuts = choose_cuts(*possible_cuts(ids, ends, self.sentence_ends), len(ids)) if len(ids) else []
        cuts = cuts if last else cuts[:-4]
        rows, k, done = [], 0, 0
        rest = list(self.parts)
        for cut in cuts:
            begin = done
            while done < cut:
                doc_id, start, doc_tokens, own = rest[k]
                take = min(len(own), cut - done)
                piece = own[:take]
                rows.append(
                    (doc_id, start, take, zlib.crc32(piece.tobytes()), doc_tokens, self.sequence, done - begin, cut - begin)
                )
                done += take
                if take == len(own):
                    k += 1
                else:
                    rest[k] = (doc_id, start + take, doc_tokens, own[take:])
            self.sequence += 1
        self.parts, self.size = rest[k:], len(ids) - done
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")], dtype=object)


def _packer(tokenizer_path: str):
    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_path)
        shard = _Shard(TaskContext.get().partitionId(), encoder.sentence_ends())
        end = np.array([END_ID], dtype="<u4")
        for batch in batches:
            ids = [i and int(i) for i in batch["doc_id"]]
            for doc_id, text in zip(ids, batch["text"], strict=True):
                shard.add(doc_id, np.concatenate([encoder(text), end]))
                if shard.size >= BLOCK_TOKENS:
                    yield shard.flush(last=False)
        yield shard.flush(last=True)

    return lay_out


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document's tokens are its text's ids followed by id 1; a null or empty
    text has only that one. ``start`` counts the document's tokens before the
    piece, ``offset`` those before it in its sequence, ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit numbers, and ``sequence_length``
    the tokens of the sequence before padding. Documents with equal or null ids
    are packed one after the other. Columns other than ``doc_id`` and ``text``
    are ignored. ``tokenizer_dir`` must exist on every worker and defaults to
    the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(MOST_SHARDS, 1 + chars // SHARD_CHARS)
    laid = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    # Ids travel as text: nulls would turn a batch of them into floats.
    return laid.select(F.col("doc_id").cast("string"), "text").mapInPandas(_packer(path), PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 2048 tokens."""
    return pack_documents(load_table(spark, tables_dir, "documents"))
