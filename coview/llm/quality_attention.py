"""Document quality from labels of whole documents, by attention over passages.

A document is a bag of passages of 300 characters, and only the bag is labelled.
Every passage is described by the kinds of characters it holds and by how
varied its letter sequences are. A small network encodes each passage; a gated
attention layer, learned from the document labels alone, decides how much each
passage counts; and the weighted mean of the encodings gives the score. One
passage of junk can so decide about a long document.

The network learns from all labelled documents outside the held-out fold. They are
dealt into blocks, which are fitted side by side: each takes some steps from the
same weights, and the mean of what the blocks arrive at is where the next round
starts. Documents are scored whole, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import held_out, saved
from coview.session import load_table

THRESHOLD = 0.3
FOLDS = 5
PASSAGE = 300
BINS = 1024
HIDDEN = 16
STEPS = 400
# Rounds that the steps are split into, passages of a block, and documents of one step at least.
ROUNDS = 10
BLOCK_PASSAGES = 50_000
STEP_DOCUMENTS = 256
SEED = 7

# Kinds of characters, each a feature of its own.
KINDS = [
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\n\r",
    ".,;:?",
    "!",
    "#*$%&",
    "|<>",
    "\"'()-",
]
_FEATURES = len(KINDS) + 5


def _kind_table() -> np.ndarray:
    """Kind of each code point below 0x250; the rest counts as small or capital letters, or other."""
    table = np.full(0x250, len(KINDS), dtype=np.int64)
    for code in range(0x250):
        if chr(code).islower():
            table[code] = 0
        elif chr(code).isupper():
            table[code] = 1
    for kind, chars in enumerate(KINDS):
        table[[ord(c) for c in chars]] = kind
    return table


def passage_features(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each text's number of passages (one at least)."""
    codes = [np.frombuffer((t or "").encode("utf-32-le", "replace"), dtype="<u4") for t in texts]
    lengths = np.array([len(c) for c in codes])
    counts = np.maximum(1, -(-lengths // PASSAGE))
    first = np.cumsum(counts) - counts
    joined = np.concatenate(codes).astype(np.int64)
    within = np.arange(len(joined)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(first, lengths) + within // PASSAGE
    total = int(counts.sum())
    kinds = table[np.minimum(joined, 0x24F)]
    width = len(KINDS) + 1
    shares = np.bincount(passage * width + kinds, minlength=total * width).reshape(total, width)
    size = np.maximum(1, shares.sum(axis=1, keepdims=True))
    # Distinct hashed sequences of three letters, against what a varied passage of that size has.
    grams = (joined * 31 + np.where(within > 0, np.roll(joined, 1), 0)) * 31 + np.where(within > 1, np.roll(joined, 2), 0)
    seen = np.zeros(total * BINS, dtype=bool)
    seen[passage * BINS + (grams * 0x9E3779B1 >> 12) % BINS] = True
    distinct = seen.reshape(total, BINS).sum(axis=1, keepdims=True)
    expected = BINS * -np.expm1(-size / BINS)
    spaces = shares[:, 3:5].sum(axis=1, keepdims=True)
    letters = shares[:, :2].sum(axis=1, keepdims=True)
    features = np.hstack(
        [
            shares / size,
            distinct / expected,
            np.minimum(4, letters / (spaces + 1) / 5),
            shares[:, 1:2] / (letters + 1),
            np.log1p(size) / 5,
        ]
    )
    return features.astype(np.float32), counts


@dataclass
class PassageAttention:
    """Encoder, gated attention and output weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray):
        encode, signal, gate, attend, out = self.weights
        starts = np.cumsum(counts) - counts
        h = np.tanh(x @ encode[:-1] + encode[-1])
        v, u = np.tanh(h @ signal), 1 / (1 + np.exp(-(h @ gate)))
        energy = (v * u) @ attend
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        share = energy / np.repeat(np.add.reduceat(energy, starts), counts)
        z = np.add.reduceat(share[:, None] * h, starts)
        return starts, h, v, u, share, z, 1 / (1 + np.exp(-np.clip(z @ out[:-1] + out[-1], -30, 30)))

    def __call__(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, counts)[-1]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        encode, signal, gate, attend, out = self.weights
        starts, h, v, u, share, z, p = self._forward(x, counts)
        error = (p - labels) / len(labels)
        d_out = np.append(z.T @ error, error.sum())
        d_z = np.repeat(error[:, None] * out[:-1], counts, axis=0)
        pull = (d_z * h).sum(axis=1)
        d_energy = share * (pull - np.repeat(np.add.reduceat(share * pull, starts), counts))
        d_v, d_u = d_energy[:, None] * attend * u * (1 - v * v), d_energy[:, None] * attend * v * u * (1 - u)
        d_h = (share[:, None] * d_z + d_v @ signal.T + d_u @ gate.T) * (1 - h * h)
        d_encode = np.vstack([x.T @ d_h, d_h.sum(axis=0)])
        return [d_encode, h.T @ d_v, h.T @ d_u, (v * u).T @ d_energy, d_out]


@dataclass
class Progress:
    """Weights under way, with the moments of their gradients and the number of steps taken."""

    weights: list[np.ndarray]
    first: list[np.ndarray]
    second: list[np.ndarray]
    taken: int = 0

    @classmethod
    def begin(cls) -> Progress:
        rng = np.random.default_rng(SEED)
        shapes = [(_FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
        return cls([rng.normal(0, 0.3, s) for s in shapes], [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes])

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (*self.weights, *self.first, *self.second)])

    def moved(self, flat: np.ndarray, steps: int) -> Progress:
        """The progress that :meth:`flat` describes, ``steps`` later."""
        parts = [*self.weights, *self.first, *self.second]
        cuts = np.split(flat, np.cumsum([part.size for part in parts])[:-1])
        new = [cut.reshape(part.shape) for cut, part in zip(cuts, parts, strict=True)]
        n = len(self.weights)
        return Progress(new[:n], new[n : 2 * n], new[2 * n :], self.taken + steps)

    def advance(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int) -> Progress:
        """Gradient descent with adaptive moments over standardised features; every document counts.

        Many documents are dealt into batches that take turns, at most one for each step.
        """
        now = self.moved(self.flat().copy(), 0)
        model = PassageAttention(np.zeros(1), np.ones(1), now.weights)
        size = max(1, min(steps, len(labels) // STEP_DOCUMENTS))
        batches = [(x, counts, labels)]
        if size > 1:
            turn = np.random.default_rng(SEED).permutation(len(labels)) % size
            batches = [(x[np.repeat(turn == k, counts)], counts[turn == k], labels[turn == k]) for k in range(size)]
        for k in range(steps):
            now.taken += 1
            for w, m, v, g in zip(now.weights, now.first, now.second, model._gradients(*batches[k % size]), strict=True):
                g = g + 1e-4 * w
                m[...] = 0.9 * m + 0.1 * g
                v[...] = 0.999 * v + 0.001 * g * g
                w -= 0.03 * (m / (1 - 0.9**now.taken)) / (np.sqrt(v / (1 - 0.999**now.taken)) + 1e-8)
        return now


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> PassageAttention:
    """Learn from the document labels of a single block."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.01
    done = Progress.begin().advance((features - mean) / scale, counts, labels, steps)
    return PassageAttention(mean, scale, done.weights)


def _described(table: np.ndarray):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [passage_features([text], table)[0].tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": rows})

    return describe


def _packed(block: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block as one row, in an order that never changes."""
    block = block.sort_values(["doc_id", "features"])
    counts = block["features"].map(len).to_numpy() // (4 * _FEATURES)
    labels = block["quality"].to_numpy(dtype=np.float64)
    packed = [b"".join(block["features"]), counts.astype(np.int64).tobytes(), labels.tobytes()]
    return pd.DataFrame([[int(block["block"].iloc[0]), *packed]], columns=["block", "features", "counts", "labels"])


def _over_blocks(blocks: DataFrame, work) -> list[tuple[int, np.ndarray]]:
    """``(size, values)`` that ``work(features, counts, labels)`` finds for each block, by block number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                features = np.frombuffer(row.features, dtype=np.float32).reshape(-1, _FEATURES).astype(np.float64)
                size, values = work(features, np.frombuffer(row.counts, dtype=np.int64), np.frombuffer(row.labels))
                yield pd.DataFrame({"block": [row.block], "size": [size], "values": [values.tobytes()]})

    rows = blocks.mapInPandas(run, "block long, size long, values binary").collect()
    return [(r["size"], np.frombuffer(r["values"])) for r in sorted(rows, key=lambda r: r["block"])]


def _mean(found: list[tuple[int, np.ndarray]]) -> np.ndarray:
    return np.average([values for _, values in found], axis=0, weights=[size for size, _ in found])


def learn(docs: DataFrame, labels: DataFrame) -> PassageAttention | float:
    """Fit to all labelled documents outside the held-out fold.

    Without labels of both classes the result is a constant score. Null labels
    and labels of unknown documents are ignored; a repeated label counts once.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS)
    )
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS))
    # Only the features move to their labels, not the texts.
    described = known.mapInPandas(_described(_kind_table()), "doc_id long, features binary")
    rows = saved(described.join(marked.dropDuplicates(["doc_id"]), "doc_id"), "passage-features")
    total, good, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0)), F.sum(F.length("features"))).first()
    if good in (0, total):
        return float((good + 1) / (total + 2))
    number = -(-size // (4 * _FEATURES * BLOCK_PASSAGES))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(number))).groupBy("block").applyInPandas(
        _packed, "block long, features binary, counts binary, labels binary"
    )
    blocks = saved(blocks, "passage-blocks")

    mean = _mean(_over_blocks(blocks, lambda x, counts, labels: (len(x), x.mean(axis=0))))
    scale = np.sqrt(_mean(_over_blocks(blocks, lambda x, counts, labels: (len(x), ((x - mean) ** 2).mean(axis=0))))) + 0.01
    progress = Progress.begin()
    # A single block has nothing to be averaged with.
    rounds = ROUNDS if number > 1 else 1
    for _ in range(rounds):
        now, steps = progress, STEPS // rounds

        def improve(x, counts, labels, now=now, steps=steps):
            return len(labels), now.advance((x - mean) / scale, counts, labels, steps).flat()

        progress = progress.moved(_mean(_over_blocks(blocks, improve)), steps)
    return PassageAttention(mean, scale, progress.weights)


def _scorer(model: PassageAttention | float):
    table = _kind_table()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        parts = [model(*passage_features(texts.iloc[k : k + 64].tolist(), table)) for k in range(0, len(texts), 64)]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``score`` is the likelihood of label 1, read from the text alone; null and
    empty texts count as one empty passage. ``held_out`` marks the fifth of the
    documents whose labels are never learned from. Other columns are ignored.
    """
    scored = docs.select("doc_id", _scorer(learn(docs, labels))("text").alias("score"))
    return scored.select(
        "doc_id",
        held_out("doc_id", FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least :data:`THRESHOLD`, with all their columns."""
    return docs.where(_scorer(learn(docs, labels))("text") >= THRESHOLD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
