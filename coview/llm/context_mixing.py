"""Probability of texts by logistic mixing of hashed-context predictors.

The model predicts the bits of a text one by one. Several predictors look at the
last one, two, three and five bytes; each keeps, in a hashed table, how often
the next bit was 0 or 1 after its context. Their log-odds are added with weights
that depend on the bit's place and on the longest context seen before, and an
adaptive map corrects what the sum gets systematically wrong.

The tables count every training document, so they grow with the corpus until
all slots are in use. A second pass over all of them learns weights and map, each
bit without its own count: every task gathers the sums that determine the weights
(those of a logistic regression) and the map, and the sums of all tasks are added.
Both are then fixed, so that a text's probability does not depend on its neighbors,
and each distinct run of six bytes is only worked out once per worker.

A unigram word model with smoothed counts is reported next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import WHITE_SPACE, held_out, saved
from coview.operators.skew import lookup_join
from coview.session import load_table

FOLDS = 10
ORDERS = (1, 2, 3, 5)
SLOT_BITS = 18
# Words whose counts every worker holds; others are looked up by a join.
FREQUENT_WORDS = 100_000
SMOOTHING = 0.1
END = 0xFF  # never part of UTF-8
_REACH = max(ORDERS)
_BINS = 48
_MEMO_BITS = 20
# Runs of bytes that are worked on at once, so that their numbers stay in the processor's cache.
_BLOCK = 1 << 14
# Bytes of text whose equal runs are counted together.
_BATCH_BYTES = 4_000_000


def text_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and every text's number of bytes.

    An end byte is added to each text, and zeros stand before its beginning.
    """
    gap = bytes(_REACH)
    data = np.frombuffer(b"".join(gap + t + bytes([END]) for t in texts), dtype=np.uint8).astype(np.int64)
    keys = data.copy()
    for back in range(1, _REACH + 1):
        keys[back:] |= data[:-back] << (8 * back)
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(lengths + _REACH) - lengths
    own = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return keys[own], lengths


def slots(keys: np.ndarray, bit: int) -> np.ndarray:
    """Table slots ``(predictor, key)`` for the given bit of each key's last byte."""
    return _slots(_contexts(keys), keys, bit)


def _contexts(keys: np.ndarray) -> np.ndarray:
    """A hash of the bytes that each predictor looks at, ``(predictor, key)``."""
    before = (keys >> 8).view(np.uint64)
    masks = np.array([(1 << 8 * order) - 1 for order in ORDERS], dtype=np.uint64)
    return (before & masks[:, None]) * np.uint64(0x9E3779B97F4A7C15)


def _slots(contexts: np.ndarray, keys: np.ndarray, bit: int) -> np.ndarray:
    node = ((1 << bit) | ((keys & 0xFF) >> (8 - bit))).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = contexts ^ node
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed >>= np.uint64(64 - SLOT_BITS)
    found = mixed.view(np.int64)
    found += np.arange(len(ORDERS))[:, None] << SLOT_BITS
    return found


def _bits(keys: np.ndarray, bit: int) -> np.ndarray:
    return (keys >> (7 - bit)) & 1


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a one by slot: exactly 0 only where nothing was counted."""
    odds = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
    return np.where((odds == 0) & (zeros + ones > 0), np.float32(1e-6), odds).astype(np.float32)


class ContextMixer:
    """Bit counts ``(slot, bit value)``, mixing weights by gate, and the correcting map.

    A gate is the longest context seen before and the bit's place.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        # Log-odds by slot, worked out when first needed.
        self._odds: np.ndarray | None = None
        self._without: np.ndarray | None = None
        gates, inputs = (len(ORDERS) + 1, 8), len(ORDERS) + 1
        start = np.full(inputs, 0.35)
        start[-1] = 0
        # Normal equations of the weights, which begin with a few observations of equal weights.
        self.squares = np.zeros((*gates, inputs, inputs)) + 5 * np.eye(inputs)
        self.products = np.zeros((*gates, inputs)) + 5 * start
        centers = np.linspace(-8, 8, _BINS)
        self.hits = np.tile(20 / (1 + np.exp(-centers)), (*gates, 1))
        self.tries = np.full((*gates, _BINS), 20.0)
        self._solve()

    def _solve(self) -> None:
        # Rounded, so that the order in which sums were added does not show.
        weights = np.linalg.solve(self.squares, self.products[..., None])[..., 0]
        self.weights = np.round(weights, 7).astype(np.float32)

    def sums(self) -> np.ndarray:
        """All that was learned besides the counts, as one row of numbers that add up over texts."""
        return np.concatenate([part.ravel() for part in (self.squares, self.products, self.hits, self.tries)])

    def add(self, sums: np.ndarray) -> None:
        """Learn what other mixers of equal counts have learned, given the growth of their :meth:`sums`."""
        for part in (self.squares, self.products, self.hits, self.tries):
            part += sums[: part.size].reshape(part.shape)
            sums = sums[part.size :]
        self._solve()

    def _mix(self, odds: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a one after weighting, and the longest context seen, for each key."""
        longest = np.zeros(odds.shape[1], dtype=np.int64)
        for k, seen in enumerate(odds != 0):
            np.copyto(longest, k + 1, where=seen)
        return self._weighted(odds, longest, bit), longest

    def _weighted(self, odds: np.ndarray, longest: np.ndarray, bit: int) -> np.ndarray:
        weights = np.ascontiguousarray(self.weights[:, bit].T)
        total = weights[-1][longest]
        for weight, part in zip(weights, odds, strict=False):
            total += weight[longest] * part
        return np.clip(total, -12, 12, out=total)

    @staticmethod
    def _columns(total: np.ndarray) -> np.ndarray:
        return np.clip(np.rint((total + 8) * ((_BINS - 1) / 16)), 0, _BINS - 1).astype(np.int64)

    def learn(self, keys: np.ndarray, times: np.ndarray | None = None) -> None:
        """Learn from the keys of training texts, each of which occurs so many ``times``."""
        times = np.ones(len(keys)) if times is None else times
        if self._without is None:
            zeros, ones = self.counts.T
            # What a slot says about a bit that is 0 or 1 without having counted it.
            parts = _log_odds(np.maximum(zeros - 1, 0), ones), _log_odds(zeros, np.maximum(ones - 1, 0))
            self._without = np.concatenate(parts)
        for start in range(0, len(keys), _BLOCK):
            part, n = keys[start : start + _BLOCK], times[start : start + _BLOCK].astype(np.float32)
            contexts = _contexts(part)
            seen = []
            for bit in range(8):
                actual = _bits(part, bit)
                odds = self._without[_slots(contexts, part, bit) + actual * len(self.counts)]
                total, longest = self._mix(odds, bit)
                expected = 1 / (1 + np.exp(-total))
                spread = n * np.maximum(expected * (1 - expected), np.float32(1e-5))
                inputs = np.vstack([odds, np.ones_like(total)])
                goal = spread * total + n * (actual - expected)
                for gate in range(len(ORDERS) + 1):
                    chosen = np.flatnonzero(longest == gate)
                    if len(chosen):
                        x = inputs[:, chosen]
                        self.squares[gate, bit] += (x * spread[chosen]) @ x.T
                        self.products[gate, bit] += x @ goal[chosen]
                seen.append((odds, longest, actual))
            self._solve()
            for bit, (odds, longest, actual) in enumerate(seen):
                place = longest * _BINS + self._columns(self._weighted(odds, longest, bit))
                size = (len(ORDERS) + 1) * _BINS
                self.hits[:, bit] += np.bincount(place, n * actual, size).reshape(-1, _BINS)
                self.tries[:, bit] += np.bincount(place, n, size).reshape(-1, _BINS)

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Cost in bits of each key's last byte after the bytes before it."""
        if self._odds is None:
            self._odds = _log_odds(*self.counts.T)
        correct = (self.hits / self.tries).astype(np.float32)
        cost = np.empty(len(keys))
        for start in range(0, len(keys), _BLOCK):
            part = keys[start : start + _BLOCK]
            contexts = _contexts(part)
            product = np.ones(len(part))
            for bit in range(8):
                total, longest = self._mix(self._odds[_slots(contexts, part, bit)], bit)
                refined = correct[:, bit].ravel()[longest * _BINS + self._columns(total)]
                refined = (refined + 1 / (1 + np.exp(-total))) / 2
                product *= np.clip(np.where(_bits(part, bit) == 1, refined, 1 - refined), 1e-7, 1)
            cost[start : start + _BLOCK] = -np.log2(product)
        return cost


class _Memo:
    """Costs of the runs of six bytes seen lately, in a table with one place per hash."""

    def __init__(self, mixer: ContextMixer) -> None:
        self.mixer = mixer
        self.keys = np.full(1 << _MEMO_BITS, -1, dtype=np.int64)
        self.costs = np.zeros(1 << _MEMO_BITS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _MEMO_BITS)).view(np.int64)
        costs = self.costs[place]
        missing = np.flatnonzero(self.keys[place] != keys)
        if len(missing):
            new, back = np.unique(keys[missing], return_inverse=True)
            found = self.mixer.bits(new)
            costs[missing] = found[back]
            self.keys[place[missing]], self.costs[place[missing]] = keys[missing], found[back]
        return costs


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct keys of a task's texts and how often each occurs, for a few million bytes at a time."""
    held: list[bytes] = []
    size = 0
    for batch in batches:
        for text in batch["text"]:
            held.append(_lowered(text))
            size += len(held[-1])
            if size > _BATCH_BYTES:
                yield np.unique(text_keys(held)[0], return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(text_keys(held)[0], return_counts=True)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bit counts of a task's texts: one row per slot in use."""
    counts = np.zeros(2 * len(ORDERS) << SLOT_BITS, dtype=np.int64)
    for keys, times in _runs(batches):
        for start in range(0, len(keys), _BLOCK):
            part, n = keys[start : start + _BLOCK], times[start : start + _BLOCK]
            contexts = _contexts(part)
            for bit in range(8):
                for place in 2 * _slots(contexts, part, bit) + _bits(part, bit):
                    np.add.at(counts, place, n)
    counts = counts.reshape(-1, 2)
    used = np.flatnonzero(counts.any(axis=1))
    for part in np.array_split(used, 1 + len(used) // 100_000):
        yield pd.DataFrame({"slot": part, "zeros": counts[part, 0], "ones": counts[part, 1]})


def _learned(shared):
    """What a task's texts teach a mixer of the ``shared`` counts."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = ContextMixer(shared.value)
        before = mixer.sums()
        for keys, times in _runs(batches):
            # Sorted keys are alike; each block should be a mix of all.
            order = np.random.default_rng(0).permutation(len(keys))
            mixer.learn(keys[order], times[order])
        yield pd.DataFrame({"place": np.arange(len(before)), "value": mixer.sums() - before})

    return learn


def learn_mixer(training: DataFrame) -> ContextMixer:
    """Count the bits of all of ``training (doc_id, text)``, then learn from all of it how to mix them."""
    texts = training.select("text")
    rows = texts.mapInPandas(_counted, "slot int, zeros long, ones long")
    table = rows.groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toPandas()
    counts = np.zeros((len(ORDERS) << SLOT_BITS, 2), dtype=np.float32)
    counts[table["slot"]] = table[["zeros", "ones"]]
    shared = training.sparkSession.sparkContext.broadcast(counts)
    sums = texts.mapInPandas(_learned(shared), "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    mixer = ContextMixer(counts)
    learned = sums.toPandas().sort_values("place")["value"].to_numpy()
    if len(learned):
        mixer.add(learned)
    return mixer


def _scorer(shared):
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        mixer, counts = shared.value
        memo = _Memo(mixer)
        for texts in batches:
            rows = []
            for k in range(0, len(texts), 32):
                raw = [_lowered(text) for text in texts.iloc[k : k + 32]]
                keys, lengths = text_keys(raw)
                costs = np.add.reduceat(memo(keys), np.cumsum(lengths) - lengths)
                for text, cost, length in zip(raw, costs.tolist(), lengths.tolist(), strict=True):
                    words = text.split()
                    found = [counts.get(word) for word in words]
                    rare = [word.decode("utf-8") for word, c in zip(words, found, strict=True) if c is None]
                    logs = float(np.log10(np.array([c for c in found if c], dtype=np.float64) + SMOOTHING).sum())
                    rows.append((len(words), len(words) - len(rare), logs, rare, cost, cost / length))
            yield pd.DataFrame(rows, columns=["n_words", "n_frequent", "frequent", "rare", "bits", "bits_per_byte"])

    schema = "n_words long, n_frequent long, frequent double, rare array<string>, bits double, bits_per_byte double"
    return F.pandas_udf(score, schema)


def count_words(training: DataFrame) -> DataFrame:
    """``(word, c)``: how often each word occurs, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate("text", upper + WHITE_SPACE[1:], upper.lower() + " " * len(WHITE_SPACE[1:]))
    words = training.select(F.explode(F.split(text, " ", -1)).alias("word")).where("word != ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("c"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probabilities for every row of ``docs (doc_id, text)``.

    ``score`` is the mixer's log10 probability of the lower-cased text,
    ``bits_per_byte`` its cost per byte, and ``base_score`` the log10
    probability of its words and an end mark under smoothed word counts.
    ``held_out`` marks the tenth of the documents that neither learns from. Null
    texts count as empty. Without any training text all words are unknown.
    """
    training = docs.where(~held_out("doc_id", FOLDS)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ends = training.count()
    words = saved(count_words(training), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = total + ends, distinct + (ends > 0)
    frequent = {r["word"].encode(): r["c"] for r in words.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((learn_mixer(training), frequent))

    scored = docs.select("doc_id", _scorer(shared)("text").alias("s")).select("doc_id", "s.*")
    # The row numbers are written with the scores, so they stay the same for all that follows.
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    known = F.col("c").isNotNull()
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count_if(known).alias("n_rare"), F.sum(F.log10(F.col("c") + SMOOTHING)).alias("rare_logs")
    )
    found = F.coalesce("n_rare", F.lit(0))
    unknown = F.col("n_words") - F.col("n_frequent") - found
    end = float(np.log10(ends + SMOOTHING))
    scale = float(np.log10(tokens + SMOOTHING * (kinds + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out("doc_id", FOLDS).alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + found + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("frequent") + F.coalesce("rare_logs", F.lit(0.0)) + unknown * float(np.log10(SMOOTHING)) + end
            - (F.col("n_words") + 1) * scale
        ).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        "bits_per_byte",
    )


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of the whole ``documents`` table."""
    return score_texts(load_table(spark, tables_dir, "documents"))
