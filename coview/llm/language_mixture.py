"""Languages of documents as mixtures, by expectation-maximisation over words.

Per language, the frequencies of letter trigrams are learned from labelled
documents; the trigrams of a word give its likelihood in each language. A
document is a mixture: expectation-maximisation estimates what share of its
words each language produced. Mixtures of the one, two, three, ... most present
languages are fitted, and the one with the best likelihood after a penalty for
each further language is taken, so stray foreign words add no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import held_out
from coview.session import load_table

FOLDS = 5
# Labelled documents that the trigram frequencies are learned from.
TABLE = 1 << 15
MOST_IN_MIXTURE = 4
STEPS = 12
SMOOTHING = 0.5
# Price of a further language, in units of log(words).
PENALTY = 1.5
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """Each code point of the basic plane as its lower-case letter, or 0 if it is no letter."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], dtype=np.int64)


def word_trigrams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, the place of each word's first one, and each text's number of words.

    A word is a run of letters. It has one trigram per letter, which ends there
    and may begin in the gap before the word.
    """
    codes = [np.frombuffer((" " + (t or "")).encode("utf-32-le", "replace"), dtype="<u4") for t in texts]
    joined = np.concatenate(codes)
    # Letters outside the basic plane are kept as they are.
    found = np.where(joined < 0x10000, letters[np.minimum(joined, 0xFFFF)], joined).astype(np.int64)
    inside = found > 0
    before = np.concatenate([[0], found[:-1]])
    second = np.where(before > 0, np.concatenate([[0, 0], found[:-2]]), 0)
    grams = ((found * 0x9E3779B1 + before * 0x85EBCA6B + second * 0xC2B2AE35) >> 9) % TABLE
    starts = inside & (before == 0)
    words = np.add.reduceat(starts.astype(np.int64), np.cumsum([0, *map(len, codes[:-1])]))
    grams = grams[inside]
    return grams, np.flatnonzero(starts[inside]), words


def fit_mixtures(likelihood: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Language shares per document from log-likelihoods ``(word, language)``.

    ``words`` are the numbers of words per document, each at least one.
    """
    documents, languages = len(words), likelihood.shape[1]
    first = np.cumsum(words) - words
    best = likelihood.max(axis=1, keepdims=True)
    scaled = np.exp(np.maximum(likelihood - best, -30))

    def improve(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint = np.repeat(shares, words, axis=0)
        joint *= scaled
        total = joint.sum(axis=1, keepdims=True)
        fit = np.add.reduceat(np.log(np.maximum(total[:, 0], 1e-30)), first)
        joint /= np.maximum(total, 1e-30)
        return np.add.reduceat(joint, first) / words[:, None], fit

    full = np.full((documents, languages), 1 / languages)
    for _ in range(STEPS):
        full, _ = improve(full)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    chosen, value = np.zeros_like(full), np.full(documents, -np.inf)
    for size in range(1, min(MOST_IN_MIXTURE, languages) + 1):
        shares = np.where(rank < size, np.maximum(full, 1e-3), 0)
        shares /= shares.sum(axis=1, keepdims=True)
        # A single language needs no further step.
        for _ in range(STEPS if size > 1 else 0):
            shares, _ = improve(shares)
        fit = improve(shares)[1] - PENALTY * (size - 1) * np.log(words + 1)
        chosen = np.where((fit > value)[:, None], shares, chosen)
        value = np.maximum(value, fit)
    return chosen


def _counted(letters: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                grams = word_trigrams(rows["text"].tolist(), letters)[0]
                totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=TABLE)
        for lang, counts in totals.items():
            grams = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts[grams]})

    return count


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The labelled languages and their log-frequencies ``(trigram, language)``.

    All labelled documents outside the held-out fold are counted; the result has
    a fixed number of trigram slots per language.
    """
    marked = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", FOLDS))
    counts = marked.select("lang", "text").mapInPandas(_counted(_letter_table()), "lang string, gram int, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(table["lang"]))
    dense = np.full((TABLE, len(names)), SMOOTHING)
    dense[table["gram"], np.searchsorted(names, table["lang"])] += table["n"]
    return names, np.log(dense / dense.sum(axis=0))


def _detector(names: list[str], frequencies: np.ndarray, letters: np.ndarray):
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs = np.full(len(texts), UNKNOWN, dtype=object)
            scores, mixtures = np.zeros(len(texts)), np.full(len(texts), "", dtype=object)
            for k in range(0, len(texts) if names else 0, 32):
                grams, starts, words = word_trigrams(texts.iloc[k : k + 32].tolist(), letters)
                known = np.flatnonzero(words)
                if not len(known):
                    continue
                shares = fit_mixtures(np.add.reduceat(frequencies[grams], starts), words[known])
                top = shares.argmax(axis=1)
                langs[k + known] = [names[t] for t in top]
                scores[k + known] = np.clip(shares.max(axis=1), 0, 1)
                mixtures[k + known] = [
                    " ".join(f"{names[l]}:{row[l]:.3f}" for l in np.argsort(-row, kind="stable") if row[l] >= 0.001)
                    for row in shares
                ]
            yield pd.DataFrame({"lang_pred": langs, "score": scores, "mixture": mixtures})

    return F.pandas_udf(detect, "lang_pred string, score double, mixture string")


def detect_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, mixture)`` for every row of ``docs``.

    ``lang_pred`` is the language with the largest share, ``score`` that share,
    and ``mixture`` lists all shares. The prediction reads the text alone.
    A null text, or one without letters, is ``und`` with score 0, and so is
    every text if no document is labelled. ``held_out`` marks the fifth of the
    documents that is never learned from. Further columns are ignored.
    """
    detect = _detector(*learn(docs), _letter_table())
    found = docs.select("doc_id", detect("text").alias("found"))
    return found.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language mixtures of the whole ``documents`` table."""
    return detect_languages(load_table(spark, tables_dir, "documents"))
