"""Distinct sampled SentencePiece segmentations of texts, without replacement.

A text can be cut into pieces of the vocabulary in very many ways. Each way has
a probability: the product of its pieces' probabilities, which follow from the
pieces' ranks. Adding Gumbel noise to the log-probabilities of all ways and taking
the k largest sums draws k distinct ones without replacement.

The ways are never listed. A best-first search over the lattice works on sets of
them: the noisy maximum of a set is drawn directly, the way that attains it is
sampled piece by piece, and the rest of the set splits at each piece into the
ways that agree up to there and go on differently. The maxima of these parts are
drawn below the known one, and the search goes on with the largest.

Random numbers depend on a seed per row, so results do not depend on how rows are
partitioned, and a lost task repeats them.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coview.session import load_table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
# Log-probabilities are divided by this; higher values give more varied pieces.
TEMPERATURE = 1.0
_GAP = "▁"
# The marks for gaps stand at the beginning of a word; no piece reaches past it.
_WORDS = re.compile(f"{_GAP}*[^{_GAP}]+|{_GAP}+")
# Characters of the texts that are prepared and sampled together.
CHUNK = 1_000_000
# Distinct words whose lattices a worker keeps.
KNOWN_WORDS = 150_000

SAMPLES_SCHEMA = (
    "doc_id string, sample int, ids binary, log_probability double, perturbed double, inclusion double"
)


# Marks a character without a piece, which is spelled in bytes.
_SPELLED = 1 << 31
_BASE = np.uint64(0x9E3779B97F4A7C15)
_HINT = np.uint64(44)
# Odd numbers that tell the turns, words and steps of a text apart in its random numbers.
_TURN, _WORD, _STEP = np.uint64(0xD1342543DE82EF95), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
# Log-probabilities are added up as multiples of 1 / _UNIT.
_UNIT = 2.0**32


def _hashes(names: list[str]) -> np.ndarray:
    """64-bit polynomial hashes of strings over their code points."""
    found = np.zeros(len(names), dtype=np.uint64)
    for k, name in enumerate(names):
        value, power = 0, 1
        for char in name:
            power = power * int(_BASE) & 0xFFFFFFFFFFFFFFFF
            value = value + (ord(char) + 1) * power & 0xFFFFFFFFFFFFFFFF
        found[k] = value
    return found


class Lattice:
    """Vocabulary of a SentencePiece model, and the lattices of words under it."""

    def __init__(self, model_path: str) -> None:
        self.model = SentencePieceProcessor(model_file=model_path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype="<u4")
        special = {i for i in range(len(names)) if self.model.is_control(i) or self.model.is_unknown(i)}
        special.update(self.bytes.tolist())
        rest = [i for i in range(len(names)) if i not in special]
        ranked = sorted(rest, key=lambda i: (self.model.get_score(i) < -1e8, -self.model.get_score(i)))
        # Frequencies fall with the rank, as word frequencies do.
        logs = -np.log((np.arange(len(ranked)) + 3) * (math.log(len(ranked)) + 1)) / TEMPERATURE
        hashes = _hashes([names[i] for i in ranked])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.logs = hashes[order], np.array(ranked, dtype="<u4")[order], logs[order]
        self.longest = max(len(names[i]) for i in ranked)
        # Whether a piece may begin with, or be, a string of that hash: most others are ruled out.
        begun = _hashes(list({names[i][:k] for i in ranked for k in range(1, len(names[i]) + 1)}))
        self.begun, self.whole = np.zeros(1 << 20, dtype=bool), np.zeros(1 << 20, dtype=bool)
        self.begun[begun >> _HINT], self.whole[hashes >> _HINT] = True, True
        self._forget()

    def _forget(self) -> None:
        """Start with no words: their first nodes by word, and the table of all nodes."""
        none, shares = np.empty(0, dtype=np.int64), np.empty(0)
        self.nodes: dict[str, int] = {}
        self.table = (np.zeros(1, dtype=np.int64), shares, shares, np.empty(0, dtype="<u4"), none)

    def _edges(self, chars: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """All pieces that fit: ``(places, length, ids, log-probabilities)`` by length, the longest first."""
        found = []
        places, value, power = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64), 1
        alone = np.ones(len(chars), dtype=bool)
        for size in range(1, self.longest + 1):
            fits = np.flatnonzero(left[places] >= size)
            places, value = places[fits], value[fits]
            power = power * int(_BASE) & 0xFFFFFFFFFFFFFFFF
            value = value + (chars[places + size - 1] + np.uint64(1)) * np.uint64(power)
            begun = np.flatnonzero(self.begun[value >> _HINT])
            places, value = places[begun], value[begun]
            if not len(places):
                break
            likely = np.flatnonzero(self.whole[value >> _HINT])
            at = np.minimum(np.searchsorted(self.hashes, value[likely]), len(self.hashes) - 1)
            whole = np.flatnonzero(self.hashes[at] == value[likely])
            at, begins = at[whole], places[likely[whole]]
            alone[begins] = False
            found.append((begins, size, self.ids[at], self.logs[at]))
        alone = np.flatnonzero(alone)
        spelled = (chars[alone] | np.uint64(_SPELLED)).astype("<u4")
        # A character of one byte is one piece, so it can be spelled here.
        plain = np.flatnonzero(chars[alone] < 128)
        spelled[plain] = self.bytes[chars[alone[plain]].astype(np.int64)]
        return [*found[::-1], (alone, 1, spelled, np.zeros(len(alone)))]

    def prepare(self, texts: list[str | None]) -> tuple[list[np.ndarray], tuple]:
        """Start nodes of every text's words, and the table of all nodes.

        A node is a place in a word, and its options are the pieces that can
        follow, each with the probability that a segmentation of the rest of the
        word begins with it. The table holds the first option by node, and by
        option the cumulated share, the share, the piece and the next node, -1 at
        the end of a word. Words stay in it for later texts, until there are more than
        :data:`KNOWN_WORDS`.
        """
        split = [_WORDS.findall(self.model.normalize(text or "")) for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(split))
        if len(self.nodes) + len(distinct) > KNOWN_WORDS:
            self._forget()
        words = [word for word in distinct if word not in self.nodes]
        if words:
            self._learn(words)
        starts = [np.fromiter(map(self.nodes.__getitem__, found), np.int64, len(found)) for found in split]
        return starts, self.table

    def _learn(self, words: list[str]) -> None:
        """Add words to the table."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        left = np.repeat(begin + sizes, sizes) - np.arange(len(chars))
        # Nodes are numbered from the ends of the words backwards, so a level of them is one slice.
        order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        node = np.empty(len(chars) + 1, dtype=np.int64)
        node[order] = np.arange(len(chars))
        edges = [(node[places], places, *rest) for places, *rest in self._edges(chars, left)]
        counts = np.zeros(len(chars), dtype=np.int64)
        for at, *_ in edges:
            counts[at] += 1
        first = np.concatenate([[0], np.cumsum(counts)])
        ids, logs, following = np.empty(first[-1], dtype="<u4"), np.empty(first[-1]), np.empty(first[-1], dtype=np.int64)
        free = first[:-1].copy()
        for at, places, size, pieces, weights in edges:
            slot = free[at]
            free[at] += 1
            ids[slot], logs[slot] = pieces, weights
            following[slot] = np.where(left[places] == size, -1, node[places + size])

        # Total weight of the ways from each node to the end of its word; the last entry is the end itself.
        rest, share, cumulated = np.zeros(len(chars) + 1), np.empty(len(ids)), np.empty(len(ids))
        levels = np.flatnonzero(np.diff(left[order], prepend=0, append=np.iinfo(np.int64).max)).tolist()
        for low, high in zip(levels[:-1], levels[1:], strict=True):
            part = slice(first[low], first[high])
            starts, many = first[low:high] - first[low], counts[low:high]
            weight = logs[part] + rest[following[part]]
            best = np.maximum.reduceat(weight, starts)
            weight = np.exp(weight - np.repeat(best, many))
            total = np.add.reduceat(weight, starts)
            rest[low:high] = best + np.log(total)
            share[part] = weight = weight / np.repeat(total, many)
            upto = np.cumsum(weight)
            cumulated[part] = upto - np.repeat(upto[starts] - weight[starts], many)
        cumulated[first[1:] - 1] = 1
        nodes, options = len(self.table[0]) - 1, len(self.table[1])
        self.nodes.update(zip(words, (node[begin] + nodes).tolist(), strict=True))
        added = (cumulated, share, ids, np.where(following < 0, -1, following + nodes))
        self.table = (
            np.concatenate([self.table[0][:-1], first + options]),
            *(np.concatenate(columns) for columns in zip(self.table[1:], added, strict=True)),
        )

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Piece ids with characters that have no piece replaced by those of their bytes."""
        at = np.flatnonzero(ids >= _SPELLED)
        if not len(at):
            return ids
        chars, which = np.unique(ids[at], return_inverse=True)
        spelled = [self.bytes[list(chr(char - _SPELLED).encode("utf-8", "replace"))] for char in chars.tolist()]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[at] = np.array([len(codes) for codes in spelled])[which]
        begins = (np.cumsum(sizes) - sizes)[at]
        out = np.repeat(ids, sizes)
        for k, codes in enumerate(spelled):
            places = begins[which == k]
            for step, code in enumerate(codes):
                out[places + step] = code
        return out


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A random number between 0 and 1 for every 64-bit key, always the same one."""
    x = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(11)) + 0.5) * 2.0**-53


def _walk(table: tuple, nodes: np.ndarray, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample options from the given nodes to the ends of their words: ``(words, options)``, step by step."""
    first, cumulated, _, _, following = table
    seen_words, seen_options = [words[:0]], [nodes[:0]]
    while len(nodes):
        options, drawn = first[nodes], _uniform(keys)
        behind = np.flatnonzero(cumulated[options] <= drawn)
        while len(behind):
            options[behind] += 1
            behind = behind[cumulated[options[behind]] <= drawn[behind]]
        seen_words.append(words)
        seen_options.append(options)
        nodes = following[options]
        on = np.flatnonzero(nodes >= 0)
        words, nodes, keys = words[on], nodes[on], keys[on] + _STEP
    return np.concatenate(seen_words), np.concatenate(seen_options)


@dataclass
class _Ways:
    """One segmentation of each text that has one more, and the maxima of what branches off."""

    words: np.ndarray  # by piece, as are options, owner and branches
    options: np.ndarray
    owner: np.ndarray  # the text's number
    branches: np.ndarray
    bounds: np.ndarray  # by text, as are all below
    begin: np.ndarray  # place of the piece where the way begins to be new
    excluded: np.ndarray  # options ruled out at that place, -1 for none
    logs: np.ndarray
    tops: np.ndarray
    present: np.ndarray

    def peaks(self) -> np.ndarray:
        """The largest maximum of each text's branches."""
        found = np.full(len(self.tops), -np.inf)
        full = self.bounds[1:] > self.bounds[:-1]
        if full.any():
            found[full] = np.maximum.reduceat(self.branches, self.bounds[:-1][full])
        return found


def _other_options(table: tuple, options: np.ndarray, excluded: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Another option of each option's node, drawn by share among those that are not excluded."""
    first, _, share, _, _ = table
    node = np.searchsorted(first, options, side="right") - 1
    counts = first[node + 1] - first[node]
    starts = np.cumsum(counts) - counts
    all_options = np.arange(counts.sum()) + np.repeat(first[node] - starts, counts)
    allowed = (all_options[:, None] != np.repeat(excluded, counts, axis=0)).all(axis=1)
    weight = np.where(allowed, share[all_options], 0)
    upto = np.cumsum(weight)
    low = upto[starts] - weight[starts]
    at = np.searchsorted(upto, low + drawn * np.add.reduceat(weight, starts), side="right")
    usable = np.where(weight > 0, np.arange(len(weight)), -1)
    return all_options[np.minimum(at, np.maximum.reduceat(usable, starts))]


def sample_ways(
    table: tuple, starts: list[np.ndarray], count: int, seeds: list[int]
) -> list[list[tuple[np.ndarray, float, float, float]]]:
    """Up to ``count`` distinct segmentations of every text, likeliest noisy one first.

    Each is ``(pieces, log-probability, noisy log-probability, inclusion)``;
    inclusion is the probability of being among those drawn, given the noise of
    the best one left out. A text with fewer segmentations has them all. All texts
    take a step of the search together; random numbers follow from a text's seed
    and the place in it, so its segmentations do not depend on the other texts.
    """
    first, _, share, piece, following = table
    n, sizes = len(starts), np.array([len(s) for s in starts], dtype=np.int64)
    nodes = np.concatenate([np.empty(0, dtype=np.int64), *starts])
    text = np.repeat(np.arange(n), sizes)
    place = (np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
    seeds = np.array(seeds, dtype=np.int64).view(np.uint64)

    def keys(turn: int, purpose: int) -> np.ndarray:
        mixed = (seeds ^ (seeds >> np.uint64(32))) * _BASE + np.array([4 * turn + purpose + 1], dtype=np.uint64) * _TURN
        return (mixed ^ (mixed >> np.uint64(29))) * _BASE

    def ways(words, options, begin, excluded, top, present) -> _Ways:
        """Put pieces in order, and draw the maxima of the parts that leave each way at its new pieces."""
        order = np.argsort(words, kind="stable")
        words, options = words[order], options[order]
        owner = text[words]
        bounds = np.searchsorted(owner, np.arange(n + 1))
        # Whole numbers add up to the same sum whatever texts come before.
        steps = np.rint(np.log(share[options]) * _UNIT).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(steps)])
        at = np.arange(len(words)) - bounds[owner]
        new = np.flatnonzero(at >= begin[owner])
        at, by = at[new], owner[new]
        left = 1 - share[options[new]]
        if excluded.shape[1]:
            turns = np.flatnonzero(at == begin[by])
            ruled = excluded[by[turns]]
            node = np.searchsorted(first, options[new[turns]], side="right") - 1
            others = first[node + 1] - first[node] - 1 - (ruled >= 0).sum(axis=1)
            rest = left[turns] - np.where(ruled >= 0, share[ruled], 0).sum(axis=1)
            # A piece is the only one left if all others of its node are ruled out.
            left[turns] = np.where(others > 0, rest, 0)
        single = left <= 1e-12
        mass = (total[new] - total[bounds[by]]) / _UNIT + np.log(np.where(single, 1, left))
        noise = np.log(-np.log(_uniform(keys(len(found), 1)[by] + at.astype(np.uint64) * _STEP)))
        branches = np.full(len(words), -np.inf)
        branches[new] = np.where(single, -np.inf, -np.logaddexp(-top[by], noise - mass))
        logs = (total[bounds[1:]] - total[bounds[:-1]]) / _UNIT
        return _Ways(words, options, owner, branches, bounds, begin, excluded, logs, top, present)

    found: list[_Ways] = []
    top = -np.log(-np.log(_uniform(keys(0, 0))))
    walked = _walk(table, nodes, np.arange(len(nodes)), keys(0, 2)[text] + place * _WORD)
    found.append(ways(*walked, np.zeros(n, dtype=np.int64), np.empty((n, 0), dtype=np.int64), top, np.ones(n, dtype=bool)))
    while True:
        peaks = np.array([way.peaks() for way in found])
        best = peaks.argmax(axis=0)
        top = peaks[best, np.arange(n)]
        more = top > -np.inf
        if len(found) == count or not more.any():
            break
        turn = len(found)
        begin, word, old = (np.zeros(n, dtype=np.int64) for _ in range(3))
        excluded = np.full((n, turn), -1)
        kept_words, kept_options = [], []
        for k, way in enumerate(found):
            chosen = more & (best == k)
            hits = np.flatnonzero(chosen[way.owner] & (way.branches == top[way.owner]))
            docs, one = np.unique(way.owner[hits], return_index=True)
            at = hits[one]
            way.branches[at] = -np.inf
            begin[docs], word[docs], old[docs] = at - way.bounds[docs], way.words[at], way.options[at]
            excluded[docs, 0] = way.options[at]
            again = docs[begin[docs] == way.begin[docs]]
            excluded[again, 1 : 1 + k] = way.excluded[again]
            ends = np.full(n, -1)
            ends[docs] = at
            before = np.flatnonzero(np.arange(len(way.words)) < ends[way.owner])
            kept_words.append(way.words[before])
            kept_options.append(way.options[before])
        docs = np.flatnonzero(more)
        option = _other_options(table, old[docs], excluded[docs], _uniform(keys(turn, 0)[docs]))
        unfinished = following[option] >= 0
        after = np.full(n, len(nodes))
        after[docs] = word[docs]
        rest = np.flatnonzero(np.arange(len(nodes)) > after[text])
        words = np.concatenate([word[docs][unfinished], rest])
        begins = np.concatenate([following[option[unfinished]], nodes[rest]])
        walked = _walk(table, begins, words, keys(turn, 2)[text[words]] + place[words] * _WORD)
        # Pieces of one word stay in this order when they are sorted by word.
        words = np.concatenate([*kept_words, word[docs], walked[0]])
        options = np.concatenate([*kept_options, option, walked[1]])
        found.append(ways(words, options, begin, excluded, top, more))
    samples: list[list] = [[] for _ in range(n)]
    for way in found:
        ids, bounds = piece[way.options], way.bounds.tolist()
        inclusion = np.where(top == -np.inf, 1.0, -np.expm1(-np.exp(np.minimum(way.logs - top, 50))))
        scores = zip(way.logs.tolist(), way.tops.tolist(), inclusion.tolist(), strict=True)
        for i, score in enumerate(scores):
            if way.present[i]:
                samples[i].append((ids[bounds[i] : bounds[i + 1]], *score))
    return samples


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts with about :data:`CHUNK` characters; a longer text is alone."""
    begin = size = 0
    for k, text in enumerate(texts):
        if k > begin and size + len(text or "") > CHUNK:
            yield slice(begin, k)
            begin, size = k, 0
        size += len(text or "") + 1
    if len(texts) > begin:
        yield slice(begin, len(texts))


def _sampler(path: str, count: int):
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(path)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _chunks(texts):
                starts, table = lattice.prepare(texts[part])
                found = sample_ways(table, starts, count, batch["seed"].iloc[part].tolist())
                rows = [
                    (doc_id, i, lattice.spell(ids).tobytes(), *scores)
                    for doc_id, ways in zip(batch["doc_id"].iloc[part], found, strict=True)
                    for i, (ids, *scores) in enumerate(ways)
                ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SAMPLES_SCHEMA.split(", ")])

    return sample


def sample_segmentations(docs: DataFrame, count: int = SAMPLES, tokenizer_dir: str | None = None) -> DataFrame:
    """``count`` distinct segmentations per row of ``docs (doc_id, text)``, one row each.

    ``ids`` holds the piece ids as little-endian 32-bit numbers. A null or empty
    text has one segmentation without pieces. The seed is a hash of ``doc_id``,
    so rows with equal ids and texts get equal samples. ``tokenizer_dir`` must
    exist on every worker and defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    # Ids travel as text: nulls would turn a batch of them into floats.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("doc_id").alias("seed"), "text")
    drawn = rows.mapInPandas(_sampler(path, count), SAMPLES_SCHEMA)
    return drawn.withColumn("doc_id", F.col("doc_id").cast("long"))


def decoded(ids: str, tokenizer_dir: str) -> Column:
    """The text of a column of piece ids as written by :func:`sample_segmentations`."""
    path = os.path.join(tokenizer_dir, MODEL)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = SentencePieceProcessor(model_file=path)
        for batch in batches:
            yield pd.Series([model.decode(np.frombuffer(b, dtype="<u4").tolist()) for b in batch], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of the whole ``documents`` table, with their piece ids and a checksum."""
    rows = sample_segmentations(load_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        "sample",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        "log_probability",
        "perturbed",
        "inclusion",
    )
