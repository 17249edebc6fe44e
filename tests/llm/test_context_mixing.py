import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from coview.llm import context_mixing as cm


def lowered_words(text):
    return (text or "").encode().lower().split()


def test_base_score_equals_brute_force(make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(cm, "FREQUENT_WORDS", 5)
    rng = random.Random(1)
    rows = [(100 + i, " ".join(rng.choice("A a bb Cc dd e f g h É".split()) for _ in range(rng.randrange(40)))) for i in range(120)]
    rows = rows + odd_rows
    found = cm.score_texts(make_documents(rows)).collect()
    assert len(found) == len(rows)
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter()
    for i, text in rows:
        if not out(i):
            counts.update([*lowered_words(text), "end"])
    total, kinds, texts = counts.total(), len(counts), dict(rows)
    for r in found:
        tokens = [*lowered_words(texts[r.doc_id]), "end"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out(r.doc_id), len(tokens), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0 < r.bits_per_byte


def trained(texts):
    counts = np.zeros((len(cm.ORDERS) << cm.SLOT_BITS, 2), dtype=np.float32)
    for part in cm._counted(iter([cm.pd.DataFrame({"text": texts})])):
        counts[part["slot"]] += part[["zeros", "ones"]]
    mixer = cm.ContextMixer(counts)
    mixer.learn(cm.text_keys([t.encode() for t in texts])[0])
    return mixer


def test_probabilities_of_the_next_byte_sum_to_one():
    mixer = trained(["the cat sat on the mat"] * 5)
    for context in (b"", b"the", b"zzz"):
        key = cm.text_keys([context])[0][-1:] & ~0xFF
        assert np.exp2(-mixer.bits(key + np.arange(256))).sum() == pytest.approx(1)


def test_learned_text_costs_less(make_documents):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "green"]) for _ in range(60))
    noise = "".join(chr(rng.randrange(97, 123)) for _ in range(300))
    unseen = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 10 == 0)
    rows = [(i, prose()) for i in range(300)] + [(unseen, noise)]
    found = {r.doc_id: r for r in cm.score_texts(make_documents(rows)).collect()}
    held = [r.bits_per_byte for r in found.values() if r.held_out and r.doc_id < 1000]
    # Five equally likely words of five letters and a space: 0.39 bits per byte.
    assert 0.38 < np.mean(held) < 0.7
    assert found[unseen].bits_per_byte > 4
    assert cm.score_texts(make_documents([])).count() == 0


def test_weights_and_map_are_learned_from_every_byte(make_documents):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["red", "green", "blue"]) for _ in range(1200)) for _ in range(300)]
    mixer = cm.learn_mixer(make_documents(list(enumerate(texts))))
    before = cm.ContextMixer(mixer.counts).tries.sum()
    assert mixer.tries.sum() - before == 8 * sum(len(text) + 1 for text in texts)
    assert not np.array_equal(mixer.weights, cm.ContextMixer(mixer.counts).weights)
