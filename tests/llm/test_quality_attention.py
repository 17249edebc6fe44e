import random

import numpy as np
import pytest

from coview.llm import quality_attention as qa

SYLLABLES = ["ta", "lo", "mir", "en", "sa", "ko", "ri", "un", "de", "al"]


def sentence(rng):
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 14))]
    return " ".join(words).capitalize() + "."


def labelled(seed, count):
    """Prose, and prose in which one passage is shouted, symbols or one word over and over."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        parts = [" ".join(sentence(rng) for _ in range(6)) for _ in range(rng.randrange(1, 6))]
        good = rng.random() < 0.7
        if not good:
            kind = rng.randrange(3)
            junk = [parts[0].upper().replace(" ", "!! "), parts[0].replace(" ", "*** "), (sentence(rng).split()[0] + " ") * 60]
            parts.insert(rng.randrange(len(parts) + 1), junk[kind])
        rows.append((i, "\n".join(parts), int(good)))
    return rows


def test_held_out_documents_are_judged_well(spark, make_documents, odd_rows):
    rows = labelled(1, 700)
    docs = make_documents([(i, t) for i, t, _ in rows] + [(10_000 + (r[0] or 0), r[1]) for r in odd_rows])
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in qa.score_quality(docs, labels).collect()}
    assert len(found) >= 700 and all(0 <= r.score <= 1 for r in found.values())
    held = [(found[i].predicted, q) for i, _, q in rows if found[i].held_out]
    assert len(held) > 80
    assert np.mean([p == q for p, q in held]) > 0.95


def test_every_labelled_document_is_learned_from(spark, make_documents, monkeypatch):
    monkeypatch.setattr(qa, "BLOCK_PASSAGES", 1500)
    monkeypatch.setattr(qa, "STEP_DOCUMENTS", 32)
    fitted = []
    over_blocks = qa._over_blocks

    def watched(blocks, work):
        fitted.append(over_blocks(blocks, work))
        return fitted[-1]

    monkeypatch.setattr(qa, "_over_blocks", watched)
    rows = labelled(2, 900)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    found = {r.doc_id: r for r in qa.score_quality(make_documents([(i, t) for i, t, _ in rows]), labels).collect()}
    rounds = fitted[2:]
    assert len(rounds) == qa.ROUNDS and all(len(r) > 1 for r in rounds)
    assert all(sum(size for size, _ in r) == sum(not found[i].held_out for i in found) for r in rounds)
    assert np.mean([found[i].predicted == q for i, _, q in rows if found[i].held_out]) > 0.95


def test_without_labels_all_scores_are_equal(spark, make_documents, odd_rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = qa.score_quality(make_documents(odd_rows), labels).collect()
    assert len(found) == len(odd_rows) and {r.score for r in found} == {0.5}
    assert qa.good_documents(make_documents(odd_rows), labels).count() == len(odd_rows)
    assert qa.score_quality(make_documents([]), labels).count() == 0


def test_gradients():
    rng = np.random.default_rng(0)
    counts, labels = np.array([3, 1, 4]), np.array([1.0, 0.0, 1.0])
    x = rng.normal(size=(8, qa._FEATURES))
    model = qa.fit(x, counts, labels, steps=1)

    def loss():
        p = model._forward(x, counts)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weights, gradient in zip(model.weights, model._gradients(x, counts, labels), strict=True):
        place = tuple(rng.integers(0, s) for s in weights.shape)
        kept = weights[place]
        weights[place] = kept + 1e-5
        up = loss()
        weights[place] = kept - 1e-5
        down = loss()
        weights[place] = kept
        assert gradient[place] == pytest.approx((up - down) / 2e-5, abs=1e-6)
