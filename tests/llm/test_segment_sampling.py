import math
import os
from collections import Counter

import numpy as np
import pytest

from coview.llm import segment_sampling as ss

FOLDER = os.environ["TOKENIZER_DIR"]


def all_ways(table, starts):
    """Every segmentation with its probability."""
    first, _, share, piece, following = table
    ways = {(): 1.0}
    for start in starts:
        open_ways, done = [(start, (), 1.0)], {}
        while open_ways:
            node, ids, p = open_ways.pop()
            if node < 0:
                done[ids] = p
                continue
            for o in range(first[node], first[node + 1]):
                open_ways.append((following[o], (*ids, int(piece[o])), p * share[o]))
        ways = {a + b: p * q for a, p in ways.items() for b, q in done.items()}
    return ways


def test_samples_follow_the_lattice_without_replacement():
    lattice = ss.Lattice(os.path.join(FOLDER, ss.MODEL))
    (starts,), table = lattice.prepare(["an the"])
    ways = all_ways(table, starts)
    assert sum(ways.values()) == pytest.approx(1) and len(ways) > 10
    trials, first, second, weights = 6000, Counter(), Counter(), Counter()
    for found in ss.sample_ways(table, [starts] * trials, 3, list(range(trials))):
        ids = [tuple(f[0].tolist()) for f in found]
        assert len(set(ids)) == 3
        assert [f[2] for f in found] == sorted((f[2] for f in found), reverse=True)
        first[ids[0]] += 1
        second[ids[1]] += 1
        for way, (_, log, _, inclusion) in zip(ids, found, strict=True):
            assert log == pytest.approx(math.log(ways[way]))
            weights[way] += ways[way] / inclusion
    for way, p in sorted(ways.items(), key=lambda w: -w[1])[:6]:
        assert first[way] / trials == pytest.approx(p, abs=0.03)
        after = sum(q * p / (1 - q) for other, q in ways.items() if other != way)
        assert second[way] / trials == pytest.approx(after, abs=0.03)
        # Weighted by inclusion, samples estimate probabilities without bias.
        assert weights[way] / trials == pytest.approx(p, abs=0.03)


def test_all_segmentations_of_a_short_text_are_found():
    lattice = ss.Lattice(os.path.join(FOLDER, ss.MODEL))
    (starts,), table = lattice.prepare(["ab"])
    ways = all_ways(table, starts)
    (found,) = ss.sample_ways(table, [starts], 1000, [1])
    assert {tuple(f[0].tolist()) for f in found} == set(ways) and len(found) == len(ways)
    assert {f[3] for f in found} == {1.0}


def test_decoding_gives_the_text_back(spark, make_documents, odd_rows):
    rows = [(100, "Plain words,  two gaps\nand ☃ ① é"), (101, "one more text with several words"), *odd_rows]
    found = ss.sample_segmentations(make_documents(rows), 3, FOLDER)
    found = found.withColumn("text", ss.decoded("ids", FOLDER)).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == set(texts)
    assert all(r.text == (texts[r.doc_id] or "") for r in found)
    assert sorted(r.sample for r in found if r.doc_id == 101) == [0, 1, 2]
    assert len({bytes(r.ids) for r in found if r.doc_id == 101}) == 3
    assert [r.sample for r in found if r.doc_id == 1] == [0]
    assert ss.sample_segmentations(make_documents([]), 3, FOLDER).count() == 0


def test_samples_depend_on_the_row_only(make_documents):
    docs = make_documents([(i, f"text number {i} of many") for i in range(40)])
    one = ss.sample_segmentations(docs.coalesce(1), 2, FOLDER).collect()
    many = ss.sample_segmentations(docs.repartition(7), 2, FOLDER).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert np.isfinite([r.perturbed for r in one]).all()
