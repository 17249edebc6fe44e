import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from coview.llm import packing


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")


def check(rows, pieces):
    ids = defaultdict(list)
    for i, text in rows:
        ids[i].append(token_ids(text))
    taken, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        options = [d for d in ids[p.doc_id] if len(d) == p.doc_tokens]
        part = options[0][p.start : p.start + p.length]
        assert len(part) == p.length > 0 and zlib.crc32(part.tobytes()) == p.ids_crc32
        taken[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert taken == {i: sum(map(len, d)) for i, d in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= packing.WINDOW
    return sum(taken.values()), len(sequences)


def test_pieces_cover_all_tokens(make_documents, odd_rows):
    rng = random.Random(1)
    special = "Text with <|endoftext|> inside, ½ ﬁ ΑΣ emoji 🙂 don't 1234.5 a<b"
    rows = [(100 + i, ". ".join(f"word{rng.randrange(99)} again" for _ in range(rng.randrange(1, 900)))) for i in range(60)]
    rows += [(50, special), *odd_rows]
    tokens, sequences = check(rows, packing.pack_documents(make_documents(rows)).collect())
    assert sequences * packing.WINDOW < 1.03 * tokens + packing.WINDOW


def test_documents_keep_their_order(make_documents):
    rows = [(i, "some words here. " * 40) for i in range(80)]
    pieces = packing.pack_documents(make_documents(rows)).collect()
    placed = sorted((p.sequence_id, p.offset, p.doc_id, p.start) for p in pieces)
    assert [p[2:] for p in placed] == sorted(p[2:] for p in placed)
    assert packing.pack_documents(make_documents([])).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(200):
        total, window = int(rng.integers(1, 16)), 6
        ends = np.unique(np.append(np.flatnonzero(rng.random(total) < 0.7) + 1, total))
        if np.diff(np.append(0, ends)).max() > window:
            continue
        prices = rng.integers(0, 5, len(ends))
        price = dict(zip(ends.tolist(), prices.tolist()))

        def cost(cuts):
            sizes = np.diff([0, *cuts])
            return sum(window - s for s in sizes) + sum(price[c] for c in cuts) if max(sizes) <= window else 10**9

        inner = ends[:-1].tolist()
        best = min(cost([*c, total]) for n in range(len(inner) + 1) for c in itertools.combinations(inner, n))
        assert cost(packing.choose_cuts(ends, prices, total, window)) == best
