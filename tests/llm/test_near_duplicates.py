import random

from coview.llm import near_duplicates as nd


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = words.translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Smallest linked id per id, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    best = {i: i for i, _ in sets}
    links = [
        (a, b)
        for k, (a, x) in enumerate(sets)
        for b, y in sets[:k]
        if x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    for _ in best:
        before = dict(best)
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
        if before == best:
            break
    return best


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies(seed, groups, size):
    rng = random.Random(seed)
    rows, number = [], 100
    for _ in range(groups):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(30, 200))]
        for _ in range(size):
            rows.append((number, edited(rng, words, rng.randrange(0, len(words) // 20 + 2))))
            number += 1
    rng.shuffle(rows)
    return rows


def test_components_equal_all_pairs(make_documents, odd_rows):
    rows = near_copies(1, 25, 6) + odd_rows + [(50, "Four words only here"), (51, "four WORDS\nonly here")]
    found = nd.near_duplicates(make_documents(rows)).collect()
    assert len(found) == len(rows)
    expected = components(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert all(r.kept for r in found if r.doc_id is None)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {i: len(shingles(t)) for i, t in rows if i}


def test_large_family_is_split_into_blocks(make_documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    rows = near_copies(2, 2, 60)
    found = nd.near_duplicates(make_documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == components(rows)


def test_empty_table(make_documents):
    assert nd.near_duplicates(make_documents([])).count() == 0
