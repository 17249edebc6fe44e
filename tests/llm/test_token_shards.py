import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from coview.llm import token_shards as T
from coview.llm import word_tokens


def expected(rows):
    """Ids of each text by the tokenizer itself, with the end id."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER))
    return [(i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, T.END_ID]) for i, text in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_wavelet_matrix_equals_plain_array():
    rng = np.random.default_rng(2)
    for size, levels in [(0, 3), (1, 0), (64, 1), (1000, 7), (4099, 10)]:
        values = rng.integers(0, 1 << levels, size) ** 2 >> levels
        matrix = T.WaveletMatrix.build(values, levels)
        assert (matrix.values() == values).all()
        at = rng.integers(0, max(size, 1), 50 if size else 0)
        assert (matrix.access(at) == values[at]).all()
        for value in {0, (1 << levels) - 1, *values[:5].tolist()}:
            assert matrix.find(value).tolist() == np.flatnonzero(values == value).tolist()
            start, end = np.sort(rng.integers(0, size + 1, (2, 20)), axis=0)
            assert matrix.count(value, start, end).tolist() == [(values[a:b] == value).sum() for a, b in zip(start, end)]


def test_files_return_all_documents(spark, make_documents, odd_rows, scratch):
    special = "Text with <|endoftext|> inside, ½ ﬁ ΑΣ ÉTÉ été. emoji 🙂 don't 1234.5 a<b # «œuvre» é"
    rows = [*odd_rows, (-4, special), (2**53 + 1, "large id"), *((i, f"word{i} # again") for i in range(100, 160))]
    path = f"{scratch}/tokens"
    T.write_token_files(make_documents(rows), path, shard_tokens=500)
    docs = T.read_token_documents(spark, path).orderBy("start").collect()
    want = expected(rows)
    assert Counter((d.doc_id, d.n_tokens, d.ids_crc32) for d in docs) == Counter((i, len(ids), crc(ids)) for i, ids in want)
    assert [d.start for d in docs] == np.cumsum([0] + [d.n_tokens for d in docs])[:-1].tolist()
    order = [d.doc_id for d in docs]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))

    token = want[-1][1][-2]
    counts = Counter(i for i, ids in want for t in ids if t == token)
    assert {r.doc_id: r.n for r in T.token_counts(spark, path, token).collect()} == counts
    found = T.token_occurrences(spark, path, token, context=2).collect()
    places = Counter((i, k, tuple(ids[max(0, k - 2) : k + 3])) for i, ids in want for k, t in enumerate(ids) if t == token)
    assert Counter((r.doc_id, r.position, tuple(r.ids)) for r in found) == places
    assert T.token_counts(spark, path, 49405).count() == T.token_occurrences(spark, path, 49405).count() == 0


def test_empty_table(spark, make_documents, scratch):
    T.write_token_files(make_documents([]), f"{scratch}/none")
    assert T.read_token_documents(spark, f"{scratch}/none").count() == 0


def test_words_keep_their_ids_when_the_cache_is_full(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_tokens.TOKENIZER)
    text = " ".join(f"{word}{mark}" for word in ("river", "über", "a1", "Stone") for mark in ("", ".", ",", "!?", "###")) + " river. ..."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(word_tokens, "MOST_CACHED_WORDS", 6)
    encoder = word_tokens.WordEncoder(path)
    assert encoder(text).tolist() == encoder(text).tolist() == expected
    assert len(encoder.words) <= 3 and encoder.words.older
