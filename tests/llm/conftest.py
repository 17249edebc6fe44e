import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, digest string, n long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, with further columns of common names."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "web", len(r[1] or ""), 0.5, False, "x", 1) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    words = "one two three four five six seven eight nine ten".split()
    rng = random.Random(3)
    long_text = " ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(20_000))
    short = "A short text, repeated word for word."
    return [(1, None), (2, ""), (3, " \n\t "), (4, short), (5, short), (5, short), (6, "x" * 30_000), (7, long_text), (None, short), (9, "word")]
