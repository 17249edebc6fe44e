import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coview.llm.exact_duplicates import FuseFilter, exact_duplicates


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        sha = hashlib.sha256(body.encode()).hexdigest()
        out += [(i, keep, len(members), i == keep, sha) for _, _, i in members]
    return sorted(out, key=str)


ROWS = [(10, "same text"), (11, "sametext"), (12, "same\n text "), (13, "same\n text "), (14, "other"), (15, "é é"), (16, "éé"), (17, "Same text")]


@pytest.mark.parametrize("archived", [None, "true", "false", "doc_id < 13"])
def test_groups_equal_brute_force(make_documents, odd_rows, archived):
    rows = ROWS + odd_rows
    found = exact_duplicates(make_documents(rows), archived and F.expr(archived)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_large_group_and_empty_table(make_documents):
    rows = [(i, "copy of copies") for i in range(400)] + [(1000 + i, f"text {i}") for i in range(50)]
    found = exact_duplicates(make_documents(rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
    assert exact_duplicates(make_documents([])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 60_000])
def test_filter_has_no_false_negatives(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
    made = FuseFilter.build(keys)
    assert made.contains(keys).all()
    others = rng.integers(1 << 63, (1 << 64) - 1, 50_000, dtype=np.uint64)
    assert made.contains(others).mean() < 0.01
    if size > 10_000:
        assert len(made.slots) < 1.35 * size
