import hashlib
import random
import re

import pytest

from coview.llm import personal_data as pd

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    spans = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "", re.ASCII)
        if valid(kind, m[0])
    ]
    listed = ",".join(s for _, _, s in sorted(spans))
    counts = [sum(s[1] == k for s in spans) for k in range(4)]
    return *counts, hashlib.sha256(listed.encode()).hexdigest()


def scrambled(seed, count):
    """Texts of parts that nearly form addresses and numbers."""
    rng = random.Random(seed)
    parts = ["a", "b.c", "@", ".", "..", "x@y.z", "-", " ", "+", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "4111111111111111",
             "(", ")", "+1 (555) 555-0100", "é", "🙂", "\u0001", "\u0002", "%", "_", "12345678901234", "\n", "0", "  ", ".com", "mail@host.example.org"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(count)]


def test_exact_patterns_equal_brute_force(make_documents, odd_rows):
    texts = scrambled(4, 1500) + ["1 2 3 4 5 6 " * 4000, "a." * 9000 + "@b" + ".c" * 9000, "7" * 20_000, "a1@" * 5000]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + odd_rows
    found = pd.find_personal_data(make_documents(rows)).collect()
    assert len(found) == len(rows)
    by_id = dict(rows)
    for r in found:
        assert tuple(r)[1:6] == expected(by_id[r.doc_id]), by_id[r.doc_id]
        exact = hashlib.sha256(r.spans.encode()).hexdigest() == r.base_sha256
        assert exact or len(r.spans.split(",")) > r.n_email + r.n_ip + r.n_card + r.n_phone


def test_trees_add_spans_that_look_like_confirmed_ones(make_documents):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        # A following number spoils the exact pattern, and part numbers are no phone numbers.
        rows.append((i, f"Please call {phone} today. Part {rng.randrange(100, 999)} {rng.randrange(100, 999)} {rng.randrange(100, 999)} is out."))
    rows.append((1000, "Please call +1 (212) 555-0147 1234567891 today."))
    found = {r.doc_id: r for r in pd.find_personal_data(make_documents(rows)).collect()}
    assert found[1000].n_phone == 0 and found[1000].spans == "phone:12:29"
    assert all(found[i].spans == "phone:12:29" for i in range(600))


def test_trees_find_what_is_written_in_other_ways(make_documents):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        mail = f"{rng.choice('abcdefgh')}{i}@mail{i % 9}.example.com"
        part = f"{rng.randrange(100, 999)} {rng.randrange(100, 999)} {rng.randrange(100, 999)}"
        rows.append((i, f"Please call {phone} today or write to {mail} soon. Part {part} is out."))
    hidden = {
        1000: ("ann [at] mail3 [dot] example [dot] com", "email"),
        1001: ("ann(at)example(dot)com", "email"),
        1002: ("(212) 555-0147", "phone"),
        1003: ("1 (212) 555-0147", "phone"),
        1004: ("212.555.0147", "phone"),
    }
    before = {"email": "Please write to ", "phone": "Please call "}
    rows += [(i, f"{before[kind]}{piece} today.") for i, (piece, kind) in hidden.items()]
    docs = make_documents(rows)
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    for i, (piece, kind) in hidden.items():
        assert found[i].n_email == found[i].n_phone == 0
        start = len(before[kind])
        assert found[i].spans == f"{kind}:{start}:{start + len(piece)}", piece
    assert all(len(found[i].spans.split(",")) == 2 for i in range(600))
    redacted = {r.doc_id: r.text for r in pd.redact(docs).collect()}
    assert all(redacted[i] == f"{before[kind]}[{kind}] today." for i, (_, kind) in hidden.items())


def test_training_texts_are_read_in_parallel(make_documents, monkeypatch):
    class Planned(Exception):
        pass

    def plan(df, name):
        raise Planned(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(pd, "saved", plan)
    with pytest.raises(Planned, match="Exchange SinglePartition"):
        pd.learn(make_documents([(1, "Write to ann@mail.example.com")]))


def test_trees_learn_from_every_document(spark, make_documents, monkeypatch):
    tables = []

    def keep(df, name):
        tables.append(df.localCheckpoint())
        return tables[-1]

    monkeypatch.setattr(pd, "saved", keep)
    # Made-up addresses, one in each of more documents than a sample would hold.
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('Write to ann', id, '@mail.example.com now') as text")
    pd.learn(docs)
    confirmed = tables[0].where("label = 1").selectExpr("sum(n)").first()[0]
    assert confirmed == 30_000 * (1 + len(pd.ALTERED["email"]))


def test_redaction_keeps_everything_else(make_documents, odd_rows):
    rows = [(100, "Write to 🙂 ann@mail.example.com or 10.0.0.1, now"), (101, "no data"), (102, "10.0.0.1"), *odd_rows]
    docs = make_documents(rows)
    found = pd.redact(docs)
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[100] == "Write to 🙂 [email] or [ip], now" and texts[102] == "[ip]"
    assert all(texts[i] == t for i, t in rows if i not in (100, 102))
    assert pd.redact(make_documents([])).count() == 0
