"""The conversations are made up for the tests."""

import hashlib
import random
import re
from functools import cache

from coview.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string, seen int, edit string"
GOOD = re.compile(r"(s?(ua)+)?")


def faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and repaired turns of the best of all edits, by trying every one."""
    marks = faults(rows)

    @cache
    def best(k, roles):
        """From turn ``k`` on, after turns with these initials (as far as they matter)."""
        options = []
        if k == len(rows):
            if GOOD.fullmatch(roles):
                options.append((0, "", ()))
        else:
            _, role, text = rows[k]
            moves = [(3, "D", None)]
            if marks[k] not in ("blank", "duplicate"):
                extra = marks[k] == "truncated"
                moves += [(extra, "K", (role, text)), *((2 + extra, "R", (r, text)) for r in ("user", "assistant"))]
            for cost, letter, turn in moves:
                options.append((cost, letter, turn, k + 1))
        if len(roles) < 2 * len(rows) + 3:
            options += [(2, "I", (r, ""), k) for r in ("user", "assistant")]
        found = []
        for option in options:
            if len(option) == 3:
                found.append(option)
                continue
            cost, letter, turn, after = option
            new = roles + ((turn[0] or "?")[:1] if turn else "")
            if any(GOOD.fullmatch(new + end) for end in ("", "a", "ua")) and (rest := best(after, new)):
                found.append((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]))
        return min(found, default=None)

    return best(0, "")


def make_rows(rng, n):
    texts = ["Yes.", "No", "Why?", " \n", "", "Good!\t", "And then"]
    roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
    rows = [(rng.choice([None, *range(9)]), rng.choice(roles), f"{rng.choice(['', 'a'])}{rng.choice(texts)}") for _ in range(n)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def run(rows):
    repair, edits, held = C.Repair(), [], 0
    for (turn, role, text), fault in zip(rows, faults(rows)):
        edits += repair.add(C.Turn(turn, role, text, fault))
        held = max(held, max(e.depth for _, e in repair.survivors.values()) - repair.root.depth)
    cost, rest = repair.finish()
    return cost, edits + rest, held


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(1500):
        rows = make_rows(rng, rng.randrange(7))
        cost, edits, _ = run(rows)
        left = tuple((e.turn.role, e.turn.text) for e in edits if e.turn)
        assert (cost, "".join(e.kind for e in edits), left) == cheapest(tuple(rows))


def test_long_conversations_keep_few_edits():
    rng = random.Random(1)
    rows = [(i, rng.choice(["user", "assistant", "system"]), f"Line {i}{rng.choice(['.', ''])}") for i in range(20_000)]
    cost, edits, held = run(rows)
    assert len(edits) >= 20_000 and held < 200


def test_reports_equal_plain_versions(spark):
    rng = random.Random(8)
    talks = {i: make_rows(rng, rng.randrange(1, 7)) for i in range(150)}
    talks[None] = [(None, "user", "Who is this?")]
    talks[900] = [(1, "user", "Same.")] * 40
    talks[901] = [(2**60 + 1, "user", "x" * 100_000)]
    flat = [(i, turn, role or rng.choice([None, ""]), text or None, 0, "") for i, rows in talks.items() for turn, role, text in rows]
    rng.shuffle(flat)
    turns = spark.createDataFrame(flat, SCHEMA)
    got = {r.conv_id: r for r in C.repair_reports(turns).collect()}
    assert got.keys() == talks.keys()
    repaired = {}
    for r in C.repaired_turns(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id and int(r.conv_id), []).append(r)
    for i, rows in talks.items():
        if len(rows) < 10:
            cost, audit, left = cheapest(tuple(rows))
            assert (got[i].cost, got[i].audit) == (cost, audit)
            assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
            assert [(r.edit, r.role, r.text) for r in repaired[i] if r.role is not None] == [
                (e, *turn) for e, turn in zip(audit.replace("D", ""), left, strict=True)
            ]
        numbers = {turn for turn, _, _ in rows if turn is not None}
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        marks = faults(rows)
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    assert got[900].audit == "D" * 40 or got[900].audit.count("D") == 39
    assert C.repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
