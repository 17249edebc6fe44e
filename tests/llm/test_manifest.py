import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from coview.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, came string, leaf int, root int, tree int, path int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root and the siblings of each leaf, level by level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(above):
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(nodes)))
            proofs[k].append(([nodes[i] for i in run if i < at], [nodes[i] for i in run if i > at]))
            above[k] = at // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    """``rows`` hold doc_id, source, lang, n_chars, text and the text received."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row[:5]), leaf((*row[:4], row[5])), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _, _ in sorted(sources[name])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, proofs = trees[name]
        for (_, _, own, received, doc_id), proof in zip(sorted(sources[name]), proofs):
            node, siblings = received, []
            for before, after in proof + top:
                node, siblings = sha(*before, node, *after), siblings + before + after
            out.append((doc_id, own, subroot, root, sha(*siblings), node, node == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 1, 2, 3, 4) for row in rows], SCHEMA)
    got = M.prove_documents(docs, {"text": "came"}).collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows))
    return got


def test_proofs_equal_plain_trees(spark):
    rng = random.Random(4)
    rows = []
    for source, n in [("web", 760), ("wiki", 27), ("ab", 1), ("Z", 4), ("é", 10), (None, 5), ("", 2)]:
        for i in rng.sample(range(-500, 5000), n):
            text = rng.choice([None, "", "a\nb", "ü" * 50, "x" * 70_000 if n == 4 else "y"])
            rows.append((i, source, rng.choice([None, "de"]), rng.randrange(9), text, text and text.replace("\n", "")))
    got = check(spark, rows)
    assert {r.verified for r in got} == {True, False}


def test_odd_tables(spark):
    same = (7, "web", "en", 3, "abc", "abc")
    check(spark, [same])
    check(spark, [same] * 30 + [(None, None, None, None, None, None)] * 4 + [(None, "web", None, None, "", "")])
    assert M.prove_documents(spark.createDataFrame([], SCHEMA), {"text": "came"}).count() == 0


def test_descent_to_some_leaves(spark):
    leaves = [(5, i, 40, bytes([i]) * 32) for i in range(40)]
    trees = M.build_trees(spark.createDataFrame(leaves, "tree long, place long, size long, digest binary"))
    start = spark.sql("select 5L tree, cast(array() as array<struct<before:binary,after:binary>>) path")
    wanted = spark.createDataFrame([(5, 0), (5, 39)], "tree long, place long")
    some = M.descend(trees, start, wanted).withColumn("root", M.folded(F.col("path"), F.col("digest"))).collect()
    assert {(r.place, bytes(r.digest)[0]) for r in some} == {(0, 0), (39, 39)}
    assert {bytes(r.root).hex() for r in some} == {tree([d.hex() for *_, d in leaves])[0]}
