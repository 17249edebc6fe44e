import math
import random
import re
from collections import Counter

import pytest

from coview.llm import quality_rules as qr


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def some_text(rng):
    words = ["the", "a", "cat|", "dog", "#", "ran", "é", "🙂x", "to", "*"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", "  ", "\r\n", "\v"]) for _ in range(rng.randrange(200)))


def test_counts_equal_brute_force(spark, make_documents, odd_rows):
    rng = random.Random(1)
    rows = [(100 + i, some_text(rng), rng.choice(["en", None])) for i in range(300)] + odd_rows
    labels = spark.createDataFrame([(100, 1), (None, 1), (101, None)], "doc_id long, quality int")
    found = qr.apply_rules(make_documents(rows), labels).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)
    assert qr.apply_rules(make_documents([]), labels).count() == 0


def test_learned_cutoffs_reject_junk_and_few_good_documents(spark, make_documents):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(80))
    good = [(i, plain(), "en") for i in range(1500)]
    junk = [(5000 + i, plain().replace(" ", "*** "), "en") for i in range(40)] + [(6000, plain().replace(" ", "*** "), "xx")]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in qr.apply_rules(make_documents(good + junk), labels).collect()}
    assert sum(not kept[i] for i, *_ in good) <= qr.FALSE_REJECTION * len(good)
    assert not any(kept[5000 + i] for i in range(40))
    # No good document is labelled in this language, so nothing can be guaranteed there.
    assert kept[6000]


def test_every_language_gets_its_cutoffs(spark):
    count = 230
    # Made-up measures: all languages have equally many good documents without symbols.
    measured = spark.range(count * 2000).selectExpr(
        "id as doc_id", f"concat('l', id % {count}) as stratum", "100L as n_words", "500L as word_chars", "0L as n_symbols",
        "0L as n_dup_lines", "0L as n_repeat_words", "1 as _lines", "0 as _capitals", "0 as _exclamations",
    )
    labels = measured.selectExpr("doc_id", "1 as quality")
    found = qr.learn_cutoffs(measured, labels).collect()
    assert len(found) == count and all(r.symbols == 0.01 for r in found)


@pytest.mark.parametrize("total, rejected, rate", [(50, 0, 0.01), (400, 3, 0.02), (1000, 30, 0.02)])
def test_binomial_tail(total, rejected, rate):
    exact = sum(math.comb(total, k) * rate**k * (1 - rate) ** (total - k) for k in range(rejected + 1))
    assert qr.binomial_tail(rejected, total, rate) == pytest.approx(exact)


def test_cutoff_stops_at_the_first_failure():
    assert qr.strictest_cutoff([3, 2, 1], [0, 400, 0], 1000, 0.01, 0.01) == 3
    assert qr.strictest_cutoff([3, 2, 1], [0, 0, 0], 100, 0.01, 0.01) is None


def test_tails_of_columns_equal_those_of_numbers(spark):
    cases = [(0, 50), (1, 50), (3, 400), (8, 1000), (800, 100_000)]
    rows = spark.createDataFrame(cases, "rejected long, total long")
    found = rows.select("*", qr.log_binomial_tail(rows.rejected, rows.total, 0.0083).alias("tail")).collect()
    for r in found:
        assert math.exp(r.tail) == pytest.approx(qr.binomial_tail(r.rejected, r.total, 0.0083))


def test_cutoffs_of_columns_equal_those_of_numbers(spark):
    rng = random.Random(5)
    # Made-up measures of good documents.
    rows = [(i, rng.choice("abc"), 100, 500, int(rng.expovariate(0.2)), 0, 0, 1, int(rng.expovariate(0.05)), 0) for i in range(6000)]
    names = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _lines, _capitals, _exclamations"
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, " + names.replace(",", " long,") + " long")
    learned = qr.learn_cutoffs(measured, measured.selectExpr("doc_id", "1 as quality"))
    assert "Python" not in learned._jdf.queryExecution().toString()
    rate, error = qr.FALSE_REJECTION / len(qr.RULES), qr.ERROR / (3 * len(qr.RULES))
    for r in learned.collect():
        for rule, column in (("symbols", 4), ("capitals", 8)):
            values = [row[column] / 500 for row in rows if row[1] == r.stratum]
            cutoffs = qr.RULES[rule][1]
            counts = [sum(v > c for v in values) for c in cutoffs]
            assert r[rule] == qr.strictest_cutoff(cutoffs, counts, len(values), rate, error) is not None
