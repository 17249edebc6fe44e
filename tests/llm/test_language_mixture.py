import random

import numpy as np

from coview.llm import language_mixture as lm

# Syllables of invented languages.
LANGUAGES = {"aa": ["tho", "er", "ing", "whe"], "bb": ["ção", "ão", "lha", "que"], "cc": ["шка", "ов", "ени", "ст"]}


def words(rng, lang, count):
    return ["".join(rng.choice(LANGUAGES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(count)]


def documents(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(LANGUAGES))
        rows.append((i, " ".join(words(rng, lang, rng.randrange(3, 80))), lang))
    return rows


def test_held_out_languages_and_mixtures(make_documents, odd_rows):
    rng = random.Random(9)
    mixed = words(rng, "aa", 120) + words(rng, "cc", 60)
    rows = documents(1, 500) + [(9001, " ".join(mixed), None), (9002, "12 34 !?", None), *[(9100 + (r[0] or 0), r[1]) for r in odd_rows]]
    found = {r.doc_id: r for r in lm.detect_languages(make_documents(rows)).collect()}
    held = [found[i].lang_pred == lang for i, _, lang in rows[:500] if found[i].held_out]
    assert len(held) > 50 and np.mean(held) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    shares = dict(s.split(":") for s in found[9001].mixture.split())
    assert abs(float(shares["aa"]) - 2 / 3) < 0.05 and abs(float(shares["cc"]) - 1 / 3) < 0.05 and "bb" not in shares
    assert {found[i].lang_pred for i in (9002, 9101, 9102, 9103)} == {"und"}


def test_without_labels_every_language_is_unknown(make_documents, odd_rows):
    found = lm.detect_languages(make_documents(odd_rows)).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert lm.detect_languages(make_documents([])).count() == 0


def test_words_and_trigrams():
    grams, starts, count = lm.word_trigrams(["Ab ab", None, "x1y", "..."], lm._letter_table())
    assert count.tolist() == [2, 0, 2, 0] and starts.tolist() == [0, 2, 4, 5]
    assert grams[:2].tolist() == grams[2:4].tolist()
