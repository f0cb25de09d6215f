"""Phrase mining against a plain count of all phrases. The texts are made up."""

import random
import re
from collections import Counter

import pytest

from platewise.llm import phrases


def plain_phrases(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if found[p[i : i + k]] <= a}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    common = ["the", "of", "Été", "漢字", "a", "to", "x"]
    fixed = ["one two three four five six", "new york city", "the the the the", "to be\tor  not"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(common) for _ in range(rng.randrange(40))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", ", ", "\n", "\r\n", "  "]) for p in parts).title() if i % 7 == 0 else " ".join(parts), rng.choice(["en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), ("... !", "en"), ("lonely", "fr")]


@pytest.mark.parametrize("min_count, top, trie_size", [(5, 2000, 200_000), (12, 15, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, min_count, top, trie_size):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_size)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, key int")
    got = phrases.mine_phrases(docs.repartition(3), min_count, top)
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(rows, min_count, top)


def test_words_spelled_like_languages(spark):
    rows = [("esto es en casa es en casa", "es"), ("en es suite en es suite", "en"), ("und es und so", None), ("a b a b", "")] * 6
    got = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), 5)
    expected = [row for row in plain_phrases([(t, "-" if lang == "" else lang) for t, lang in rows], 5, 2000)]
    assert sorted(("-" if r["lang"] == "" else r["lang"], *r[1:]) for r in got.collect()) == expected


def test_empty_tables_and_rare_words_give_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.mine_phrases(docs).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([("a b c", "en")], docs.schema)).collect() == []
