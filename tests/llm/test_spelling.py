"""Spelling variants against plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from marquee.llm import spelling

LETTERS = "[A-Za-zÀ-ÿ]+"


def lower(word: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], shortest: int, least: int, times: int) -> dict:
    counts = Counter(lower(w) for text in texts for w in re.findall(LETTERS, text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= times * words[word] else None
    found = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    return found


def spelled(spark, texts, **settings) -> dict:
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    rows = spelling.spelling_variants(docs, **settings).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abé", k=draw.randint(2, 7))) for _ in range(120)]
    texts = [" ".join(draw.choices(stems, weights=range(1, 121), k=60)) for _ in range(40)]
    texts += [None, "", "  ", "Aaaa AAAA aaaaαaaa Éa, éa-aaa", "a" * 3000 + " " + "a" * 3001, texts[0], texts[0]]
    for settings in ({"shortest": 1, "least": 1, "times": 2}, {"shortest": 4, "least": 3, "times": 5}):
        assert spelled(spark, texts, **settings) == plain_variants(texts, **settings)


def test_forms_lead_to_the_most_frequent_word_of_a_chain(spark):
    text = " ".join(["colour"] * 100 + ["colours"] * 20 + ["coloours"] * 4 + ["coloors"])
    found = spelled(spark, [text], least=1)
    assert found["coloours"][:2] == ("colours", "colour")
    assert found["coloors"][:2] == ("colours", "colour")
    assert found["colour"] == (None, "colour", 100, 1, None)


def test_no_words_no_variants(spark):
    assert spelled(spark, []) == {}
    assert spelled(spark, [None, "", "1 2 3"]) == {}


def test_full_tables_are_handed_on_in_parts(spark, monkeypatch):
    texts = ["letters " * 3 + "letter " + "x" * i for i in range(1, 30)]
    monkeypatch.setattr(spelling, "MEMORY", 5)
    assert spelled(spark, texts, shortest=6, least=2, times=2) == plain_variants(texts, 6, 2, 2)
