"""Source divergence against plain counting with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import divergence


def plain_divergence(rows: list[tuple], least_docs: int, ranks: int) -> set[tuple]:
    uses, holders, langs = defaultdict(Counter), Counter(), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        langs[lang].add(source)
        uses[lang, source].update(found)
        holders.update((lang, term) for term in set(found))
    result = set()
    for lang, sources in langs.items():
        kept = sorted(term for (of, term), n in holders.items() if of == lang and n >= least_docs)
        counts = {s: [uses[lang, s][t] for t in kept] for s in sources}
        total = [sum(column) for column in zip(*counts.values())]

        def shares(column):
            return [1 + 10**9 * (n + 5) // (sum(column) + 5 * len(kept)) for n in column]

        usual = shares(total)
        for source in sources:
            own = shares(counts[source])
            pairs = [
                (-sum(abs(p - q) for p, q in zip(own, shares(counts[other]))), other) for other in sources - {source}
            ]
            terms = [(q - p, t) for p, q, t, n in zip(own, usual, kept, counts[source]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                result |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return result


def diverging(spark, rows, **settings) -> set[tuple]:
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "lang string, source string, text string, n int, place int")
    found = [tuple(r) for r in divergence.source_divergence(docs, **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


def corpus() -> list[tuple]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdéЖ\U0001f600", k=3)) for _ in range(150)]
    rows = []
    for i in range(300):
        lang, source = draw.choice(["en", "de"]), draw.choice("xxxyz")
        rows.append((lang, source, " ".join(draw.choices(words, weights=range(150, 0, -1), k=40)).upper() + "1a_b"))
    return rows + rows[:20] + [("en", "silent", None), (None, None, ""), (None, "x", "few words"), ("en", None, "Ж Ж")]


def test_divergence_equals_plain_counting(spark):
    rows = corpus()
    for settings in ({"least_docs": 30, "ranks": 50}, {"least_docs": 2, "ranks": 7}):
        assert diverging(spark, rows, **settings) == plain_divergence(rows, **settings)


def test_many_equal_terms_rank_in_byte_order(spark):
    terms = [chr(97 + i) + chr(97 + j) for i in range(20) for j in range(20)]
    rows = [("en", "a", " ".join(reversed(terms)))] * 3 + [("en", "b", "other")] * 3
    found = diverging(spark, rows, least_docs=3, ranks=50)
    assert found == plain_divergence(rows, 3, 50)
    assert {item for _, source, part, item, _, _ in found if (source, part) == ("a", "term")} == set(sorted(terms)[:50])


def test_no_documents_no_rows(spark):
    assert diverging(spark, []) == set()


def test_distances_of_blocks_add_up():
    shares = np.random.RandomState(1).randint(0, 10**9, (40, 6))
    whole = divergence.distances(shares)
    assert (whole == divergence.distances(shares[:7]) + divergence.distances(shares[7:])).all()
    assert whole[2, 5] == np.abs(shares[:, 2] - shares[:, 5]).sum() == whole[5, 2]
