"""The stages from raw documents to packed sequences (all texts are made up)."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm import PROSE

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string, kept string, row int"
EXTRA = (0.5, "a", "b", 7)


def prose(seed: int, count: int = 80) -> str:
    return " ".join(random.Random(seed).choices(PROSE, k=count)) + "."


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *EXTRA) for i, t in texts], COLUMNS)


def test_good_documents_pass_the_classifier(spark, workdir):
    rows = [(i, prose(i) if i % 2 else "#$% || " * 40) for i in range(120)] + [(500, prose(500)), (None, prose(501))]
    docs = table(spark, rows)
    labels = [(i, i % 2, 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = pipeline.keep_good(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(tuple(r) for r in docs.collect() if r.text[0] != "#")


def test_one_document_of_each_group_stays(spark, workdir):
    copy = prose(1)
    rows = [(1, copy), (2, copy), (3, copy + " end"), (4, prose(4)), (4, prose(4)), (4, prose(5)), (3, prose(6))]
    rows += [(5, None), (6, ""), (None, copy), (None, copy)]
    docs = table(spark, rows)
    kept = pipeline.keep_one_of_each(spark, docs, workdir).collect()
    found = Counter((r.doc_id, r.text) for r in kept)
    assert found == Counter(
        [(1, copy), (4, prose(4)), (4, prose(5)), (3, prose(6)), (5, None), (6, ""), (None, copy), (None, copy)]
    )
    assert {tuple(r)[5:] for r in kept} == {EXTRA}


def test_repeated_passages_go(spark, workdir):
    passage = prose(9, 40)
    docs = table(spark, [(1, prose(1) + passage), (2, passage + prose(2)), (3, passage), (4, None), (5, "short"), (6, passage), (6, prose(6))])
    rows = pipeline.remove_repeated_passages(spark, docs, workdir).collect()
    kept = {r.doc_id: r for r in rows}
    assert sorted(r.doc_id for r in rows) == [1, 2, 4, 5, 6, 6]
    assert kept[1].text == prose(1) + passage and kept[2].text == prose(2) and kept[4].text is None
    assert all(r.n_chars == len(r.text or "") and tuple(r)[5:] == EXTRA for r in kept.values())


def test_a_mixture_takes_whole_documents(spark, workdir):
    docs = table(spark, [(i, prose(i)) for i in range(20)] + [(30, None)])
    mixed = pipeline.mix_sources(spark, docs, workdir)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_token_is_packed_once(spark, workdir):
    docs = table(spark, [(i, prose(i, 400)) for i in range(30)] + [(40, None)])
    pieces = pipeline.pack_sequences(spark, docs, workdir).collect()
    held = Counter()
    for piece in pieces:
        held[piece.doc_id] += piece.length
    assert held == {p.doc_id: p.doc_tokens for p in pieces} and len(held) == 31
