"""The text operators against brute force on small rows, odd ones included (all texts are made up)."""

import os
import random
import timeit
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import (
    extraction, fertility, graph, intervals, lmscore, mixing, neardup, packing, quality, substrings, tokens, topk,
)

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
PIECES = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
BYTES = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
ODD = [
    None, "", " ", "   two  spaces   ", "\n\n", "a", "\ttab\n new line", "naïve café 東京 🙂‍🔥", "<s> </s> <|endoftext|> x",
    "▁under▁score ▁", "x" * 5000, "0 1 22 333", "a\n  b \n c", " wide　space ", "it's we'll  they've",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, count, vocabulary=40):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(count))


@needs_vocabularies
def test_token_counts_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_file=PIECES)
    texts = [*ODD, words(1, 300), "repeated repeated"]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "n_tokens")
    found = {r.doc_id: r for r in tokens.with_token_counts(docs, PIECES, limit=100).collect()}
    for i, text in enumerate(texts):
        expected = len(known.encode(text or ""))
        assert (found[i].n_tokens, found[i].over_limit) == (expected, expected > 100), text
        assert found[i].n_bytes == len((text or "").encode())


@needs_vocabularies
def test_token_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(BYTES, encoding="utf-8") as source:
        ids = packing.TokenIds(source.read())
    assert ids.fast
    texts = ["it's 12 o'clock", " a  b \n\n c\u3000d\x85e", "é" * 900, " " * 200_000 + "x", "<|endoftext|> as text", "𝔘 漢字 ½"]
    for text in texts:
        expected = Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == expected


@needs_vocabularies
def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    texts = [*ODD, words(2, 900), words(3, 40)]
    pieces = packing.pack(documents(spark, texts), BYTES, capacity=64).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(p, "<u4") for p in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        total = sequence.length.sum()
        assert total <= 64 and total & (total - 1) == 0
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 500), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a takes 30 and d nothing; b, c and the nameless source weigh 2, 1 and 2 and c stops at 300
    assert found["a"] == 30 and found["d"] == 0
    assert found["b"] == pytest.approx(found[None]) and sum(found.values()) == pytest.approx(1610)
    assert all(found[s] <= 3 * n + 1e-9 for s, n in (("a", 10), ("b", 1000), ("c", 100), (None, 500)))


def test_mix_repeats_whole_rows_and_is_stable(spark):
    docs = documents(spark, [words(i, 5 + i % 7) for i in range(400)] + [None, ""], ("a", "b", "c"))
    first = sorted(r.doc_id for r in mixing.mix(docs).collect())
    again = mixing.mix(docs.repartition(5))
    assert again.columns == docs.columns
    assert first == sorted(r.doc_id for r in again.collect())
    assert max(first.count(i) for i in set(first)) <= 3
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_rules_learn_and_compile(spark):
    good = [words(i, 60, 500) + "." for i in range(60)]
    bad = [" ".join(["SPAM!!"] * 30) + " ###" for _ in range(60)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    model = quality.fit_rules(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_score(docs, model).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[i] for i in range(60, 120))
    assert all(0 <= s <= 1 for s in scores.values())
    nothing = quality.fit_rules(docs, labels.limit(0))
    assert {r.score for r in quality.with_score(docs, nothing).collect()} == {0.5}


def test_repeated_words_against_a_plain_count():
    pick = random.Random(5)
    for _ in range(200):
        sample = [b"%d" % pick.randrange(3) for _ in range(pick.randrange(40))]
        windows = [tuple(sample[i : i + 8]) for i in range(len(sample) - 7)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert fertility.repeated_words(sample) == len(inside)


@needs_vocabularies
def test_fertility_rules_reject_noise(spark):
    from tests.llm import PROSE

    pick = random.Random(3)
    prose = [" ".join(pick.choice(PROSE) for _ in range(80)) for _ in range(80)]
    noise = " ".join(f"{w}{'#$%&'[i % 4] * 3}" for i, w in enumerate(prose[0].split()))
    docs = documents(spark, [*prose, noise, None, "", "too short"])
    kept = {r.doc_id: r.kept for r in fertility.fertility_rules(docs, PIECES).collect()}
    assert all(kept[i] for i in range(80)) and not any(kept[i] for i in range(80, 84))
    assert fertility.fertility_rules(docs.limit(0), PIECES).count() == 0


@needs_vocabularies
def test_fertility_rules_keep_prose_of_a_small_language(spark):
    from tests.llm import PROSE

    greek = (
        "και το να του η της με που την από για είναι στο θα τον δεν ένα οι σε τα μια όταν αυτό όπως αλλά ήταν "
        "χρόνια σπίτι θάλασσα άνθρωπος νερό δρόμος ημέρα βιβλίο παιδιά πόλη μεγάλο μικρό σήμερα πάντα"
    ).split()
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(PROSE) for _ in range(300)), "en") for i in range(220)]
    rows += [(i, " ".join(pick.choice(greek) for _ in range(300)), "el") for i in range(220, 250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fertility.fertility_rules(docs, PIECES).filter("not kept").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50)], "u long, v long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert {found.get(i, i) for i in range(31)} == {0} and found[50] == 40


def test_near_duplicates_against_all_pairs(spark):
    texts = [None, "", "one", "ONE", "one two", words(0, 60, 900)]
    for seed in range(1, 12):
        base = words(seed, 50, 900).split()
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:-2]), " ".join(["new", *base[3:]])]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 6"))
    sets = [set(neardup.shingles(t, 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = neardup.near_duplicates(docs, 2, 80).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_edited_copies_are_grouped_through_their_original(spark):
    original = words(1, 302, 10**6).split()
    texts = []
    for copy in range(300):  # every copy is like the original, but not like the others
        edited = list(original)
        for at in random.Random(copy).sample(range(302), 14):
            edited[at] = f"new{copy}x{at}"
        texts.append(" ".join(edited))
    texts.insert(150, " ".join(original))
    found = neardup.near_duplicates(documents(spark, texts), 2, 80).collect()
    assert {row.component_id for row in found} == {0}


@pytest.mark.parametrize("block", [10**6, 900])
def test_links_in_a_bucket_join_all_that_is_similar(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)  # the small one deals the bucket to several blocks
    pick = random.Random(5)
    bases = [words(seed, 60, 900).split() for seed in range(6)]
    texts = []
    for i in range(90):
        base = list(bases[i % 6])
        for _ in range(pick.randrange(9)):
            base[pick.randrange(len(base))] = f"w{pick.randrange(40)}"
        texts.append(" ".join(base[: 60 - pick.randrange(8)]))
    rows = documents(spark, texts).selectExpr("doc_id as id", "text")
    bucket = rows.selectExpr("0L as key", "id", "if(id < 12, id % 6, id) as `group`")
    found = [(r.u, r.v) for r in neardup._links_in_buckets(bucket, rows, 2, 80).collect()]
    sets = [set(neardup.shingles(t, 2).tolist()) for t in texts]
    similar = [(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    assert set(found) <= set(similar)
    if block > 900:
        assert len(found) < 6 + 78  # the groups there are

    def joined(links):
        group = [i % 6 if i < 12 else i for i in range(90)]
        for _ in group:
            for i, j in links:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
        return group

    assert joined(found) == joined(similar)


def test_shared_prefixes_against_slices():
    pick = np.random.RandomState(0)
    for _ in range(60):
        least = pick.randint(1, 9)
        parts = [bytes(pick.randint(97, 100, pick.randint(1, 40)).astype("uint8")) for _ in range(pick.randint(1, 9))]
        text = b"\xff".join([*parts, parts[0]]) + b"\xff"
        order, number = intervals.shared_prefixes(np.frombuffer(text, "uint8"), least)
        strings = {}
        for at, n in zip(order, number, strict=True):
            string = text[at : at + least]
            if len(string) == least and 255 not in string:
                strings.setdefault(n, set()).add(string)
        assert all(len(s) == 1 for s in strings.values())
        assert len(strings) == len(set.union(*strings.values(), set()))


def test_repeated_passages_against_a_plain_scan(spark):
    passage = words(9, 30, 900)
    texts = [None, "", words(1, 40), passage, f"é{passage} tail", words(2, 30) + passage + passage, "ab" * 100, passage[5:], words(1, 40)]
    length, seen, found = 50, set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                gone.update(range(start, start + length))
            seen.add(data[start : start + length])
        found[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    result = substrings.remove_repeats(documents(spark, texts).withColumnRenamed("source", "kept"), length).collect()
    assert {r.doc_id: bytes(r.kept) for r in result} == found


def test_frequent_runs_are_counted_in_whole_texts(spark):
    line = "All rights in this text stay with its invented publisher. "
    rest = np.random.RandomState(5).randint(97, 123, 5 * substrings.PART).astype("uint8").tobytes().decode()
    text = rest + "".join(line + rest[at : at + 40] for at in range(0, 4_000, 40))
    marks = substrings._frequent_runs(documents(spark, [text]).select("doc_id", "text"))
    places = substrings.gram_hashes(substrings._sums(np.frombuffer(line.encode(), "uint8"))) % np.uint64(len(marks))
    assert marks[places.astype("int64")].all()
    assert marks.sum() < 200


def test_main_text_of_unusual_pages(spark):
    page = (
        '<!DOCTYPE html><title>T</title><nav><a href="/">Home</a></nav><article><h1>Tea &amp; more</h1><p>One <b>bo</b>ld'
        '<br>line<script>var t="</p>"</script><p>Two</article><footer>&copy; us</footer>'
    )
    rows = spark.createDataFrame([(0, page, 1), (1, None, 1), (2, "", 1), (3, "<<>&#", 1)], "page_id long, html string, text int")
    found = {r.page_id: r.text for r in extraction.with_main_text(rows).collect()}
    assert found[0] == "Tea & more One bold line Two"
    assert found[1] == found[2] == ""


def test_end_tag_of_a_head_may_be_left_out(spark):
    body = "<nav><a href='/'>Home</a></nav><article><h1>Tea</h1><p>One line of text that says something</p></article>"
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style>"
    pages = [head + "</head><body>" + body, head + "<body>" + body, head + body, head + "<br>" + body]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.text for r in extraction.with_main_text(rows).collect()}
    assert found == {"Tea One line of text that says something"}


def test_reading_time_follows_the_depth_of_a_page():
    def seconds(depth):
        page = "<div>" * depth + "text" + "</div>" * depth
        return min(timeit.repeat(lambda: extraction.Page(page), number=1, repeat=3))

    assert seconds(40_000) < 12 * seconds(10_000)  # the square would be 16 times


def best_products(rows, queries, k):
    """(query, rank, id, score) of all products, sorted; ``rows`` and ``queries`` are (id, vector)."""
    found = []
    for query, wanted in queries:
        scores = [(-sum(a * b for a, b in zip(wanted, vector)), i) for i, vector in rows if i != query]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [9, 1 << 13])  # large products need the wider type
def test_top_k_against_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(topk, "ROWS", 90)
    monkeypatch.setattr(topk, "QUERIES", 10)
    table = np.random.RandomState(4).randint(-size, size, (700, 12)).tolist()
    table[300:600:2] = [table[50]] * 150  # copies tie
    table[100] = [0] * 12  # ties with everything
    table[150] = []
    rows = list(enumerate(table)) + [(20, table[20]), (350, table[350])]
    vectors = spark.createDataFrame([*rows, (None, [1] * 12), (900, None)], "vec_id long, vector array<long>")
    found = topk.top_k(vectors, vectors.filter("vec_id % 50 = 0 and vec_id <> 350"), 5).collect()
    padded = [(i, v or [0] * 12) for i, v in rows]
    assert sorted(map(tuple, ((r.query_id, r["rank"], r.vec_id, r.score) for r in found))) == best_products(
        padded, [(i, v) for i, v in padded if i % 50 == 0 and i != 350], 5
    )


def test_lists_are_left_early_where_bounds_allow():
    table = np.random.RandomState(5).normal(size=(4000, 64)) * 32
    block = topk.Block(np.arange(4000), np.floor(table).astype("float32"), 5)
    queries = block.values[:40]
    scores = queries @ block.values.T
    for part in (0.1, *topk.DEPTHS):
        assert (block.highest(queries, part) >= scores).all()
    least = np.sort(scores, axis=1)[:, -6]
    assert (block.highest(queries, 0.75) >= least[:, None]).mean() < topk.OPEN


def test_top_k_with_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, [3, 1]), (2, [1]), (3, [0, 5])], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(few, few.filter("vec_id < 3"), 5).collect()}
    assert found == {(1, 1, 3, 5), (1, 2, 2, 3), (2, 1, 1, 3), (2, 2, 3, 0)}
    assert topk.top_k(few.limit(0), few, 5).count() == topk.top_k(few, few.limit(0), 5).count() == 0


@needs_vocabularies
def test_target_like_texts_score_lower(spark):
    texts = [words(i, 80, 30) if i % 2 else words(i, 80, 30).replace("w", "zq") for i in range(60)] + [None, ""]
    docs = documents(spark, texts)
    targets = spark.createDataFrame([(i,) for i in range(1, 40, 2)] + [(None,), (999,)], "doc_id long")
    scores = {r.doc_id: r.score for r in lmscore.cross_entropy_difference(docs, targets, BYTES).collect()}
    assert max(scores[i] for i in range(41, 60, 2)) < min(scores[i] for i in range(40, 60, 2))
    assert scores[60] == scores[61] == 0.0


@needs_vocabularies
def test_losses_come_from_exact_bigram_counts(spark, monkeypatch):
    monkeypatch.setattr(lmscore, "BLOCK", 500)
    texts = [words(seed, 150, 10**6) for seed in range(40)] + ["", None]
    docs = documents(spark, texts)
    with open(BYTES, encoding="utf-8") as source:
        tokenizer = packing.TokenIds(source.read())
    ids = [np.frombuffer(tokenizer.of_text(t), "<u4").tolist() for t in texts]
    found = {r.doc_id: r for r in lmscore.cross_entropy_difference(docs, docs.filter("doc_id < 9"), BYTES).collect()}
    assert len(found) == len(texts)
    for name, corpus in (("target_loss", ids[:9]), ("background_loss", ids)):
        single = Counter(t for text in corpus for t in ["start", *text] if text)
        pairs = Counter(p for text in corpus for p in zip(["start", *text], text))
        total = sum(map(len, corpus))
        for i, text in enumerate(ids[:40]):
            loss = [
                -np.log((pairs[a, b] + 5 * (single[b] + 0.5) / (total + 0.5 * 65536)) / (single[a] + 5))
                for a, b in zip(["start", *text], text)
            ]
            assert found[i][name] == pytest.approx(np.mean(loss), rel=1e-9)


def test_crc_of_ids_is_that_of_their_bytes(spark):
    ids = np.array([5, 70000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").selectExpr("crc32(ids) as c").first()
    assert row.c == zlib.crc32(ids)
