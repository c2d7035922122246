import re

import pytest

from marquee.functions.stem import STOP_WORDS, stem
from marquee.plans import search as se
from tests.oracle import assert_matches, duck

STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "tie", "cats": "cat", "running": "run",
    "hopping": "hop", "wars": "war", "jedi": "jedi", "falling": "fall", "loving": "love",
    "cities": "citi", "machines": "machin", "empires": "empir", "village": "villag",
    "strangers": "stranger", "evening": "even", "morning": "morn", "national": "nation",
    "agreed": "agre", "happily": "happili", "houses": "hous", "bridges": "bridg", "episode": "episod",
    "stones": "stone", "fires": "fire", "home": "home", "one": "one", "generously": "generous",
    "sky": "sky", "skies": "sky", "beyond": "beyond", "cry": "cri", "by": "by", "say": "say",
    "hopeful": "hope", "relational": "relat", "conditional": "condit", "digitizer": "digit",
    "electricity": "electr", "adjustment": "adjust", "controlling": "control", "gently": "gentl",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_porter2(word, expected):
    assert stem(word) == expected


def test_recorded_vector(spark):
    from marquee.operators.search import vectors

    df = spark.createDataFrame([(1, "STAR WARS: THE LAST JEDI"), (2, "The Of"), (3, "")], "id int, title string")
    got = {r.id: r.vector for r in vectors(df, ["id", "title"], "title").collect()}
    assert got == {1: "'jedi':5 'last':4 'star':1 'war':2", 2: "", 3: ""}


def _brute_lexemes(title):
    out = {}
    for i, w in enumerate(re.findall(r"[^\W_]+", title.lower()), start=1):
        if w not in STOP_WORDS:
            out.setdefault(stem(w), []).append(i)
    return out


def test_vectors_match_python(spark, medium):
    rows = se.title_vectors(spark, medium).collect()
    titles = duck(medium).execute("select distinct id, title from media where title is not null").fetchall()
    assert len(rows) == len(titles)
    for r in rows[:3000]:
        lex = _brute_lexemes(r.title)
        want = " ".join(f"'{k}':{','.join(map(str, v))}" for k, v in sorted(lex.items()))
        assert r.vector == want


@pytest.mark.parametrize("query", ["the last star wars", "STAR war", "machines", "the of", ""])
def test_text_search_scan_and_index(spark, medium, workdir, query):
    titles = duck(medium).execute("select distinct id, title from media where title is not null").fetchall()
    terms = set(_brute_lexemes(query))
    want = sorted((i, t) for i, t in titles if terms and terms <= set(_brute_lexemes(t)))
    scan = sorted(tuple(r) for r in se.title_text_search(spark, medium, query).collect())
    assert scan == want
    index = se.title_search_index(spark, medium, index_root=f"{workdir}/idx")
    assert se.index_source(spark, f"{workdir}/idx")
    via_index = sorted(tuple(r) for r in se.search_title_index(spark, index, query).collect())
    assert via_index == want


def test_adding_a_word_never_adds_rows(spark, medium):
    a = {tuple(r) for r in se.title_text_search(spark, medium, "star").collect()}
    b = {tuple(r) for r in se.title_text_search(spark, medium, "star wars").collect()}
    assert b <= a and a


def test_trigram_search_default(spark, medium):
    assert_matches(se.trigram_name_search(spark, medium), se.TRIGRAM_NAME_SEARCH_SQL, medium)


@pytest.mark.parametrize("needle", ["", "a", "ga", "GAR", "ñ", "nel wyn", "zzzzz"])
def test_trigram_equals_scan(spark, medium, workdir, needle):
    got = sorted(tuple(r) for r in se.trigram_name_search(spark, medium, needle, index_root=f"{workdir}/tri").collect())
    names = duck(medium).execute("select distinct id, name from person where name is not null").fetchall()
    want = sorted((i, n) for i, n in names if needle.lower() in n.lower())
    assert got == want


def test_index_reused_while_source_unchanged(spark, medium, workdir):
    from marquee.operators.publish import current_entry

    root = f"{workdir}/idx-reuse"
    se.title_search_index(spark, medium, index_root=root)
    first = current_entry(spark, root)["data"]
    se.title_search_index(spark, medium, index_root=root)
    assert current_entry(spark, root)["data"] == first


# Published Porter2 examples: word, stem.
PORTER2_SAMPLES = """consign consign consigned consign consigning consign consignment consign consistency consist
consistently consist consolation consol consolatory consolatori consolidated consolid consolingly consol
conspicuously conspicu conspiracy conspiraci conspirators conspir constable constabl constancy constanc
knackeries knackeri kneaded knead kneeling kneel knightly knight knitting knit knives knive knockers knocker""".split()


def test_porter2_published_samples():
    pairs = list(zip(PORTER2_SAMPLES[::2], PORTER2_SAMPLES[1::2]))
    assert [(w, stem(w)) for w, _ in pairs] == pairs


def test_default_index_home_is_reused(spark, medium):
    from marquee.operators.publish import current_entry
    from marquee.plans.search import _index_home

    from marquee.catalog import Catalogue

    home = _index_home(spark, "title-index", Catalogue(spark, medium).media)
    se.title_search_index(spark, medium)
    first = current_entry(spark, home)["data"]
    se.title_search_index(spark, medium)
    assert current_entry(spark, home)["data"] == first


def test_stemmer_runs_where_the_package_is_not_installed(small, workdir):
    """Executors may lack the package: the UDF must carry its own code."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from marquee.plans.search import title_vectors\n"
        "print('rows', len(title_vectors(s, %r).collect()))\n"
    ) % (repo, small)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=workdir, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout
