"""Quality rules from a tokeniser's fertility.

A public vocabulary splits ordinary prose of a language into tokens at a steady
rate.  Text that it splits unusually (symbol noise, all capitals, word lists,
other scripts) stands out in these measures:

* characters per token and tokens per word;
* the share of byte-fallback tokens;
* the collision entropy of its tokens: minus the binary logarithm of the chance
  that two of them are the same, which hardly depends on the text's length.

The rejection bands of a language are the median of all its documents plus and
minus a number of robust deviations, so most documents of a language must be
ordinary prose.  A language is held against its own documents only, however few
it has: scripts and languages differ more from each other than noise from prose.
Short texts vary more: their bands widen with the inverse
square root of their token count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.shipping import ship_package
from marquee.session import freeze

MEMORY = 400_000
LONG_WORD = 48
WINDOW = 8
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACES = " \t\n\v\f\r"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, entropy double"
)


class WordPieces(dict):
    """Token ids of words (16-bit, as bytes), each encoded when first seen."""

    def __init__(self, model: bytes, memory: int = MEMORY):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.memory = memory
        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.vocab_size()
        if size > 1 << 16:
            raise ValueError("vocabularies of more than 65,536 pieces are not supported")
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(size)])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.processor.encode(word.decode()), "<u2").tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= self.memory:
                self.clear()
            self[word] = ids
        return ids


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a run of ``window`` words that occurs at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], "int64")
    span = 1
    while span < window:  # number the runs of 2, 4, 8 words from the numbers of their halves
        step = min(span, window - span)
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        _, ids = np.unique(pairs, return_inverse=True)
        span += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, "int64")
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None, pieces: WordPieces) -> tuple:
    """The measures of one whole text; a null text measures as an empty one."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(_SPACES):
            seen.add(line)
    ids = np.frombuffer(b"".join(map(pieces.__getitem__, words)), "<u2")
    n = len(ids)
    counts = np.bincount(ids).astype(float) if n else np.zeros(1)
    same = (counts @ np.maximum(counts - 1, 0) + 1) / (n * (n - 1) + 1)  # one more of each keeps it above 0
    return (
        len(words), len(text) - sum(map(text.count, _SPACES)), len(_SYMBOLS.findall(text)), repeats,
        repeated_words(words), n, int(pieces.is_byte[ids].sum()), float(-np.log2(same)),
    )


_PIECES: dict[str, WordPieces] = {}


def measures(spark: SparkSession, text: Column, model_path: str) -> Column:
    """A struct of the whole text's measures (fields of ``MEASURES``)."""
    ship_package(spark)
    with open(model_path, "rb") as source:
        model = spark.sparkContext.broadcast(source.read())
    name = f"{spark.sparkContext.applicationId} {model_path}"
    fields = [field.split()[0] for field in MEASURES.split(", ")]

    @pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from marquee.llm import fertility

        if name not in fertility._PIECES:
            fertility._PIECES[name] = fertility.WordPieces(model.value)
        pieces = fertility._PIECES[name]
        for texts in batches:
            yield pd.DataFrame([fertility.measure(t, pieces) for t in texts], columns=fields)

    return measured(text)


#: Robust deviations from the median: (measure, below, above, least deviation).
BANDS = (
    ("chars_per_token", 7.0, 7.0, 0.5),
    ("tokens_per_word", 7.0, 7.0, 0.5),
    ("byte_share", 7.0, 7.0, 0.5),
    ("entropy", 4.0, 10.0, 1.0),
)
#: The tokens from which on bands no longer narrow much.
STEADY_TOKENS = 1500


def _stray() -> Column:
    """How much more than one steady measure a text of its token count varies."""
    return F.sqrt(1 / F.greatest(F.col("n_tokens"), F.lit(1)) + 1 / F.lit(STEADY_TOKENS))


def _with_language(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per language; it is sent to every executor if it is small."""
    if table.count() <= 10_000:
        table = F.broadcast(table)
    return rows.join(table, rows["language"].eqNullSafe(table["band"]), how)


def rejection_bands(measured: DataFrame) -> DataFrame:
    """Per language the median and deviation of every measure.

    ``band`` names the language.  Medians are approximate percentiles over all
    its rows with tokens; deviations are divided by what a text's token count
    explains.
    """
    names = [name for name, *_ in BANDS]
    texts = measured.filter("n_tokens > 0").select("language", "n_tokens", *names)
    middles = freeze(
        texts.groupBy(F.col("language").alias("band"))
        .agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"{name}_mid") for name in names))
    )
    return freeze(
        _with_language(texts, middles)
        .withColumn("stray", _stray())
        .groupBy("band", *(f"{name}_mid" for name in names))
        .agg(*(
            F.greatest(
                1.4826 * F.percentile_approx(F.abs(F.col(name) - F.col(f"{name}_mid")) / F.col("stray"), 0.5, 1000),
                F.lit(least),
            ).alias(f"{name}_dev")
            for name, _, _, least in BANDS
        ))
    )


def fertility_rules(
    docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    least_words: int = 20, most_repeated: int = 30,
) -> DataFrame:
    """Measure every whole text and decide whether it is kept.

    One row per row of ``docs``: its id, language ("und" if null), measures,
    ``base_failed`` (fewer than ``least_words`` words, or over ``most_repeated``
    per cent of them in repeated runs of eight words) and ``kept`` (neither
    that nor outside a band).  Null and empty texts have no words and fail.
    """
    measured = freeze(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("und")).alias("language"),
            measures(docs.sparkSession, docs[text], model_path).alias("m"),
        )
        .select("doc_id", "language", "m.*")
        .withColumn("chars_per_token", F.col("word_chars") / F.greatest("n_tokens", F.lit(1)))
        .withColumn("tokens_per_word", F.col("n_tokens") / F.greatest("n_words", F.lit(1)))
        .withColumn("byte_share", F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1)))
    )
    bands = rejection_bands(measured)
    inside = F.lit(True)
    for name, below, above, _ in BANDS:
        off = (F.col(name) - F.col(f"{name}_mid")) / (F.col(f"{name}_dev") * _stray())
        inside = inside & (off >= -below) & (off <= above)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        _with_language(measured, bands, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))  # no band: no text has tokens
        .select(*measured.columns, "base_failed", "kept")
    )
