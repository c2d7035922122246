"""How the sources of each language differ in their choice of words.

Every source and every language gives each term of the language a smoothed share of
its words, in billionths.  A source is set against its language, term by term, to
find what it overuses, and against every other source over all terms.

A term's difference from the language depends only on two counts, its uses in the
source and in the language.  So terms are grouped into cells of equal counts, the
difference is worked out once per cell, and cells are ranked by it with the number of
terms before them.  Only the cells that reach the wanted ranks are opened into terms.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shipping import ship_package
from marquee.session import freeze

#: Distinct terms that a task counts before it hands them on.
MEMORY = 500_000
#: Shares compared at once, terms times sources.
BLOCK = 2_000_000

# UTF-8 bytes: letters and all of other scripts stay, A-Z lower-cased; the rest separates terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, A-Z lower-cased, in UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) per task: occurrences, and documents with the term."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import divergence

        uses: dict[tuple, Counter] = {}
        holders: dict[tuple, Counter] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                names = [term.decode() for term in found]
                size, held = len(names), holders[lang, source]
                columns = [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string())]
                columns += [pa.array(names, pa.string()), pa.array(found.values(), pa.int64())]
                columns.append(pa.array([held[term] for term in found], pa.int64()))
                yield pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                group, found = (lang.as_py(), source.as_py()), divergence.terms(text.as_py())
                own = uses.setdefault(group, Counter())
                held -= len(own)
                own.update(found)
                held += len(own)
                holders.setdefault(group, Counter()).update(set(found))
                if held > divergence.MEMORY:
                    yield from handed_on()
                    held = 0
        yield from handed_on()

    return docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def _kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, source, term, n, total, lead): terms in enough documents of their language.

    ``total`` counts the language's uses; ``lead`` marks one of the term's rows.  Everything
    happens where the term's language is gathered, so the counts move once.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = _term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
    return (
        counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("total"),
                F.sum("docs").over(of_term).alias("docs"), (F.min("source").over(of_term) == F.col("source")).alias("lead"))
        .filter(F.col("docs") >= least_docs).drop("docs")
    )


def share(count: Column, size: Column, vocabulary: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (size + 5 vocabulary)), exactly."""
    parts = (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = F.call_function("div", parts, (size + 5 * vocabulary).cast("decimal(20,0)"))
    return F.when(vocabulary > 0, whole + 1)


def _groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per language and source that occur: sizes, vocabulary, place in the language, share of an unused term."""
    of_lang = Window.partitionBy("lang")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count_if("lead").alias("leads"))
    return (
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size", "leads"])
        .withColumn("lang_size", F.sum("size").over(of_lang))
        .withColumn("vocabulary", F.sum("leads").over(of_lang))
        .withColumn("place", F.row_number().over(of_lang.orderBy("source")) - 1)
        .withColumn("unused", share(F.lit(0), F.col("size"), F.col("vocabulary")))
        .drop("leads")
    )


def distances(shares: np.ndarray) -> np.ndarray:
    """Sum of absolute differences between every two columns."""
    found = np.zeros((shares.shape[1],) * 2, "int64")
    for i in range(shares.shape[1] - 1):
        found[i, i + 1 :] = np.abs(shares[:, i + 1 :] - shares[:, i : i + 1]).sum(axis=0)
    return found + found.T


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of every source from every other of its language.

    A row holds a term's share in each source of the language, which are no more than the
    rows that each source has in the result.
    """
    unused = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "unused")))["unused"].alias("unused"))
    used = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "term", "place", share(F.col("n"), F.col("size"), F.col("vocabulary")).alias("share"))
        .groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("share").alias("shares"))
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from marquee.llm import divergence

        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                sources = len(rows["unused"].iloc[0])
                step = max(1, divergence.BLOCK // sources)
                for first in range(0, len(rows), step):
                    block = rows.iloc[first : first + step]
                    shares = np.stack(block["unused"].to_numpy()).astype("int64")
                    for line, places, used in zip(shares, block["places"], block["shares"], strict=True):
                        line[places] = used
                    one, other = np.nonzero(~np.eye(sources, dtype=bool))
                    value = divergence.distances(shares)[one, other]
                    yield pd.DataFrame({"lang": lang, "place": one, "other": other, "value": value})

    parts = used.join(unused, "lang").select("lang", "places", "shares", "unused")
    summed = parts.mapInPandas(compared, "lang string, place int, other int, value long").groupBy(
        "lang", "place", "other"
    ).agg(F.sum("value").alias("value"))
    one = groups.select("lang", "source", "place")
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = one.join(other, "lang").filter("place <> other").join(summed, ["lang", "place", "other"], "left")
    return pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _overused_terms(kept: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """(lang, source, item, value): terms that a source uses more than its language, as far as ``ranks`` needs."""
    of_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    cells = kept.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("terms"))
    own = share(F.col("n"), F.col("size"), F.col("vocabulary"))
    usual = share(F.col("total"), F.col("lang_size"), F.col("vocabulary"))
    valued = freeze(
        cells.join(groups, ["lang", "source"]).withColumn("value", own - usual)
        .filter("value > 0").select("lang", "source", "n", "total", "terms", "value")
    )
    # Cells of one value rank together; every value has a term, so no more than ``ranks`` values count.
    reached = (
        valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(of_group)).filter(F.col("place") <= ranks)
        .withColumn("before", F.sum("terms").over(of_group) - F.col("terms")).filter(F.col("before") < ranks)
    )
    opened = valued.join(reached.select("lang", "source", "value"), ["lang", "source", "value"], "left_semi")
    return kept.join(opened, ["lang", "source", "n", "total"]).select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 30, ranks: int = 50
) -> DataFrame:
    """Rank, for every source of every language, the other sources and the overused terms.

    One row per lang, source, part and item.  Part ``pair`` has every other source of the
    language with its distance over all terms, most distant first; part ``term`` the ``ranks``
    terms whose share exceeds the language's most.  Equal values rank in UTF-8 order.  A term
    counts in a language if ``least_docs`` of its documents hold it.  Null languages, sources
    and texts are empty ones; a source without terms still has its pairs.  Repeated rows count
    each time; other columns are left out.
    """
    docs = docs.select(*(
        F.coalesce(F.col(column), F.lit("")).alias(name)
        for column, name in ((lang, "lang"), (source, "source"), (text, "text"))
    ))
    kept = freeze(_kept_terms(docs, least_docs))
    groups = freeze(_groups(docs, kept))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(kept, groups).withColumn("rank", F.row_number().over(ranked))
    overused = _overused_terms(kept, groups, ranks).withColumn("rank", F.row_number().over(ranked))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(
        overused.filter(F.col("rank") <= ranks).withColumn("part", F.lit("term")).select(columns)
    )
