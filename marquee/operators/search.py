"""Full-text and substring search as Spark jobs.

Analysis: words are maximal runs of Unicode letters or digits, lower-cased
and numbered from 1.  Stop words are dropped but keep their number; other
words become Porter2 stems.  Tokenising and numbering are JVM expressions
(``regexp_extract_all`` + ``posexplode``); only the distinct vocabulary
goes through the Arrow stemmer, and the stems are joined back on the word.

Indexes are postings tables: one row per (term, document) with positions
for lexemes, or per (trigram, document) for substring search.  A search
filters the postings on its terms, keeps documents that hold all of them
(count of distinct matched terms) and, for trigrams, rechecks candidates
against the full rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.stem import STOP_WORDS, stem_column

WORD = r"[\p{L}\p{N}]+"


def words(df: DataFrame, text: str) -> DataFrame:
    """One row per word occurrence: the input columns plus ``pos`` and ``word``."""
    tokens = F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), 0), F.lower)
    return df.select("*", F.posexplode(tokens).alias("pos", "word")).withColumn("pos", F.col("pos") + 1)


def lexemes(df: DataFrame, text: str) -> DataFrame:
    """Word occurrences reduced to lexemes: stop words dropped, the rest stemmed."""
    occ = words(df, text).filter(~F.col("word").isin(sorted(STOP_WORDS)))
    vocab = occ.select("word").distinct().select("word", stem_column(F.col("word")).alias("lexeme"))
    return occ.join(vocab, "word").drop("word")


def analyse_query(spark: SparkSession, query: str) -> list[str]:
    """The distinct lexemes of a plain-text query, with the same analysis as documents."""
    q = spark.createDataFrame([(query,)], "q string")
    return sorted({r.lexeme for r in lexemes(q, "q").select("lexeme").collect()})


def postings(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per (lexeme, document) with the ascending word positions."""
    lex = lexemes(docs.select(*keys, text), text)
    return lex.groupBy("lexeme", *keys).agg(F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"))


def vectors(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Text-search vectors ``'lexeme':p1,p2 ...`` sorted by lexeme; '' when nothing is left."""
    post = postings(docs, keys, text)
    entry = F.concat(F.lit("'"), F.col("lexeme"), F.lit("':"), F.array_join(F.col("positions"), ","))
    per_doc = post.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("lexeme").alias("k"), entry.alias("e")))), lambda s: s["e"]),
            " ",
        ).alias("vector")
    )
    return docs.select(*keys, text).join(per_doc, keys, "left").withColumn(
        "vector", F.coalesce(F.col("vector"), F.lit(""))
    )


def match_all(post: DataFrame, keys: list[str], terms: list[str], term_col: str = "lexeme") -> DataFrame:
    """Documents whose postings hold every one of ``terms``; none when ``terms`` is empty."""
    if not terms:
        return post.select(*keys).limit(0)
    return (
        post.filter(F.col(term_col).isin(terms))
        .groupBy(*keys)
        .agg(F.count_distinct(term_col).alias("__hits"))
        .filter(F.col("__hits") == len(terms))
        .select(*keys)
    )


def trigram_postings(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per occurrence of a trigram (three characters) of the lower-cased text.

    Start positions are exploded and each trigram is a plain ``substring``,
    so the whole step stays in generated code.  Texts shorter than three
    characters have no trigram.
    """
    low = F.lower(F.col(text))
    cols = list(dict.fromkeys([*keys, text]))
    starts = docs.select(
        *cols, F.explode(F.sequence(F.lit(1), F.greatest(F.char_length(low) - 2, F.lit(1)))).alias("__i")
    )
    grams = starts.select(*keys, F.substring(F.lower(F.col(text)), F.col("__i"), 3).alias("trigram"))
    return grams.filter(F.char_length("trigram") == 3)


def substring_search(
    docs: DataFrame, post: DataFrame, keys: list[str], text: str, needle: str
) -> DataFrame:
    """Documents whose lower-cased text contains the lower-cased needle.

    Needles of three characters or more narrow the candidates with the
    trigram postings first; shorter needles have no required trigram and
    fall back to a scan.  Every candidate is rechecked against the rule.
    """
    spark = docs.sparkSession
    low_needle = spark.createDataFrame([(needle,)], "n string").select(F.lower("n")).first()[0]
    rule = F.lower(F.col(text)).contains(low_needle)
    present = docs.filter(F.col(text).isNotNull())
    cols = list(dict.fromkeys([*keys, text]))
    if len(low_needle) < 3:
        return present.filter(rule).select(*cols).distinct()
    grams = sorted({low_needle[i : i + 3] for i in range(len(low_needle) - 2)})
    if text in keys:
        # Postings carry the text itself: recheck candidates without going back to the table.
        return match_all(post, keys, grams, "trigram").filter(rule).select(*cols)
    candidates = match_all(post, keys, grams, "trigram")
    return present.join(candidates, keys, "left_semi").filter(rule).select(*cols).distinct()
