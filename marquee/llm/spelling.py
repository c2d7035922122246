"""Spelling variants: words one edit apart, each traced to its usual form.

The words that a corpus uses often enough form an acceptor.  Composing it with a
transducer that makes exactly one edit, and with the acceptor again, accepts the
pairs of words that differ by one inserted, deleted or replaced letter.

The composition is cut up by the state it starts from.  Two words that are one edit
apart share their first half or their last half, so every word stands, without the
shared half, in the group of each half it may share.  A group is a small acceptor of
its own, minimised and composed by one task; every pair is found in one group only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shipping import ship_package
from marquee.session import freeze

#: Distinct words that a task counts before it hands them on.
MEMORY = 500_000

# Latin-1 bytes: letters stay, A-Z lower-cased; everything else separates words.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters and ``least`` occurrences or more."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import spelling

        found = Counter()

        def handed_on() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in found if len(word) >= shortest]
            uses = [n for word, n in found.items() if len(word) >= shortest]
            found.clear()
            return pa.record_batch([pa.array(words, pa.string()), pa.array(uses, pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                found.update(spelling.letter_runs(value.as_py()))
                if len(found) > spelling.MEMORY:
                    yield handed_on()
        yield handed_on()

    parts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class Acceptor:
    """Minimal acceptor of words; words added together have one length, and state 0 accepts."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self._states: dict[tuple, int] = {(): 0}

    def _state(self, arcs: dict[str, int]) -> int:
        found = self._states.setdefault(tuple(arcs.items()), len(self.arcs))
        if found == len(self.arcs):
            self.arcs.append(arcs)
        return found

    def add(self, words: list[str]) -> int:
        """The state from which exactly these words (sorted, distinct) are accepted."""
        path: list[dict[str, int]] = [{} for _ in range(len(words[0]) + 1)]
        for word, following in zip(words, [*words[1:], ""], strict=True):
            shared = next((i for i, (a, b) in enumerate(zip(word, following)) if a != b), 0)
            for depth in range(len(word), shared, -1):
                path[depth - 1][word[depth - 1]] = self._state(path[depth])
                path[depth] = {}
        return self._state(path[0])

    def common(self, one: int, other: int) -> Iterator[str]:
        """The words that are accepted from both states."""
        todo = [(one, other, "")]
        while todo:
            one, other, read = todo.pop()
            if one == 0:
                yield read
            onward = self.arcs[other]
            for letter, state in self.arcs[one].items():
                if letter in onward:
                    todo.append((state, onward[letter], read + letter))

    def one_edit_apart(self, short: int, long: int | None, to_the_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs one edit apart: two words of ``short``, or one of ``short`` and one of ``long``.

        Words of ``long`` have one letter more.  A letter doubled by an insertion counts as
        inserted behind its like.  Insertions behind the last letter need ``to_the_end``.
        """
        todo: list[tuple[int, int | None, str]] = [(short, long, "")]
        while todo:
            state, longer, read = todo.pop()
            arcs = self.arcs[state]
            onward = {} if longer is None else self.arcs[longer]
            letters = list(arcs)
            for i, one in enumerate(letters):
                for other in letters[i + 1 :]:
                    for rest in self.common(arcs[one], arcs[other]):
                        yield read + one + rest, read + other + rest
            for extra, behind in onward.items():
                if state == 0:
                    if to_the_end:
                        yield read, read + extra
                    continue
                for letter, then in self.arcs[behind].items():
                    if letter != extra and letter in arcs:
                        for rest in self.common(arcs[letter], then):
                            yield read + letter + rest, read + extra + letter + rest
            for letter, then in arcs.items():
                todo.append((then, onward.get(letter), read + letter))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words (word, n) that are one edit apart."""
    ship_package(words.sparkSession)
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    halves = words.select("word", "n", shorter.alias("shorter")).filter("shorter > 0").selectExpr(
        "n", "shorter", "char_length(word) = shorter as short",
        """inline(array(
            struct(true as head, left(word, shorter div 2) as shared, substring(word, shorter div 2 + 1) as rest),
            struct(false as head, right(word, shorter - shorter div 2) as shared,
                   left(word, char_length(word) - shorter + shorter div 2) as rest)))""",
    )
    groups = (
        halves.groupBy("shorter", "head", "shared")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("short"), F.struct("rest", "n")))).alias("short"),
            F.array_sort(F.collect_list(F.when(~F.col("short"), F.struct("rest", "n")))).alias("long"),
        )
        .filter("size(short) > 0 and size(short) + size(long) > 1")
        .select("head", "shared", "short.rest", "short.n", F.col("long.rest").alias("long"), F.col("long.n").alias("long_n"))
    )

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import spelling

        names = ["word", "n", "near", "near_n"]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.string(), pa.int64()) * 2
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            rows = []
            for head, shared, short, n, long, long_n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uses = dict(zip(short + long, n + long_n, strict=True))
                machine = spelling.Acceptor()
                pairs = machine.one_edit_apart(machine.add(short), machine.add(long) if long else None, head)
                for a, b in pairs:
                    one, other = (shared + a, shared + b) if head else (a + shared, b + shared)
                    rows.append((one, uses[a], other, uses[b]))
                    rows.append((other, uses[b], one, uses[a]))
                    if len(rows) >= 50_000:
                        yield packed(rows)
                        rows = []
            yield packed(rows)

    return groups.mapInArrow(composed, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end.  A form is always more frequent."""
    links = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = freeze(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if links.filter("further is not null").isEmpty():
            return links.select("word", "root")
        links = links.drop("further")


def spelling_variants(
    docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, times: int = 5
) -> DataFrame:
    """Every frequent word of the corpus with its usual form.

    One row per word of at least ``shortest`` letters and ``least`` occurrences: word; form,
    its most frequent near word (of equals the first in code-point order) if that is at least
    ``times`` as frequent, else null; root, the last word reached from form to form, the word
    itself if it has none; n, n_near and form_n.  Words are runs of A-Z, a-z and U+00C0 to
    U+00FF; only A-Z are lower-cased.  Null and empty texts have no words; repeated rows count
    each time; other columns are left out.
    """
    words = freeze(word_counts(docs, text, shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("uses"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = F.col("best.uses") * -1 >= times * F.col("n")
    found = freeze(near.select(
        "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.uses")).alias("form_n")
    ))
    roots = _roots(found.filter("form is not null"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
