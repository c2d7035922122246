"""Near-duplicate documents by one-permutation MinHash.

The words of a text give its set of shingles, hashed to 64 bits.  One pass over
the set fills the signature: a bin keeps the smallest hash that falls in it.
An empty bin borrows from the filled bin that comes first in an order of its
own (optimal densification), which keeps bins comparable between documents.
Bands of bins are buckets.  In every bucket the documents are compared with one centre
first, a star of candidate pairs that joins most groups.  A bucket that still holds
several groups is then searched by one task, or in blocks if it is large: whoever isn't
in the bucket's largest group is compared with all members of other groups, and only
pairs that join two groups leave the task.  So the rows stay in proportion to the
buckets and no link is lost.  Every link is confirmed on the full shingle sets.

Documents with equal sets are one class from the start; only its smallest id
takes part in the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import components
from marquee.llm.shipping import ship_package
from marquee.session import freeze

BANDS, ROWS = 36, 5
BINS = BANDS * ROWS
#: Shingles that are compared at once; a bucket with more is cut into blocks that meet in pairs.
BLOCK = 1_000_000
MEMORY = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

# For every bin an order of all bins, to borrow from when it is empty.
_ORDER = np.argsort(np.random.RandomState(7).rand(BINS, BINS), axis=1).astype("int32")
_PLACE = np.argsort(_ORDER, axis=1)


class WordHashes(dict):
    """64-bit hashes of words, each worked out when first seen."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) >= MEMORY:
            self.clear()
        self[word] = value
        return value


_HASHES = WordHashes()


def _scatter(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words, A-Z lower-cased.

    Fewer words make one shingle of all; no words make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, "uint64")
    hashes = np.fromiter(map(_HASHES.__getitem__, words), "uint64", len(words))
    span = min(size, len(words))
    runs = np.full(len(words) - span + 1, span, "uint64")
    for i in range(span):
        runs = _scatter(runs * _MIX + hashes[i : len(words) - span + 1 + i])
    return np.unique(runs)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; ``found`` is sorted and not empty."""
    bins = ((found >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    filled = bins[first].astype("int64")
    smallest = np.zeros(BINS, "uint64")
    smallest[filled] = found[first]
    if len(filled) < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        nearest = np.argmin(_PLACE[empty][:, filled], axis=1)
        smallest[empty] = found[first][nearest]
    return smallest


def band_keys(smallest: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype="uint64")
    for row in smallest.reshape(BANDS, ROWS).T:
        keys = _scatter(keys * _MIX + row)
    return keys.view("int64")


def fingerprints(texts: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of texts (id, text): set size, a 128-bit key of the set, band keys."""
    ship_package(texts.sparkSession)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import neardup

        for batch in batches:
            sizes, keys, bands = [], [], []
            for value in batch.column("text"):
                found = neardup.shingles(value.as_py(), size)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(neardup.band_keys(neardup.signature(found)) if len(found) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_shingles", "set_key", "bands"])
        neardup._HASHES.clear()  # workers live on; the next job needs the memory

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(made, f"id {kind}, n_shingles long, set_key binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose texts (id, text) share ``percent`` of the union of their full shingle sets."""
    left = texts.select(F.col("id").alias("u"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("v"), F.col("text").alias("right"))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import neardup

        for batch in batches:
            found = []
            for one, other in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = neardup.shingles(one.as_py(), size), neardup.shingles(other.as_py(), size)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(found, pa.bool_()))
        neardup._HASHES.clear()

    both = pairs.join(right, "v").join(left, "u").select("u", "v", "left", "right")
    return both.mapInArrow(alike, pairs.select("u", "v").schema)


def _pairs(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("u"), F.greatest(one, other).alias("v")]


def _busiest(crowded: DataFrame) -> DataFrame:
    """(key, hub): the member of every bucket that meets most others in all its buckets.

    An original shares more buckets with its edited copies than they do with each other.
    """
    company = crowded.groupBy("id").agg(F.sum("members").alias("company"))
    return crowded.join(company, "id").groupBy("key").agg(F.max(F.struct("company", "id"))["id"].alias("hub"))


def _divided(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The members (key, id, group) of those buckets that hold several groups."""
    grouped = buckets.join(found, buckets["id"] == found["node"], "left").select(
        "key", "id", F.coalesce("component", "id").alias("group")
    )
    several = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return grouped.join(several, "key", "left_semi")


def joining_links(groups: list, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of similar sets that join different groups, no more than it takes to join them.

    All sets are compared but those of one group, or of groups joined before.
    """
    number = {group: i for i, group in enumerate(dict.fromkeys(groups))}
    own = np.array([number[group] for group in groups])
    sizes = np.array([len(found) for found in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owner[np.argsort(shingle, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    links = []
    for i in np.flatnonzero(own != np.bincount(own).argmax()):
        held = shingle[starts[i] : starts[i + 1]]
        shared = np.bincount(np.concatenate([holders[first[s] : first[s + 1]] for s in held]), minlength=len(sets))
        similar = 100 * shared >= percent * (sizes[i] + sizes - shared)
        for j in np.flatnonzero(similar & (own != own[i])):
            if own[j] != own[i]:
                links.append((int(i), int(j)))
                own[own == own[j]] = own[i]
    return links


def _links_in_buckets(divided: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (u, v) that join the groups of every bucket (key, id, group) as far as its members are similar."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import neardup

        for batch in batches:
            for place, value in enumerate(batch.column("text")):
                found = neardup.shingles(value.as_py(), size)
                columns = [pa.array([len(found)], pa.int64()), pa.array([found.tobytes()], pa.binary())]
                yield pa.record_batch([batch.column("id").slice(place, 1), *columns], ["id", "n", "shingles"])
        neardup._HASHES.clear()

    kind = texts.schema["id"].dataType.simpleString()
    searched = texts.join(divided.select("id").distinct(), "id", "left_semi").select("id", "text")
    sets = freeze(searched.mapInArrow(hashed, f"id {kind}, n long, shingles binary"))
    weights = divided.join(sets.select("id", "n"), "id").groupBy("key").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    # Members of a large bucket are dealt to blocks, and every two blocks meet.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.expr("filter(sequence(0, blocks - 1), b -> b <> own or blocks = 1)")
    met = (
        divided.join(weights, "key").withColumn("own", own).withColumn("other", F.explode(others))
        .select("key", "id", "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .join(sets, "id").select("key", "one", "two", "id", "group", "shingles")
    )

    def compare(members: pa.Table) -> pa.Table:
        from marquee.llm import neardup

        found = [np.frombuffer(value.as_py(), "uint64") for value in members.column("shingles")]
        links = neardup.joining_links(members.column("group").to_pylist(), found, percent)
        ids = members.column("id").combine_chunks()
        ends = [ids.take(pa.array([link[end] for link in links], pa.int64())) for end in (0, 1)]
        return pa.table(ends, ["u", "v"])

    links = met.groupBy("key", "one", "two").applyInArrow(compare, f"u {kind}, v {kind}")
    return links.select(*_pairs("u", "v")).distinct()


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose shingle sets share ``percent`` of their union, directly or by steps.

    One row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    id of the group) and kept (that document itself).  Texts without words are
    groups of their own.  Rows with a null id are linked with nothing, have no
    group and are kept.  Other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = freeze(fingerprints(rows, size))
    known = prints.filter("set_key is not null and id is not null")
    classes = known.groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("first"))
    members = classes.select("first.id", F.explode("first.bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    crowded = freeze(members.join(shared, "key"))
    texts = freeze(rows.join(crowded.select("id").distinct(), "id", "left_semi"))

    # The centre has been compared with its whole bucket and is left out of the search there.
    stars = freeze(crowded.join(_busiest(crowded), "key").filter("id <> hub").select("key", "id", "hub"))
    found = components(_confirmed(stars.select(*_pairs("id", "hub")).distinct(), texts, size, percent))
    links = _links_in_buckets(freeze(_divided(stars, found)), texts, size, percent)
    groups = components(links.union(found.select("component", "node")))

    firsts = known.groupBy("set_key").agg(F.min("id").alias("first"))
    named = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "first").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return prints.drop("bands").join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
