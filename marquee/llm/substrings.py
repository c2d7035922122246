"""Remove passages that occur earlier in the corpus, byte for byte.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) has its bytes removed.  The common
prefixes of a Burrows-Wheeler transform tell which strings are equal; to spread
that over a cluster, strings that could be equal are brought together first:

1. Each string is assigned to the 32 bytes inside it whose hash is smallest, so
   equal strings have the same anchor.  Neighbouring strings with one anchor
   make a stretch.  Runs of 32 bytes that are frequent in the texts come last in
   the order; a common line is then no meeting point for unequal strings.
2. Stretches meet by the hash of their anchor.  Of stretches with equal text
   only the first is kept.  Tasks drop later copies before they send anything.
3. Where different stretches share an anchor, their texts are fetched and
   searched for equal strings in blocks (:mod:`marquee.llm.intervals`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.intervals import END, shared_prefixes
from marquee.llm.shipping import ship_package
from marquee.session import freeze

GRAM = 32
PART = 1 << 17  # bytes hashed at a time
BLOCK = 1 << 18  # bytes searched at a time; one anchor's stretches stay together
FILTER_BITS = 22
#: A run is frequent if its place in the table counts this many, and so many times the average, together.
FREQUENT, ABOVE = 8, 4

_BYTES = np.random.RandomState(11).randint(0, 1 << 62, 256).astype("uint64") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, "uint64")
    powers[0] = 1
    return np.cumprod(powers, dtype="uint64")


_UP = _powers(_BASE, PART + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PART + 1)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any run follows."""
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def gram_hashes(sums: np.ndarray) -> np.ndarray:
    grams = len(sums) - GRAM
    return _scatter((sums[GRAM:] - sums[:-GRAM]) * _DOWN[:grams])


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` neighbouring values."""
    count = len(values) - span + 1
    padded = np.full(-(-len(values) // span) * span, np.iinfo("uint64").max, "uint64")
    padded[: len(values)] = values
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])


def stretches(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of texts laid end to end: first and last string start, anchor hash, text hash.

    ``ends`` has the end of every text; ``frequent`` marks hashes of frequent runs.
    """
    if len(data) < length:
        return (np.zeros(0, "int64"),) * 2 + (np.zeros(0, "uint64"),) * 2
    sums = _sums(data)
    grams = gram_hashes(sums)
    late = frequent[grams & np.uint64(len(frequent) - 1)].astype("uint64")
    ranked = (((grams >> np.uint64(21)) | (late << np.uint64(43))) << np.uint64(20)) | np.arange(len(grams), dtype="uint64")
    anchor = (_smallest(ranked, length - GRAM + 1) & np.uint64((1 << 20) - 1)).astype("int64")
    starts = np.arange(len(anchor))
    whole = np.ones(len(anchor), bool)  # strings inside one text
    for end in ends[:-1]:
        whole[max(0, end - length + 1) : end] = False
    starts, anchor = starts[whole], anchor[whole]
    if not len(starts):
        return (np.zeros(0, "int64"),) * 2 + (np.zeros(0, "uint64"),) * 2
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    first = starts[new]
    last = starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    anchor = anchor[new]
    text = (sums[last + length] - sums[first]) * _DOWN[first]
    shape = ((anchor - first) * 4096 + (last - first)).astype("uint64")
    return first, last, grams[anchor], _scatter(_scatter(text) + shape)


# A stretch as it is sent: the upper half of its anchor's hash, its text's hash, and where its strings start.
COLUMNS = {"anchor": "uint32", "text": "uint64", "doc": "int64", "start": "int32", "more": "uint16"}


def joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in COLUMNS}


def _first_copies(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order stretches by anchor, text and position; mark those whose text has occurred before."""
    order = np.lexsort((rows["start"], rows["doc"], rows["text"], rows["anchor"]))
    same = np.zeros(len(order), bool)
    same[1:] = (np.diff(rows["anchor"][order]) == 0) & (np.diff(rows["text"][order]) == 0)
    return order, same


def _merged(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pd.DataFrame:
    """Unite intervals that touch, per document."""
    order = np.lexsort((stops, starts, docs))
    docs, starts, stops = docs[order], starts[order].astype("int64"), stops[order].astype("int64")
    if len(docs):
        shift = np.cumsum(np.concatenate([[0], np.diff(docs) != 0])) << 33  # documents apart, in order
        reach = np.maximum.accumulate(stops + shift)
        new = np.flatnonzero(np.concatenate([[True], (starts + shift)[1:] > reach[:-1]]))
        stops = (reach - shift)[np.concatenate([new[1:], [len(docs)]]) - 1]
        docs, starts = docs[new], starts[new]
    return pd.DataFrame({"doc_id": docs, "start": starts, "stop": stops})


def run_counts(batches: Iterator[pd.DataFrame]) -> np.ndarray:
    """How often runs of bytes occur in whole texts, by the last ``FILTER_BITS`` bits of their hash."""
    counts = np.zeros(1 << FILTER_BITS, "uint32")
    for parts in in_parts(batches, GRAM, PART):
        for part in parts:
            grams = gram_hashes(_sums(np.frombuffer(b"".join(piece for _, _, piece in part), "uint8")))
            np.add.at(counts, (grams & np.uint64(len(counts) - 1)).astype("int64"), np.uint32(1))
    return counts


def _frequent_runs(docs: DataFrame) -> np.ndarray:
    """A table of 2 ** FILTER_BITS marks for runs of bytes that are frequent in the texts of any task.

    What is frequent in all texts is so in those of one task at least.  The table only
    balances the work: any marks give the same result.
    """

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from marquee.llm import substrings as own

        counts = own.run_counts(batches)
        yield pd.DataFrame({"place": np.flatnonzero(counts >= own.FREQUENT + own.ABOVE * counts.mean())})

    marks = np.zeros(1 << FILTER_BITS, bool)
    marks[docs.mapInPandas(frequent, "place int").distinct().toPandas()["place"].to_numpy("int64")] = True
    return marks


def repeated_intervals(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop) of bytes to remove from ``docs`` (doc_id, text); intervals may overlap."""
    spark = docs.sparkSession
    ship_package(spark)
    marks = spark.sparkContext.broadcast(np.packbits(_frequent_runs(docs)))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = "bucket int, " + ", ".join(f"{name} binary" for name in COLUMNS)

    def packed(bucket: int, rows: dict[str, np.ndarray]) -> dict:
        sent = rows | {"anchor": rows["anchor"] >> np.uint64(32)}
        return {"bucket": bucket} | {n: sent[n].astype(kind).tobytes() for n, kind in COLUMNS.items()}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stretches by bucket of their anchor; copies inside the task go to buckets below 0."""
        from marquee.llm import substrings as own

        frequent = np.unpackbits(marks.value).astype(bool)
        for parts in own.in_parts(batches, length):
            rows = own.joined([own.located(part, frequent, length) for part in parts])
            order, same = own._first_copies(rows)
            later = {n: v[np.sort(order[same])] for n, v in rows.items()}
            out = [packed(-1 - int(later["doc"][0] % buckets), later)] if same.any() else []
            rows = {n: v[np.sort(order[~same])] for n, v in rows.items()}  # by position: compresses well
            bucket = (rows["anchor"] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype="uint64"))
            for b in np.flatnonzero(np.diff(edges)):
                chosen = order[edges[b] : edges[b + 1]]
                out.append(packed(int(b), {n: v[chosen] for n, v in rows.items()}))
            yield pd.DataFrame(out, columns=["bucket", *own.COLUMNS])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Intervals to remove (anchor 0) and stretches whose text must be compared."""
        from marquee.llm import substrings as own

        read = {n: [] for n in own.COLUMNS}
        for batch in batches:
            done = batch["bucket"] < 0
            for name, kind in own.COLUMNS.items():
                read[name] += [np.frombuffer(v, kind) for v in batch[name][~done]]
            for _, row in batch[done].iterrows():
                doc, start, more = (np.frombuffer(row[n], own.COLUMNS[n]) for n in ("doc", "start", "more"))
                yield own._merged(doc, start, start + more + length).assign(anchor=0)
        if not read["doc"]:
            return
        rows = {n: np.concatenate(v) for n, v in read.items()}
        order, same = own._first_copies(rows)
        rows = {n: v[order] for n, v in rows.items()}
        rows["stop"] = rows["start"] + rows["more"] + length
        yield own._merged(rows["doc"][same], rows["start"][same], rows["stop"][same]).assign(anchor=0)
        rows = {n: v[~same] for n, v in rows.items()}
        alike = np.diff(rows["anchor"]) == 0
        shared = np.concatenate([alike, [False]]) | np.concatenate([[False], alike])
        yield pd.DataFrame({
            "doc_id": rows["doc"][shared], "start": rows["start"][shared], "stop": rows["stop"][shared],
            "anchor": rows["anchor"][shared].astype("int64") + 1,
        })

    fields = "doc_id long, start int, stop int"
    met = freeze(
        docs.mapInPandas(find, kinds).repartition(buckets // 4, "bucket").mapInPandas(meet, f"{fields}, anchor long")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
                data = text.encode()
                out += [(w["anchor"], key, w["start"], data[w["start"] : w["stop"]]) for w in wanted]
            yield pd.DataFrame(out, columns=["anchor", "doc_id", "start", "piece"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from marquee.llm import substrings as own

        for block in own.in_blocks(batches):
            yield own.repeated_in_block(block, length)

    wanted = met.filter("anchor <> 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "stop")).alias("wanted")
    )
    pieces = docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInPandas(
        cut, "anchor long, doc_id long, start int, piece binary"
    )
    searched = pieces.repartition(buckets // 4, "anchor").sortWithinPartitions("anchor").mapInPandas(search, fields)
    return met.filter("anchor = 0").drop("anchor").union(searched)


def in_parts(batches: Iterator[pd.DataFrame], length: int, most: int = 96 * PART) -> Iterator[list]:
    """Texts laid end to end in parts of at most ``PART`` bytes, some parts at a time.

    A part is a list of (doc id, offset in the document, bytes).  Longer texts
    are divided with an overlap, so that every string lies in one part.
    """
    parts, part, size, total = [], [], 0, 0
    for batch in batches:
        for key, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = text.encode()
            for start in range(0, max(1, len(data) - length + 1), PART - length + 1):
                piece = data[start : start + PART]
                if len(piece) < length:
                    continue
                if size + len(piece) > PART:
                    parts.append(part)
                    part, size = [], 0
                    if total >= most:
                        yield parts
                        parts, total = [], 0
                part.append((key, start, piece))
                size += len(piece)
                total += len(piece)
    if part:
        parts.append(part)
    if parts:
        yield parts


def located(part: list, frequent: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The stretches of one part with their documents and positions there."""
    sizes = np.array([len(piece) for _, _, piece in part])
    ends = np.cumsum(sizes)
    first, last, anchor, text = stretches(
        np.frombuffer(b"".join(piece for _, _, piece in part), "uint8"), ends, frequent, length
    )
    owner = np.searchsorted(ends, first, side="right")
    shift = np.array([start for _, start, _ in part]) - (ends - sizes)
    return {
        "anchor": anchor, "text": text, "doc": np.array([key for key, _, _ in part], "int64")[owner],
        "start": (first + shift[owner]).astype("int32"), "more": (last - first).astype("uint16"),
    }


def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup rows sorted by anchor into blocks of at least ``BLOCK`` bytes that part no anchor."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchors = rows["anchor"].to_numpy()
        sizes = np.cumsum([len(p) for p in rows["piece"]])
        turns = np.flatnonzero(np.diff(anchors)) + 1
        begin = 0
        for turn in turns:
            if sizes[turn - 1] - (sizes[begin - 1] if begin else 0) >= BLOCK:
                yield rows.iloc[begin:turn]
                begin = turn
        held = rows.iloc[begin:]
    if held is not None and len(held):
        yield held


def repeated_in_block(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """Intervals of strings that another place of the block holds earlier."""
    pieces = list(block["piece"])
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    order, number = shared_prefixes(np.frombuffer(bytes([END]).join(pieces) + bytes([END]), "uint8"), length)
    owner = np.searchsorted(ends, order, side="right")
    whole = ends[owner] - 1 - order >= length
    order, number, owner = order[whole], number[whole], owner[whole]
    docs = block["doc_id"].to_numpy()[owner]
    starts = block["start"].to_numpy()[owner] + order - (ends - sizes)[owner]
    rank = np.lexsort((starts, docs, number))
    docs, starts, number = docs[rank], starts[rank], number[rank]
    lead = np.flatnonzero(np.diff(number, prepend=-1))  # the earliest place of every string
    group = np.cumsum(np.diff(number, prepend=-1) != 0) - 1
    later = (docs != docs[lead][group]) | (starts != starts[lead][group])
    return _merged(docs[later], starts[later], starts[later] + length)


def remove_repeats(
    docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``spans`` (removed byte intervals) and ``kept`` (the remaining bytes).

    Texts are compared as UTF-8 bytes and never across documents; a null text is
    empty.  Ids order the documents and should be unique: rows of one id count as
    one document.  Rows with a null id stay whole and remove nothing elsewhere.
    Columns named ``spans`` and ``kept`` are replaced.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )
    found = repeated_intervals(texts, length).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_found")
    )

    @F.pandas_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def cleaned(values: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        from marquee.llm import substrings as own

        for texts_, founds in values:
            yield pd.DataFrame(
                [own.without(t, f) for t, f in zip(texts_, founds, strict=True)], columns=["spans", "kept"]
            )

    others = [c for c in docs.columns if c not in ("spans", "kept")]
    joined = docs.join(found, docs[doc_id].cast("long") == found["_doc"], "left")
    return joined.withColumn("_out", cleaned(docs[text], F.col("_found"))).select(
        *(docs[c] for c in others), "_out.spans", "_out.kept"
    )


def without(text: str | None, found) -> tuple[list, bytes]:
    """United intervals and the bytes outside of them."""
    data = (text or "").encode()
    spans: list[list[int]] = []
    for start, stop in sorted((f["start"], f["stop"]) for f in (found if found is not None else ())):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(stop, spans[-1][1])
        else:
            spans.append([start, stop])
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return [{"start": a, "stop": b} for a, b in spans], kept


def as_text(kept: Column) -> Column:
    """The text of remaining bytes, without characters that a removal has cut (or U+FFFD)."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))
