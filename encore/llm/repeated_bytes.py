"""Removing byte strings that an earlier document holds too, found with suffix arrays.

Any ``LEAST`` bytes in a row are a *window*.  A window's *anchor* is the least hash of
the ``ANCHOR``-byte strings in it, so equal windows have equal anchors wherever they
stand, and neighbouring windows mostly share one: together they form a *segment*.
Anchors found only once are dropped.  The different segments of each anchor left
meet in one task, which builds an enhanced suffix array of them.  A stack scan over the
common prefixes gives the tree of maximal repeats, each with all its occurrences, and
an occurrence is covered if the repeat also stands in a document with a smaller id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import powers_up_to, text_slices
from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint, scratch_tables

#: Bytes of the shortest repeat, and of the strings that serve as anchors.
LEAST, ANCHOR = 50, 20
#: Windows of a segment at most; longer runs with one anchor, as in "aaaa...", are cut.
SEGMENT_WINDOWS = 256
#: Bytes of segments that share a suffix array.
BLOCK = 1 << 20
#: Anchors are worked through in so many turns by their hashes, each with its share of the disk space.
TURNS = 2
#: Anchors with more different segments than this are compared by single windows instead.
MANY_SEGMENTS = 10_000

LAST_ID = 2 ** 63 - 1
BYTE_CODES, OTHER_CODES = np.random.default_rng(7).integers(2 ** 64, size=(2, 256), dtype=np.uint64)

def segments(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of several documents that stand one after another in ``text``.

    Returns arrays ``(anchor, hash, start, size)``; every window of a document is in
    exactly one segment.
    """
    count = len(text) - LEAST + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers, inverse = powers_up_to(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * powers[:len(text)], out=sums[1:])
    least = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(text) - ANCHOR + 1]
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    # The least of a window's anchors, from the least of twice as many at every step.
    width, wanted = 1, LEAST - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Windows that begin in the last bytes of a document would reach into the next.
    crossing = np.zeros(len(text) + 1, np.int32)
    begins = np.concatenate([[0], ends[:-1]])
    np.add.at(crossing, np.maximum(begins, ends - LEAST + 1), 1)
    np.add.at(crossing, ends, -1)
    valid = np.cumsum(crossing)[:count] == 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    start = np.flatnonzero(new)
    stop = np.flatnonzero(valid & ~np.append(valid[1:] & ~new[1:], False)) + 1
    if len(start) and (pieces := -(-(stop - start) // SEGMENT_WINDOWS)).max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + nth * SEGMENT_WINDOWS
        stop = np.minimum(np.repeat(stop, pieces), start + SEGMENT_WINDOWS)
    end = stop + LEAST - 1
    return least[start], (sums[end] - sums[start]) * inverse[start], start, end - start


def _anchored(docs: DataFrame, turn: int, places: bool) -> DataFrame:
    """The anchor of every segment of a turn in ``docs (doc, text_key, text)``, and its hash and place if asked for."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, content, ends in text_slices(batch.column("text")):
                found = segments(content, ends)
                now = found[0] % np.uint64(TURNS) == turn
                anchor, unit, start, size = (column[now] for column in found)
                if not places:
                    yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64)})
                    continue
                doc = np.searchsorted(ends, start, side="right")
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor.view(np.int64), "unit": unit.view(np.int64),
                    "doc": batch.column("doc").take(pa.array(doc + begin)),
                    "text_key": batch.column("text_key").take(pa.array(doc + begin)),
                    "start": (start - np.append(0, ends)[doc]).astype(np.int32), "size": size.astype(np.int32)})

    return docs.mapInArrow(cut, "anchor long" + places * ", unit long, doc long, text_key long, start int, size int")


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def window_classes(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for the ``LEAST`` bytes from each of ``places`` on; equal windows have equal numbers."""
    powers, inverse = powers_up_to(len(text) + 1)
    hashes = []
    for codes in (BYTE_CODES, OTHER_CODES):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[text] * powers[:len(text)])])
        hashes.append((sums[places + LEAST] - sums[places]) * inverse[places])
    # Two hashes of 64 bits tell all windows apart.
    order = np.lexsort(hashes)
    new = (hashes[0][order[1:]] != hashes[0][order[:-1]]) | (hashes[1][order[1:]] != hashes[1][order[:-1]])
    classes = np.empty(len(places), np.int64)
    classes[order] = np.concatenate([[0], np.cumsum(new)])
    return classes


def suffix_array(symbols: np.ndarray, left: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that begin at ``starts`` in several runs of numbers, by prefix doubling.

    ``left`` is how many numbers remain in the run from each place on.  Returns the
    starts in order, and how many numbers each has in common with the one before.
    """
    levels, width = [_ranks(symbols)], 1
    while width < left.max() and levels[-1].max() + 1 < len(symbols):
        ranks = levels[-1]
        later = np.zeros(len(ranks), np.int64)
        inside = np.flatnonzero(left > width)
        later[inside] = ranks[inside + width] + 1
        levels.append(_ranks(ranks * (len(ranks) + 1) + later))
        width *= 2
    order = starts[np.argsort(levels[-1][starts], kind="stable")]
    a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
    for level in reversed(range(len(levels))):
        width = 1 << level
        reach = np.flatnonzero(np.minimum(left[a], left[b]) - common >= width)
        same = levels[level][a[reach] + common[reach]] == levels[level][b[reach] + common[reach]]
        common[reach[same]] += width
    return order, np.concatenate([[0], common])


def common_prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes, children first, as ``(first, last, length)``.

    The suffixes ``first`` to ``last`` are all that begin with the same ``length`` numbers.
    """
    stack = [(0, 0)]
    for i, length in enumerate([*common[1:], 0], 1):
        first = i - 1
        while stack[-1][0] > length:
            deeper, first = stack.pop()
            yield first, i - 1, deeper
        if stack[-1][0] < length:
            stack.append((length, first))


def _differ(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each group has different values."""
    low, high = np.full(groups.max() + 1, LAST_ID), np.full(groups.max() + 1, -LAST_ID - 1)
    np.minimum.at(low, groups, values)
    np.maximum.at(high, groups, values)
    return low < high


def covered_spans(text: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the segments in ``text`` share with segments of smaller owners.

    Returns arrays ``(segment, start, end)`` of places within segments, in order.
    """
    begins = np.concatenate([[0], ends[:-1]])
    segment = np.repeat(np.arange(len(ends)), ends - begins)
    windows = np.flatnonzero(np.arange(len(text)) + LEAST <= ends[segment])
    classes = window_classes(text, windows)
    owner = owners[segment[windows]]
    # Windows that only one owner has are no repeats; they part the others into runs.
    shared = _differ(classes, owner)[classes]
    windows, classes, owner = windows[shared], classes[shared], owner[shared]
    empty = np.zeros(0, np.int64)
    if not len(windows):
        return empty, empty, empty
    joined = (np.diff(windows) == 1) & (np.diff(segment[windows]) == 0)
    run_ends = np.append(np.flatnonzero(~joined), len(windows) - 1)
    left = run_ends[np.searchsorted(run_ends, np.arange(len(windows)))] - np.arange(len(windows)) + 1
    # What stands left of each window; the first of a run has nothing in common with others.
    before = np.where(np.append(False, joined), np.roll(classes, 1), -1 - np.arange(len(windows)))
    # With one byte left of all its occurrences, a repeat is part of a longer one.
    order, common = suffix_array(classes, left, np.flatnonzero(_differ(classes, before)[classes]))
    changes = np.concatenate([[0], np.cumsum(np.diff(before[order]) != 0)]).tolist()
    held, places = owner[order].tolist(), windows[order].tolist()
    found, waiting, seen = [], [], 0
    for first, last, length in common_prefix_intervals(common.tolist()):
        waiting.extend(range(seen, last + 1))
        seen = max(seen, last + 1)
        cut = bisect_left(waiting, first)
        inside = waiting[cut:]
        least = min(held[i] for i in inside)
        if changes[last] > changes[first]:
            found += [(places[i], length) for i in inside if held[i] > least]
        # Shorter repeats matter only where this one has no smaller owner.
        waiting[cut:] = [i for i in inside if held[i] == least]
    start, length = np.array(found, dtype=np.int64).reshape(-1, 2).T
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length + LEAST - 1, -1)
    inside = np.cumsum(depth)[:-1] > 0
    edge = np.zeros(len(text), bool)
    edge[begins] = True
    first = np.flatnonzero(inside & (edge | ~np.append(False, inside[:-1])))
    last = np.flatnonzero(inside & np.append(edge[1:] | ~inside[1:], True)) + 1
    return segment[first], first - begins[segment[first]], last - begins[segment[first]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare segments ``(anchor, place, first, content)`` that come sorted by anchor, some anchors at a time."""
    def compared(rows: list[tuple]) -> pa.RecordBatch:
        _, places, owners, contents = zip(*rows)
        segment, start, end = covered_spans(np.frombuffer(b"".join(contents), np.uint8),
                                            np.cumsum([len(c) for c in contents]), np.array(owners))
        return pa.RecordBatch.from_pydict({"place": np.array(places, np.int64)[segment],
                                           "from": start.astype(np.int32), "to": end.astype(np.int32)})

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "place", "first", "content"))):
            if size >= BLOCK and row[0] != rows[-1][0]:
                yield compared(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield compared(rows)


def _compare_windows(content: DataFrame) -> DataFrame:
    """As ``_compare``, for anchors with any number of segments: every window is grouped by itself."""
    windows = reliable_checkpoint(content.select("place", "first", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.length("content") - LEAST),
        lambda i: F.substring("content", i + 1, F.lit(LEAST)))).alias("from", "window")))
    least = reliable_checkpoint(windows.groupBy("window").agg(
        F.min("first").alias("least"), F.max("first").alias("most"), F.count("*").alias("n")).where("least < most"))
    return lookup_join(windows, least.select("window", "least"), "window", hot=hot_keys(least, "window", "n")).where(
        "first > least").select("place", "from", (F.col("from") + LEAST).alias("to"))


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(anchor, place, first, units, content)`` for the segments ``wanted``, read from their documents."""
    lists = wanted.groupBy("doc", "text_key").agg(F.collect_list(F.struct(
        "anchor", "place", "first", "units", "start", "size")).alias("s"))
    # Repeated rows would repeat their segments.
    return (docs.join(lists, ["doc", "text_key"]).select("text", F.explode("s").alias("s"))
            .select("s.anchor", "s.place", "s.first", "s.units",
                    F.substring("text", F.col("s.start") + 1, F.col("s.size")).alias("content"))
            .dropDuplicates(["place"]))


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   many_segments: int = MANY_SEGMENTS) -> DataFrame:
    """The bytes of each text that stand in ``LEAST``-byte strings of documents with smaller ids too.

    Returns ``(doc, text_key, spans)`` for texts that have any: ``doc`` is the id, or
    ``LAST_ID`` without one, ``text_key`` the text's ``xxhash64``, and ``spans`` an array
    of ``start * 2 ** 32 + end`` in UTF-8 bytes, which may overlap.

    Null and shorter texts repeat nothing.  Rows with one id count as one document,
    and rows without an id come after all others.
    """
    docs = _keyed(docs, id_col, text_col).where(F.length("text") >= LEAST)
    with scratch_tables(docs.sparkSession, "repeated-bytes") as keep:
        shared = reduce(DataFrame.union, [keep(_shared_segments(docs, turn, keep)) for turn in range(TURNS)])
        # Equal segments are one unit, held first by the document with the least id.
        units = keep(shared.groupBy("anchor", "unit").agg(
            F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("place").alias("place"), F.count("*").alias("n")))
        several = units.groupBy("anchor").agg(
            F.count("*").alias("units"), F.min("first").alias("low"), F.max("first").alias("high")
        ).where("units > 1 and low < high").select("anchor", "units")
        wanted = keep(shared.select("place", "doc", "text_key", "start", "size").join(
            units.join(several, "anchor").select("anchor", "first", "place", "units"), "place"))
        contents = keep(_contents(docs, wanted))
        parts = (contents.where(F.col("units") <= many_segments).drop("units").repartition("anchor")
                 .sortWithinPartitions("anchor").mapInArrow(_compare, "place long, from int, to int"))
        many = contents.where(F.col("units") > many_segments)
        if not many.isEmpty():
            parts = parts.union(_compare_windows(many))
        # The first holder of a unit loses what smaller documents have of it, later holders all of it.
        span = lambda start, end: F.shiftleft(start.cast("long"), 32) + end
        own = parts.groupBy("place").agg(F.collect_list(span(F.col("from"), F.col("to"))).alias("own"))
        held = keep(units.join(own, "place", "left").where("first < last or own is not null"))
        spans = (lookup_join(shared.drop("place"), held.select("anchor", "unit", "first", "own"), ["anchor", "unit"],
                             hot=hot_keys(held, ["anchor", "unit"], "n"))
                 .select("doc", "text_key", "start", F.explode(F.when(
                     F.col("doc") > F.col("first"), F.array(F.col("size").cast("long"))).otherwise(F.col("own"))).alias("span")))
        # One row per document; its list is no longer than its text.
        return reliable_checkpoint(spans.groupBy("doc", "text_key").agg(
            F.collect_list(F.col("span") + span(F.col("start"), F.col("start"))).alias("spans")))


def _shared_segments(docs: DataFrame, turn: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The segments of a turn whose anchors are found more than once, each with a ``place`` of its own."""
    counts = keep(_anchored(docs, turn, False).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    # Few anchors are left, so a hash join saves sorting all segments.
    again = counts.select("anchor", F.lit(turn).alias("turn")).hint("shuffle_hash")
    return (lookup_join(_anchored(docs, turn, True), again, "anchor", hot=hot_keys(counts, "anchor", "n"))
            .withColumn("place", F.monotonically_increasing_id() * TURNS + F.col("turn")).drop("turn"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.xxhash64(text_col).alias("text_key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _runs(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs that the spans cover together."""
    starts, ends = np.divmod(np.sort(spans), 2 ** 32)
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Every row's text without the bytes of ``repeated_bytes``, one row for each row of ``docs``.

    Returns ``(id, n_bytes, n_removed, n_spans, kept)``; ``n_spans`` counts the runs
    of removed bytes, and ``kept`` is binary, since a cut may part a character.  A null
    text counts as empty, and other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                starts, ends = _runs(spans.values.to_numpy()) if spans.is_valid else ([], [])
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                out.append((len(text), len(text) - len(kept), len(starts), kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, zip(*out))] if out else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_bytes(docs, id_col, text_col, **limits)
    out = _keyed(docs, id_col, text_col).join(spans, ["doc", "text_key"], "left").select("doc", "text", "spans").mapInArrow(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("doc") < LAST_ID, F.col("doc")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
