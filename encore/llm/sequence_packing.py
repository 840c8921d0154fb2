"""Packing documents into fixed-length training sequences by a configuration linear program.

A *configuration* is a set of piece lengths that fit one sequence together.
The linear program asks for the fewest sequences, spread over configurations,
that place every piece.  It only depends on the histogram of lengths, which has
at most one entry per length, so it is solved on the driver whatever the
corpus size: multiplicative weights raise the price of lengths that are served
too little, and a knapsack dynamic program finds the best configuration at the
current prices.  The fractional solution is rounded, what is left is placed
best-fit, and Spark assigns the pieces to the planned places.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import broadcast_vocabulary, load, packed
from encore.operators.ordinal import dense_ordinal
from encore.session import reliable_checkpoint

#: Rounds of multiplicative weights, and how fast a length's price falls as it is served.
ROUNDS, RATE = 100, 30.0
#: The share of its sequences that the program may fill; the others are left to best fit.
PROGRAM_SHARE = 0.9

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` tokens.

    Each document is its text's token ids and then ``end_id``.  Returns one row
    per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  All
    pieces of a cut document but the first are ``capacity`` long.

    A null text counts as empty and gives one piece of ``end_id``; repeated
    rows and null ids are kept.
    """
    content, version = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(content.value, version)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = [*tokenizer.ids(text), end_id]
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                out += [(doc, k, max(0, end - capacity) if k else 0,
                         min(end, capacity), packed(ids[max(0, end - capacity) if k else 0:end]))
                        for k, end in enumerate(ends)]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"]).astype(
                {"doc_id": "Int64"})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(cut, PIECES))


def best_configurations(prices: np.ndarray, lengths: np.ndarray, capacity: int, most: int) -> list[tuple[int, ...]]:
    """The ``most`` dearest multisets of ``lengths`` that fill ``capacity`` exactly, of one for each length in it.

    One knapsack table prices them all.  Lengths that no multiset fills up have none.
    """
    value = np.full(capacity + 1, -np.inf)
    value[0] = 0.0
    last = np.zeros(capacity + 1, dtype=np.int64)
    for size in range(int(lengths[0]), capacity + 1):
        usable = np.searchsorted(lengths, size, side="right")
        totals = value[size - lengths[:usable]] + prices[:usable]
        last[size] = best = int(np.argmax(totals))
        value[size] = totals[best]
    ends, totals = lengths[last].tolist(), value[capacity - lengths] + prices
    found = set()
    for i in np.argsort(-totals, kind="stable").tolist():
        if len(found) == most or totals[i] == -np.inf:
            break
        chosen, size = [int(lengths[i])], capacity - int(lengths[i])
        while size:
            chosen.append(ends[size])
            size -= ends[size]
        found.add(tuple(sorted(chosen)))
    return sorted(found)


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS
                   ) -> list[tuple[Counter, int]]:
    """Place ``histogram[length]`` pieces of each length: ``[(configuration, repeats), ...]``.

    The program's configurations come first, then those that place the rest best-fit.
    """
    left = dict(sorted(histogram.items()))
    plan = [(Counter({capacity: 1}), left.pop(capacity))] if capacity in left else []
    if left:
        lengths = np.array(list(left), dtype=np.int64)
        counts = np.array(list(left.values()), dtype=float)
        step = float(lengths @ counts) / capacity / rounds
        served = np.zeros(len(lengths))
        place = {int(length): i for i, length in enumerate(lengths)}
        uses: dict[tuple[int, ...], float] = defaultdict(float)
        for _ in range(rounds):
            # A length's weight falls with the share of its pieces already served.
            weights = np.exp(-RATE * (served - served.min()))
            # Enough configurations at once for all lengths to have their turn.
            found = best_configurations(weights / counts, lengths, capacity, -(-4 * len(lengths) // rounds))
            for config in found:
                uses[config] += step / len(found)
                for length in config:
                    served[place[length]] += step / len(found) / counts[place[length]]
        # Rounding: down first, then up, each as far as pieces are left.  The last sequences
        # stay for best fit, which needs pieces of all lengths to fill the gaps of others.
        ranked = sorted(uses.items(), key=lambda x: (-x[1], x[0]))
        open_sequences = int(PROGRAM_SHARE * step * rounds)
        for least in (0, 1):
            for config, used in ranked:
                if used < 1 and not least or not open_sequences:
                    break
                needs = Counter(config)
                repeats = min(max(least, int(PROGRAM_SHARE * used)), open_sequences,
                              *(left[length] // n for length, n in needs.items()))
                if repeats:
                    plan.append((needs, repeats))
                    open_sequences -= repeats
                    for length, n in needs.items():
                        left[length] -= n * repeats
    return plan + _best_fit(left, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Place the remaining pieces, longest first, each into the fullest sequence it fits.

    Sequences with equal contents are kept together and filled together, so
    the work follows the number of different lengths, not of pieces.
    """
    free: list[int] = []  # sorted free lengths that have open sequences
    open_at: dict[int, list[tuple[Counter, int]]] = {}

    def put(space: int, config: Counter, repeats: int) -> None:
        if space not in open_at:
            insort(free, space)
        open_at.setdefault(space, []).append((config, repeats))

    for length, count in sorted(left.items(), reverse=True):
        while count:
            at = bisect_right(free, length - 1)
            if at == len(free):
                each = capacity // length
                if count >= each:
                    put(capacity - each * length, Counter({length: each}), count // each)
                    count %= each
                else:
                    put(capacity - count * length, Counter({length: count}), 1)
                    count = 0
                continue
            space = free[at]
            config, repeats = open_at[space].pop()
            if not open_at[space]:
                del open_at[space]
                free.pop(at)
            each = min(space // length, count)
            filled = min(repeats, count // each)
            put(space - each * length, config + Counter({length: each}), filled)
            if repeats > filled:
                put(space, config, repeats - filled)
            count -= each * filled
    return [entry for entries in open_at.values() for entry in entries]


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, by its ``length`` column.

    Lengths must lie in 1 to ``capacity``.  Sequence ids are dense from 0, and
    the offsets in a sequence are gapless from 0.  ``pieces`` should be narrow:
    its rows are ordered by length, ties by the other columns.  An empty table
    gives an empty result.
    """
    pieces = reliable_checkpoint(pieces)
    # One row per length: at most ``capacity`` rows reach the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie in 1 to {capacity}")
    starts = dict(zip(sorted(histogram), np.cumsum([0, *(histogram[k] for k in sorted(histogram))]).tolist()))
    taken = dict(starts)
    runs, sequence = [], 0
    for config, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in sorted(config.items(), reverse=True):
            for _ in range(n):
                runs.append((taken[length], sequence, offset))
                taken[length] += repeats
                offset += length
        sequence += repeats
    # The plan's runs grow with the number of lengths and configurations, not of pieces.
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)
    plan = pieces.sparkSession.sparkContext.broadcast(table)
    ties = [F.col(c) for c in pieces.columns if c != "length"]
    ordered, _ = dense_ordinal(pieces, [F.col("length"), *ties], "_place")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        first, sequence_ids, offsets = plan.value.T
        for batch in batches:
            at = np.asarray(batch.column("_place"))
            run = np.searchsorted(first, at, side="right") - 1
            columns = {n: batch.column(n) for n in batch.schema.names if n != "_place"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": sequence_ids[run] + at - first[run], "offset": offsets[run]})

    return ordered.mapInArrow(place, schema)
