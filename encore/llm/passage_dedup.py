"""Removing passages that repeat across documents, found by MinHash banding.

Two kinds of units are compared.  Runs of ``RUN`` words, chosen by their hashes alone,
find every longer verbatim repeat, whatever its lines and punctuation.  Whole sentences
find edited copies too.  Equal units are grouped first.  Different sentences
that share a least hash of their five-word shingles meet in a band and are compared
with its head; members of a strict band that this leaves in different components are
compared with each other.  Links need an exact Jaccard similarity.  Of every connected
component the first document keeps its unit, and units removed next to each other form
a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.text_arrays import powers_up_to, text_slices
from encore.llm.words import WORD
from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint, scratch_tables

#: Words per shingle, and the similarity that makes two sentences copies.
WIDTH, SIMILARITY = 5, 0.8
#: Bands of one least hash each: copies at the threshold share one with 1 - (1 - 0.8) ** 4 = 99.8 %.
BANDS = 4
#: Strict bands: copies at the threshold share one with 1 - (1 - 0.8 ** 3) ** 8 = 99.7 %.
STRICT_BANDS, STRICT_ROWS = 8, 3
#: Members of a strict band that a task compares with as many others at a time.
BLOCK = 1000
#: Words of the shortest and the longest sentence compared, and of the shortest passage removed.
MIN_SENTENCE, MAX_SENTENCE, MIN_PASSAGE = 8, 256, 20
#: Words of a run, and how many neighbouring runs have at least one chosen among them: texts
#: that share RUN + WINDOW - 1 = 39 words in a row share a chosen run, and chosen runs leave no gap.
RUN, WINDOW = 20, 20
#: Removed units at most this many characters apart belong to one passage.
GAP = 80

MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
#: A number for every byte; capital letters have those of the small ones.
LETTERS = np.random.default_rng(11).integers(2 ** 64, size=256, dtype=np.uint64)
LETTERS[ord("A"): ord("Z") + 1] = LETTERS[ord("a"): ord("z") + 1]
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


class _Texts:
    """The words of several texts that stand one after another, with the hashes of any words in a row.

    ``start`` and ``end`` are the words' first and last places in ``content``, ``doc`` their
    texts' indexes, and ``first`` is the first word of each text.
    """

    def __init__(self, content: np.ndarray, ends: np.ndarray):
        powers, self.inverse = powers_up_to(len(content) + 1)
        inside = ~SPACES[content]
        border = np.zeros(len(content) + 1, bool)
        border[np.append(0, ends)] = True
        self.start = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
        self.end = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
        self.doc = np.searchsorted(ends, self.start, side="right")
        self.first = np.searchsorted(self.doc, np.arange(len(ends) + 1))
        letters = np.append(np.uint64(0), np.cumsum(LETTERS[content] * powers[:len(content)]))
        words = (letters[self.end] - letters[self.start]) * self.inverse[self.start]
        words ^= words >> np.uint64(32)
        self.words = words * MIXERS[2]
        self.sums = np.append(np.uint64(0), np.cumsum(self.words * powers[:len(words)]))
        # A sentence ends with its line or with a full stop, question or exclamation mark.
        lines = np.append(0, np.cumsum(content == ord("\n")))
        following = np.append(self.start[1:], len(content))
        self.closing = np.isin(content[self.end - 1], [ord(c) for c in ".!?"]) | (lines[following] > lines[self.end])
        self.closing[self.first[1:][self.first[1:] > self.first[:-1]] - 1] = True

    def hashes(self, at: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """The hash of the ``n`` words from each of ``at`` on."""
        return (self.sums[at + n] - self.sums[at]) * self.inverse[at]

    def sentences(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and lengths of all sentences of at least ``MIN_SENTENCE`` words.

        Longer ones than ``MAX_SENTENCE`` are parted after words that their hashes choose,
        so that copies are parted alike, and where that leaves too long a part, by count.
        """
        closing = self.closing
        for chosen in (self.words >> np.uint64(40) & np.uint64(63) == 0, None):
            ends = np.flatnonzero(closing) + 1
            begins = np.append(0, ends[:-1])
            long = ends - begins > MAX_SENTENCE
            if not long.any():
                break
            place = np.arange(len(closing)) - np.repeat(begins, ends - begins)
            cut = chosen if chosen is not None else place % MAX_SENTENCE == MAX_SENTENCE - 1
            closing = closing | np.repeat(long, ends - begins) & cut
        ends = np.flatnonzero(closing) + 1
        n = np.diff(ends, prepend=0)
        return (ends - n)[n >= MIN_SENTENCE], n[n >= MIN_SENTENCE]

    def band_keys(self, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The least mixed shingle hash of each sentence, for each band."""
        if not len(at):
            return np.zeros((BANDS, 0), np.int64)
        shingles = self.hashes(np.arange(len(self.words) - WIDTH + 1), WIDTH)
        # Between a sentence's last shingle and the next sentence's first stand some of neither.
        edges = np.stack([at, at + n - WIDTH + 1], axis=1).ravel()
        mixed = np.append(shingles, shingles[-1])[:, None] * MIXERS[:BANDS]
        return (np.minimum.reduceat(mixed, edges)[::2] >> np.uint64(1)).astype(np.int64).T

    def runs(self) -> np.ndarray:
        """The first words of the runs with the least hash of ``WINDOW`` neighbours in one text."""
        count = len(self.words) - RUN - WINDOW + 2
        if count < 1:
            return np.zeros(0, np.int64)
        least = hashes = self.hashes(np.arange(len(self.words) - RUN + 1), RUN)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        whole = self.doc[:count] == self.doc[RUN + WINDOW - 2:]
        new = np.flatnonzero(whole & np.append(True, (least[1:] != least[:-1]) | ~whole[:-1]))
        return np.unique(new + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[new].argmin(axis=1))


def _read(docs: DataFrame, cut: Callable[[_Texts], dict[str, np.ndarray]], schema: str, places: bool = False) -> DataFrame:
    """The columns that ``cut`` finds in the texts of ``docs (doc, text_key, text)``, beside each row's ``doc``.

    ``at`` and ``words`` among them place each row by its words.  With ``places`` these become
    ``text_key``, the characters ``start`` to ``end``, and ``at`` within the text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, content, ends in text_slices(batch.column("text")):
                texts = _Texts(content, ends)
                found = cut(texts)
                at, n = found.pop("at"), found.pop("words")
                doc = texts.doc[at]
                row = pa.array(doc + begin)
                columns = {"doc": batch.column("doc").take(row)}
                if places:
                    characters = np.append(0, np.cumsum(content & 0xC0 != 0x80))
                    before = characters[np.append(0, ends)[doc]]
                    columns |= {"text_key": batch.column("text_key").take(row),
                                "start": (characters[texts.start[at]] - before).astype(np.int32),
                                "end": (characters[texts.end[at + n - 1]] - before).astype(np.int32),
                                "at": (at - texts.first[doc]).astype(np.int32), "words": n.astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns | found)

    return docs.mapInArrow(read, "doc long, " + places * "text_key long, start int, end int, at int, words int, " + schema)


def _sentences(texts: _Texts) -> dict[str, np.ndarray]:
    at, n = texts.sentences()
    return {"at": at, "words": n, "unit": texts.hashes(at, n).view(np.int64),
            **{f"band{i}": keys for i, keys in enumerate(texts.band_keys(at, n))}}


def _runs(texts: _Texts) -> dict[str, np.ndarray]:
    at = texts.runs()
    return {"at": at, "words": np.full(len(at), RUN), "unit": texts.hashes(at, RUN).view(np.int64)}


def _all_units(texts: _Texts) -> dict[str, np.ndarray]:
    at, n = texts.sentences()
    runs = texts.runs()
    at, n = np.append(at, runs), np.append(n, np.full(len(runs), RUN))
    return {"at": at, "words": n, "unit": texts.hashes(at, n).view(np.int64)}


def _shingle_sets(docs: DataFrame, units: DataFrame) -> DataFrame:
    """``(unit, shingles)`` of the sentences in ``units (unit, first)``, read from the documents ``first`` again."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("units")
            for begin, content, ends in text_slices(batch.column("text")):
                texts = _Texts(content, ends)
                at, n = texts.sentences()
                units = texts.hashes(at, n).view(np.int64)
                asked = np.isin(units, wanted[begin: begin + len(ends)].flatten().to_numpy())
                at, n, units = at[asked], n[asked], units[asked]
                yield pa.RecordBatch.from_pydict({"unit": units, "shingles": pa.array(
                    [texts.hashes(np.arange(a, a + m - WIDTH + 1), WIDTH).tobytes() for a, m in zip(at, n)], pa.binary())})

    lists = units.groupBy(F.col("first").alias("doc")).agg(F.collect_list("unit").alias("units"))
    content = docs.join(lists, "doc").select("text", "units").mapInArrow(cut, "unit long, shingles binary")
    # A document may repeat a sentence.
    return reliable_checkpoint(content.groupBy("unit").agg(F.max("shingles").alias("shingles")))


def _similar(pairs: DataFrame, content: DataFrame) -> DataFrame:
    """The ``pairs (a, b)`` of sentence hashes whose shingle sets are at least ``SIMILARITY`` alike."""
    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = ((set(memoryview(x).cast("Q")), set(memoryview(y).cast("Q"))) for x, y in zip(a, b))
        return pd.Series([len(x & y) / len(x | y) for x, y in sets], dtype=float)

    side = lambda name: content.select(F.col("unit").alias(name), F.col("shingles").alias(f"s{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(jaccard("sa", "sb") >= SIMILARITY).select("a", "b"))


def _strict_keys(content: DataFrame) -> DataFrame:
    """``(unit, key)`` for ``STRICT_BANDS`` bands of ``STRICT_ROWS`` least hashes each."""
    mixers = np.random.default_rng(1).integers(2 ** 62, size=STRICT_BANDS * STRICT_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least = [(np.frombuffer(s, dtype=np.uint64)[:, None] * mixers).min(axis=0).reshape(STRICT_BANDS, STRICT_ROWS)
                     for s in batch["shingles"]]
            yield pd.DataFrame([(unit, xxhash.xxh64_intdigest(row.tobytes(), band) - 2 ** 63)
                                for unit, rows in zip(batch["unit"], least) for band, row in enumerate(rows)],
                               columns=["unit", "key"])

    return content.mapInPandas(keys, "unit long, key long")


def _joining_links(cells: Iterator) -> Iterator:
    """Links ``(a, b)`` between components that have similar members in one cell.

    A cell's links form a forest, so they are fewer than its members.
    """
    for batch in cells:
        links = []
        for components, asks, shingles in zip(*(batch.column(c) for c in ("components", "asks", "shingles"))):
            components, asks = np.array(components.as_py()), np.array(asks.as_py())
            sets = [np.unique(np.frombuffer(x.as_buffer(), dtype=np.uint64)) for x in shingles.values]
            sizes = np.array([len(x) for x in sets])
            _, codes = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(codes, kind="stable")
            holders = np.repeat(np.arange(len(sets)), sizes)[order]
            begins = np.searchsorted(codes[order], np.arange(codes.max() + 2))
            ends = np.cumsum(sizes)
            root = components.copy()
            for i in np.flatnonzero(asks):
                own = codes[ends[i] - sizes[i]: ends[i]]
                common = np.bincount(np.concatenate([holders[begins[c]: begins[c + 1]] for c in own]), minlength=len(sets))
                alike = common >= SIMILARITY * (sizes + sizes[i] - common)
                for other in np.unique(root[alike & (root != root[i])]).tolist():
                    links.append((int(root[i]), other))
                    root[root == other] = root[i]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between(strict: DataFrame, found: DataFrame, content: DataFrame) -> DataFrame:
    """Links between components of ``found (unit, component)`` that have similar members in a band of ``strict``.

    Of two members in different components, one at least is outside the band's largest
    component.  So only those are compared with all members, in cells of ``BLOCK`` by ``BLOCK``.
    """
    members = reliable_checkpoint(strict.join(found, "unit", "left").withColumn("component", F.coalesce("component", "unit")))
    bands = (members.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max_by("component", "n").alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
             # Of two members one is the head, with which the other was compared.
             .where("most < n and n > 2"))
    bands = reliable_checkpoint(bands.select("key", "largest", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
                                             F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("ask_blocks")))
    open_members = lookup_join(members, bands, "key", hot=hot_keys(bands, "key", "n"))
    block = lambda n: F.pmod(F.xxhash64("unit", "key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = open_members.select("key", "unit", "component", F.lit(False).alias("ask"),
                                block("blocks").alias("block"), every("ask_blocks").alias("ask_block"))
    asking = open_members.where("component != largest").select(
        "key", "unit", "component", F.lit(True).alias("ask"), every("blocks").alias("block"),
        block("ask_blocks").alias("ask_block"))
    cells = (asked.union(asking).join(content, "unit").groupBy("key", "block", "ask_block").agg(
        F.collect_list("component").alias("components"), F.collect_list("ask").alias("asks"),
        F.collect_list("shingles").alias("shingles")))
    return cells.mapInArrow(_joining_links, "a long, b long").distinct()


def near_sentences(units: DataFrame, docs: DataFrame) -> DataFrame:
    """``(unit, component)`` for the sentences of ``units`` that have a similar, different one.

    A loose band brings together all sentences that may be similar; only these
    are read again.  Within a loose band, and within strict bands that only very
    similar sentences share, each is compared with one member, the band's head.
    This links most copies at the cost of one comparison each.  Members of a strict
    band that are still in different components are then compared with each other.
    """
    bands = units.select("unit", F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col(f"band{i}").alias("key"))
                                                     for i in range(BANDS)])).alias("b")).select("unit", "b.*")
    full = reliable_checkpoint(bands.groupBy("band", "key").agg(
        F.min("unit").alias("first"), F.max("unit").alias("last"), F.count("*").alias("n")).where("first < last"))
    members = reliable_checkpoint(lookup_join(bands, full.select("band", "key", "first"), ["band", "key"],
                                              hot=hot_keys(full, ["band", "key"], "n")).select("unit", "first"))
    content = _shingle_sets(docs, units.select("unit", "first").join(members.select("unit").distinct(), "unit"))
    strict = reliable_checkpoint(_strict_keys(content))
    # Ordered by a hash with the key, the members of several bands have a different head in each.
    heads = strict.groupBy("key").agg(F.min_by("unit", F.xxhash64("unit", "key")).alias("first"),
                                      F.count("*").alias("n")).where("n > 1")
    heads = reliable_checkpoint(heads)
    close = reliable_checkpoint(lookup_join(strict, heads.select("key", "first"), "key", hot=hot_keys(heads, "key", "n")))
    pairs = (members.union(close.select("unit", "first")).where("unit != first")
             .select(F.least("first", "unit").alias("a"), F.greatest("first", "unit").alias("b")).distinct())
    found = connected_components(_similar(pairs, content)).withColumnRenamed("node", "unit")
    links = reliable_checkpoint(_links_between(close.select("unit", "key"), found, content))
    if links.isEmpty():
        return found
    return connected_components(found.select(F.col("unit").alias("a"), F.col("component").alias("b")).union(links)
                                ).withColumnRenamed("node", "unit")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``MIN_PASSAGE`` words that an earlier document holds too.

    Returns ``(id, text_key, start, end, n_words, first_id, cluster_id)``: the
    characters ``start`` to ``end`` of the text repeat; ``first_id`` is the
    smallest id that keeps a unit from its beginning, and ``cluster_id`` names
    the component of that unit.

    Null and empty texts have no passages.  Rows with one id count as one
    document; rows without an id come last, and keep only what no other has.
    """
    last = 2 ** 63 - 1
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("doc"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).cast("binary").alias("text")).where("text is not null")
    held = [F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n")]
    bands = [f"band{i}" for i in range(BANDS)]
    with scratch_tables(docs.sparkSession, "passages") as keep:
        # Most runs are found once, and go at once.
        runs = keep(_read(docs, _runs, "unit long").groupBy("unit").agg(*held).where("first < last"))
        sentences = keep(_read(docs, _sentences, "unit long, " + ", ".join(f"{b} long" for b in bands))
                         .groupBy("unit").agg(*held, *[F.min(b).alias(b) for b in bands]))
        near = near_sentences(sentences, docs)
        classes = (sentences.drop(*bands).join(near, "unit", "left").unionByName(runs, allowMissingColumns=True)
                   .withColumn("component", F.coalesce("component", "unit")))
        several = (classes.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                   .where("first < last").drop("last"))
        repeated = keep(classes.select("unit", "component", "n").join(several, "component")
                        .groupBy("unit").agg(F.min_by("component", "first").alias("component"), F.min("first").alias("first"),
                                             F.sum("n").alias("n")))
        spans = (lookup_join(_read(docs, _all_units, "unit long", places=True),
                             repeated.select("unit", "component", "first").hint("shuffle_hash"), "unit",
                             hot=hot_keys(repeated, "unit", "n")).where("doc != first"))
        # One row per document; its list is no longer than its text.
        lists = spans.groupBy("doc", "text_key").agg(F.collect_set(
            F.struct("start", "end", "at", "words", "first", "component")).alias("s"))
        return reliable_checkpoint(
            lists.mapInArrow(_passages, "doc long, text_key long, start int, end int, n_words long, first_id long, cluster_id long")
            .where(F.col("n_words") >= MIN_PASSAGE)
            .select(F.when(F.col("doc") < last, F.col("doc")).alias(id_col), "text_key", "start", "end", "n_words",
                    "first_id", "cluster_id"))


def _passages(batches: Iterator) -> Iterator:
    """Join the units ``s`` of each text to passages; words that units share count once."""
    names = ["doc", "text_key", "start", "end", "n_words", "first_id", "cluster_id"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        out = []
        for doc, key, units in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "s"))):
            end, upto = None, 0
            for x in sorted(units, key=lambda x: x["start"]):
                holder = x["first"], x["start"] - x["end"], x["component"]
                if end is None or x["start"] - end > GAP:
                    out.append([doc, key, x["start"], 0, 0, None, None])
                    end, opening, least = 0, x["end"], holder
                # An earlier document may hold the first unit's words within another unit.
                if x["start"] < opening:
                    least = min(least, holder)
                    out[-1][5:] = least[0], least[2]
                end = out[-1][3] = max(end, x["end"])
                out[-1][4] += max(0, x["at"] + x["words"] - max(x["at"], upto))
                upto = max(upto, x["at"] + x["words"])
        columns = zip(*out) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of ``repeated_passages``; a document left without a word goes.

    All columns come back as they were, whatever their names.
    """
    spans = (repeated_passages(docs, id_col, text_col).groupBy(F.col(id_col).alias("doc"), "text_key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut")))
    own, cut = (lambda name: F.col(f"d.`{name}`")), F.col("s.cut")
    text = own(text_col)
    before = lambda i: F.when(i == 0, 0).otherwise(F.get(cut, i - 1)["end"])
    kept = F.concat(
        F.array_join(F.transform(cut, lambda x, i: F.substring(text, before(i) + 1, x["start"] - before(i))), ""),
        F.substring(text, F.element_at(cut, -1)["end"] + 1, F.length(text)))
    joined = docs.alias("d").join(spans.alias("s"), own(id_col).cast("long").eqNullSafe(F.col("s.doc"))
                                  & (F.xxhash64(text) == F.col("s.text_key")), "left")
    return joined.where(cut.isNull() | kept.rlike(WORD)).select(*[
        F.when(cut.isNotNull(), kept).otherwise(text).alias(c) if c == text_col else own(c).alias(c) for c in docs.columns])
