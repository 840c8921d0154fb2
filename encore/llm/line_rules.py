"""Quality rules on lines that recur across the documents of a host.

Menus, licence notes and other boilerplate stand as the same line in many
otherwise different documents of one host.  Lines are normalised and hashed,
the different documents that hold a line are counted per host, lines above the
limits are removed, and a document that loses most of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import WORD, words
from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint

#: A line is removed if at least this many different documents of its host hold it ...
MIN_DOCUMENTS = 20
#: ... and these are at least this share of all its documents.  In a group of near copies
#: every line recurs, but the documents hardly differ.
MIN_DIFFERENT = 0.6
#: Documents count as one if so many least hashes of their three-word windows all agree.  Those
#: with a share ``s`` of windows in common agree with about ``s ** 8``: near copies with 95 %
#: mostly do, while documents of 85 % boilerplate mostly don't.
SKETCH = 8
#: A document is depleted if less than this share of its words remains.
MIN_SHARE_LEFT = 0.3
SYMBOLS = r"[#*$%&|<>]"


def _normal_hash(line: Column) -> Column:
    """The hash of a line in lower case, with digits and white space reduced to one space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " ")))


def _word_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _profile(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts, line hashes and a sketch of each document, from one pass over the texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    window = F.transform(F.sequence(F.lit(0), F.size("_w") - 3), lambda i: F.struct(
        F.xxhash64(*[F.get("_w", i + k) for k in range(3)]).alias("h"), i.alias("i")))

    def repeats_neighbour(x: Column, i: Column) -> Column:
        return ((i > 0) & (x["h"] == F.get("_s", i - 1)["h"])) | (
            (i < F.size("_s") - 1) & (x["h"] == F.get("_s", i + 1)["h"]))

    # Sorted by hash, equal windows stand together; their positions tell the words they cover.
    repeated = F.sort_array(F.transform(F.filter("_s", repeats_neighbour), lambda x: x["i"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct((seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n"),
                                 (i + 3).alias("end")),
        lambda seen: seen["n"])
    return (docs.select(F.col(id_col).alias("_id"), F.col(host_col).alias("_host"), text.alias("_t"),
                        words(F.col(text_col)).alias("_w"), _word_lines(text).alias("_l"))
            .withColumn("_s", F.when(F.size("_w") >= 3, F.array_sort(window)))
            .select(
                "_id", "_host", F.md5("_t").alias("_text"), F.size("_w").cast("long").alias("n_words"),
                F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
                F.regexp_count("_t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                F.when(F.size("_w") < 3, F.xxhash64("_t")).otherwise(
                    F.xxhash64(F.transform(F.slice("_s", 1, SKETCH), lambda x: x["h"]))).alias("_sketch"),
                F.transform("_l", lambda line: F.struct(
                    _normal_hash(line).alias("line"),
                    F.regexp_count(line, F.lit(WORD)).alias("words"))).alias("_lines")))


def line_frequency_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         host_col: str = "source", min_documents: int = MIN_DOCUMENTS,
                         min_different: float = MIN_DIFFERENT,
                         min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """Judge every row of ``docs`` by its text statistics and its host's recurring lines.

    Returns ``(id, host, text_md5, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_removed_words, removed_lines, base_failed, kept)``.
    ``removed_lines`` holds the hashes of the lines to remove.  ``base_failed``:
    fewer than 50 words, or over half of them in three-word windows that repeat.
    A document is kept if that is false and enough words remain.

    A null text counts as empty and fails.  Documents of a null host form a host.
    Copies of one text count as one document, so repeated rows change no verdict.
    An empty table gives an empty result.
    """
    rows = reliable_checkpoint(_profile(docs, id_col, text_col, host_col)
                               .withColumn("_host", F.coalesce(F.concat(F.lit("="), "_host"), F.lit("null"))))
    contents = rows.dropDuplicates(["_host", "_text"])
    lines = contents.select("_host", "_text", "_sketch", F.explode("_lines").alias("l")).select(
        "_host", "_text", "_sketch", "l.line", "l.words")
    held = lines.groupBy("_host", "line", "_sketch").agg(F.count_distinct("_text").alias("n"))
    held = held.groupBy("_host", "line").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    frequent = reliable_checkpoint(held.where(
        (F.col("different") >= min_documents) & (F.col("different") >= min_different * F.col("n"))))
    removed = (lookup_join(lines.drop("_sketch"), frequent.select("_host", "line", F.lit(True).alias("_removed")),
                           ["_host", "line"], hot=hot_keys(frequent, ["_host", "line"], "n"))
               .groupBy("_host", "_text").agg(F.sum("words").cast("long").alias("n_removed_words"),
                                              F.collect_set("line").alias("removed_lines")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (rows.join(removed, ["_host", "_text"], "left")
            .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
            .select(F.col("_id").alias(id_col),
                    F.when(F.col("_host") != "null", F.expr("substring(_host, 2)")).alias(host_col),
                    F.col("_text").alias("text_md5"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "n_removed_words",
                    F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
                    base_failed.alias("base_failed"),
                    (~base_failed & (left >= min_share_left * F.col("n_words"))).alias("kept")))


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     host_col: str = "source", **limits) -> DataFrame:
    """The kept documents with their original columns, without the removed lines in their texts.

    Verdicts belong to a host and a text, so repeated ids do no harm.  All columns come
    back as they were, whatever their names.
    """
    verdicts = (line_frequency_rules(docs, id_col, text_col, host_col, **limits)
                .where(~F.col("kept") | (F.size("removed_lines") > 0))
                .select(F.col(host_col).alias("host"), "text_md5", "kept", "removed_lines")
                .dropDuplicates(["host", "text_md5"]))
    own, removed = (lambda name: F.col(f"d.`{name}`")), F.col("v.removed_lines")
    text = own(text_col)
    cleaned = F.array_join(F.filter(
        F.split(text, "\n"), lambda line: ~F.array_contains(removed, _normal_hash(line))), "\n")
    joined = docs.alias("d").join(verdicts.alias("v"), (F.md5(F.coalesce(text, F.lit(""))) == F.col("v.text_md5"))
                                  & own(host_col).eqNullSafe(F.col("v.host")), "left")
    return joined.where(F.coalesce("v.kept", F.lit(True))).select(*[
        F.when(F.size(removed) > 0, cleaned).otherwise(text).alias(c) if c == text_col else own(c).alias(c)
        for c in docs.columns])
