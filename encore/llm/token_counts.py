"""Token counts with a digest cache: every distinct text is encoded once per tokenizer version.

Texts are identified by a digest.  The digests, a few dozen bytes a document,
are joined to the stored counts; one document of each missing text is picked
on its digest alone, and only the picked documents' texts are encoded and
their counts appended to the cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import broadcast_vocabulary, load
from encore.session import path_exists, reliable_checkpoint

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def token_counts(docs: DataFrame, vocabulary: str, cache_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row ``(id, n_bytes, n_tokens)`` for each row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` (.json) or SentencePiece
    (.model) file; counts are the library's, without added special tokens.
    ``cache_dir`` holds the counts as Parquet and is created if missing; a new
    version of the vocabulary file never reads the counts of another.

    Before digesting, a null text is normalised to the empty text and nothing
    else is changed, since any other change could alter the count.  Repeated
    rows and null ids are kept, an empty table gives an empty result, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    content, version = broadcast_vocabulary(spark, vocabulary)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.sha2(text, 256).alias("_digest"),
                        F.xxhash64(F.col(id_col)).alias("_pick"))
    rows = reliable_checkpoint(texts.select(
        "_id", "_digest", "_pick", F.octet_length("_text").cast("long").alias("n_bytes")))
    if path_exists(spark, cache_dir):
        known = (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
                 .where(F.col("tokenizer") == version).select(F.col("digest").alias("_digest")))
        missing = rows.join(known, "_digest", "left_anti")
    else:
        missing = rows
    picked = missing.groupBy("_digest").agg(F.min("_pick").alias("_pick"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen = load(content.value, version), set()
        for batch in batches:
            # Rows that repeat an id and a text are picked together and meet in one task.
            batch = batch[~batch["_digest"].isin(seen)].drop_duplicates("_digest")
            seen.update(batch["_digest"])
            yield pd.DataFrame({"digest": batch["_digest"], "tokenizer": version,
                                "n_tokens": [len(tokenizer.ids(t)) for t in batch["_text"]]})

    # The pair (digest, pick) spreads the copies of one text over the shuffle, and
    # a hash join on the narrow side needs no sort of the texts.
    (texts.select("_digest", "_pick", "_text")
     .join(picked.hint("shuffle_hash"), ["_digest", "_pick"], "left_semi")
     .mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir))
    # Runs that append at the same time may store a text twice, hence the grouping.
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(counts, "_digest").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")
