"""The last stage of the corpus pipeline; all texts are made up for the test."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_hold_the_tokens_of_every_document(spark):
    rows = [(i, f"text number {i} " * (1 + i * 40)) for i in range(30)] + [(3, "text number 3 " * 121)] * 2 + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for _, text in rows:
        want.update([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    got, places = Counter(), set()
    for r in corpus_pipeline.sequences(spark, docs, "").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        got.update(ids)
        places |= {(r.sequence_id, r.offset + k) for k in range(r.length)}
    assert got == want and len(places) == sum(want.values())


#: Names that columns inside the stages have, among others.
NAMES = ["_text", "text_md5", "kept", "host", "_host", "removed_lines", "_id", "id", "hash", "_hash", "fingerprint", "component_id",
         "group_key", "text_key", "doc", "s", "cut", "_cut", "start", "end", "text_hash", "size", "repeats", "_repeats", "target", "row",
         "_source", "d", "m", "v", "length", "piece", "ids", "_piece", "sequence_id", "offset", "_place"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_columns_of_any_name(spark, name, stage):
    made_up = [" ".join(f"w{i * 1000 + k}" for k in range(80)) for i in range(6)]
    rows = [(i, text, "s", *["x"] * len(NAMES)) for i, text in enumerate([*made_up, made_up[0], None])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *(f"`{n}` string" for n in NAMES)]))
    out = stage(spark, docs, "")
    assert out.count() >= 6
    if stage is not corpus_pipeline.sequences:
        assert out.columns == docs.columns and {r["s"] for r in out.collect()} == {"x"}
