"""Small hand-made play tables, written as a data folder."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

# Invented listeners and tracks: frequency ties, a tied play count, a user
# absent from train (u5) and a track absent from train (tE).
TINY_TRAIN = [("u1", "tA", 5), ("u1", "tB", 3), ("u2", "tA", 4), ("u2", "tC", 1),
              ("u3", "tA", 3), ("u3", "tB", 1), ("u3", "tD", 11), ("u4", "tC", 4)]
TINY_VALIDATION = [("u1", "tC", 2), ("u1", "tD", 2), ("u2", "tB", 6), ("u4", "tE", 1),
                   ("u5", "tA", 7), ("u5", "tC", 3)]


def write_splits(train, validation, test=None) -> str:
    folder = tempfile.mkdtemp(prefix="encore-fixture-")
    schema = pa.schema([("user_id", pa.string()), ("track_id", pa.string()),
                        ("count", pa.int64())])
    for name, rows in (("train", train), ("validation", validation),
                       ("test", validation if test is None else test)):
        cols = list(zip(*rows)) if rows else [[], [], []]
        table = pa.table({"user_id": list(cols[0]), "track_id": list(cols[1]),
                          "count": list(cols[2])}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"plays_{name}.parquet"))
    return folder
