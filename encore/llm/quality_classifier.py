"""A document quality classifier by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded, a gated attention network learns how much each passage matters, and
the weighted mean of the encodings is scored.  A document with one bad passage
among good ones can so be told from a good one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words per passage, and the most labelled documents (in expectation) used for fitting.
PASSAGE_WORDS, FIT_DOCUMENTS = 100, 6000
HIDDEN, ATTENTION, EPOCHS, RATE = 16, 8, 250, 0.02

#: Classes of bytes whose shares describe a passage.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_\\/{}[]", b"!?", b".", b",;:-'\"()"]
CLASS_OF = np.zeros(256, dtype=np.uint8)
for _number, _chars in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(_chars)] = _number
CLASS_OF[128:] = len(BYTE_CLASSES) + 1
FEATURES = len(BYTE_CLASSES) + 7


def passage_features(text: str) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each passage of a text; an empty text has one passage."""
    found = text.encode("utf-8", "replace").split()
    if not found:
        return np.zeros((1, FEATURES), dtype=np.float32)
    starts = np.arange(0, len(found), PASSAGE_WORDS)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    count = np.diff([*starts, len(found)])
    first_byte = np.concatenate([[0], np.cumsum(lengths)])[starts]
    size = np.add.reduceat(lengths, starts)
    classes = CLASS_OF[np.frombuffer(b"".join(found), dtype=np.uint8)]
    shares = [np.add.reduceat(classes == c, first_byte, dtype=np.int64) / size for c in range(1, len(BYTE_CLASSES) + 2)]
    bags = [found[a: a + PASSAGE_WORDS] for a in starts]
    distinct = np.array([len(set(bag)) for bag in bags]) / count
    repeats = np.array([sum(map(bytes.__eq__, bag, bag[1:])) for bag in bags]) / count
    pairs = np.array([len(set(zip(bag, bag[1:]))) / max(1, len(bag) - 1) for bag in bags])
    mean = size / count
    spread = np.sqrt(np.maximum(np.add.reduceat(lengths ** 2, starts) / count - mean ** 2, 0))
    return np.column_stack([*shares, distinct, repeats, pairs, mean / 10, spread / 10, count / PASSAGE_WORDS]
                           ).astype(np.float32)


class AttentionModel:
    """Encoder ``tanh(xE)``, attention ``softmax(w(tanh(hV) * sigmoid(hU)))`` and a logistic score."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: rng.normal(0, 1 / np.sqrt(a), (a, b))
        self.p = {"E": draw(FEATURES + 1, HIDDEN), "V": draw(HIDDEN, ATTENTION), "U": draw(HIDDEN, ATTENTION),
                  "w": draw(ATTENTION, 1)[:, 0], "c": draw(HIDDEN, 1)[:, 0], "b": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        p = self.p
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        h = np.tanh(x @ p["E"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        s = (t * g) @ p["w"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return x, h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        sizes = np.array([len(b) for b in bags])
        return self._forward(np.concatenate(bags), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes))[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        """Full-batch Adam on the log loss, both classes weighing the same in part."""
        x = np.concatenate(bags)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        sizes = np.array([len(b) for b in bags])
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        rate = np.clip(labels.mean(), 0.02, 0.98)
        weight = np.where(labels > 0.5, rate ** -0.5, (1 - rate) ** -0.5) / len(labels)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, EPOCHS + 1):
            p = self.p
            u, h, t, g, a, z, y = self._forward(x, starts, bag)
            d = (y - labels) * weight
            dz = d[:, None] * p["c"]
            da = (dz[bag] * h).sum(axis=1)
            ds = a * (da - np.add.reduceat(a * da, starts)[bag])
            dt, dg = (ds[:, None] * p["w"] * o * i for o, i in ((g, 1 - t ** 2), (t, g * (1 - g))))
            dh = a[:, None] * dz[bag] + dt @ p["V"].T + dg @ p["U"].T
            slopes = {"E": u.T @ (dh * (1 - h ** 2)), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds,
                      "c": z.T @ d, "b": np.array([d.sum()])}
            for k, slope in slopes.items():
                slope = slope + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                p[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> AttentionModel:
    """Fit on labelled documents: about ``FIT_DOCUMENTS`` of them, drawn by a hash of the id.

    Ids with a null or contradictory label are left out.  Without any label the
    model scores everything near 0.5.
    """
    labels = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_y"), F.max(label_col).alias("_max"))
              .where(F.col("_y") == F.col("_max")))
    share = min(1.0, FIT_DOCUMENTS / max(1, labels.count()))
    # The sample is bounded, so it is safe to broadcast.
    drawn = labels.where(F.pmod(F.xxhash64("_id"), F.lit(10 ** 15)) < share * 10 ** 15).select("_id", "_y")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_y": batch["_y"], "x": [passage_features(t).tobytes() for t in batch["_text"]]})

    rows = (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
            .join(F.broadcast(drawn), "_id").mapInPandas(encode, "_y double, x binary").collect())
    model = AttentionModel()
    if rows:
        rows.sort(key=lambda r: (r["_y"], r["x"]))
        model.fit([np.frombuffer(r["x"], dtype=np.float32).reshape(-1, FEATURES) for r in rows],
                  np.array([r["_y"] for r in rows]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``; a null text counts as empty and gets a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"_id": batch["_id"].astype("Int64"), "score": shared.value.scores(
                    [passage_features(t) for t in batch["_text"]])})

    return (docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
            .mapInPandas(score, "_id long, score double").withColumnRenamed("_id", id_col))
