"""Removal of repeated byte strings against brute force.  All texts are made up for the tests."""

import numpy as np
import pytest

from encore.llm.repeated_bytes import LEAST, SEGMENT_WINDOWS, common_prefix_intervals, segments, suffix_array, without_repeated_bytes

ALPHABET = list("ab c\né漢")


def made_up(rng, n: int) -> str:
    return "".join(rng.choice(ALPHABET, n))


def rows() -> list[tuple]:
    """Copies, edited copies, shared passages, runs of one letter, nulls, repeated rows and repeated ids."""
    rng = np.random.default_rng(3)
    passages = [made_up(rng, n) for n in (30, 50, 51, 90, 400)]
    out = [(i, made_up(rng, int(rng.integers(0, 60))) + passages[i % 5] + made_up(rng, int(rng.integers(0, 60)))
            + passages[i * 7 % 5][: int(rng.integers(10, 90))]) for i in range(40)]
    for i in range(40, 60):
        text = list(out[int(rng.integers(40))][1])
        text[int(rng.integers(len(text)))] = "x"
        out.append((i, "".join(text)))
    out += [(60, "a" * 700), (61, "b" + "a" * 130), (62, "ab" * 200), (63, "ab" * 40 + "c"), (64, None), (65, ""), (66, "x" * 49)]
    out += [out[3], (3, out[7][1]), (None, out[5][1]), (None, made_up(rng, 80)), (None, None), (-4, passages[4][50:200])]
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    ids = [2 ** 63 - 1 if i is None else i for i, _ in rows]
    texts = [(text or "").encode() for _, text in rows]
    first = {}
    for i, text in zip(ids, texts):
        for at in range(len(text) - LEAST + 1):
            window = text[at: at + LEAST]
            first[window] = min(i, first.get(window, i))
    out = []
    for (row_id, _), i, text in zip(rows, ids, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - LEAST + 1):
            if first[text[at: at + LEAST]] < i:
                gone[at: at + LEAST] = b"\1" * LEAST
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((row_id, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    return out


@pytest.mark.parametrize("many_segments", [10_000, 2])
def test_removes_what_earlier_documents_hold(spark, many_segments):
    table = rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in table], "doc_id long, text string, start int, anchor string")
    found = without_repeated_bytes(docs.repartition(5), many_segments=many_segments)
    order = lambda r: (str(r[0]), r[1], r[2], r[4])
    assert sorted((tuple(r) for r in found.withColumn("kept", found["kept"]).collect()), key=order) == sorted(expected(table), key=order)


def test_empty_table(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_segments_hold_every_window_once():
    texts = [(r[1] or "").encode() for r in rows()]
    ends = np.cumsum([len(t) for t in texts])
    anchor, unit, start, size = segments(np.frombuffer(b"".join(texts), np.uint8), ends)
    windows = np.concatenate([np.arange(s, s + n - LEAST + 1) for s, n in zip(start, size)])
    wanted = np.concatenate([np.arange(e - len(t), e - LEAST + 1) for t, e in zip(texts, ends) if len(t) >= LEAST])
    assert windows.tolist() == wanted.tolist() and size.max() <= SEGMENT_WINDOWS + LEAST - 1
    content = b"".join(texts)
    by_window = {}
    for a, s, n in zip(anchor, start, size):
        for at in range(s, s + n - LEAST + 1):
            assert by_window.setdefault(content[at: at + LEAST], a) == a


def test_repeats_come_with_all_occurrences():
    text = np.random.default_rng(1).integers(2, size=60)
    order, common = suffix_array(text, 60 - np.arange(60), np.arange(60))
    suffixes = [text[i:].tolist() for i in order]
    assert suffixes == sorted(text[i:].tolist() for i in range(60))
    groups = {(length, frozenset(order[first: last + 1].tolist())) for first, last, length in common_prefix_intervals(common.tolist())}
    wanted = set()
    for length in range(1, 60):
        for at in range(60 - length + 1):
            same = [i for i in range(60 - length + 1) if (text[i: i + length] == text[at: at + length]).all()]
            longer = {tuple(text[i: i + length + 1]) if i + length < 60 else i for i in same}
            if len(same) > 1 and len(longer) > 1:
                wanted.add((length, frozenset(same)))
    assert groups == wanted
