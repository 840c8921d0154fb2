"""Corpus operators against brute force, on small tables with nulls, ties, repeats and long texts.

All texts, ids and vectors are made up for the tests.
"""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import jobs, sequence_packing
from encore.llm.components import connected_components
from encore.llm.line_rules import apply_line_rules, line_frequency_rules
from encore.llm.main_text import MainTextModel, blocks, extract_main_text, node_features, parse
from encore.llm.mixing import mix_documents, mix_sources, repeating_weights
from encore.llm.passage_dedup import remove_repeated_passages, repeated_passages
from encore.llm.quality_classifier import fit_quality, score_quality
from encore.llm.sequence_packing import pack_sequences, plan_sequences, token_pieces
from encore.llm.shards import best_fit, pack_shards
from encore.llm.simhash import drop_near_duplicates, simhash_groups
from encore.llm.token_counts import token_counts
from encore.llm.tokens import VocabularyIds
from encore.llm.vector_search import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard int, length string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    found = ["".join(rng.choice(list("abcdeinorst"), rng.integers(2, 8))) for _ in range(words)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(found)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows and ids, copies, a long text, and columns with clashing names."""
    rows = [(i, prose(i % 30, 60 + i), f"s{i % 3}", 7, "x") for i in range(40)]
    rows += [(50, None, None, None, None), (51, "", "s1", 1, ""), (None, prose(3, 70), "s0", 1, "y"), (52, " \n\t ", "s1", 1, "")]
    rows += [rows[0], rows[0], (0, "another text of the same id", "s2", 1, "z"), (60, prose(99, 9000), "s2", 1, "long")]
    rows += [(i, prose(500, 80), "s0", 1, "copy") for i in range(70, 90)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_rules_count_as_brute_force(docs):
    def brute(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        held = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(held))

    extra = docs.sparkSession.createDataFrame([(100, "a b c a b c d\nx # <y>\nx # <y>\n", "s", 1, "")], SCHEMA)
    rows = docs.union(extra)
    got = line_frequency_rules(rows).collect()
    assert Counter((r.doc_id, *brute(r.text)) for r in rows.collect()) == Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "all rights to this made up text are kept by its writers"
    rows = [(i, f"{notice}\n{prose(i, 80)}", "a", 1, "") for i in range(40)]
    rows += [(100 + i, "\n".join([notice] * 9 + [prose(i, 3)]), "a", 1, "") for i in range(2)]
    rows += [(200 + i, prose(1000, 90) + "\n" + prose(1001, 30), "b", 1, "") for i in range(60)]
    out = {r.doc_id: r.text for r in apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert notice not in out[0] and set(out) == {*range(40), *range(200, 260)}
    assert out[200] == rows[-1][1]


@pytest.mark.parametrize("share", [0.5, 0.75, 0.85])
def test_boilerplate_is_found_on_every_host(spark, share):
    """Hosts of different documents that share most of their words, beside hosts of near copies."""
    rows, own = [], 60
    for host in range(6):
        notice = "\n".join(prose(3000 + 20 * host + k, int(own * share / (1 - share) / 4)) for k in range(4))
        rows += [(1000 * host + i, f"{notice}\n{prose(5000 + 100 * host + i, own)}", f"h{host}", 1, notice) for i in range(100)]
    copies = prose(77, 400).split()
    for i in range(100):
        edited = [*copies]
        edited[i * 3] = edited[399 - i] = "edited"
        rows.append((10_000 + i, "\n".join(" ".join(edited[k: k + 20]) for k in range(0, 400, 20)), "copies", 1, ""))
    out = apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not [r for r in out if r.source != "copies" and set(r.text.split("\n")) & set(r.length.split("\n"))]
    assert {r.doc_id: r.text for r in out if r.source == "copies"} == {r[0]: r[1] for r in rows if r[2] == "copies"}


def test_repeated_passages_are_cut_once(spark):
    passage = prose(1, 70)
    edited = passage.split()
    edited[30] = "edited"
    rows = [(i, f"{prose(i + 10, 40)} {passage if i % 2 else ' '.join(edited)} {prose(i + 60, 40)}", "s", 1, "") for i in range(1, 9)]
    rows += [(20, prose(300, 90), "s", 1, ""), (21, None, "s", 1, ""), (22, rows[0][1], "s", 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages(table).collect()
    assert {r.doc_id for r in found} == {2, 3, 4, 5, 6, 7, 8, 22}
    assert all(r.first_id == 1 or r.first_id == 2 for r in found)
    left = {r.doc_id: r.text for r in remove_repeated_passages(table).collect()}
    assert left[1] == rows[0][1] and left[20] == rows[8][1] and left[21] is None
    # Of the full copy only sentences too short to compare remain.
    assert len(left[22].split()) < 20
    assert all(len(left[i].split()) < 110 for i in range(3, 9))


def test_edited_copies_are_linked_through_their_original(spark, monkeypatch):
    """Two variants with different edits are unlike each other; each is like the original."""
    monkeypatch.setattr("encore.llm.passage_dedup.BLOCK", 100)
    original = [w.strip(".") for w in prose(7, 60).split()]
    rows = [(i, " ".join([*original[:i % 60], f"edit{i}", *original[i % 60 + 1:]]) + ".", "s", 1, "") for i in range(1, 301)]
    rows.append((1000, " ".join(original) + ".", "s", 1, ""))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == {*range(2, 301), 1000}
    assert {r.first_id for r in found} == {1} and len({r.cluster_id for r in found}) == 1


@pytest.mark.parametrize("mark, every", [("\n", 4), ("? ", 3), (" ", 1)])
def test_verbatim_repeats_are_found_whatever_their_lines(spark, mark, every):
    """Short lines, short sentences, and a text without any mark, each repeated inside other words."""
    def lines(seed, n):
        words = prose(seed, n).replace(".", "").split()
        return mark.join(" ".join(words[i:i + every]) for i in range(0, n, every))

    rows = [(i, mark.join([lines(100 + i, 60 + i), lines(i // 2, 50), lines(200 + i, 60)]), "s", 1, "") for i in range(40)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(i, i - 1) for i in range(1, 40, 2)}
    for r in found:
        part = " ".join(rows[r.doc_id][1][r.start:r.end].split())
        assert len(part.split()) == r.n_words >= 20 and part in " ".join(rows[r.first_id][1].split())


def test_simhash_groups_equal_brute_force(docs):
    rows = docs.collect()

    def mark(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, r in zip(group, rows):
        least[g] += [r.doc_id] if r.doc_id is not None else []
    want = Counter((r.doc_id, f"{m:016x}", min(least[g], default=None)) for r, m, g in zip(rows, marks, group))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()) == want
    assert drop_near_duplicates(docs).count() == len(set(group))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(80)] + [(5, 5), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(80)}


def test_shards_are_even_and_keep_copies_together(docs):
    rows = pack_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    texts = defaultdict(set)
    for r in rows:
        texts[r.text_crc32, r.size].add(r.shard)
    assert all(len(s) == 1 for s in texts.values())
    assert best_fit([6, 5, 4, 3, 2], [10.0, 10.0]) == [0, 1, 0, 1, 1]


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = token_pieces(docs, VOCABULARY, 512).collect()
    built = defaultdict(dict)
    for p in pieces:
        built[p.doc_id].setdefault(p.piece, p.ids)
    for r in docs.where("doc_id in (5, 50, 51, 60)").collect():
        ids = b"".join(built[r.doc_id][k] for k in sorted(built[r.doc_id]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    placed = pack_sequences(token_pieces(docs, VOCABULARY, 512).drop("ids"), 512).collect()
    assert len(placed) == len(pieces)
    sequences = defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.offset + p.length))
    for spans in map(sorted, sequences.values()):
        assert spans[0][0] == 0 and spans[-1][1] <= 512 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_plan_comes_near_the_bound_where_pieces_fill_sequences():
    plan = plan_sequences({60: 500, 40: 500, 30: 90, 10: 90}, 100)
    assert sum(repeats for _, repeats in plan) <= 1.01 * 536


def test_encoding_matches_the_library_on_odd_texts():
    ids = VocabularyIds(open(VOCABULARY).read())
    for text in ["", "  a  b ", "x<|endoftext|>y", "“a” — b…", "日本語 ①²", "it's 'll\n\n \t x", "a  b"]:
        assert ids.ids(text) == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(docs, spark):
    rows = [(i, prose(i, 20 + i % 7), f"s{i % 3}", 1, "") for i in range(900)]
    table = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(table, repeating_weights(table, [3, 1, 2]), 1.5).collect()
    total, taken = sum(r["size"] for r in mix), Counter()
    for r in mix:
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    targets = {r.source: r.target for r in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 26 for s, t in targets.items())
    assert mix_sources(docs, repeating_weights(docs, [3, 1, 2]), 1.5).count() == docs.count()
    assert mix_documents(table, repeating_weights(table, [3, 1, 2]), 1.5).count() == sum(r.repeats for r in mix)


def test_program_places_most_pieces_of_few_lengths(monkeypatch):
    rest, best_fit_rest = [], sequence_packing._best_fit
    monkeypatch.setattr(sequence_packing, "_best_fit", lambda left, n: rest.append(sum(left.values())) or best_fit_rest(left, n))
    plan_sequences({60: 500, 40: 500, 30: 90, 10: 90}, 100)
    assert rest[0] < 0.2 * 1180


def test_plans_of_many_lengths_come_near_the_bound():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5, 0.8, 20_000).astype(int) + 1, 1000)
    plan, placed = plan_sequences(Counter(lengths.tolist()), 1024), Counter()
    for config, repeats in plan:
        assert sum(length * n for length, n in config.items()) <= 1024
        placed.update({length: n * repeats for length, n in config.items()})
    assert placed == Counter(lengths.tolist())
    assert sum(repeats for _, repeats in plan) <= 1.005 * lengths.sum() / 1024


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 8))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2020, [float("nan")] * 8), (2040, [None] * 8), (None, [1.0] * 8), (2060, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].append((r["rank"], r.vec_id))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(12))) if i != q][:20]
        assert [k for k, _ in sorted(got)] == list(range(1, 21))
        hits += len({i for _, i in got} & set(map(int, want)))
    assert hits >= 0.9 * 20 * len(found)


def test_counts_come_from_the_cache(docs, spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    cache = str(tmp_path / "counts")
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())
    for _ in range(2):
        assert Counter(tuple(r) for r in token_counts(docs, PIECES, cache).collect()) == want
    # The second run encoded nothing: one stored count for each different text.
    assert spark.read.parquet(cache).count() == len({r.text or "" for r in docs.collect()})


def test_later_runs_reuse_the_counts(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "job_folder", lambda spark, name, data_dir: str(tmp_path / name))
    first = Counter(tuple(r) for r in jobs.document_token_counts(spark, sf001).collect())
    kept = spark.read.parquet(str(tmp_path / "token-counts")).count()
    assert Counter(tuple(r) for r in jobs.document_token_counts(spark, sf001).collect()) == first
    assert spark.read.parquet(str(tmp_path / "token-counts")).count() == kept > 0


def test_quality_holds_out_of_sample(spark):
    rows = [(i, prose(i, 150) if i % 3 else prose(i, 60) + " " + "buy! $$ " * 60, "s", 1, "") for i in range(600)]
    table = spark.createDataFrame(rows + [(900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, 0), (7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, fit_quality(table, labels)).collect()}
    assert len(scores) == 601 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.95


def test_main_text_leaves_the_rest_of_the_page(spark):
    model = MainTextModel().fit([prose(i, 40) for i in range(80)], pages=500)
    body = [prose(i, 50) for i in range(4)]
    page = (f"<html><head><title>t</title></head><body><nav><a href=/>home</a> <a href=/a>more</a></nav><div class='ad'>buy this now</div>"
            f"<article><h1>A &amp; B</h1><p>{body[0]}<p>{body[1]}<br>x</p><script>var a='<p>';</script><p>{body[2]}</p></article>"
            f"<div class=comments><p>{body[3]}</p></div><footer>&copy; someone</footer></body></html>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "text long, html string").withColumnRenamed("text", "page_id")
    got = {r.page_id: r.text for r in extract_main_text(table, model).collect()}
    assert got[1] == "\n".join(["A & B", body[0], f"{body[1]} x", body[2]])
    assert got[2] == got[3] == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>one<p>two</body></html>",
    "<head><title>t</title><script>'<body>'</script><p>one<p>two",
    "<body><p>one<svg width='1' /></p><p>two</p></body>",
    "<body><p>one <svg><a><path d=''/></a><g><text>x</text></svg></p><p>two</p></body>",
    "<body><div><button>menu</div><p>one</p><p>two<button>x</button></p></body>",
    "<body><div><select><option>a<option>b</div><p>one<p>two"])
def test_missing_end_tags_cost_no_text(page):
    nodes = parse(page)
    assert blocks(nodes, [True] * len(nodes)) == "one\ntwo"


@pytest.mark.parametrize("page", [
    "<p title=it's>one</p><p>two</p><p class='x'>three</p>", "<p title=\"abc>one</p><p class=\"x\">two</p><p>three</p>",
    "<p>one</p><p \"a\">two</p><p title='>'>three</p>", "<p>one</p><p title=\"a > b\">two</p><p title=\"abc>three</p>"])
def test_stray_quotes_cost_no_text(page):
    nodes = parse(page)
    assert blocks(nodes, [True] * len(nodes)) == "one\ntwo\nthree"


def test_siblings_count_in_long_articles():
    rows = node_features(parse("<div>" + "<p>one</p>" * 500 + "<ul></ul></div>"), {})
    assert np.expm1(rows[2, 15:17]).round().tolist() == [501, 500]


@pytest.mark.parametrize("operator", [
    line_frequency_rules, apply_line_rules, repeated_passages, remove_repeated_passages, simhash_groups, drop_near_duplicates,
    lambda d: pack_shards(d, 4), lambda d: pack_sequences(token_pieces(d, VOCABULARY, 64).drop("ids"), 64),
    lambda d: mix_sources(d, repeating_weights(d, [1, 2]), 1.5),
    lambda d: nearest_vectors(d.selectExpr("doc_id vec_id", "array(1.0D) embedding"), F.lit(True))])
def test_empty_tables_give_empty_results(empty, operator):
    assert operator(empty).count() == 0


def test_small_leaves_share_a_block_and_large_ones_are_cut():
    from encore.llm.vector_search import BLOCK, leaf_blocks

    sizes = {1: 10, 2: 5, 3: 100 * BLOCK, 4: BLOCK // 2, 5: BLOCK // 2}
    places = leaf_blocks(sizes)
    assert places[1] == places[2] == (0, 1)
    assert places[3] == (1, 100)
    assert places[4] == places[5] == (101, 1)
    assert leaf_blocks({}) == {}
