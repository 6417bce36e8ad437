"""Each operator against a plain version of itself, on small texts with odd rows among them."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import (
    archives, byte_bpe, decontaminate, lm, near_dups, packing, quality, repeats, token_counts, toxicity,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: white space of all kinds, marks, contractions, special tokens.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces \n\n x", "it's we'LL 'rx 'stuff !'s", "ΑΣ ΣΑΣ İx", "12 345 ½", "x" * 3000,
    "<|endoftext|> a<|endoftext|>", "é é \x1c\x1d\x85 日本語 🎉", "\r\n\t", "''s", "the same line\nthe same line\n" * 30,
]


def sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = ODD_TEXTS + [sentences(i, 30 + 9 * i) for i in range(20)]
    near = texts[-1].split(" ")
    near[50] = "changed"
    texts += [texts[-1], " ".join(near), texts[-2] + " " + texts[-3]]
    return [(i * 3, t, None if i % 5 == 0 else "en", f"s{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def test_bpe_equals_library_and_decodes(docs, rows):
    import tiktoken

    path = byte_bpe.default_ranks_path()
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.round_trip(docs).collect()}
    for doc, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[doc].n_tokens == len(ids)
        assert got[doc].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_many_short_pieces_take_few_steps(monkeypatch):
    # Made-up words, all different. Each queue step handles one pair at least, so they must not use it.
    ranks = byte_bpe.load_ranks(byte_bpe.default_ranks_path())
    merges = byte_bpe.Merges(ranks)
    pieces = sorted({w.encode() for w in sentences(3, 3000).split(" ")} | {b"x" * n for n in (0, 1, 2, 32, 33, 500)})
    steps = []
    take = byte_bpe.RankQueue.take
    monkeypatch.setattr(byte_bpe.RankQueue, "take", lambda queue: steps.append(1) or take(queue))
    token = {rank: piece for piece, rank in ranks.items()}
    merged = byte_bpe.merge_pieces(pieces, merges)
    assert [b"".join(token[i] for i in np.frombuffer(ids, "<u4").tolist()) for ids in merged] == pieces
    assert len(steps) < 20


def test_workers_drop_the_words_of_a_finished_task(docs):
    path = byte_bpe.default_ranks_path()

    @F.arrow_udf("long")
    def remembered(texts: pa.Array) -> pa.Array:
        return pa.array([len(byte_bpe.worker_bpe(path).words)] * len(texts), pa.int64())

    byte_bpe.round_trip(docs).collect()
    assert {r.n for r in docs.select(remembered("text").alias("n")).collect()} == {0}


def test_finished_corpus_holds_its_tokens(spark, docs, rows):
    encoder = byte_bpe.worker_bpe(byte_bpe.default_ranks_path())
    for r in corpus_pipeline.encode(spark, docs, "").collect():
        assert encoder.decode(r.ids).decode() == (rows[r.doc_id // 3][1] or "")


def test_token_counts_equal_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, limit=100).collect()}
    for doc, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc].n_tokens, got[doc].n_bytes, got[doc].over_limit) == (n, len((text or "").encode()), n > 100)


def test_state_maps_find_the_same_starts_as_one_pass():
    draw = np.random.default_rng(5)
    classes = draw.integers(0, 6, 5000).astype(np.uint8)
    state, starts = token_counts.BETWEEN, []
    for i, c in enumerate(classes):
        if token_counts.STARTS[state, c]:
            starts.append(i)
        state = token_counts.NEXT_STATE[state, c]
    assert token_counts.pretoken_starts(classes).tolist() == starts


def test_packing_loses_no_token(docs, rows):
    got = collections.defaultdict(dict)
    for r in packing.pack_documents(docs, row_length=64).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 64 and r.cu_seqlens[-1] == r.n_tokens and r.position_resets == r.cu_seqlens[:-1]
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            got[doc][offset] = ids[a:b].tolist()
    bpe = byte_bpe.ByteBpe(byte_bpe.default_ranks_path())
    want = {doc: np.frombuffer(bpe.encode([text])[0], "<u4").tolist() for doc, text, *_ in rows if text}
    assert {d: sum((p[o] for o in sorted(p)), []) for d, p in got.items()} == want


def test_best_fit_takes_the_tightest_row():
    assert best(packing.best_fit([6, 5, 4, 3, 2], 10)) == [[0, 2], [1, 3, 4]]


def best(rows: list[list[int]]) -> list[list[int]]:
    return [sorted(r) for r in rows]


def measured(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_base_rules(docs, rows):
    got = {r.doc_id: r for r in quality.judge_texts(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        r, want = got[doc], measured(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_rejects_what_stands_out_in_its_group(spark):
    texts = [(i, sentences(i, 60), "en", "a") for i in range(300)] + [(900, sentences(7, 60).replace(" ", "%%% "), "en", "a")]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    kept = quality.keep_good_texts(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_quality_rejects_repeats_where_a_source_has_none(spark):
    # Made-up texts: one repeats 14 of its 100 words, one a fifth of its lines.
    texts = [(i, sentences(i, 100)) for i in range(300)]
    words = sentences(900, 100).split(" ")
    texts.append((900, " ".join(words[:50] + words[:7] + words[57:])))
    lines = [sentences(1000 + i, 12) for i in range(8)] + ["all rights reserved"] * 3
    texts.append((901, "\n".join(lines)))
    table = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'a' AS source")
    judged = {r.doc_id: r for r in quality.judge_texts(table).collect()}
    assert not judged[900].base_failed and not judged[901].base_failed
    assert {d for d, r in judged.items() if r.kept} == set(range(300))


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = WORDS.findall(text or "")
        sets[doc] = collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words)
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both, either = sum((sets[a] & sets[b]).values()), sum((sets[a] | sets[b]).values())
            same = (rows[a // 3][1] or "") == (rows[b // 3][1] or "")
            if a < b and (same or either and both >= 0.8 * either):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: r.group_id for r in near_dups.near_duplicate_groups(docs).collect()}
    wordless = [d for d in sets if not sets[d]]
    assert {d: g for d, g in got.items() if d not in wordless} == {d: g for d, g in group.items() if d not in wordless}


def test_every_family_of_a_shared_bucket_is_found(spark, monkeypatch):
    # Made-up texts: eight unlike ones, then pairs of near copies, all in a single bucket.
    monkeypatch.setattr(near_dups, "bands", lambda text: F.array(F.lit(1).cast("long")))
    texts = [sentences(i, 60) for i in range(8)]
    for i in range(8, 12):
        texts += [sentences(i, 60), sentences(i, 60) + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_dups.near_duplicate_groups(docs).collect()}
    assert got == {i: i if i < 8 else i - i % 2 for i in range(16)}


def test_links_between_followers_of_different_leaders_are_found(spark, monkeypatch):
    # Made-up texts, each with more words of the first one replaced: only neighbours are similar.
    monkeypatch.setattr(near_dups, "bands", lambda text: F.array(F.lit(1).cast("long")))
    old, new = sentences(1, 200).split(" "), sentences(2, 200).split(" ")
    docs = spark.createDataFrame([(i, " ".join(new[: 15 * i] + old[15 * i :])) for i in range(8)], "doc_id long, text string")
    assert {r.group_id for r in near_dups.near_duplicate_groups(docs).collect()} == {0}


def test_links_between_parts_of_a_large_bucket_are_found(spark, monkeypatch):
    # Made-up texts: a chain of changes that runs through parts of a few texts each, and unlike ones.
    monkeypatch.setattr(near_dups, "bands", lambda text: F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(near_dups, "TASK_BYTES", 4000)
    old, new = sentences(1, 200).split(" "), sentences(2, 200).split(" ")
    texts = [" ".join(new[: 15 * i] + old[15 * i :]) for i in range(8)] + [sentences(i, 60) for i in range(3, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_dups.near_duplicate_groups(docs).collect()}
    assert got == {i: 0 if i < 8 else i for i in range(12)}


def test_unlike_texts_in_a_bucket_take_no_further_jobs(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "bands", lambda text: F.array(F.lit(1).cast("long")))
    jobs = []
    for n in (3, 40):
        docs = spark.createDataFrame([(i, sentences(i, 60)) for i in range(n)], "doc_id long, text string")
        spark.sparkContext.setJobGroup(f"unlike texts {n}", "")
        assert near_dups.near_duplicate_groups(docs).where("doc_id = group_id").count() == n
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"unlike texts {n}")))
    assert jobs[0] == jobs[1]


def test_repeats_equal_a_table_of_all_strings(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    first: dict[bytes, int] = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    got = {r.doc_id: r for r in repeats.repeats_summary(docs).collect()}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        assert tuple(got[doc]) == (doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_replies_are_read_in_a_process_that_has_loaded_nothing_else():
    columns = {"kind": pa.array([repeats.OPEN, repeats.HALF], pa.int32()), "key": [bytes([7]) + bytes(7), bytes(8)]}
    replies = pa.table(columns)
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, replies.schema) as stream:
        stream.write_table(replies)
    script = """
import sys
import pyarrow as pa
from logweave.llm import repeats
replies = pa.ipc.open_stream(sys.stdin.buffer.read()).read_all()
assert repeats._told(replies, repeats.OPEN).tolist() == [7]
"""
    root = os.path.dirname(corpus_pipeline.__file__)
    subprocess.run([sys.executable, "-c", script], input=sent.getvalue().to_pybytes(), cwd=root, check=True)


def test_cutting_passages_takes_one_python_worker_per_task(spark, docs, capsys):
    capsys.readouterr()
    repeats.without_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan


def test_cut_texts_lose_characters_that_are_left_incomplete(spark):
    # Made-up texts: the repeated passage begins with the second byte of a letter.
    passage = "\u00e9" + sentences(7, 30)
    docs = spark.createDataFrame([(1, "\u00e9 " + passage, 0), (2, "ab\u0129" + passage[1:], 0)], "doc_id long, text string, n_chars int")
    assert {r.doc_id: (r.text, r.n_chars) for r in repeats.without_repeats(docs).collect()} == {1: ("\u00e9 " + passage, len(passage) + 2), 2: ("ab", 2)}


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads /proc")
def test_an_encoder_gives_its_memory_back_when_a_task_ends():
    script = """
import re
from logweave.llm.byte_bpe import ByteBpe, default_ranks_path

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

bpe = ByteBpe(default_ranks_path())
before = held()
freed = [bytes(2000) for _ in range(100_000)]
last = bytes(2000)  # keeps the C library from returning what lies below
del freed
assert held() > before + 100
bpe.forget()
assert held() < before + 50
"""
    subprocess.run([sys.executable, "-c", script], cwd=os.path.dirname(corpus_pipeline.__file__), check=True)


def test_leaks_are_found_and_others_left(spark, docs, rows):
    items = [(1, sentences(100, 30)), (2, sentences(101, 40)), (3, None), (4, "")]
    leaks = [(501, rows[25][1] + " " + items[0][1] + " " + rows[24][1]), (502, items[1][1].upper() + "!"), (503, items[0][1][:60])]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contained_items(table, benchmark).collect()} == {(501, 1), (502, 2)}
    assert decontaminate.without_items(table, benchmark).count() == table.count() - 2


def test_archives_round_trip(spark):
    # Made-up pages: a shared one, a short shared one, and one full of record separators.
    pages = ["<p>same</p>" * 20] * 3 + ["short"] * 2 + ["WARC/1.1\r\n\r\nx\r\n\r\n" * 9, "", "é" * 70]
    arcs = []
    for key, page in enumerate(pages):
        data = page.encode()
        more = "" if key % 2 else " 200 - - 0 old.arc"
        arcs.append((key, 1 if key % 2 else 2, f"http://x.example/{key} 192.0.2.1 20080430204825 text/html{more} {len(data)}\n".encode() + data))
    got = {r.key: r for r in archives.convert(spark.createDataFrame(arcs, "key long, version int, record binary")).collect()}
    for key, page in enumerate(pages):
        data, first = page.encode(), pages.index(page)
        again = first != key and len(data) >= 100
        r = got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert r.payload == (None if again else bytearray(data))


def test_damaged_arc_records_fail():
    with pytest.raises(ValueError):
        archives.parse_arc(b"http://x 192.0.2.1 20080430204825 text/html 10\nshort", 1)


@pytest.mark.parametrize("header", ["", "every page of this source begins alike "])
def test_toxic_words_are_learned_for_held_out_texts(spark, header):
    # Texts, labels and toxic words are made up for the test.
    draw = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        words = sentences(1000 + i, 40).split(" ")
        if i % 6 == 0:
            words[draw.randint(5, 39)] = draw.choice(["zonk", "zonkish"])
            words[draw.randint(5, 39)] = "quux"
        texts.append((i, header + " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    texts.append((9999, None))
    scored = toxicity.score_documents(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    ).collect()
    assert len(scored) == 601 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == int(r.doc_id % 6 == 0) for r in scored if r.held_out and r.doc_id < 600)


def test_model_scores_and_base(docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {d: [*WORDS.findall((t or "").translate(lower)), "\n"] for d, t, *_ in rows}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    counts = collections.Counter(w for d, words in tokens.items() if not held[d] for w in words)
    pairs = collections.Counter(p for d, words in tokens.items() if not held[d] for p in zip(["\n", *words], words))
    total, distinct = sum(counts.values()), len(counts)
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    single = lambda w: (counts[w] - discount if w in counts else discount * distinct) / total
    for r in lm.score_documents(docs).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        after = [(pairs[v, w] + lm.PRIOR * single(w)) / (counts[v] + lm.PRIOR) for v, w in zip(["\n", *words], words)]
        assert r.score == pytest.approx(sum(np.log10(after)), rel=1e-3)


def test_model_scores_do_not_depend_on_parts_and_chunks(docs, monkeypatch):
    whole = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    monkeypatch.setattr(lm, "_PART", 100)
    split = lm.score_documents(docs.union(docs.where("false")).repartition(7)).collect()
    assert len(split) == len(whole)
    for r in split:
        assert r.n_known == whole[r.doc_id].n_known
        assert (r.base_score, r.score) == pytest.approx((whole[r.doc_id].base_score, whole[r.doc_id].score))


def test_model_scores_repeated_rows_and_rows_without_id(spark):
    rows = [(None, "a b", False), (None, None, True), (1, "a b", False), (1, "a b", False), (2, "b a", True)]
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in scored) == [("1", 3, 3), ("1", 3, 3), ("2", 3, 3), ("None", 1, 1), ("None", 3, 3)]
    assert {r.train_tokens for r in scored} == {9}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        byte_bpe.round_trip(none), token_counts.count_tokens(none), packing.pack_documents(none), quality.judge_texts(none),
        quality.keep_good_texts(none), near_dups.near_duplicate_groups(none), repeats.repeats_summary(none),
        decontaminate.contained_items(none, items), decontaminate.contained_items(docs, items), toxicity.score_documents(none, labels),
        lm.score_documents(none),
    ):
        assert result.count() == 0


def test_columns_of_other_names_pass_through(docs):
    wide = docs.withColumns({"kept": F.lit("x"), "block": F.lit(1), "n_words": F.lit(2), "limits": F.lit(3), "bands": F.lit(4)})
    items = docs.where("doc_id = 60").select(F.col("doc_id").alias("item_id"), "text")
    for stage in (quality.keep_good_texts, near_dups.keep_one_of_each, repeats.without_repeats, lambda d: decontaminate.without_items(d, items)):
        result = stage(wide)
        assert result.columns == wide.columns
        assert {r.kept for r in result.collect()} == {"x"}
