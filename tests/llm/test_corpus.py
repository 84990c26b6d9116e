"""Corpus operators against plain Python versions, exact round trips and held-out accuracy.

All texts, passwords and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sendwise.llm import tokens
from sendwise.llm.common import documents, saved, shared_folder
from sendwise.llm.fingerprints import edited_fingerprints
from sendwise.llm.languages import document_languages, fit_languages, identify_languages
from sendwise.llm.mixing import WORD, mix_sources, mixed_texts, permuted, targets
from sendwise.llm.packing import pack_documents, pack_histogram
from sendwise.llm.secrets import find_secrets, without_secrets
from sendwise.llm.tokens import open_token_file, read_token_files, tokenizer_file, write_token_files
from sendwise.llm.web_archives import Bundle, read_archives, write_archives

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "a  b\n c", "x" * 50, "<|endoftext|> é", "one two " * 4000]
    texts += [" ".join(f"w{draw.randrange(300)}" for _ in range(draw.randrange(1, 900))) for _ in range(40)]
    texts += texts[-3:]
    rows = [(i * 7, t, "en", [None, "a", "b"][i % 3], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).persist()


def encoded(text, name, end):
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_packed_pieces_hold_all_tokens(docs):
    pieces = pack_documents(docs).orderBy("doc_id", "start").collect()
    for row in docs.collect():
        own = b"".join(p.ids for p in pieces if p.doc_id == row.doc_id)
        assert own == encoded(row.text, "byte_bpe_50k.json", 0).tobytes()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024


def test_plain_words_need_only_the_model(monkeypatch):
    texts = ["It's here, isn't it?\nÉté 1999!", "two  spaces -- 'tis $5.00 ", "ÀÿßØ×÷ it'S ''ll", "\u4e2d\u6587 \u0130x e\u0301"]
    whole, asked = tokens._ids, []
    monkeypatch.setattr(tokens, "_ids", lambda tokenizer, words: asked.extend(words) or whole(tokenizer, words))
    for name, encoder in (("byte_bpe_50k.json", tokens.byte_level_encoder), ("word_bpe_49k.json", tokens.word_encoder)):
        for text, ids in zip(texts, encoder(tokenizer_file(name))(texts), strict=True):
            assert ids == encoded(text, name, 0)[:-1].tobytes()
    assert not [w for w in asked if w.isascii()]


def test_only_repeated_words_stay_in_memory():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    words = tokens._Words(tokenizer)
    for distinct in (["again", "once"], ["other", "again", "1st"]):
        which = np.array([*range(len(distinct)), distinct.index("again")])
        found = words.encode(distinct, which, np.array([0, len(which)]))
        ids = tokenizer.encode(" ".join(distinct[i] for i in which), add_special_tokens=False).ids
        assert np.frombuffer(found[0], "<u4").tolist() == ids
        assert list(words.places) == ["again"]


def test_patterns_hold_the_histogram():
    counts = {7: 1000, 5: 3, 3: 10**9, 1: 2}
    found = dict.fromkeys(counts, 0)
    for n, lengths in pack_histogram(counts, 8):
        assert sum(lengths) <= 8
        for length in lengths:
            found[length] += n
    assert found == counts


def test_token_files_round_trip(spark, docs):
    files = write_token_files(docs, shared_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), size=64)
    got, start = {r.doc_id: r for r in read_token_files(files).collect()}, 0
    for row in docs.orderBy("doc_id").collect():
        ids = encoded(row.text, "word_bpe_49k.json", 2)
        assert tuple(got[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    batch = open_token_file(files.first().path).get_batch(0)
    assert batch.column("tokens").type.list_size == batch.column("mask").type.list_size == 64


def test_edited_texts_and_equal_fingerprints(docs):
    rows = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    marks = {}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        assert rows[i].n_chars == len(text)
        assert marks.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint


def test_edits_against_a_plain_version(spark, mid_dir):
    rows = edited_fingerprints(documents(spark, mid_dir)).collect()
    texts = {r.doc_id: r.text or "" for r in documents(spark, mid_dir).collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    lost = 0
    for r in rows:
        text, following = texts[r.doc_id], texts[after[r.doc_id]]
        cut = len(text) // 3
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and (r.near_next == 1 or text != following)
        lost += r.near_edited <= r.near_next and text != following
    assert len(rows) == len(texts) and lost <= 0.03 * len(rows)


def test_secrets_and_masks(spark):
    lone, shared = "Zx81kPq0LmN7vB3tYw5R", "Ab12cD34eF56gH78iJ90"
    rows = [(1, f'é password = "hunter2hunter2" and {lone} end', "en", "a", 0), (2, "token: short AKIA" + "B" * 16, "en", "b", 0)]
    rows += [(10 + i, f"see {shared}.", "en", f"s{i}", 0) for i in range(4)]
    rows += [(20, None, None, None, 0), (21, "", "en", None, 0), (22, "secret=abcdefgh " * 300, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    at = rows[0][1].index(lone)
    assert found[1] == [("assign", 2, 28), ("lone", at, at + len(lone))]
    assert found[2] == [("access", 13, 33)]
    assert found[10] == found[20] == found[21] == []
    assert len(found[22]) == 300
    masked = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert masked[1] == 'é <secret>" and <secret> end'
    assert masked[10] == rows[2][1] and masked[20] is None and masked[22] == "<secret> " * 300


def test_secrets_of_rows_without_an_own_id(spark):
    rows = [(None, "password=hunter2hunter2", "a"), (None, "none", "a"), (7, "see secret=abcdefgh", "b"), (7, "token=ijklmnop", "b")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    places = sorted((r.doc_id or 0, [(s.start, s.end) for s in r.spans]) for r in found)
    assert places == [(0, []), (0, [(0, 23)]), (7, [(0, 14)]), (7, [(4, 19)])]


def test_mix_takes_its_targets(docs):
    sizes, spans = mix_sources(docs, [1, 2, 3], block_words=8)
    sized = {r.doc_id: r for r in sizes.collect()}
    taken = {r.doc_id: r.n for r in spans.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    assert all(r["size"] == len(re.findall(WORD, d.text or "")) for d in docs.collect() for r in [sized[d.doc_id]])
    assert all(n <= 3 * sized[i]["size"] for i, n in taken.items())
    for name in {*source.values()}:
        own = [i for i in source if source[i] == name]
        assert abs(sum(taken.get(i, 0) for i in own) - sized[own[0]].target) <= 24
    assert mixed_texts(docs, [1, 2, 3]).columns == docs.columns


def test_mixed_texts_join_no_distant_words(spark):
    rows = [(i, " ".join(f"{i}-{n}" for n in range(2000)), "en", "ab"[i % 2], 0) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    mixed, words = mixed_texts(docs, [1, 5]).collect(), 0
    for r in mixed:
        own = r.text.split()
        first = int(own[0].split("-")[1])
        assert own == [f"{r.doc_id}-{n}" for n in range(first, first + len(own))] and r.n_chars == len(r.text)
        words += len(own)
    assert len(mixed) > 10 and words == pytest.approx(20_000, abs=128)


def test_targets_stop_at_three_times_the_size():
    assert targets({"a": 10, "b": 1, None: 89}, [1, 2, 3]) == pytest.approx({"a": 24.25, "b": 3, None: 72.75})
    assert targets({}, [1]) == {}


def test_targets_agree_between_processes():
    said = "from sendwise.llm.mixing import targets; print(targets({chr(97 + i): i * i + 1 for i in range(20)} | {None: 7}, [1, 2, 3]))"
    runs = {subprocess.check_output([sys.executable, "-c", said], env=os.environ | {"PYTHONHASHSEED": str(seed)}) for seed in range(3)}
    assert len(runs) == 1


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_reaches_every_index(size):
    got = permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
    assert sorted(got) == list(range(size))
    assert list(permuted(got, np.full(size, size), np.full(size, 9, np.uint64), back=True)) == list(range(size))


def test_mix_joins_no_table_of_blocks(spark):
    rows = [(i, "w " * 500, "ab"[i % 2]) for i in range(200)]
    spans = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), [1, 3], block_words=4)[1].persist()
    # The only other tables are those of sources and of sums before groups of documents.
    assert spans._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2
    slots = spans.select("slot", "shard", F.col("doc_id") % 2).distinct().collect()
    assert len(slots) == 25_000
    assert [sum(r.shard == s for r in slots) for s in (0, 1)] == [16_384, 8_616]
    spans.unpersist()


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "http://c", None), (4, "http://d", ""), (5, "http://e", "é" * 10**6)]
    index = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), shared_folder(spark, "archives"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(index).collect()}
    assert got == {
        1: (4, "response", None), 3: (4, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2), 5: (2 * 10**6, "response", None)
    }
    place = index.where("page_id = 1").first()
    assert Bundle(place.path).record(place.frame, place.offset)[1].endswith(b"same")


def test_rows_that_share_an_id_stay_apart(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (2, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = read_archives(write_archives(pages, shared_folder(spark, "archives"))).collect()
    got = sorted((r.page_id, r.record_type, r.refers_to or 0) for r in found)
    assert got == [(1, "response", 0), (1, "response", 0), (2, "response", 0), (2, "revisit", 1), (2, "revisit", 1)]
    files = write_token_files(pages, shared_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), "page_id", "html")
    ids = sorted(len(encoded(html, "word_bpe_49k.json", 2)) for _, _, html in rows)
    read = read_token_files(files).collect()
    assert sorted(r.doc_id for r in read) == [1, 1, 2, 2, 2] and sorted(r.n_tokens for r in read) == ids
    assert sorted(r.start for r in read)[0] == 0 and len({r.start for r in read}) == 5


def test_languages_of_held_out_documents(spark, mid_dir):
    found = document_languages(spark, mid_dir).where("held_out")
    known = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).where("lang is not null").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 34!", None), (5, "", "de")] * 3
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, found string")
    model = fit_languages(docs)
    got = identify_languages(docs, model)
    assert got.columns == [*docs.columns, "lang_pred", "lang_score"]
    assert {(r.doc_id, r.lang_pred) for r in got.collect()} == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")}
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert pack_documents(none).count() == edited_fingerprints(none).count() == find_secrets(none).count() == 0
    assert mixed_texts(none, [1]).count() == 0
    assert read_token_files(write_token_files(none, shared_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"))).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(pages, shared_folder(spark, "archives"))).count() == 0


def test_stages_tell_rows_apart_without_ids(spark):
    said = [f"{word} is the first of the words in this text, " * 5 for word in ("Garden", "River", "Mountain")]
    texts = [f"{said[0]} password=hunter2hunter2", f"{said[1]} no more", f"{said[2]} secret=abcdefgh", *["one copy of the same few words"] * 3]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip([None, None, 7, 7, 7, None], texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.languages, corpus_pipeline.deduplication, corpus_pipeline.secrets):
        docs = saved(stage(spark, docs, ""), "stage")
    masked = [f"{said[0]} <secret>", texts[1], f"{said[2]} <secret>", texts[3]]
    assert sorted(r.text for r in docs.collect()) == sorted(masked)
    assert sum(len(r.text.split()) for r in mixed_texts(docs, [1], corpus_pipeline.ROW_KEY).collect()) == sum(len(t.split()) for t in masked)


def test_pipeline_on_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
