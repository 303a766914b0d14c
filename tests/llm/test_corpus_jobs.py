"""Corpus jobs over whole small tables, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_languages_of_held_out_documents(spark, folder, texts):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, folder).join(documents, "doc_id").collect()
    assert len(got) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == "und" for r in got if not any(c.isalpha() for c in texts[r.doc_id]))
    right = [r.lang_pred == r.lang for r in got if r.held_out and r.lang is not None]
    assert sum(right) > 0.9 * len(right) > 0


def test_statistics_and_limits_of_the_rules(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_rules(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = WORD.findall(text)
        lines = Counter(x for x in text.split("\n") if WORD.search(x))
        windows = defaultdict(list)
        for at in range(len(words) - 4):
            windows[tuple(words[at:at + 5])].append(at)
        repeated = len({at + k for places in windows.values() if len(places) > 1 for at in places for k in range(5)})
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (lines.total() - len(lines), repeated)
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_archived_pages_keep_their_payloads(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = {r.page_id: r for r in queries.page_archives(spark, folder).collect()}
    assert set(got) == set(pages)
    for i, payload in pages.items():
        copy_of = first[payload] if len(payload) >= 100 and first[payload] != i else None
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if copy_of is None else "revisit", copy_of)


def test_copies_equal_all_pairs(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[at:at + 4]) for at in range(max(len(words) - 3, 1))} if words else set()
    component = {i: i for i in sets}

    def least(i):
        while component[i] != i:
            i = component[i]
        return i

    filled = sorted(i for i in sets if sets[i])
    for at, i in enumerate(filled):
        for j in filled[at + 1:]:
            a, b = sets[i], sets[j]
            if 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 85 * (len(a) + len(b) - both):
                    low, high = sorted((least(i), least(j)))
                    component[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.document_copies(spark, folder).collect()}
    assert got == {i: (len(s), least(i)) for i, s in sets.items()}


def test_every_document_is_scored_and_placed(spark, folder, texts):
    quality = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in quality) == sorted(texts) and all(r.kept == (r.score >= 0.5) for r in quality)
    losses = {r.doc_id: r for r in queries.document_losses(spark, folder).collect()}
    assert set(losses) == set(texts) and all((r.difference is None) == (r.n_words == 0) for r in losses.values())
    batches = queries.document_batches(spark, folder)
    assert sorted(r.doc_id for r in batches.select("doc_id").collect()) == sorted(texts)
    assert batches.groupBy("bucket_length", "batch", "place").count().where("count > 1").isEmpty()
    uses = queries.source_mixture(spark, folder).groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id for r in uses} <= set(texts) and max(r.n for r in uses) <= 2
