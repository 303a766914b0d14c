"""Corpus operators against brute-force versions and exact round trips, on rows built here with odd ones among them."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostlake.llm import crossentropy, jaccard, language, mixing, packing, quality, rules, spots, tokens, warc

SYLLABLES = {"aa": ["ba", "lo", "mi", "tu", "ke"], "bb": ["strn", "vlk", "prst", "grz", "chm"]}
SCHEMA = "doc_id long, text string, lang string, source string, node long, key string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(seed=1, n=60):
    """Made-up texts in two invented languages, with near and exact copies and odd rows."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        text = [("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))) for _ in range(rng.randint(1, 120))]
        rows.append((lang, text))
    for k in range(0, n, 4):
        lang, text = rows[k]
        edited = list(text)
        edited[rng.randrange(len(text))] = "Changed"
        rows += [(lang, edited), (lang, text)]
    texts = [(lang, " ".join(t)) for lang, t in rows] + [("aa", None), (None, ""), ("bb", " \n\t "), (None, "12 34 !"), ("aa", "word " * 30_000), ("aa", "x")]
    return [(i, t, lang, None if i % 7 == 0 else f"s{i % 3 % 2}", -i, "k") for i, (lang, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_groups(rows, size, percent):
    sets, parent = {}, {r[0]: r[0] for r in rows}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i, text, *_ in rows:
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 50)])
def test_copies_equal_all_pairs(docs, rows, size, percent):
    got = jaccard.jaccard_groups(docs, shingle=size, percent=percent).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(rows, size, percent)


def test_chains_of_copies_are_one_group_though_their_ends_differ(spark):
    text = [f"w{i}" for i in range(100)]
    rows = [(k, " ".join(["new"] * 0 + [f"n{i}" if i < 2 * k else w for i, w in enumerate(text)])) for k in range(30)]
    got = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected_groups(rows, 4, 85)
    assert got.select("component_id").distinct().count() == 1


def test_group_whose_members_resemble_only_some_others(spark):
    """Made-up copies of one text with a few words changed in each, so that pairs lie on both sides of the limit."""
    rng, base = random.Random(3), [f"w{i}" for i in range(150)]
    rows = [(k, " ".join(rng.choice("xyz") if i in changed else w for i, w in enumerate(base)))
            for k in range(150) for changed in [set(rng.sample(range(150), rng.randint(1, 4)))]]
    got = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(rows, 4, 85)


def test_language_on_texts_not_trained_on(spark, docs, empty):
    trees = language.fit_languages(docs)
    unseen = spark.createDataFrame(corpus(seed=2), SCHEMA)
    got = unseen.select("text", "lang", language.identify(F.col("text"), trees).alias("x")).collect()
    named = [r for r in got if r.lang and r.text and len(r.text) > 20 and "word" not in r.text]
    assert np.mean([r.x.language == r.lang for r in named]) > 0.95
    assert all(r.x.language == "und" for r in got if not re.search("[a-z]", r.text or ""))
    assert all(0 <= r.x.score <= 1 for r in got)
    nothing = docs.select(language.identify(F.col("text"), language.fit_languages(empty)).alias("x"))
    assert nothing.where("x.language <> 'und'").isEmpty()


def test_language_stage_drops_texts_in_other_languages(spark, docs):
    """The sentences are made up for the test."""
    other = ["Dzisiaj pogoda jest bardzo dobra i idziemy do parku.", "Сегодня мы идём гулять в большой парк.", "今日は天気がとても良いので公園へ行きます。", "qwxz hjfd pqqx wzzk"]
    mixed = docs.unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(other)], "doc_id long, text string"), allowMissingColumns=True)
    kept = [r.doc_id for r in corpus_pipeline.known_language(spark, mixed, "").collect()]
    clean = [r.doc_id for r in docs.where("lang is not null and length(text) > 20").collect()]
    assert max(kept) < 1000
    assert len(set(clean) - set(kept)) <= 0.02 * len(clean)


def test_code_length_equals_context_by_context_prices(docs):
    trees = language.fit_languages(docs, order=2)
    text, counts = b"balomitu vlk", {}
    # Copies of a text count once.
    trained = [t.encode() for t, lang in docs.select("text", "lang").distinct().collect() if t and lang == "aa"]
    for t in trained:
        padded = b"\0\0" + t
        for i in range(2, len(padded)):
            for k in range(3):
                counts.setdefault(padded[i - k:i], {}).setdefault(padded[i], 0)
                counts[padded[i - k:i]][padded[i]] += 1
    bits, padded = 0.0, b"\0\0" + text
    for i in range(2, len(padded)):
        for k in (2, 1, 0, -1):
            seen = counts.get(padded[i - k:i], {}) if k >= 0 else None
            if seen is None:
                bits += 8
            elif padded[i] in seen:
                bits -= np.log2(seen[padded[i]] / (sum(seen.values()) + len(seen)))
                break
            elif seen:
                bits -= np.log2(len(seen) / (sum(seen.values()) + len(seen)))
    data = np.frombuffer(text, np.uint8)
    got = trees.code_lengths(language.Texts(data, np.array([0, len(data)])))[0, trees.languages.index("aa")]
    assert got == pytest.approx(bits, rel=1e-4)


def test_text_statistics_equal_plain_counting(docs, rows):
    extra = [(900, "a b c d e x a b c d e\nline\nline\n \n \n# $$ É", None, None, 0, "")]
    df = docs.unionByName(docs.sparkSession.createDataFrame(extra, SCHEMA))
    texts = {r[0]: r[1] for r in rows + extra}
    for r in rules.text_statistics(df).collect():
        text, w = texts[r.doc_id] or "", words(texts[r.doc_id])
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = {x for x in windows if windows.count(x) > 1} if len(w) < 5000 else set(windows)
        covered = {i + k for i, x in enumerate(windows) if x in twice for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_rules_find_the_planted_threshold(spark, empty):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        text = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(60)]
        bad = i % 5 == 0
        rows.append((" ".join(w + "%%" if bad and k % 2 else w for k, w in enumerate(text)), bad))
    stats = rules.text_statistics(spark.createDataFrame(rows, "text string, bad boolean"), keep=("bad",))
    learned = rules.learn_rules(stats, "bad")
    assert learned and stats.where(rules.rejecting_rule(learned).isNotNull() != F.col("bad")).isEmpty()
    nothing = rules.text_statistics(empty.withColumn("bad", F.lit(True)), keep=("bad",))
    assert rules.learn_rules(nothing, "bad") == []


def test_archives_give_back_all_pages(spark, tmp_path):
    page = "<p>" + "é" * 60
    pages = [(5, page, "u\r\nX: 1"), (3, page, None), (9, page, "v"), (1, "short", "a"), (2, "short", "b"), (4, None, "c"), (7, "x" * 2_000_000, "d"), (3, page, "again")]
    df = spark.createDataFrame(pages, "page_id long, html string, url string")
    warc.write_warc(warc.as_records(df, "page_id", F.col("html"), F.col("url")), f"file://{tmp_path}/w")
    read = warc.read_warc(spark, f"file://{tmp_path}/w")
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_length, r.payload_digest) for r in read.collect())
    name = lambda i: f"<urn:page:{i}>"
    data = lambda h: (h or "").encode()
    assert got == sorted(
        (name(i), "revisit" if h == page and i > 3 else "response", name(3) if h == page and i > 3 else None, len(data(h)), "sha256:" + hashlib.sha256(data(h)).hexdigest())
        for i, h, _ in pages)
    assert {bytes(r.payload) for r in read.where("record_type = 'response'").collect()} == {data(h) for _, h, _ in pages}
    assert read.where("record_type = 'revisit'").count() == 2
    assert "PushedFilters: []" not in read.where("record_type = 'revisit'")._jdf.queryExecution().toString()
    assert warc.read_warc(spark, f"file://{tmp_path}/w", payload=False).where("payload is not null").isEmpty()


def test_fingerprints(docs, rows):
    got = docs.select("doc_id", spots.fingerprint(F.col("text")).alias("f"))
    sets = {r.doc_id: r.f for r in got.collect()}
    by_text = {}
    for i, text, *_ in rows:
        assert by_text.setdefault(text or "", sets[i]) == sets[i]
    pair = docs.sparkSession.createDataFrame([("the cat sat on the warm mat and slept in the sun", "the cat sat on the warm mat and slept in the rain"), ("", None), ("one", "")], "a string, b string")
    near = [r[0] for r in pair.select(spots.likeness(spots.fingerprint(F.col("a")), spots.fingerprint(F.col("b")))).collect()]
    assert 0.3 < near[0] < 1 and near[1:] == [1.0, 0.0]


def test_heuristics_and_scorer_tell_junk_from_prose(spark, empty):
    rng = random.Random(5)
    prose = lambda: ". ".join(" ".join(rng.choice(SYLLABLES["aa"]) + rng.choice(SYLLABLES["aa"]) for _ in range(9)) for _ in range(8)) + "."
    junk = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", "%%% "), lambda: " ".join(w for w in prose().split()[:4] for _ in range(30))]
    rows = [(prose() if i % 6 else junk[i // 6 % 3](), i % 6 > 0) for i in range(900)] + [(None, False), ("", False)]
    df = spark.createDataFrame(rows, "text string, good boolean")
    model = quality.fit_quality(df)
    wrong = df.where((quality.quality_score(F.col("text"), model) >= 0.5) != F.col("good")).count()
    assert wrong <= 9
    assert quality.fit_quality(empty).bias == 0


def test_losses_prefer_the_target(docs, empty):
    loss = crossentropy.loss_differences(docs, docs.where("lang = 'bb'")).cache()
    rows = docs.dropDuplicates(["doc_id"]).join(loss, "doc_id")
    mean = dict(rows.where("length(text) > 50").groupBy("lang").agg(F.avg("difference")).collect())
    assert mean["bb"] + 0.5 < mean["aa"]
    assert loss.count() == docs.count()
    assert rows.where("(text is null or trim(text) = '') and difference is not null").isEmpty()
    assert crossentropy.loss_differences(empty, empty).isEmpty()


def test_losses_equal_those_from_exact_counts(spark):
    """More different pairs than a table of a million entries could keep apart, in several chunks."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(60_000 * rng.random() ** 3)}" for _ in range(4000)) for _ in range(400)]
    near = set(range(0, 400, 9))

    def counts(chosen):
        word, context, pair = Counter(), Counter(), Counter()
        for i in chosen:
            now = texts[i].split()
            before = [None, *now[:-1]]
            word.update(now), context.update(before), pair.update(zip(before, now))
        return word, context, pair

    size = len(counts(range(400))[0])
    assert len(counts(range(400))[2]) > 1 << 20

    def chance(model, before, now):
        (word, context, pair), total, kinds = model
        alone = (word[now] + kinds / size) / (total + kinds)
        return 0.7 * pair[before, now] / context[before] + 0.3 * alone if context[before] else alone

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = crossentropy.loss_differences(df, spark.createDataFrame([(i,) for i in near], "doc_id long"), chunk_bytes=1 << 20)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == 400
    for i in (0, 1, 399):
        now, others = texts[i].split(), set(range(400)) - {i}
        models = [counts(x) for x in (others, others & near, others - near)]
        totals = [(m, m[0].total(), len(m[0])) for m in models]
        both = np.array([[chance(m, *x) for x in zip([None, *now[:-1]], now)] for m in totals])
        close, usual = (-np.log2((side + both[0]) / 2).mean() for side in both[1:])
        assert np.allclose([got[i].background_loss, got[i].target_loss, got[i].difference], [usual, close, close - usual])


def test_losses_tell_how_a_text_reads_not_whether_it_is_listed(spark, data_dir):
    """Good documents score alike with and without their label, and bad ones higher."""
    folder = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    listed = labels.where("quality = 1 and doc_id % 2 = 0")
    scored = crossentropy.loss_differences(documents, listed).join(labels, "doc_id")
    group = F.when(F.col("quality") == 0, "bad").when(F.col("doc_id") % 2 == 0, "listed").otherwise("withheld")
    mean = dict(scored.where("n_words > 20").groupBy(group).agg(F.avg("difference")).collect())
    assert abs(mean["listed"] - mean["withheld"]) < 0.1
    assert mean["bad"] > max(mean["listed"], mean["withheld"])


def test_boundaries_are_the_best_of_all():
    lengths, counts = np.array([1, 2, 5, 6, 20, 21, 50]), np.array([5, 1, 9, 2, 3, 3, 1])
    cost = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts))
    best = min(cost([*some, 50]) for some in itertools.combinations(lengths[:-1], 2))
    assert cost(packing.best_boundaries(lengths, counts, lengths * counts, 3)) == best


def test_batches_fill_their_budget(docs, rows, empty):
    got = packing.pack(docs, F.length("text"), budget=2000, buckets=4).collect()
    assert len(got) == len(rows) + 1 and all(r.padding >= 0 for r in got)
    sizes = {}
    for r in got:
        sizes.setdefault(r.bucket_length, {}).setdefault(r.batch, []).append(r.place)
    for length, batches in sizes.items():
        room = max(2000 // max(length, 1), 1)
        assert all(sorted(p) == list(range(len(p))) for p in batches.values())
        filled = [len(p) for p in batches.values()]
        assert max(filled) <= room and max(filled) - min(filled) <= 1 and len(batches) == -(-sum(filled) // room)
    assert packing.pack(empty, F.length("text")).count() == 0


def test_mixture_repeats_small_sources_within_the_limit(spark, empty):
    rows = [(i, "big" if i % 10 else None if i % 20 else "small", 10) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix_sources(df, F.col("n"), repeats=3.0)
    uses = {r.source: (r.uses, r.documents) for r in mixed.groupBy("source").agg(F.count("*").alias("uses"), F.countDistinct("doc_id").alias("documents")).collect()}
    assert uses["big"] == (3600, 3600) and uses[None][1] == uses["small"][1] == 200
    assert uses[None][0] == pytest.approx(600, abs=5) and uses["small"][0] == pytest.approx(600, abs=5)
    early = mixed.where("mix_position < 0.5").groupBy("source").count().collect()
    assert all(r["count"] == pytest.approx(uses[r.source][0] / 2, rel=0.15) for r in early)
    assert mixing.mix_sources(empty, F.length("text")).count() == 0


def test_token_counts_equal_best_split_of_each_word(docs, rows):
    vocabulary = {bytes([b]): -9.0 for b in range(256)} | {b"ba": -3.0, b"balo": -4.0, b" ba": -3.5, b"lomi": -2.0, b"word": -1.0, b" word": -1.5}

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            table.append(max(((table[s][0] + vocabulary[word[s:end]], table[s][1] + 1) for s in range(end) if word[s:end] in vocabulary), key=lambda x: x[0]))
        return table[-1][1]

    got = dict(docs.select("doc_id", tokens.count_tokens(F.col("text"), vocabulary)).collect())
    for i, text, *_ in rows:
        assert got[i] == sum(best(w.encode()) for w in tokens.regex.findall(tokens.PRE_TOKEN, text or "")), i
