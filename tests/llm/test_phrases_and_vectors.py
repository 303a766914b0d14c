"""Collocations, whitening and phrase search against brute-force versions, on rows built here with odd ones among them."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hostlake.llm import collocations, postings, queries, runs, whitening

SCHEMA = "doc_id long, text string, lang string, word string, n long, row long"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that phrases repeat; one is long and one has a single long word."""
    rng = random.Random(3)
    word = lambda: rng.choices(["New", "york", "the", "çity", "of", "a", "x1"], [5, 5, 9, 2, 6, 4, 1])[0]
    text = lambda n: "".join(word() + rng.choices([" ", "  ", "\t", ". ", ",", "\n"], [30, 2, 1, 2, 1, 1])[0] for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(80)]
    texts += texts[:20] + [None, "", " .\n,", "y" * 40_000, text(30_000), "new york new york new york"]
    return [(i, t, (None, "en", "und", "de")[i % 4], "w", 1, 1) for i, t in enumerate(texts)]


def expected_collocations(rows, least, top, percent):
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        inside = {g[i:j] for g, a in found.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1)
                  if j - i < len(g) and 100 * a >= percent * f[g[i:j]]}
        ranked = []
        for g in found.keys() - inside:
            score, k = min((2_000_000 * f[g] // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
            ranked.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out += [(lang, i, g.decode(), -a, l, r, total[lang], -s) for i, (s, a, g, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("burst,full,cut,top", [(1 << 16, 1 << 21, 1 << 20, 2000), (20, 60, 500, 7)])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, burst, full, cut, top):
    """The second case bursts containers, spills subtrees and cuts long texts all the time."""
    monkeypatch.setattr(collocations, "BURST", burst)
    monkeypatch.setattr(collocations, "FULL", full)
    monkeypatch.setattr(collocations, "word_runs", lambda *a: runs.word_runs(*a, cut=cut))
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(3)
    got = collocations.collocations(docs, least=5, top=top, percent=80)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = expected_collocations(rows + rows[:5], 5, top, 80)
    assert len(expected) > 20 and sorted(map(tuple, got.collect())) == expected


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "w", 1, 1)], SCHEMA)).collect() == []


def leaks(texts, items, window):
    """Hit word numbers and item keys per text, by looking at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    phrases = defaultdict(set)
    for key, text in items:
        w = split(text)
        for i in range(max(len(w) - window, 0) + 1):
            phrases[tuple(w[i:i + window])].add(key)
    phrases.pop((), None)
    for text in texts:
        w, hit, keys = split(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if found := phrases.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    keys |= found
        yield len(w), hit, sorted(str(k) for k in keys - {None})


@pytest.mark.parametrize("cut,block", [(1 << 20, 16 << 20), (300, 60)])
def test_phrases_are_found_where_they_stand(spark, rows, tmp_path, monkeypatch, cut, block):
    """The second case cuts long texts and searches for the items in several blocks."""
    monkeypatch.setattr(postings, "BLOCK_BYTES", block)
    monkeypatch.setattr(postings, "word_runs", lambda *a, cut=cut, **k: runs.word_runs(*a, cut=cut, **k))
    docs = rows + [(None, rows[0][1], None, "w", 1, 1), (None, "the of", None, "w", 1, 1), (7, rows[9][1], None, "w", 1, 1)]
    items = [(1, rows[3][1]), (2, rows[3][1]), (10, "York, NEW x1"), (None, rows[5][1]), (4, None), (5, " "), (6, "nowhere to be seen"), (1, "of the a of")]
    postings.write_index(spark.createDataFrame(docs, SCHEMA).repartition(3), f"{tmp_path}/index")
    found = postings.search(spark, f"{tmp_path}/index", spark.createDataFrame(items, "item_id long, text string"), window=5)
    places = lambda spans: sorted(i for s in spans for i in range(s["first"], s["last"] + 1))
    got = sorted((str(r.key), r.n_words, places(r.spans), r["items"]) for r in found.collect())
    expected = [(str(d[0]), n, sorted(hit), keys) for d, (n, hit, keys) in zip(docs, leaks([d[1] for d in docs], items, 5))]
    assert sum(bool(hit) for _, _, hit, _ in expected) > 5 and got == sorted(expected)


def test_near_phrases_need_slack(spark, tmp_path):
    docs = [(1, "one two three four"), (2, "one two and three four"), (3, "four three two one"), (4, "one two"), (5, "three four")]
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    postings.write_index(spark.createDataFrame(docs, "doc_id int, text string").coalesce(1), f"{tmp_path}/index")
    hits = lambda slack: sorted(r.key for r in postings.search(spark, f"{tmp_path}/index", items, window=4, slack=slack).collect() if r["items"])
    assert (hits(0), hits(1), hits(6)) == ([1], [1, 2], [1, 2, 3])
    with pytest.raises(ValueError):
        postings.search(spark, f"{tmp_path}/index", items, window=70)


def test_search_without_texts_or_items(spark, tmp_path):
    none = spark.createDataFrame([], "item_id long, text string")
    postings.write_index(spark.createDataFrame([], SCHEMA), f"{tmp_path}/empty")
    assert postings.search(spark, f"{tmp_path}/empty", none).collect() == []
    postings.write_index(spark.createDataFrame([(1, "some words", None, "w", 1, 1)], SCHEMA), f"{tmp_path}/one")
    assert [tuple(r) for r in postings.search(spark, f"{tmp_path}/one", none).collect()] == [(1, 2, [], [])]


VECTORS = "vec_id long, v array<float>, x array<long>, key string"


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + rng.normal(size=6) * 40).astype(np.float32).tolist()
    odd = [None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [math.nan] * 6, [math.inf] * 6, [], [1.0, 2.0], [1e30] * 6]
    rows = [(i, v, [1], "k") for i, v in enumerate(points + points[:40] * 3 + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3), "vec_id", "v", components=4).collect()
    grid = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v, *_ in rows[:420]}
    fit = sorted({tuple(x) for x in grid.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * a - s for a, s in zip(x, sums)] for x in fit], object)
    covariance = (centred.T @ centred / n ** 3).astype(float)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert {r.vec_id: int(r.deviation) for r in got} == {i: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in grid.items()}
    by_vector = {tuple(grid[r.vec_id]): r.whitened for r in got}
    z = np.array([by_vector[x] for x in fit])
    assert np.allclose(z.T @ z / n, np.eye(4), atol=1e-9) and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[:4] / values.sum())
    axes = z.T @ (centred.astype(float) / n) / n  # the covariance of each component with the entries
    assert np.allclose((axes ** 2).sum(axis=1), values[:4])


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], [1], "k"), (2, [0.5, 0.25], [1], "k")], VECTORS)
    assert [(r.n, int(r.deviation), r.whitened) for r in whitening.whiten(same, "vec_id", "v").collect()] == [(1, 0, [])] * 2
    assert whitening.whiten(same.where("false"), "vec_id", "v").collect() == []


def test_bit_planes_give_exact_products():
    values = np.random.default_rng(2).integers(0, 1 << 9, (130, 5))
    planes = whitening.plane_products(values, 9)
    assert (sum(layer << s for s, layer in enumerate(planes)) == values.T @ values).all()
    assert whitening._square_sums(np.array([[(1 << 51) + 3, -5]])) == [((1 << 51) + 3) ** 2 + 25]


def test_tables_of_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in queries.benchmark_leaks(spark, folder).collect()}
    for (i, _), (n, hit, keys) in zip(documents.items(), leaks(documents.values(), items, 10)):
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) == (n, len(hit), len(keys), bool(hit))
    whitened = queries.whitened_embeddings(spark, folder)
    assert whitened.count() == 16 * spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert whitened.schema["deviation"].dataType.simpleString() == "bigint"


def test_long_texts_are_cut_between_words():
    column = pa.array(["a bb. ccc " * 50, None, "dd"])
    table, breaks = collocations.WORDS, collocations.BREAKS
    whole, = runs.word_runs(column, table, breaks)
    parts = [r for text in column for r in runs.word_runs(pa.array([text], pa.string()), table, breaks, 2, cut=40)]
    assert len(parts) > 10 and all(p.repeated == 2 for p in parts[1:-2])
    assert np.concatenate([p.hash[p.repeated:] for p in parts]).tolist() == whole.hash.tolist()
    assert np.concatenate([p.part[p.repeated:] for p in parts[:-2]]).tolist() == whole.part[:150].tolist()
