"""The whole pipeline over made-up documents with null ids, repeated rows, copies and odd texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostlake.llm import mixing, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rng, rows = random.Random(8), []
    word = lambda: "".join(rng.choices(["ba", "lo", "mi", "tu", "ke", "ra", "so"], k=rng.randint(1, 4)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(6, 14))).capitalize() + "."
    for i in range(150):
        rows.append((i, " ".join(sentence() for _ in range(rng.randint(4, 20))), "aa", f"s{min(i % 12, 1)}"))
    near = lambda text: text + " Changed."
    rows += [(None, rows[i][1], "aa", "s1") for i in range(3)] + [(None, " ".join(sentence() for _ in range(9)), None, None) for _ in range(3)]
    rows += [(200, near(rows[9][1]), "aa", "s0"), (9, rows[20][1], "aa", "s1"), rows[30], rows[30]]
    rows += [(300, None, "aa", "s1"), (301, "", "aa", None), (302, " \n", None, "s0"), (303, "$$$ ### 12", "aa", "s0")]
    path = f"{tmp_path_factory.mktemp('docs')}/documents.parquet"
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_stages_keep_columns_and_null_ids(spark, docs, tmp_path):
    df = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, df, "")
        assert kept.schema.names == docs.schema.names
        kept.write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        assert df.where("doc_id is null").count() >= 3
    assert df.where("text is null or text rlike '^[^a-z]*$'").count() == 0


def test_one_of_each_text_stays(spark, docs):
    kept = corpus_pipeline.one_of_each(spark, docs.select(*docs.columns).distinct().unionByName(docs.where("doc_id = 30")), "").collect()
    plain = lambda text: (text or "").removesuffix(" Changed.")
    groups = {plain(r.text) for r in docs.collect() if (r.text or "").strip()}
    assert Counter(plain(r.text) for r in kept if (r.text or "").strip()) == Counter(groups)
    assert sum(not (r.text or "").strip() for r in kept) == 3
    assert sum(r.doc_id is None for r in kept) >= 3


def test_run_gives_every_document_a_batch(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 100 and packed.where("batch is null or bucket_length < n_tokens").count() == 0


def test_pipeline_without_documents_or_labels(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.count()


def test_repeated_documents_are_packed_apart(spark):
    rows = [(i % 400, 20 + i % 400 % 31) for i in range(1000)] + [(1, 1000)] * 4
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n long"), F.col("n"), buckets=3, budget=1999).collect()
    batches = Counter((r.bucket_length, r.batch) for r in packed)
    assert max(Counter((r.bucket_length, r.batch, r.doc_id) for r in packed).values()) == 1
    assert all(n * length <= 1999 for (length, _), n in batches.items())
    for bucket in {length for length, _ in batches}:
        assert bucket == max(r.n_tokens for r in packed if r.bucket_length == bucket)
        sizes = [n for (length, _), n in batches.items() if length == bucket]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == -(-sum(sizes) // max(1, 1999 // bucket))
    assert len({(r.bucket_length, r.batch, r.place) for r in packed}) == len(rows)


def test_mixtures_keep_clashing_columns(spark):
    rows = [(i, "big" if i % 10 else "small", 5, 1, 2, 3.0) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long, mix_pass int, _uses int, _of double")
    mixed = mixing.mix_sources(df, F.col("n"))
    assert mixed.columns == ["doc_id", "source", "n", "_uses", "_of", "mix_pass", "mix_position"]
    uses = Counter(r.source for r in mixed.collect())
    assert uses == {"big": 180, "small": 40}
    assert {(r["_uses"], r["_of"]) for r in mixed.collect()} == {(2, 3.0)}
