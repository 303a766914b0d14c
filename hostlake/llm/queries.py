"""One job per operator over the corpus tables of a folder (``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.llm import collocations, crossentropy, jaccard, language, mixing, packing, postings, quality, rules, tokens, warc, whitening
from hostlake.llm.words import word_list
from hostlake.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count():
    """Words of ``text``, as the length of a document for mixing and packing."""
    return F.size(word_list(F.coalesce(F.col("text"), F.lit(""))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A quarter of them, by a checksum of the id, is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    trees = language.fit_languages(documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), trees).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits_per_byte")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition statistics of every document, and whether basic limits and rules learned from ``labels`` keep it."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    # The statistics are kept, so texts are read once and only counts meet the labels.
    statistics, path = rules.text_statistics(documents), f"{new_work_dir(spark, 'rules')}/statistics"
    statistics.write.parquet(path)
    statistics = spark.read.schema(statistics.schema).parquet(path)
    learned = rules.learn_rules(statistics.join(labels, "doc_id"), "bad")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    out = statistics.withColumns({"base_failed": failed, "rule": rules.rejecting_rule(learned)})
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with equal payloads stored once, and read the archives back."""
    pages, path = table(spark, folder, "pages"), f"{new_work_dir(spark, 'warc')}/archives"
    warc.write_warc(warc.as_records(pages, "page_id", F.col("html"), F.col("url")), path)
    page = lambda c: F.regexp_extract(c, "([^:]+)>$", 1).cast(pages.schema["page_id"].dataType)
    stored = F.col("payload").isNotNull()
    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "target_uri",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from heuristics alone, and whether it is kept."""
    documents = table(spark, folder, "documents")
    scored = documents.select("doc_id", quality.quality_score(F.col("text"), quality.fit_quality(documents)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like the whole corpus."""
    documents = table(spark, folder, "documents")
    return crossentropy.loss_differences(documents, table(spark, folder, "labels").where("quality = 1"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a batch of documents of similar length in words."""
    return packing.pack(table(spark, folder, "documents"), word_count())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mixture that repeats small sources up to twice."""
    documents = table(spark, folder, "documents")
    return mixing.mix_sources(documents.select("doc_id", "source", word_count().alias("n_words")), F.col("n_words"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.85 or more on four-word runs."""
    return jaccard.jaccard_groups(table(spark, folder, "documents"), shingle=4, percent=85)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; ``vocabulary`` is a rank file, by default the multilingual one in ``TOKENIZER_DIR``."""
    pieces = tokens.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return table(spark, folder, "documents").select("doc_id", tokens.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 strongest components, one row for each.

    ``deviation`` is null where it does not fit in 64 bits.
    """
    found = whitening.whiten(table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold runs of ten words of a benchmark item, how many of their words, and of which items."""
    index = f"{new_work_dir(spark, 'postings')}/index"
    postings.write_index(table(spark, folder, "documents"), index)
    found = postings.search(spark, index, table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "items",
    )
