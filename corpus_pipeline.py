"""From raw documents to training batches: quality, language, near copies, source mixture, packing.

Every stage reads what the one before kept, as Parquet, and all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.llm.jaccard import jaccard_groups
from hostlake.llm.language import fit_languages, identify, rate_limits
from hostlake.llm.mixing import mix_sources
from hostlake.llm.packing import pack
from hostlake.llm.quality import fit_quality, quality_score
from hostlake.llm.queries import word_count
from hostlake.session import new_work_dir


def stored(docs: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read back."""
    path = f"{new_work_dir(docs.sparkSession, 'pipeline')}/{name}"
    docs.write.parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than bad.

    Null and empty texts are judged as texts without words.  Repeated rows are judged alike.
    """
    return docs.where(quality_score(F.col("text"), fit_quality(docs)) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages the corpus is labelled with.

    Texts that are null or without letters go.  Where no document is labelled there is nothing
    to judge by, and all stay.  Repeated rows are judged alike.
    """
    trees = fit_languages(docs)
    if not trees.languages:
        return docs
    found = stored(docs.select("*", identify(F.col("text"), trees).alias("_found")), "languages")
    answer = F.col("_found")
    # The score only compares the languages with one another; a text in none of them shows in its rate.
    near = [(answer["language"] == lang) & (answer["bits_per_byte"] <= limit) for lang, limit in rate_limits(found, answer="_found").items()]
    return found.where((answer["score"] >= 0.5) & reduce(or_, near, F.lit(False))).select(*docs.columns)


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``: the document's id and its place in the files, which tells apart rows with a null or repeated id."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    add = lambda df: df.select("*", F.struct("doc_id", place.alias("place")).alias("_row"))
    try:
        return add(docs)
    except AnalysisException:  # not straight from files
        return add(stored(docs, "documents"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: 0.8 or more on five-word runs.

    Repeated rows are copies too.  Texts that are null or without words are nobody's copy and stay.
    """
    rows = with_row(docs)
    groups = jaccard_groups(rows, key="_row", shingle=5, percent=80)
    return rows.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents once, those of small sources up to twice.  Null sources count as one source."""
    return mix_sources(docs, word_count()).select(*docs.columns)


def packed_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's bucket, batch and place.  Null texts have length 0; repeated documents go to different batches."""
    return pack(docs, word_count())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", one_of_each),
    ("source mixture", mixed_sources),
    ("packing", packed_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{work}/{number}")
    return docs
