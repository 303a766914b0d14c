"""Models learn from each text once, however often it was copied; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

from hostlake.llm import language, quality


def texts(n, seed=2):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ba", "lo", "mi", "tu"], k=2))
    return [" ".join(word() for _ in range(40)) + "." for _ in range(n)]


def test_quality_sample_holds_each_text_once(spark, monkeypatch):
    found, sizes = texts(60), []
    rows = [(t,) for t in found + [found[0]] * 600 + [None]]
    train = quality.train_scorer
    monkeypatch.setattr(quality, "train_scorer", lambda x, y: sizes.append(len(x)) or train(x, y))
    quality.fit_quality(spark.createDataFrame(rows, "text string"))
    assert sizes == [60]


def test_copies_do_not_change_the_language_trees(spark):
    found = texts(40)
    rows = [(t, "aa") for t in found] + [(t.translate(str.maketrans("aoiu", "xyzw")), "bb") for t in found]
    docs = spark.createDataFrame(rows, "text string, lang string")
    copied = docs.union(spark.createDataFrame(rows[:1] * 300, "text string, lang string"))
    answers = [docs.select(language.identify(F.col("text"), language.fit_languages(df)).alias("a")).orderBy("a").collect() for df in (docs, copied)]
    assert answers[0] == answers[1]
