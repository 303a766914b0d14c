"""Search for similar fingerprints against a comparison of all pairs, on sets made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hostlake.llm import spots

SCHEMA = "doc_id long, spots array<long>, query string, id string, band long"


def name(found):
    return hashlib.sha256("".join(f"{x:08x}" for x in found).encode()).hexdigest()


def made_up_sets(seed=3):
    """Families of similar sets of 1 to 200 spots; spots below 5 are in most sets."""
    rng, sets = random.Random(seed), [[], [], None, [7], [7, 9], list(range(8)), list(range(10))]
    for size in (3, 5, 10, 40, 200):
        for _ in range(6):
            base = rng.sample(range(5, 1 << 32), size) + [x for x in range(5) if rng.random() < 0.8]
            for _ in range(6):
                kept = [x for x in base if rng.random() < 0.9]
                sets.append(sorted(set(kept + rng.sample(range(5, 1 << 32), rng.randint(0, 1 + size // 10)))))
    return sets + sets[-20:]


@pytest.mark.parametrize("percent", [30, 50, 80])
def test_similar_prints(spark, percent):
    sets = made_up_sets()
    docs = spark.createDataFrame([(i, s, "q", "i", 0) for i, s in enumerate(sets)], SCHEMA)
    strange = [(-1, [1, 2, 3, 4, 99], "q", "i", 0), (-2, None, None, None, None)]
    queries = docs.where("doc_id % 5 = 0").union(spark.createDataFrame(strange, SCHEMA))
    asked = [s for i, s in enumerate(sets) if i % 5 == 0] + [strange[0][1]]
    expected = {}
    for a in asked:
        for b in sets:
            if a and b and a != b:
                both = len(set(a) & set(b))
                either = len(a) + len(b) - both
                if 100 * both >= percent * either:
                    expected[name(a), name(b)] = both / either
    got = spots.similar_prints(queries, docs, percent).collect()
    assert len(got) == len(expected) > 20 and {(r.query, r.match): r.likeness for r in got} == expected
    assert spots.similar_prints(queries, docs.where("false"), percent).isEmpty()


def test_an_edited_text_is_found(spark):
    words = [f"{'the ' * (i % 3 == 0)}word{i}" for i in range(400)]
    texts = [(" ".join(words),), (" ".join(words[:-8]),), (" ".join(reversed(words)),), ("",), (None,)]
    prints = spark.createDataFrame(texts, "text string").select("text", spots.fingerprint(F.col("text")).alias("spots"))
    found = spots.similar_prints(prints.limit(1), prints).select("match").collect()
    assert [r.match for r in found] == [r.id for r in prints.where(F.col("text") == texts[1][0]).select(spots.print_id(F.col("spots")).alias("id")).collect()]
