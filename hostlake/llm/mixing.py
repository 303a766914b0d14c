"""Mixing sources by temperature.

Source weights are the sources' token shares raised to an exponent between 0 (all
equal) and 1 (as they are), found by bisection to meet a target entropy or a limit on
how often a source is repeated.  The mixture is then made of passes over each source.
Every pass is its own random order of the source's documents, cut into blocks; the
last pass stops after the block in which the source's token budget is met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlake.session import new_work_dir

#: Blocks per source and pass: budgets are met to within one block.
BLOCKS = 1024


def _share_power(exponent: float) -> Column:
    return F.pow("share", F.lit(exponent))


def find_exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None, steps: int = 20) -> float:
    """Largest exponent that gives ``entropy`` bits or more, or repeats no source more than ``repeats`` times at least.

    ``sources`` has a positive ``share`` per source.  With ``repeats`` the smallest such
    exponent is meant: the flattest mixture within the limit.  Bisection stops after
    ``steps`` halvings.  An entropy out of reach gives 0, that is, equal weights.
    """
    def value(exponent: float) -> float:
        if entropy is not None:
            power = _share_power(exponent)
            row = sources.agg(F.sum(power).alias("z"), F.sum(power * F.log2(power)).alias("s")).first()
            return (math.log2(row.z) - row.s / row.z) - entropy
        row = sources.agg((F.max(_share_power(exponent - 1)) / F.min(_share_power(exponent - 1))).alias("most")).first()
        return row.most - repeats

    low, high = 0.0, 1.0
    if (entropy is not None and value(1.0) >= 0) or (entropy is None and value(0.0) <= 0):
        return 1.0 if entropy is not None else 0.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) > 0 else (low, middle)
    return low if entropy is not None else high


def _order(index: Column, *columns: str) -> Column:
    """A number in [0, 1) that puts a source's documents in another order in each pass."""
    return F.pmod(F.xxhash64(F.lit("pass"), index, *columns), F.lit(1 << 40)) / float(1 << 40)


def mix_sources(documents: DataFrame, tokens: Column, source: str = "source", key: tuple[str, ...] = ("doc_id",), repeats: float | None = 2.0, entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """The documents of the mixture: all columns, once per use, with ``mix_pass`` and ``mix_position`` added.

    Reading in order of ``mix_position`` (0 to 1) gives every source its weight all along.
    ``budget`` is the mixture's size in tokens; by default it is the least that uses
    every document once or more.  A null source is a source of its own.  Sources
    without any token keep their documents once.  Rows alike in ``key`` stay together.
    Columns of the input called ``mix_pass`` or ``mix_position`` are replaced.
    """
    sized = documents.select(*{source: 0, **dict.fromkeys(key)}, F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("_tokens"))
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "mixing")
    totals = sized.groupBy(source).agg(F.sum("_tokens").alias("_total"))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.schema(totals.schema).parquet(f"{folder}/totals")
    everything = totals.agg(F.sum("_total")).first()[0] or 1
    used = totals.where("_total > 0").select(source, "_total", (F.col("_total") / everything).alias("share"))

    exponent = find_exponent(used, entropy, repeats) if not used.isEmpty() else 1.0
    scale = used.agg(F.sum(_share_power(exponent)).alias("z"), F.min(_share_power(exponent - 1)).alias("least")).first()
    per_share = budget / everything / scale.z if budget is not None else 1 / (scale.least or 1)
    uses = F.round(F.coalesce(_share_power(exponent - 1) * per_share, F.lit(1.0)), 9)
    plan = totals.withColumn("share", F.when(F.col("_total") > 0, F.col("_total") / everything)).select(
        F.col(source).alias("_source"), uses.alias("_uses"), F.floor(uses).cast("int").alias("_full"), ((uses - F.floor(uses)) * F.col("_total")).alias("_rest")
    )

    # The last pass of each source: its blocks in order, up to the one that meets what is left of the budget.
    last = sized.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    blocks = last.groupBy("_source", "_full", "_rest", F.floor(_order(F.col("_full"), *key) * BLOCKS).alias("_block")).agg(F.sum("_tokens").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = blocks.withColumn("_before", before).where("_before < _rest").groupBy(F.col("_source").alias("_cut_source")).agg((F.max("_block") + 1).alias("_cut"))
    plan = plan.join(cut, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").select("_source", "_uses", "_full", F.coalesce("_cut", F.lit(0)).alias("_cut"))
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{folder}/plan")

    # The documents' own columns travel as one, so their names cannot clash with those used here.
    rows = documents.select(F.col(source).alias("_of"), F.struct(*[c for c in documents.columns if c not in ("mix_pass", "mix_position")]).alias("_row"))
    chosen = rows.join(plan, F.col("_of").eqNullSafe(F.col("_source")))
    chosen = chosen.select("_row", "_uses", "_full", "_cut", F.explode(F.sequence(F.lit(0), F.col("_full"))).alias("_pass"))
    place = _order(F.col("_pass"), *[f"_row.{k}" for k in key])
    chosen = chosen.where((F.col("_pass") < F.col("_full")) | (F.floor(place * BLOCKS) < F.col("_cut")))
    # A last pass that is cut short is spread over what is left of the interval.
    part = F.when(F.col("_pass") < F.col("_full"), place).otherwise(place * BLOCKS / F.greatest("_cut", F.lit(1)) * (F.col("_uses") - F.col("_full")))
    position = F.least((F.col("_pass") + part) / F.greatest("_uses", F.lit(1e-9)), F.lit(1.0))
    return chosen.select("_row.*", F.col("_pass").alias("mix_pass"), position.alias("mix_position"))
