"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight; within a source the
documents with the smallest keys come first (Efraimidis-Spirakis sampling). A source whose target
exceeds its size is taken whole as often as it fits, and the rest of the target is filled in key
order up to the token budget. Keys follow from the document itself, so reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import WORD, corpus_table, packed
from salescope.sources.storage import materialize

#: A source is taken at most this many times over.
MAX_EPOCHS = 3
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Documents per bucket of keys, on average: running sums are formed inside buckets, so no task
#: gets a whole source.
BUCKET_ROWS = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (one row per ``source`` with ``source_size``, ``docs`` and ``middle``, its mean key) with the column ``target``.

    The sum of all sizes is shared by weight; a source's target stops at ``max_epochs`` times its
    size, and the excess goes to the others by weight until none is above its limit. The sources
    that reach their limit are those with the smallest limit per weight, so one pass over the
    sources in that order finds them."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * max_epochs
    everything = Window.partitionBy(F.lit(0))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.select("source", "source_size", "docs", "middle", limit.cast("double").alias("limit"), weight.alias("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heavier = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.select("*", (left / heavier).alias("level"))
    # the first source whose limit is above its share fixes the level for it and all after it
    final = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return level.select("source", "source_size", "docs", "middle", F.least("limit", F.coalesce(final * F.col("weight"), "limit")).alias("target"))


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: the share of characters that are neither symbols nor capitals."""
    odd = F.regexp_count(text, F.lit(r"[A-Z#*$%&|<>!]"))
    return F.greatest(F.lit(0.1), 1 - 2 * odd / F.greatest(F.length(text), F.lit(1)))


def _drawn(docs: DataFrame, weight: Column | None) -> dict[str, Column]:
    """Per document its source, size in words and place in the source's order: the exponential
    key, then the id and size where keys are equal."""
    text = F.col("text")
    weight = quality_weight(text) if weight is None else weight
    uniform = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    key = F.coalesce(-F.log(1 - uniform) / F.greatest(weight, F.lit(1e-6)), F.lit(0.0))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return {"source": F.col("source"), "size": size, "place": F.struct(key.alias("key"), F.col("doc_id").alias("id"), size.alias("size"))}


def key_spread(key: Column, middle: Column) -> Column:
    """Keys with the mean ``middle``, spread over 0 to 1 in their order. With any weights from 0.1 to 1, no
    stretch holds more than about 3 times its share of them."""
    return key / (key + F.greatest(middle, F.lit(1e-9)))


def mixed(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target`` and ``times``: how
    often the mix takes the document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A null text has no words and is never taken;
    documents without a source form a source of their own; rows that repeat a document are taken
    together. The document at the end of the budget is taken if at least half of it fits, so a
    source misses its target by half a document at most."""
    drawn = _drawn(docs, weight)
    plan = _cut_plan(materialize(docs.select(*[c.alias(n) for n, c in drawn.items()]), "mixing-keys"))
    rows = packed(docs, **drawn).join(plan, F.col("source").eqNullSafe(F.col("of")))
    more = F.coalesce(F.col("place") <= F.col("last"), F.lit(False))
    times = F.when(F.col("size") > 0, F.col("epochs") + more.cast("int")).otherwise(0).cast("int")
    return rows.select("row", "size", "source_size", "target", times.alias("times"))


def _cut_plan(keys: DataFrame) -> DataFrame:
    """Per source its target, complete epochs and the ``last`` place that the rest of the target
    reaches. Running sums are formed in buckets of keys and over the buckets' sums."""
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"), F.avg("place.key").alias("middle"))
    plan = source_targets(sizes).withColumnRenamed("source", "of")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = materialize(plan, "mixing-targets")
    bucket = F.floor(key_spread(F.col("place.key"), F.col("middle")) * F.ceil(F.col("docs") / BUCKET_ROWS))
    dealt = keys.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("of", "size", "place", "budget", bucket.alias("bucket"))
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("of", "bucket").agg(F.sum("size").alias("sum"))
    starts = sums.select(F.col("of").alias("in"), F.col("bucket").alias("b"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("of", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, F.col("of").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("b")))
    fits = F.col("start") + F.col("before") + F.col("size") / 2 <= F.col("budget")
    last = placed.filter(fits).groupBy(F.col("of").alias("in")).agg(F.max("place").alias("last"))
    return materialize(plan.join(last, F.col("of").eqNullSafe(F.col("in")), "left").drop("in", "docs", "middle", "budget"), "mixing-plan")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words, with its source's size and target."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = mixed(docs)
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
