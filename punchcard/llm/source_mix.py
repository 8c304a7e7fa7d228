"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words. Whole epochs of the source come first; the
remainder is drawn with exponential keys: a document's key is an exponential
variate divided by its quality weight, and documents are taken by rising key
until their running word total meets the remainder. The draw depends on doc_id,
text and seed alone, so reruns agree and documents without an id draw apart.

Per source the decision is one row (epochs, cut key), which is applied to the
documents where they lie: texts are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.running import running_totals
from punchcard.llm.text import word_count
from punchcard.sources.storage import stored

# Documents of one source that are ordered together.
SLICE_ROWS = 50_000


def quality_weight(text: Column) -> Column:
    """1 for plain prose, down to 0.1. Digits and symbols lower it until they are a fifth
    of the text, repeated lines by their share of all lines, and words of under 3 or
    over 10 characters on average, as in lists of codes and addresses, halve it."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789#$%&*+/<=>@[]^_`{|}~\\", ""))
    lines = F.split(text, "\n")
    letters = F.length(F.translate(text, " \t\n\r\x0b\x0c", ""))
    usual = F.try_divide(letters, word_count(text)).between(3, 10)
    weight = ((F.lit(1.0) - F.lit(4.5) * F.try_divide(odd, F.length(text))) * F.size(F.array_distinct(lines)) / F.size(lines)
              * F.when(usual, 1.0).otherwise(0.5))
    return F.greatest(F.lit(0.1), weight)


def draw_key(weight: Column, text: Column, seed: int) -> Column:
    """Exponential variate over the weight; small keys are drawn first. A
    weight that is null, NaN or not above zero counts as 1."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    w = F.when((weight > 0) & ~F.isnan(weight), weight.cast("double")).otherwise(1.0)
    return -F.log(u) / w


def key_slice(key: Column, slices: int) -> Column:
    """A number that rises with the key. Whatever the weights are, the logarithm of an
    exponential variate falls into a range of length x with a chance below x/e, so no
    slice is expected to hold more than 0.37 of all rows over ``slices``."""
    return F.floor(F.log(key) * slices)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. They share
    ``share`` times the total size; none gets over ``most`` times its own size,
    and what is cut off goes to the others by weight. The level at which the
    total is met is found from sums along size per weight."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (rank % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("w", w).withColumn("cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = (rows.withColumn("total", F.sum("source_size").over(everything) * float(share))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(rest))
            .withColumn("k", F.row_number().over(order))
            .withColumn("fits", F.col("level") * F.col("w") <= F.col("cap")))
    level = F.min_by(F.when(F.col("fits"), F.col("level")), F.when(F.col("fits"), F.col("k"))).over(everything)
    return rows.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("w"), "cap")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Returns (sized, plan). sized: doc_id, source, size in words and draw key
    of each document; plan, one row per source: source_size, target, epochs
    (complete passes) and cut (largest key of the further, partial pass)."""
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                               draw_key(quality_weight(F.col("text")), F.col("text"), seed).alias("key")), "sized-documents")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = stored(source_targets(totals.drop("rows"), weights, share, most)
                     .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")), "source-targets")
    slices = sized.count() // SLICE_ROWS + 1
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # no null, so that null sources group and join too
    keyed = sized.select(name.alias("name"), "size", "key", key_slice(F.col("key"), slices).alias("slice"))
    passed = running_totals(keyed, "name", "slice", [F.col("key")], {"before": "size"})
    rest = targets.select(name.alias("name"), (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"))
    # A document is in while at least half of it lies below the remainder, so the total misses it by half a document at most.
    cuts = (passed.join(rest, "name").where((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest")))
            .groupBy("name").agg(F.max("key").alias("cut")))
    plan = targets.withColumn("name", name).join(cuts, "name", "left").drop("name")
    return sized, stored(plan, "source-plan")


def _copies(epochs: Column, cut: Column, key: Column) -> Column:
    return epochs + F.coalesce((key <= cut).cast("int"), F.lit(0))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies
    (how often the mix takes it) and taken (words, repeats counted).

    Null texts have size 0; null sources are one source, last in order; repeated
    rows are drawn together. An empty table gives an empty result."""
    sized, plan = plan_mix(docs, **options)
    out = sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return (out.withColumn("copies", _copies(F.col("epochs"), F.col("cut"), F.col("key")))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def apply_mix(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it."""
    _, plan = plan_mix(docs, seed=seed, **options)
    mix = "_mix" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    one = plan.select(F.struct(F.col("source").alias("s"), "epochs", "cut").alias(mix))
    n = _copies(F.col(f"{mix}.epochs"), F.col(f"{mix}.cut"), draw_key(quality_weight(docs["text"]), docs["text"], seed))
    taken = docs.join(one, docs["source"].cast("string").eqNullSafe(F.col(f"{mix}.s")))
    return taken.withColumn(mix, F.explode(F.array_repeat(F.lit(0), n))).drop(mix)
