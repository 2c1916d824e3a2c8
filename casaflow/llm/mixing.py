"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` belongs to the source in whose part
of the unit interval the fraction of ``i`` times the golden ratio falls, where
each part is as long as the source's share. Every stretch of the mix thus
holds the sources close to their shares. The ``r``-th slot of a source takes
the ``r``-th block of the source's documents, which are shuffled by hash, laid
end to end and cut into blocks of equal size. A source that must give more
than it has starts over.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.places import with_places
from casaflow.llm.tables import written
from casaflow.llm.words import WORD
from casaflow.sources.tables import read_table

WEIGHTS = (5, 2, 1)
PASSES = 3
SLOT_WORDS = 256
CELLS = 4096
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Words each source should give; ``sizes`` has ``source_key``, ``source`` and ``size``.

    The sources, by name with null last, take the weights in turn and share
    the total of all sizes. No source gives more than ``passes`` times its
    size; what is over is shared by the others. With sources in order of the
    level at which they run out, the common level follows from sums over the
    sources before and after.
    """
    totals = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    rows = totals.withColumn("number", number).withColumn("weight", weight).withColumn(
        "most", passes * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
             ) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    rows = rows.withColumn("target", F.least("most", F.coalesce(common, F.lit(0.0)) * F.col("weight")))
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("target").over(upto) / F.sum("target").over(everything)
    return rows.withColumns({"high": high, "words": F.round("target").cast("long")}).select(
        "source_key", "source_size", "target", "words", "number",
        F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)).alias("low"), "high")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Slots in order of the mix: ``source_key``, ``slot`` and ``block``, the slot's place in its source.

    A source too small to get a slot has one at the end.
    """
    spark = targets.sparkSession
    cells = targets.where("words > 0").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    wide = 1 << 20  # i times the ratio in two parts keeps all digits of the fraction
    i = F.col("slot")
    point = F.pmod(F.floor(i / wide) * (GOLDEN * wide % 1) + (i % wide) * GOLDEN, F.lit(1.0))
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn(
        "cell", F.least(F.floor(F.col("point") * CELLS), F.lit(CELLS - 1)))
    last = F.col("high") >= 1 - 1e-12
    drawn = points.join(cells, "cell").where((F.col("low") <= F.col("point")) & ((F.col("point") < F.col("high")) | last))
    drawn = drawn.select("source_key", "slot")
    missing = targets.where("words > 0").join(drawn.select("source_key").distinct(), "source_key", "left_anti")
    every = drawn.union(missing.select("source_key", (F.lit(slots) + F.col("number")).cast("long")))
    placed = with_places(every.withColumn("part", F.floor(i / ceil(sqrt(slots)))), "source_key", "part", ["slot"])
    return placed.select("source_key", "slot", F.col("place").alias("block"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES,
                  slot_words: int = SLOT_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the mix.

    The first table has a row for each row of ``docs``: ``doc_id``, ``text_key``
    (hash of the text), ``source_key``, ``place``, ``size``, ``source_size`` and
    ``target``. The second has the pieces of the mix: ``slot``, ``source_key``
    and ``place`` of the document, ``pass``, ``skip`` (words of it before the
    piece) and ``length``. Null and empty texts have no words and give none.
    Repeated rows are documents of their own.
    """
    rows = written(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source",
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = written(source_targets(rows, weights, passes), "targets")
    slots = written(schedule(targets, max(1, ceil(total / slot_words))), "slots")
    blocks = slots.groupBy("source_key").agg(F.count("*").alias("blocks"))
    # written, so that its true size is known and a hot source's documents needn't be dealt by source
    plan = written(targets.join(blocks, "source_key", "left").withColumn(
        "block_words", F.greatest(F.lit(1), F.ceil(F.col("words") / F.coalesce("blocks", F.lit(1))))).select(
        "source_key", "source_size", "target", "words", "block_words"), "plan")

    shuffled = rows.drop("source").withColumn("order", F.xxhash64("doc_id", "text_key", F.lit("shuffle")))
    shuffled = shuffled.withColumn("part", F.pmod("order", F.lit(ceil(sqrt(max(1, count))))))
    placed = with_places(shuffled, "source_key", "part", ["order", "doc_id", "text_key"], "size")
    placed = written(placed.join(plan, "source_key"), "places")

    begin = F.col("start") + F.col("pass") * F.col("source_size")
    taken = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    taken = taken.withColumn("begin", begin).where("begin < words").withColumn(
        "end", F.least(F.col("begin") + F.col("size"), "words"))
    taken = taken.withColumn("block", F.explode(F.expr(
        "sequence(begin div block_words, (end - 1) div block_words)")))
    first = F.greatest("begin", F.col("block") * F.col("block_words"))
    after = F.least("end", (F.col("block") + 1) * F.col("block_words"))
    pieces = taken.withColumns({"skip": first - F.col("begin"), "length": after - first}).join(
        slots, ["source_key", "block"]).select("slot", "source_key", "place", "pass", "skip", "length")
    return placed.select("doc_id", "text_key", "source_key", "place", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with all columns of ``docs``.

    A document comes once for each time that the mix goes over it, cut to the
    words taken where the mix starts or ends inside it. Documents that the mix
    doesn't reach are left out. ``n_chars`` follows the text.
    """
    sized, pieces = mix_documents(docs)
    parts = pieces.groupBy("source_key", "place", "pass").agg(
        F.min("skip").alias("_skip"), F.sum("length").alias("_length"))
    parts = parts.join(sized, ["source_key", "place"]).select(
        F.xxhash64("doc_id", "text_key").alias("_row"), "_skip", "_length", F.col("size").alias("_words"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.xxhash64("text"))).dropDuplicates(["_row"])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, (F.col("_skip") + 1).cast("int"), F.col("_length").cast("int")), " ")
    mixed = keyed.join(parts, "_row").withColumn(
        "text", F.when(F.col("_length") < F.col("_words"), part).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target."""
    docs, pieces = mix_documents(read_table(spark, folder, "documents"))
    taken = pieces.groupBy("source_key", "place").agg(F.sum("length").alias("taken"))
    return docs.join(taken, ["source_key", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
