"""Mix document sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of ``BLOCK`` words.  Slot i belongs to the source
whose share of the unit interval holds the i-th golden-ratio point, so every
stretch of the mix is close to the target weights.  A source's documents are
shuffled into one stream, repeated up to ``MAX_REPEATS`` times and cut into
blocks of equal size; the source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.running import running_total

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK = 1024
CELLS = 4096
BUCKET_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Each source's size and target, from rows (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``MAX_REPEATS`` times the source's
    size; what a source cannot take is shared again among the others by weight.
    One row per source passes through one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, turn % len(weights)))
               .withColumn("limit", F.col("source_size") * float(MAX_REPEATS)))
    # Sources reach their limit in order of limit / weight.  The level is what one
    # unit of weight gets once all that are below it have reached theirs.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    later = rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (sources.withColumn("level", F.max(fits).over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")))


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix's slots: (slot, source, rank), ranks counting a source's slots from 0."""
    spark = targets.sparkSession
    wanted = F.ceil(F.round("target") / block)
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    shares = (targets.filter("target > 0").withColumn("high", F.sum("target").over(order) / total)
              .withColumn("low", F.col("high") - F.col("target") / total)
              .withColumn("wanted", wanted))
    # Points find their source through a grid of cells, so that no slot meets all sources.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.greatest("low", F.lit(0.0)) * CELLS), F.floor(F.col("high") * CELLS))))
    last = F.col("high") >= 1 - 1e-12
    slots = spark.range(targets.agg(F.ceil(F.sum("target") / block)).first()[0] or 0).withColumn(
        "point", F.expr(f"pmod((id + 1) * {GOLDEN}D, 1D)")).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = slots.join(cells, "cell").filter(
        (F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | last))
    ranked = running_total(drawn.select(F.col("id").alias("slot"), "source", "wanted"), "source",
                           F.floor(F.col("slot") / BUCKET_ROWS), ["slot"], F.lit(1), "rank")
    # The points miss a source's share by a few slots at most: the surplus is left
    # out, and what is missing comes at the end.
    got = ranked.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("got"))
    rest = (shares.join(got, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("got", F.coalesce("got", F.lit(0))).filter("got < wanted")
            .withColumn("rank", F.explode(F.sequence("got", F.col("wanted") - 1))))
    ends = F.lit(1 << 40) + F.col("rank")
    return (ranked.filter("rank < wanted").select("slot", "source", "rank")
            .unionByName(rest.select(ends.alias("slot"), "source", "rank")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK) -> DataFrame:
    """The pieces of documents that make up the mix, from rows (doc_id, source, size).

    Returns, per piece, ``doc_id``, ``size``, ``source_size`` and ``target`` of its
    source, ``slot``, and ``begin`` and ``taken``: its first word in the document
    and its number of words.  A document outside the mix has one row with a null
    slot and 0 taken, so every document is in the result.  Documents without words
    take nothing.  Rows with equal ids count separately.
    """
    buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    targets = source_targets(docs, weights).withColumnRenamed("source", "_of").checkpoint()
    sized = docs.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    shuffle = F.xxhash64("doc_id", F.lit("mix"))
    stream = running_total(sized.withColumn("draw", shuffle), "source",
                           F.floor(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53) * buckets),
                           ["draw", "doc_id"], F.col("size"), "offset")
    slots = schedule(targets.withColumnRenamed("_of", "source"), block).select(
        "slot", F.col("source").alias("_source"), F.col("rank").alias("_rank"))
    quota = F.round("target").cast("long")
    pieces = (stream.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
              .withColumn("from", F.col("offset") + F.col("pass") * F.col("source_size"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), quota))
              .withColumn("rank", F.explode_outer(F.when(F.col("from") < F.col("to"), F.sequence(
                  F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))))
    first = F.greatest(F.col("from"), F.col("rank") * block)
    words = F.least(F.col("to"), (F.col("rank") + 1) * block) - first
    in_mix = F.col("slot").isNotNull()
    placed = pieces.filter("rank is not null or pass = 0").join(
        slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")), "left")
    return placed.select("doc_id", "source", "size", "source_size", "target", "slot",
                         F.when(in_mix, first - F.col("from")).alias("begin"),
                         F.when(in_mix, words).otherwise(0).cast("long").alias("taken"))


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs.checkpoint()).groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum("taken").alias("taken"))
