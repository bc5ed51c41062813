"""Find benchmark items inside documents, with SimHash and a multi-index.

A document leaks an item if some window of the item's length is similar to it:
the weighted Jaccard similarity of their five-word shingles, each weighing as
often as it occurs, is at least the threshold.  A window that starts anywhere
but at a shingle of the item can slide right to the next one without losing
similarity, so windows are only needed where such a shingle starts.

Windows and items become 64-bit SimHash fingerprints.  Fingerprints that differ
in at most ``RADIUS`` bits agree in one of ``RADIUS + 1`` bit blocks at least, so
joining on block values finds all of them; the similarity of what is found is
then computed exactly.  Similar texts at the threshold differ in 11 bits on
average, with a standard deviation of 3.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 24
BROADCAST_SHINGLES = 1_000_000
_LANES = 0x0000000100000001


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, lower-cased.  A shorter text is one run, and one
    without words has none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    # The outer transform binds the words to a name, so that a text is split once.
    runs = F.transform(F.array(words), lambda bound: F.when(F.size(bound) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(bound) - (SHINGLE - 1)),
        lambda at: F.xxhash64(F.slice(bound, at, SHINGLE)))).when(F.size(bound) > 0, F.array(F.xxhash64(bound))))
    return F.coalesce(F.get(runs, F.lit(0)), F.array().cast("array<bigint>"))


def _with_shingles(rows: DataFrame, key: str, text: str, name: str) -> DataFrame:
    return rows.filter(F.col(text).isNotNull()).select(F.col(key).alias(name),
                                                       shingles(F.col(text)).alias("runs"))


def _fingerprint(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the ``run`` hashes of each group.  Each sum counts two bits at once,
    in lanes of 32 bits, which is enough for texts of two billion words."""
    sums = [F.sum(F.shiftrightunsigned("run", bit).bitwiseAND(F.lit(_LANES))).alias(f"b{bit}")
            for bit in range(32)]
    counted = rows.groupBy(*keys).agg(F.count("*").alias("runs"), *sums)
    bits = [F.when(F.shiftrightunsigned(f"b{bit}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("runs"),
                   F.shiftleft(F.lit(1).cast("long"), bit + 32 * lane)).otherwise(F.lit(0).cast("long"))
            for bit in range(32) for lane in range(2)]
    return counted.select(*keys, "runs", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def _blocks(radius: int) -> Column:
    """A fingerprint's bit blocks, each with its number."""
    edges = [64 * block // (radius + 1) for block in range(radius + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(block).alias("block"),
                 F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for block, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text_column: str = "text", similarity: float = SIMILARITY,
               radius: int = RADIUS) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns ``doc_id``, ``item_id``, ``start`` (the best window's first word, from
    0), ``similarity`` and ``distance`` (differing fingerprint bits).  Case and
    white space do not matter.  An item of fewer than five words matches only documents
    that consist of it.  Items and documents without words match nothing; neither do
    rows without an id.  Equal documents each get their rows.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    item_runs = (_with_shingles(items, item_id, text_column, "item").filter("item is not null")
                 .select("item", F.size("runs").alias("length"), F.explode("runs").alias("run"))
                 .groupBy("item", "length", "run").agg(F.count("*").alias("weight")).checkpoint())
    known = item_runs.select("item", "length", "run")
    if item_runs.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    doc_runs = _with_shingles(docs, doc_id, text_column, "doc").filter("doc is not null")
    shared = (doc_runs.select("doc", F.size("runs").alias("size"), F.posexplode("runs").alias("at", "run"))
              .join(known, "run").groupBy("doc", "item", "length", "size")
              .agg(F.sort_array(F.collect_list("at")).alias("at")))
    # A window shares as many shingles with the item as it has starts in its range, at most.
    end = F.least(F.col("size"), F.col("begin") + F.col("length"))
    in_range = F.size(F.filter("at", lambda at: (at >= F.col("begin")) & (at < end)))
    windows = (shared.filter(F.size("at") >= F.lit(similarity) * F.col("length"))
               .withColumn("begin", F.explode(F.array_distinct(F.transform("at", lambda at: F.greatest(
                   F.lit(0), F.least(at, F.col("size") - F.col("length")))))))
               .filter(in_range >= F.lit(similarity) * F.col("length"))
               .select("doc", "begin", "length", "item").distinct().checkpoint())
    window_runs = (doc_runs.join(windows.drop("item").distinct(), "doc")
                   .select("doc", "begin", "length",
                           F.explode(F.slice("runs", F.col("begin") + 1, F.col("length"))).alias("run"))
                   .checkpoint())
    prints = _fingerprint(window_runs, ["doc", "begin", "length"])
    item_prints = _fingerprint(item_runs.select(
        "item", "length", F.explode(F.array_repeat("run", F.col("weight").cast("int"))).alias("run")),
        ["item", "length"])
    # A window is compared with the items whose shingles led to it.
    found = (prints.join(windows, ["doc", "begin", "length"]).select("*", _blocks(radius).alias("key"))
             .join(item_prints.select("item", "length", F.col("print").alias("item_print"),
                                      _blocks(radius).alias("key")), ["item", "length", "key"])
             .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
             .filter(F.col("distance") <= radius)
             .select("doc", "begin", "length", "runs", "item", "distance").distinct())
    window_weights = window_runs.groupBy("doc", "begin", "length", "run").agg(F.count("*").alias("count"))
    common = (found.join(window_weights, ["doc", "begin", "length"])
              .join(item_runs, ["item", "length", "run"])
              .groupBy("doc", "item", "begin", "length", "runs", "distance")
              .agg(F.sum(F.least("count", "weight")).alias("common"))
              .withColumn("similarity", F.col("common") / (F.col("runs") + F.col("length") - F.col("common")))
              .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("near"), (-F.col("begin")).alias("first")))
    return (common.groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id),
                    (-F.col("best.first")).cast("long").alias("start"), "best.similarity",
                    (-F.col("best.near")).alias("distance")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
