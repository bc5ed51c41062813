"""Compare the distribution of values in two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import number_rows
from strata.operators.running import running_total

BUCKET = 10_000
# Differences that chance alone brings about once in a hundred times, and a margin.
CHANCE = 1.63
MARGIN = 0.05


def _values(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """How often each value of each column occurs: (column_name, number, text, n).

    One of ``number`` and ``text`` holds the value; together they put values in order."""
    kinds = dict(rows.dtypes)
    values = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.lit(None) if kinds[c] == "string" else F.col(c)).cast("bigint").alias("number"),
        (F.col(c) if kinds[c] == "string" else F.lit(None)).cast("string").alias("text")) for c in columns]))
    return rows.select(*by, values.alias("v")).groupBy(*by, "v.column_name", "v.number", "v.text").agg(
        F.count("*").alias("n"))


def distribution_distance(history: DataFrame, delivered: DataFrame, columns: list[str], group: str) -> DataFrame:
    """The greatest difference between the shares of rows up to any value (Kolmogorov-Smirnov).

    ``columns`` are whole numbers or text (in binary order); null is the lowest value.
    Returns, for each ``group`` of delivered rows and each column, ``history_rows``,
    ``delivered_rows``, ``distance`` and ``drifted``: whether the distance is beyond chance
    and a margin.  An empty history gives no rows.

    Only distinct values with their counts are put in order, by a distributed sort, so the
    result is exact and a common value is no heavier than a rare one.
    """
    value = ["column_name", "number", "text"]
    known, new = _values(history, columns, []), _values(delivered, columns, [group]).checkpoint()
    every = known.unionByName(new.select(*value, F.lit(0).alias("n"))).groupBy(*value).agg(F.sum("n").alias("n"))
    ranked = number_rows(every, value, "rank")
    bucket = F.floor(F.col("rank") / BUCKET)
    below = running_total(ranked, "column_name", bucket, ["rank"], F.col("n"), "below").withColumnRenamed("n", "there")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}")) for c in value]
    rows = new.alias("v").join(below.alias("w"), same[0] & same[1] & same[2]).select(
        F.concat_ws("\n", f"v.{group}", "v.column_name").alias("_of"), f"v.{group}", "v.column_name", "v.n",
        "w.rank", "w.there", "w.below")
    rows = running_total(rows, "_of", bucket, ["rank"], F.col("n"), "before")
    rows = rows.join(delivered.groupBy(group).agg(F.count("*").alias("delivered_rows")), group).withColumn(
        "history_rows", history.agg(F.count("*")).scalar()).filter("history_rows > 0")
    n, m = F.col("history_rows"), F.col("delivered_rows")
    # Between two delivered values only the history's share grows: the ends are enough.
    gap = F.greatest(F.abs(F.col("below") / n - F.col("before") / m),
                     F.abs((F.col("below") + F.col("there")) / n - (F.col("before") + F.col("n")) / m))
    found = rows.groupBy(group, "column_name", "history_rows", "delivered_rows").agg(F.max(gap).alias("distance"))
    return found.withColumn("drifted", F.col("distance") > MARGIN + CHANCE * F.sqrt(1 / n + 1 / m))
