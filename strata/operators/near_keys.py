"""Find keys that differ by a single typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs (``<key>``, ``near``) of a left and a right key that one inserted, deleted or
    replaced character sets apart; each pair once.

    Both keys are indexed by what remains when a character is left out.  A replaced
    character leaves the same rest at the same place; an inserted one leaves the other
    key.  So an equality join finds every pair, wherever the difference lies, and each
    key costs as many index rows as it has characters.  Null keys have no partner.
    """
    def index(rows: DataFrame, name: str, whole: str, holed: str) -> DataFrame:
        keys = rows.select(F.col(key).alias(name)).filter(F.col(name).isNotNull()).distinct()
        size = F.char_length(name)
        holes = F.transform(F.sequence(F.lit(1), size), lambda at: F.struct(
            at.cast("string").alias("at"),
            F.concat(F.substring(name, 1, at - 1), F.substring(name, at + 1, size)).alias("rest")))
        holes = F.when(size > 0, holes).otherwise(F.array().cast("array<struct<at:string,rest:string>>"))
        missing = F.transform(holes, lambda hole: F.struct(F.lit(holed).alias("at"), hole["rest"].alias("rest")))
        itself = F.array(F.struct(F.lit(whole).alias("at"), F.col(name).alias("rest")))
        return keys.select(name, F.explode(F.concat(holes, missing, itself)).alias("index"))

    near = index(left, key, "right longer", "left longer").join(index(right, "near", "left longer", "right longer"), "index")
    return near.filter(F.col(key) != F.col("near")).select(key, "near").distinct()
