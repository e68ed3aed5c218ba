"""Spending limits from amount quantiles, refreshed without reading old history again.

The mean and standard deviation behind the control limit follow a single extreme amount;
the 99th percentile doesn't.  Each card keeps a quantile sketch of its genuine amounts.
Sketches of new rows are merged into it, so a refresh reads the new rows and the last
snapshot only.  Up to about SKETCH_SIZE amounts the sketch is exact; beyond it the rank
is off by about 0.1 % of the card's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.operators.profile import is_genuine

QUANTILE = 0.99
SKETCH_SIZE = 4096


def amount_sketches(history: DataFrame) -> DataFrame:
    """card_id, n and sketch of each card's genuine amounts, dated or not."""
    amounts = history.where(is_genuine(F.col("status")) & F.col("amount").isNotNull())
    return amounts.groupBy("card_id").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("amount", SKETCH_SIZE).alias("sketch"))


def merge_sketches(kept: DataFrame, new: DataFrame) -> DataFrame:
    """``kept`` sketches with those of ``new`` rows added; cards without new rows stay as they are."""
    added = new.select(F.col("card_id").alias("_card"), F.col("n").alias("_n"), F.col("sketch").alias("_sketch"))
    both = F.col("sketch").isNotNull() & F.col("_sketch").isNotNull()
    merged = F.when(both, F.kll_sketch_merge_bigint("sketch", "_sketch")).otherwise(F.coalesce("sketch", "_sketch"))
    joined = kept.join(added, F.col("card_id") == F.col("_card"), "full")
    n = F.coalesce("n", F.lit(0)) + F.coalesce("_n", F.lit(0))
    return joined.select(F.coalesce("card_id", "_card").alias("card_id"), n.alias("n"), merged.alias("sketch"))


def quantile_limits(sketches: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """card_id, n and amount_limit, which is one of the card's own amounts."""
    return sketches.select("card_id", "n", F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias("amount_limit"))
