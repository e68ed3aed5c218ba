"""Card profiles from genuine history.

A card's profile holds an upper control limit (UCL) on amounts and its last
genuine position:

1. keep history rows whose status is GENUINE in any letter case;
2. parse the day-first time text strictly (rows that do not parse are set
   aside, see ``history_quarantine``);
3. rank each card's rows newest first, ties sharing a rank with gaps;
4. keep ranks 1..max_rank (nine by default, more with ties);
5. mean and population standard deviation of those amounts;
6. UCL = mean + sigmas * std, rounded half up to two decimals;
7. the position is the rank-1 row with the greatest postcode.

Steps 3-7 need one shuffle by card: the rank filter becomes a
``WindowGroupLimit`` that trims each card to its top rows before the
shuffle, so a card with a huge history ships only a handful of rows, and
the aggregate reuses the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators.pieces import PIECE_ROWS, split_busy_cards
from cardscreen.session import partitioned
from cardscreen.settings import ARRIVAL_ORDER, DEFAULT_SETTINGS, GENUINE, ScreeningSettings

RANKED_COLUMNS = ["card_id", "amount", "transaction_dt", "postcode", "rank"]
UCL_TYPE = T.DecimalType(12, 2)


def is_genuine(status: Column) -> Column:
    """True for GENUINE in any letter case; white space, other words and NULL fail."""
    return F.coalesce((F.lower(status) == "genuine") & (F.upper(status) == "GENUINE"), F.lit(False))


def is_fraud(status: Column) -> Column:
    """True for FRAUD in any letter case; white space, other words and NULL fail."""
    return F.coalesce((F.lower(status) == "fraud") & (F.upper(status) == "FRAUD"), F.lit(False))


def genuine_history_filter(history: DataFrame) -> DataFrame:
    """History rows marked genuine: card_id, amount, transaction_dt, postcode."""
    return history.where(is_genuine(F.col("status"))).select("card_id", "amount", "transaction_dt", "postcode")


def history_quarantine(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Genuine history rows the profile skips because their time text does not parse."""
    return history.where(
        is_genuine(F.col("status")) & epoch_seconds(F.col("transaction_dt"), settings).isNull()
    )


def _dated_genuine(history: DataFrame, settings: ScreeningSettings) -> DataFrame:
    g = genuine_history_filter(history).withColumn("epoch_s", epoch_seconds(F.col("transaction_dt"), settings))
    return g.where(F.col("epoch_s").isNotNull())


def txn_recency_rank(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Every genuine, dated history row with its rank, newest first (ties share a rank).

    The rows are shuffled once, by card and piece, and ranked within the piece.  A busy
    card has several pieces of its time; the sizes of its later pieces, one small row
    each, are added to the ranks.
    """
    rows = split_busy_cards(_dated_genuine(history, settings).withColumnRenamed("epoch_s", "at"), piece_rows)
    pieces = rows.where("busy").groupBy("card_id", "piece").agg(F.count("*").alias("rows"))
    later = F.sum("rows").over(Window.partitionBy("card_id").orderBy(F.col("piece").desc()).rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(pieces.select(F.col("card_id").alias("_card"), F.col("piece").alias("_piece"), later.alias("_later")))
    ranked = rows.withColumn("rank", F.rank().over(Window.partitionBy("card_id", "piece").orderBy(F.col("at").desc())))
    ranked = ranked.join(offsets, (F.col("card_id") == F.col("_card")) & (F.col("piece") == F.col("_piece")), "left")
    return ranked.withColumn("rank", (F.col("rank") + F.coalesce("_later", F.lit(0))).cast("int")).select(*RANKED_COLUMNS)


def _recent_with_epoch(history: DataFrame, settings: ScreeningSettings) -> DataFrame:
    # Undated rows sort after every dated row of their card, so they never
    # change a dated row's rank; dropping them above the window parses each
    # time text once instead of once in a filter and again in the projection.
    genuine = genuine_history_filter(history).withColumn("epoch_s", epoch_seconds(F.col("transaction_dt"), settings))
    window = Window.partitionBy("card_id").orderBy(F.col("epoch_s").desc_nulls_last())
    ranked = genuine.withColumn("rank", F.rank().over(window))
    # A rank filter right above the window lets Spark trim per card before the shuffle.
    return ranked.where((F.col("rank") <= settings.max_rank) & F.col("epoch_s").isNotNull())


def recent_genuine_topk(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each card's genuine, dated rows ranked 1..max_rank, ties included."""
    return _recent_with_epoch(history, settings).select(*RANKED_COLUMNS)


def latest_genuine_txn(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each card's rank-1 rows: all rows at its newest second."""
    recent = _recent_with_epoch(history, settings)
    return recent.where(F.col("rank") == 1).select(*RANKED_COLUMNS)


def amount_stats(recent: DataFrame) -> DataFrame:
    """card_id, mov_avg (mean) and std (population standard deviation) of amounts."""
    return recent.groupBy("card_id").agg(
        F.avg("amount").alias("mov_avg"),
        F.stddev_pop("amount").alias("std"),
    )


def ucl_column(mov_avg: Column, std: Column, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """mean + sigmas * std to two decimals, NULL when unknown or wider than decimal(12,2)."""
    return F.round(mov_avg + F.lit(float(settings.sigmas)) * std, 2).try_cast(UCL_TYPE)


def card_amount_stats(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    return amount_stats(recent_genuine_topk(history, settings))


def card_ucl(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    stats = card_amount_stats(history, settings)
    return stats.select("card_id", ucl_column(F.col("mov_avg"), F.col("std"), settings).alias("ucl"))


def profile_from_recent(recent: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """card_id, ucl, postcode, transaction_dt from ranked recent rows, in one aggregate.

    The position is a rank-1 row; among several, the greatest postcode wins
    and NULL postcodes come last.
    """
    position = F.struct(F.col("postcode"), F.col("transaction_dt"))
    preference = F.when(
        F.col("rank") == 1, F.struct(F.col("postcode").isNotNull().alias("known"), F.col("postcode"))
    )
    agg = recent.groupBy("card_id").agg(
        F.avg("amount").alias("mov_avg"),
        F.stddev_pop("amount").alias("std"),
        F.max_by(position, preference).alias("_pos"),
    )
    return agg.select(
        "card_id",
        ucl_column(F.col("mov_avg"), F.col("std"), settings).alias("ucl"),
        F.col("_pos.postcode").alias("postcode"),
        F.col("_pos.transaction_dt").alias("transaction_dt"),
    )


def card_profile(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per card: UCL of recent genuine amounts and the latest genuine postcode and time."""
    return profile_from_recent(_recent_with_epoch(history, settings), settings)


def append_scored(history: DataFrame, scored: DataFrame) -> DataFrame:
    """The history's distinct rows, and one row for each scored transaction that it lacks.

    A transaction is known by its six fields, NULLs being equal, whatever its
    status.  Of several deliveries the first one with a verdict gives the status.
    """
    fields = [c for c in history.columns if c != "status"]
    marks = F.when(F.col("status") == GENUINE, "GENUINE").otherwise("FRAUD").alias("status")
    judged = scored.where(F.col("status").isNotNull()).select(*fields, marks, F.struct(*ARRIVAL_ORDER).alias("_arrival"))
    rows = history.unionByName(judged, allowMissingColumns=True)
    # One shuffle serves both steps.  History rows have no arrival and stand before all deliveries.
    place = F.row_number().over(Window.partitionBy(*fields).orderBy(F.col("_arrival").asc_nulls_first()))
    kept = partitioned(rows, history.count(), fields).withColumn("_place", place).where("_arrival IS NULL OR _place = 1")
    return kept.select(*history.columns).distinct()
