"""How cards spend over time: shifts of their level, and their past limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators.pieces import PIECE_ROWS, split_busy_cards
from cardscreen.operators.profile import is_genuine, ucl_column
from cardscreen.session import partitioned
from cardscreen.settings import DEFAULT_SETTINGS, ScreeningSettings

#: What a row on the other side of the level takes off a sum, and the sum that makes a shift.
SETBACK, SHIFT_FROM = 2, 12

PIECE = ["card_id", "piece"]


def _so_far() -> WindowSpec:
    return Window.partitionBy(*PIECE).orderBy("at", "amount").rowsBetween(Window.unboundedPreceding, 0)


def _earlier_pieces() -> WindowSpec:
    return Window.partitionBy("card_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)


def spending_shifts(history: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Stretches in which a card spent above or below its usual level.

    The level is the median of the card's genuine, dated amounts.  In order of time, the
    sum "up" gains 1 for each amount above the level and loses SETBACK for any other,
    but never falls below 0; "down" does the same for amounts below it.  A stretch in
    which a sum stays above 0 is a shift if the sum reaches SHIFT_FROM: card_id,
    direction, started_ts, noticed_ts (when it got there), ended_ts and n_rows.
    """
    dated = history.where(is_genuine(F.col("status"))).select("card_id", "amount", epoch_seconds("transaction_dt").alias("at"))
    rows = split_busy_cards(dated.where("at IS NOT NULL AND amount IS NOT NULL"), piece_rows)
    # Counting equal amounts first keeps the median of a busy card small.
    amounts = rows.where("busy").groupBy("card_id", "amount").agg(F.count("*").alias("uses"))
    busy_levels = amounts.groupBy(F.col("card_id").alias("_card")).agg(F.percentile("amount", 0.5, F.col("uses")).alias("_level"))
    own = F.median("amount").over(Window.partitionBy(*PIECE))
    leveled = rows.join(F.broadcast(busy_levels), F.col("card_id") == F.col("_card"), "left").withColumn("level", F.coalesce("_level", own))
    return _shifts(leveled, F.col("amount") > F.col("level"), "up").unionAll(_shifts(leveled, F.col("amount") < F.col("level"), "down"))


def _shifts(rows: DataFrame, gains: Column, direction: str) -> DataFrame:
    """The shifts of one sum.

    Let ``total`` be the plain running total within a piece.  A sum that starts the piece
    at ``entry`` stands at the greater of entry + total and total less its lowest value so
    far (or 0).  So two numbers for each piece give the entries of all later pieces.
    """
    steps = rows.select(*PIECE, "busy", "at", "amount", F.when(gains, 1).otherwise(-SETBACK).alias("step"))
    totals = steps.withColumn("total", F.sum("step").over(_so_far())).withColumn("lowest", F.least(F.lit(0), F.min("total").over(_so_far())))

    pieces = totals.where("busy").groupBy(*PIECE).agg(F.sum("step").alias("moved"), (F.sum("step") - F.min("lowest")).alias("alone"))
    pieces = pieces.withColumn("through", F.sum("moved").over(_earlier_pieces().rowsBetween(Window.unboundedPreceding, 0)))
    pieces = pieces.withColumn("lead", F.col("alone") - F.col("through"))
    entry = F.col("through") - F.col("moved") + F.greatest(F.lit(0), F.max("lead").over(_earlier_pieces()))
    entries = pieces.select(F.col("card_id").alias("_card"), F.col("piece").alias("_piece"), entry.alias("_entry"))

    joined = totals.join(F.broadcast(entries), (F.col("card_id") == F.col("_card")) & (F.col("piece") == F.col("_piece")), "left")
    sums = joined.withColumn("entry", F.coalesce("_entry", F.lit(0)))
    sums = sums.withColumn("sum", F.greatest(F.col("entry") + F.col("total"), F.col("total") - F.col("lowest")))
    sums = sums.withColumn("zeros", F.sum((F.col("sum") == 0).cast("long")).over(_so_far()))
    last = F.lead("at").over(Window.partitionBy(*PIECE).orderBy("at", "amount")).isNull()
    sums = sums.withColumn("leaves", F.col("busy") & last)

    measures = [F.min("started").alias("started"), F.min("noticed").alias("noticed"), F.max("ended").alias("ended"), F.sum("n_rows").alias("n_rows")]
    noticed = F.when(F.col("sum") >= SHIFT_FROM, F.col("at"))
    rises = sums.where("sum > 0").withColumns({"started": F.col("at"), "noticed": noticed, "ended": F.col("at"), "n_rows": F.lit(1)})
    parts = rises.groupBy(*PIECE, "zeros").agg(*measures, F.max("leaves").alias("leaves"), F.max((F.col("zeros") == 0) & (F.col("entry") > 0)).alias("enters"))
    # Only stretches that touch another piece are put together.
    begun = F.sum((~F.col("enters")).cast("long")).over(Window.partitionBy("card_id").orderBy("piece", "zeros"))
    joined_up = parts.where("enters OR leaves").withColumn("stretch", begun).groupBy("card_id", "stretch").agg(*measures).drop("stretch")
    whole = parts.where("NOT enters AND NOT leaves").select(joined_up.columns).unionAll(joined_up).where("noticed IS NOT NULL")
    times = [F.timestamp_seconds(c).alias(f"{c}_ts") for c in ("started", "noticed", "ended")]
    return whole.select("card_id", F.lit(direction).alias("direction"), *times, "n_rows")


def limit_backtest(history: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Every dated history row with the limit its card had just before that second.

    The limit is the card profile's, from genuine rows at strictly earlier seconds: those
    ranked up to ``max_rank``, newest first, ties included.  Adds ucl (NULL without
    earlier amounts) and above_ucl to card_id, transaction_dt, amount and status.
    """
    columns = ["card_id", "transaction_dt", "amount", "status"]
    rows = split_busy_cards(history.select(*columns, epoch_seconds("transaction_dt", settings).alias("at")).where("at IS NOT NULL"), piece_rows)
    rows = rows.withColumn("counts", is_genuine(F.col("status"))).withColumn("earlier", F.lit(False))
    rows = rows.unionByName(_before_pieces(rows, settings.max_rank), allowMissingColumns=True)

    # One shuffle of the rows: a card's seconds stay where its piece is.
    seconds = partitioned(rows, history.count(), PIECE).groupBy(*PIECE, "at").agg(
        F.collect_list(F.when(~F.col("earlier"), F.struct(*columns[1:]))).alias("rows"),
        F.sum(F.col("counts").cast("long")).alias("n"),
        F.collect_list(F.when(F.col("counts"), F.col("amount"))).alias("amounts"),
    )
    by_time = Window.partitionBy(*PIECE).orderBy("at")
    seconds = seconds.withColumn("through", F.sum("n").over(by_time))
    # Seconds without genuine rows stand far apart, where they see nothing but themselves.
    seconds = seconds.withColumn("through", F.when(F.col("n") > 0, F.col("through")).otherwise(-(F.col("at") + F.lit(10**12)) * 2 * settings.max_rank))
    newest = F.flatten(F.collect_list("amounts").over(Window.partitionBy(*PIECE).orderBy("through").rangeBetween(1 - settings.max_rank, 0)))
    seconds = seconds.withColumn("newest", F.when(F.col("n") > 0, F.struct(newest.alias("amounts"))))
    known = F.last("newest", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    limits = seconds.withColumn("known", known["amounts"].cast("array<double>")).where(F.size("rows") > 0)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    mean = F.when(F.size("known") > 0, total(F.col("known")) / F.size("known"))
    limits = limits.withColumn("mean", mean)
    spread = F.sqrt(total(F.transform("known", lambda x: (x - F.col("mean")) * (x - F.col("mean")))) / F.size("known"))
    ucl = F.when(F.col("mean").isNotNull(), ucl_column(F.col("mean"), spread, settings))
    judged = limits.select("card_id", ucl.alias("ucl"), F.explode("rows").alias("row"))
    return judged.select("card_id", "row.transaction_dt", "row.amount", "row.status", "ucl", (F.col("row.amount") > F.col("ucl")).alias("above_ucl"))


def _before_pieces(rows: DataFrame, max_rank: int) -> DataFrame:
    """For each piece of a busy card, earlier genuine rows that hold all those of the first ``max_rank`` ranks before it."""
    busy = rows.where("busy")
    rank = F.rank().over(Window.partitionBy(*PIECE).orderBy(F.col("at").desc()))
    newest = busy.where("counts").withColumn("rank", rank).where(F.col("rank") <= max_rank)
    ends = newest.groupBy(*PIECE).agg(F.collect_list(F.struct("at", "amount")).alias("end"))
    # As many pieces with at least one row each hold enough rows.
    by_piece = Window.partitionBy("card_id").orderBy("piece")
    ends = ends.select(*PIECE, F.flatten(F.collect_list("end").over(by_piece.rowsBetween(1 - max_rank, 0))).alias("ends"))
    entries = busy.select(*PIECE).distinct().join(ends, PIECE, "left").withColumn("ends", F.last("ends", ignorenulls=True).over(_earlier_pieces()))
    found = entries.select(*PIECE, F.explode("ends").alias("row"))
    return found.select(*PIECE, "row.at", "row.amount", F.lit(True).alias("counts"), F.lit(True).alias("earlier"))
