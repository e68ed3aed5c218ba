"""Reports over scored transactions, decoded messages and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.jsoncodec import decode_txn_json
from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators.profile import is_fraud, is_genuine
from cardscreen.settings import FRAUDULENT, NO_HISTORY, OK, SPEED

KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]
#: Seconds after a genuine use within which a fraud counts against the terminal: 30 days.
COMPROMISE_WINDOW_S = 2_592_000


def reason_counts(scored: DataFrame) -> DataFrame:
    """Number of scored transactions per (status, reason)."""
    return scored.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n"))


def amount_above_ucl(scored: DataFrame) -> DataFrame:
    """Scored transactions whose amount is strictly above the card's UCL, with their verdicts."""
    return scored.where(
        F.col("amount").isNotNull() & F.col("ucl").isNotNull() & (F.col("amount") > F.col("ucl"))
    ).select(*KEY_COLUMNS, "card_id", "amount", "ucl", "status", "reason")


def scoring_audit(scored: DataFrame) -> DataFrame:
    """For each transaction that reached the travel check: position, distance, gap and speed."""
    speed = F.when(F.col("elapsed_s") > 0, F.try_divide(F.col("km"), F.col("elapsed_s")))
    return scored.where(F.col("reason").isin(SPEED, OK)).select(
        *KEY_COLUMNS,
        "card_id",
        "prev_postcode",
        "prev_transaction_dt",
        "postcode",
        "km",
        "elapsed_s",
        speed.alias("kmps"),
        "reason",
    )


def late_events(scored: DataFrame) -> DataFrame:
    """Transactions at or before the card's position time when scored (late or same-second)."""
    return scored.where(F.col("reason").isin(SPEED, OK) & (F.col("elapsed_s") <= 0)).select(
        *KEY_COLUMNS,
        "card_id",
        "transaction_dt",
        "prev_transaction_dt",
        "elapsed_s",
        "status",
        "reason",
    )


def unknown_postcode_report(decoded: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Per postcode without coordinates: records (redeliveries included) and distinct cards."""
    used = decoded.where(~F.col("malformed") & F.col("postcode").isNotNull()).select("postcode", "card_id")
    unknown = used.join(coordinates.select("postcode"), "postcode", "left_anti")
    return unknown.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("card_id").alias("n_cards"),
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Raw records that cannot be scored: malformed, or no card id, postcode or time text.

    The raw columns ride along the decode, so this is one pass over the
    records with no join.
    """
    raw = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
    decoded = decode_txn_json(messages, "value", keep=raw)
    bad = F.col("malformed") | F.col("card_id").isNull() | F.col("postcode").isNull() | F.col("transaction_dt").isNull()
    return decoded.where(bad).select(*raw)


def velocity_report(scored: DataFrame) -> DataFrame:
    """Per card and UTC day of the transaction time, among records that reached the travel check:
    how many were checked, how many were flagged for speed, and the largest implied speed.

    A report for tuning the speed threshold; partial aggregation keeps a busy
    card's day to one row per task before the shuffle.
    """
    checked = scored.where(F.col("reason").isin(SPEED, OK))
    epoch = epoch_seconds(F.col("transaction_dt"))
    kmps = F.when(F.col("elapsed_s") > 0, F.try_divide(F.col("km"), F.col("elapsed_s")))
    return (
        checked.select(
            "card_id",
            F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int")).alias("day"),
            (F.col("reason") == SPEED).cast("long").alias("_speed"),
            kmps.alias("_kmps"),
        )
        .groupBy("card_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_checked"),
            F.sum("_speed").alias("n_speed"),
            F.max("_kmps").alias("max_kmps"),
        )
    )


def terminal_fraud_rate(scored: DataFrame) -> DataFrame:
    """Per terminal (pos_id) and UTC day of the transaction time: records with a verdict,
    how many were fraudulent, and that share.  Days are NULL for unparseable times.

    A busy terminal is pre-aggregated in every task before the shuffle.
    """
    epoch = epoch_seconds(F.col("transaction_dt"))
    judged = scored.where(F.col("status").isNotNull()).select(
        "pos_id",
        F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int")).alias("day"),
        (F.col("status") == FRAUDULENT).cast("long").alias("_fraud"),
    )
    counts = judged.groupBy("pos_id", "day").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum("_fraud").alias("n_fraudulent"),
    )
    return counts.withColumn("fraud_share", F.col("n_fraudulent") / F.col("n_scored"))


def backtest(replayed: DataFrame) -> DataFrame:
    """History rows per recorded mark (GENUINE, FRAUD or NULL), the rules' verdict and its reason."""
    mark = F.when(is_genuine(F.col("recorded")), "GENUINE").when(is_fraud(F.col("recorded")), "FRAUD")
    reason = F.when(F.col("reason") == NO_HISTORY, OK).otherwise(F.col("reason"))
    return replayed.groupBy(mark.alias("recorded"), "status", reason.alias("reason")).agg(F.count("*").alias("n"))


def compromise_points(history: DataFrame, window_s: int = COMPROMISE_WINDOW_S) -> DataFrame:
    """Per terminal: cards used genuinely there, and those that met fraud anywhere within ``window_s`` seconds after.

    Time is cut into blocks as long as the window.  A use is followed by a fraud in
    time exactly if its block's last fraud is later, or the next block's first fraud
    is near enough.  So the earliest and latest use and fraud of each block suffice,
    and no task holds a busy card's whole history.
    """
    at = epoch_seconds(F.col("transaction_dt"))
    dated = history.select("card_id", "pos_id", "status", at.alias("at")).where("at IS NOT NULL").withColumn("block", F.floor(F.col("at") / window_s))
    uses = dated.where(is_genuine(F.col("status")) & F.col("pos_id").isNotNull()).groupBy("pos_id", "card_id", "block").agg(F.min("at").alias("first_use"), F.max("at").alias("last_use"))
    frauds = dated.where(is_fraud(F.col("status"))).withColumn("before", F.explode(F.array(F.lit(0), F.lit(1))))
    frauds = frauds.groupBy("card_id", (F.col("block") - F.col("before")).alias("block")).agg(
        F.max(F.when(F.col("before") == 0, F.col("at"))).alias("last_here"), F.min(F.when(F.col("before") == 1, F.col("at"))).alias("first_next")
    )
    hit = F.coalesce(F.col("first_use") < F.col("last_here"), F.lit(False)) | F.coalesce(F.col("last_use") + window_s >= F.col("first_next"), F.lit(False))
    cards = uses.join(frauds, ["card_id", "block"], "left").groupBy("pos_id", "card_id").agg(F.max(hit.cast("long")).alias("hit"))
    counts = cards.groupBy("pos_id").agg(F.count("*").alias("n_cards"), F.sum("hit").alias("n_hit"))
    return counts.withColumn("hit_share", F.col("n_hit") / F.col("n_cards"))
