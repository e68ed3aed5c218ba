"""Per-transaction enrichment and the screening rules as column expressions.

A transaction is screened against its card's lookup record:

1. malformed message, or NULL card id, postcode or time text -> no verdict;
2. card without a holder in the lookup -> Genuine (unknown_card);
3. holder without a score -> no verdict (missing_score);
4. score below ``min_score`` -> Fraudulent (low_score);
5. postcode without coordinates -> no verdict (unknown_postcode);
6. time text that does not parse -> no verdict (bad_timestamp);
7. no usable previous position -> Genuine (no_history);
8. elapsed seconds e > 0 and km / e > ``max_speed_kmps`` -> Fraudulent (speed);
9. otherwise Genuine (ok).

Cases 1-6 depend only on the transaction and its card's lookup row, so they
are plain expressions evaluated inside whole-stage code generation.  Cases
7-9 compare with the card's position; ``stateless_verdict`` compares with
the lookup position as it stands, while ``cardscreen.operators.scoring``
carries the position forward transaction by transaction.

The lookup and the postcode dimension are joined with ordinary equi-joins:
Spark broadcasts a side only when its measured size is under the broadcast
threshold and otherwise shuffles, and adaptive execution splits a very busy
card's partition when joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.geo import great_circle_km
from cardscreen.functions.jsoncodec import decode_txn_json
from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.schemas import LOOKUP_COLUMNS
from cardscreen.settings import (
    BAD_TIMESTAMP,
    DEFAULT_SETTINGS,
    FRAUDULENT,
    GENUINE,
    LOW_SCORE,
    MALFORMED,
    MISSING_SCORE,
    NO_HISTORY,
    OK,
    SPEED,
    UNKNOWN_CARD,
    UNKNOWN_POSTCODE,
    ScreeningSettings,
)

KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]
RECORD_META = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Record key, broker time and the six decoded fields with the ``malformed`` flag."""
    return decode_txn_json(messages, "value", keep=RECORD_META)


def enrich(decoded: DataFrame, lookup: DataFrame, on: str | list[str] = "card_id") -> DataFrame:
    """Attach each transaction's lookup record (NULLs for unknown or NULL card ids).

    Lookup columns beyond the standard ones (such as a profile version) ride along.
    """
    rec = lookup.select(*LOOKUP_COLUMNS, *[c for c in lookup.columns if c not in LOOKUP_COLUMNS])
    return decoded.join(rec, on, "left")


def add_coordinates(enriched: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Coordinates of the current postcode (lat, lon) and of the stored one (prev_lat, prev_lon)."""
    cur = coordinates.select(F.col("postcode").alias("_cur_pc"), F.col("lat"), F.col("lon"))
    prev = coordinates.select(
        F.col("postcode").alias("_prev_pc"), F.col("lat").alias("prev_lat"), F.col("lon").alias("prev_lon")
    )
    out = enriched.join(cur, enriched["postcode"] == cur["_cur_pc"], "left").drop("_cur_pc")
    out = out.join(prev, out["last_postcode"] == prev["_prev_pc"], "left").drop("_prev_pc")
    return out


def add_times(df: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Epoch seconds of the transaction (epoch_s) and of the stored time (last_epoch_s)."""
    return df.withColumn("epoch_s", epoch_seconds(F.col("transaction_dt"), settings)).withColumn(
        "last_epoch_s", epoch_seconds(F.col("last_transaction_dt"), settings)
    )


def screening_frame(
    messages: DataFrame,
    lookup: DataFrame,
    coordinates: DataFrame,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Decoded, enriched transactions with coordinates and parsed times: the rules' input."""
    return add_times(add_coordinates(enrich(decode_messages(messages), lookup), coordinates), settings)


def position_free_reason(settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """Reason of cases 1-6, NULL when the verdict depends on the card's position."""
    return (
        F.when(
            F.col("malformed")
            | F.col("card_id").isNull()
            | F.col("postcode").isNull()
            | F.col("transaction_dt").isNull(),
            F.lit(MALFORMED),
        )
        .when(F.col("holder_id").isNull(), F.lit(UNKNOWN_CARD))
        .when(F.col("score").isNull(), F.lit(MISSING_SCORE))
        .when(F.col("score") < settings.min_score, F.lit(LOW_SCORE))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit(UNKNOWN_POSTCODE))
        .when(F.col("epoch_s").isNull(), F.lit(BAD_TIMESTAMP))
    )


def status_of(reason: Column) -> Column:
    """Verdict label of a reason: Genuine, Fraudulent or NULL (no verdict)."""
    return (
        F.when(reason.isin(UNKNOWN_CARD, NO_HISTORY, OK), F.lit(GENUINE))
        .when(reason.isin(LOW_SCORE, SPEED), F.lit(FRAUDULENT))
        .otherwise(F.lit(None).cast("string"))
    )


def checked_elapsed(elapsed: Column, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """The gap the speed rule divides by: the whole gap, or its signed remainder modulo 60."""
    if settings.elapsed_mode == "mod60":
        # Remainder keeps the dividend's sign: -70 gives -10, 7205 gives 5.
        return elapsed % F.lit(60)
    return elapsed


def too_fast(km: Column, elapsed: Column, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """True when elapsed > 0 and km / elapsed exceeds the speed limit; NULL when either is unknown."""
    return F.when(km.isNull() | elapsed.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce((elapsed > 0) & (F.try_divide(km, elapsed) > F.lit(settings.max_speed_kmps)), F.lit(False))
    )


def stateless_verdict(screen: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every record screened against the lookup position, without carrying positions forward."""
    km = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    elapsed = F.col("epoch_s") - F.col("last_epoch_s")
    no_history = F.col("prev_lat").isNull() | F.col("prev_lon").isNull() | F.col("last_epoch_s").isNull()
    reason = F.coalesce(
        position_free_reason(settings),
        F.when(no_history, F.lit(NO_HISTORY))
        .when(too_fast(km, checked_elapsed(elapsed, settings), settings), F.lit(SPEED))
        .otherwise(F.lit(OK)),
    )
    return screen.withColumn("reason", reason).withColumn("status", status_of(F.col("reason")))


def known_card(screen: DataFrame) -> DataFrame:
    return screen.select(*KEY_COLUMNS, "card_id", F.col("holder_id").isNotNull().alias("known"))


def low_score(screen: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    return screen.select(*KEY_COLUMNS, "card_id", "score", (F.col("score") < settings.min_score).alias("low_score"))


def elapsed_seconds(screen: DataFrame) -> DataFrame:
    """Signed gap to the stored time, and that gap's signed remainder modulo 60."""
    elapsed = F.col("epoch_s") - F.col("last_epoch_s")
    return screen.where(F.col("epoch_s").isNotNull() & F.col("last_epoch_s").isNotNull()).select(
        *KEY_COLUMNS,
        "card_id",
        elapsed.alias("elapsed_s"),
        (elapsed % F.lit(60)).alias("elapsed_mod60_s"),
    )


def postcode_pairs(screen: DataFrame) -> DataFrame:
    return screen.select(
        *KEY_COLUMNS,
        "card_id",
        F.col("last_postcode").alias("prev_postcode"),
        "prev_lat",
        "prev_lon",
        "postcode",
        "lat",
        "lon",
    )


def pair_distance(screen: DataFrame) -> DataFrame:
    known = F.col("prev_lat").isNotNull() & F.col("prev_lon").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return screen.where(known).select(
        *KEY_COLUMNS,
        "card_id",
        F.col("last_postcode").alias("prev_postcode"),
        "postcode",
        great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias("km"),
    )


def travel_speed(screen: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    km = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    elapsed = F.col("epoch_s") - F.col("last_epoch_s")
    return screen.select(
        *KEY_COLUMNS,
        "card_id",
        km.alias("km"),
        elapsed.alias("elapsed_s"),
        too_fast(km, elapsed, settings).alias("too_fast"),
    )


def enriched_view(screen: DataFrame) -> DataFrame:
    return screen.select(
        *KEY_COLUMNS,
        "card_id",
        "amount",
        "postcode",
        "transaction_dt",
        "holder_id",
        "score",
        "last_postcode",
        "last_transaction_dt",
        "ucl",
    )
