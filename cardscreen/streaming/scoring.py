"""Scoring the transaction stream with each card's position as checkpointed state.

The streaming plan mirrors the batch one.  Records are decoded and joined
with the static lookup and postcode dimension (stream-static joins); every
case that does not depend on the position is decided by column
expressions.  Rows are then folded by ``applyInPandasWithState`` (decided
rows only pass through): within a micro-batch rows are taken in arrival
order, each card starts from its position in the state (or, for a card
seen for the first time, from the lookup), and its final position is
stored back.  State never expires, because a card that fell back to a
stale lookup seed would be scored against the wrong position.  Late rows
are never dropped: there is no watermark, and order is arrival order, not
event time.

Spark calls the fold once for each group of a micro-batch, and that call costs
far more than a row.  Cards therefore share CARD_GROUPS groups by a hash of
their id, and a group's state holds the positions of its cards: the number of
calls does not grow with that of cards.

A group holds only its rows of one micro-batch, so the work per
group is bounded by the trigger size (``maxOffsetsPerTrigger`` for Kafka,
``maxFilesPerTrigger`` for files), not by the cards' total activity.

``foreachBatch`` scores each micro-batch once and fans it out: JSON lines
into ``<output>/batch_id=<n>``, console lines, the scored rows for
downstream position maintenance.  Every write overwrites its batch folder,
so a micro-batch retried after a failure leaves one copy.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from cardscreen.operators.lookup import CARD_GROUP, PROFILE_VERSION, card_group
from cardscreen.operators.rules import add_coordinates, add_times, decode_messages, enrich, position_free_reason, status_of
from cardscreen.operators.scoring import SCORED_INTERNAL, SCORED_SCHEMA, seed_position, step
from cardscreen.schemas import LOOKUP_COLUMNS, SCORED_COLUMNS
from cardscreen.session import ship_package
from cardscreen.settings import DEFAULT_SETTINGS, ScreeningSettings
from cardscreen.streaming.starting import start_with_partitions
from cardscreen.sinks.outputs import print_lines, write_batch_folder
from cardscreen.sources.postcodes import broadcast_if_small

# JSON text: each card's position (as in ``scoring.seed_position``) and the profile version it was seeded with.
STATE_SCHEMA = T.StructType([T.StructField("positions", T.StringType())])

# Columns that leave the fold as they came.  A 64-bit amount travels as text: next to
# NULLs pandas would turn it into a double.
_KEPT = "topic string, kafka_partition int, kafka_offset long, kafka_ts_us long, card_id string, member_id string, amount string, pos_id string, postcode string, transaction_dt string, ucl double"
_KEPT_FIELDS = [field.split()[0] for field in _KEPT.split(", ")]
_GROUP_OUTPUT = f"{_KEPT}, reason string, prev_postcode string, prev_transaction_dt string, km double, elapsed_s double"
_SEED_FIELDS = ["prev_lat", "prev_lon", "last_epoch_s", "last_postcode", "last_transaction_dt"]
_FOLD_FIELDS = [*_KEPT_FIELDS, "_pre", "lat", "lon", "epoch_s", *_SEED_FIELDS, "_version"]

# Records without a card id get a stand-in for each stretch of this many offsets.
CARDLESS_OFFSETS = 1000


def _known(number: float) -> float | None:
    """pandas writes a missing number as NaN."""
    return None if number != number else number


def _fold_group(settings: ScreeningSettings):
    max_speed = float(settings.max_speed_kmps)
    mod60 = settings.elapsed_mode == "mod60"

    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pieces = [pdf for pdf in pdfs if len(pdf)]
        if not pieces:
            return
        rows = pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)
        # Rows decided without the position pass through and move nothing.
        reasons, prev_postcodes, prev_times = (rows[c].tolist() for c in ("_pre", "last_postcode", "last_transaction_dt"))
        kms, gaps = [math.nan] * len(rows), [math.nan] * len(rows)
        undecided = [i for i, reason in enumerate(reasons) if reason is None]
        if undecided:
            # Arrival order: broker time, then topic (by code point), partition and offset.
            arrival = list(zip(*(rows[c].tolist() for c in ("kafka_ts_us", "topic", "kafka_partition", "kafka_offset"))))
            undecided.sort(key=arrival.__getitem__)
            cards, versions, lats, lons, epochs, postcodes, times = (
                rows[c].tolist() for c in ("card_id", "_version", "lat", "lon", "epoch_s", "postcode", "transaction_dt")
            )
            seeds = list(zip(*(rows[c].tolist() for c in _SEED_FIELDS)))
            stored = json.loads(state.get[0]) if state.exists else {}
            current = {}
            for i in undecided:
                card = cards[i]
                if card not in current:
                    version, known = versions[i], stored.get(card)
                    if known is None or (version is not None and known[1] != version):
                        # A new card, or a card whose profile was republished since its state was seeded.
                        lat, lon, epoch, postcode, time = seeds[i]
                        known = [seed_position(_known(lat), _known(lon), _known(epoch), postcode, time)]
                    current[card] = (known[0], version)
                position, version = current[card]
                prev_postcodes[i], prev_times[i] = position[4], position[5]
                reasons[i], km, gap, advances = step(position, lats[i], lons[i], epochs[i], max_speed, mod60)
                if km is not None:
                    kms[i], gaps[i] = km, gap
                if advances:
                    current[card] = ((True, lats[i], lons[i], epochs[i], postcodes[i], times[i]), version)
            state.update((json.dumps(stored | current),))
        yield rows[_KEPT_FIELDS].assign(reason=reasons, prev_postcode=prev_postcodes, prev_transaction_dt=prev_times, km=kms, elapsed_s=gaps)

    return run


def _with_group_keys(decoded: DataFrame) -> DataFrame:
    """Give records without a card id a stand-in one, so that they spread over groups of bounded size.

    ``_cardless`` marks them.  They count as malformed, as they do without a stand-in.
    """
    stretch = F.floor(F.col("kafka_offset") / CARDLESS_OFFSETS)
    stand_in = F.concat_ws("\n", F.lit(""), "topic", F.col("kafka_partition").cast("string"), stretch.cast("string"))
    marked = decoded.withColumn("_cardless", F.col("card_id").isNull())
    return marked.withColumn("malformed", F.col("malformed") | F.col("_cardless")).withColumn("card_id", F.coalesce("card_id", stand_in))


def score_stream(
    records: DataFrame,
    lookup: DataFrame,
    coordinates: DataFrame,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Streaming scored rows (internal columns) of a stream of broker records.

    One stateful operator, grouped by a hash of the card id, sees every record
    once, so the source is read and decoded once per batch.  Rows decided without
    the position pass straight through their card's group; records without a
    card id spread over the groups and leave no state.  The lookup is joined on the
    same group and the card id, so that a shuffle join with a large lookup and the
    state operator share one partitioning of the stream (start_scoring_stream lets
    Spark partition a join by one of its keys).
    """
    ship_package(records.sparkSession)
    if PROFILE_VERSION in lookup.columns:
        lookup = lookup.withColumn("_version", F.col(PROFILE_VERSION).cast("string"))
    else:
        lookup = lookup.withColumn("_version", F.lit(None).cast("string"))
    if CARD_GROUP not in lookup.columns:
        lookup = lookup.withColumn(CARD_GROUP, card_group())
    keyed = _with_group_keys(decode_messages(records)).withColumn(CARD_GROUP, card_group()).repartition(CARD_GROUP)
    enriched = enrich(keyed, lookup.select(*LOOKUP_COLUMNS, CARD_GROUP, "_version"), [CARD_GROUP, "card_id"])
    screen = add_times(add_coordinates(enriched, coordinates), settings)
    pre = screen.withColumn("_pre", position_free_reason(settings))
    typed = {
        "kafka_ts_us": F.unix_micros("kafka_ts"),
        "card_id": F.when(~F.col("_cardless"), F.col("card_id")),
        "amount": F.col("amount").cast("string"),
        "epoch_s": F.col("epoch_s").cast("double"),
        "last_epoch_s": F.col("last_epoch_s").cast("double"),
    }
    grouped_in = pre.select(CARD_GROUP, *[typed.get(c, F.col(c)).alias(c) for c in _FOLD_FIELDS])
    folded = grouped_in.groupBy(CARD_GROUP).applyInPandasWithState(
        _fold_group(settings), _GROUP_OUTPUT, STATE_SCHEMA, "append", "NoTimeout"
    )
    unpacked = {
        "kafka_ts": F.timestamp_micros("kafka_ts_us"),
        "amount": F.col("amount").cast("long"),
        "status": status_of(F.col("reason")),
        "elapsed_s": F.col("elapsed_s").cast("long"),
    }
    return folded.select(*[unpacked.get(c, F.col(c)).alias(c) for c in SCORED_INTERNAL])


class BatchFanOut:
    """foreachBatch handler: score once, then write JSON lines, console lines and scored rows.

    output_root/json/batch_id=<n>    JSON lines of the batch's verdicts
    output_root/scored/batch_id=<n>  the batch's scored rows (Parquet), the
                                     input of lookup advance and last-seen
    Empty micro-batches write nothing.
    """

    def __init__(self, output_root: str, print_console: bool = True, on_batch=None):
        self.output_root = output_root.rstrip("/")
        self.print_console = print_console
        self.on_batch = on_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Counting scores all partitions side by side; a look for the first row would score one of them alone.
            if not batch.count():
                return
            write_batch_folder(batch, f"{self.output_root}/json", batch_id)
            batch.write.mode("overwrite").parquet(f"{self.output_root}/scored/batch_id={batch_id}")
            if self.print_console:
                print_lines(batch)
            if self.on_batch is not None:
                self.on_batch(batch.sparkSession, batch_id, self.output_root)
        finally:
            batch.unpersist()


def start_scoring_stream(
    records: DataFrame,
    lookup: DataFrame,
    coordinates: DataFrame,
    output_root: str,
    checkpoint: str,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
    processing_time: str | None = "1 second",
    available_now: bool = False,
    print_console: bool = True,
    on_batch=None,
    query_name: str | None = None,
    cache_static: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the scoring stream; resumes from ``checkpoint`` when it already holds progress.

    The lookup snapshot and the postcode dimension are static for the life
    of the query; with ``cache_static`` the postcode dimension is persisted
    so that each micro-batch joins against cached rows instead of re-deriving
    it from the postcode file.

    ``state_partitions`` sets the number of state partitions of a new
    checkpoint (Spark takes it from ``spark.sql.shuffle.partitions`` when the
    query first starts and keeps it in the checkpoint afterwards).
    """
    if cache_static:
        # The postcode dimension is bounded and derived (parsed and deduplicated),
        # so it is kept, and broadcast once its row count is known: a broadcast
        # join keeps the stream partitioned for the state operator.  The lookup stays a file scan: small lookups are
        # broadcast anyway, and for a large one Spark can prune the scan with a
        # runtime filter built from each micro-batch's card ids.
        coordinates = broadcast_if_small(coordinates.persist(StorageLevel.MEMORY_AND_DISK))
    scored = score_stream(records, lookup, coordinates, settings)
    writer = scored.writeStream.foreachBatch(BatchFanOut(output_root, print_console, on_batch)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_partitions(records.sparkSession, writer, state_partitions, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def read_scored(spark: SparkSession, output_root: str) -> DataFrame:
    """Every scored row written by the stream under ``output_root``."""
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{output_root.rstrip('/')}/scored/batch_id=*")


def read_scored_view(spark: SparkSession, output_root: str) -> DataFrame:
    return read_scored(spark, output_root).select(*SCORED_COLUMNS)
