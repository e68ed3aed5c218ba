"""Jobs over a folder of raw tables: profiling, lookup, scoring and reports.

Each function takes ``(spark, folder)`` and returns a DataFrame; the raw
tables are ``<folder>/<name>.parquet``.  The building blocks live in
``cardscreen.operators``; these functions only wire them to the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.functions.jsoncodec import decode_txn_json
from cardscreen.functions.timeparse import parse_txn_time
from cardscreen.operators import areas
from cardscreen.operators import lookup as lk
from cardscreen.operators import profile as pf
from cardscreen.operators import quantile_limits as ql
from cardscreen.operators import reports as rp
from cardscreen.operators import rules as rl
from cardscreen.operators import terminals
from cardscreen.operators.arrival import arrival_sequence
from cardscreen.operators.card_testing import card_testing_bursts as find_bursts
from cardscreen.operators.scoring import replay_history, score_backlog
from cardscreen.operators.spending import limit_backtest as past_limits
from cardscreen.operators.spending import spending_shifts
from cardscreen.schemas import LOOKUP, LOOKUP_COLUMNS, SCORED_COLUMNS, TXN_HISTORY
from cardscreen.session import scratch_path
from cardscreen.settings import DEFAULT_SETTINGS, GENUINE, MALFORMED, ScreeningSettings
from cardscreen.sinks import outputs
from cardscreen.sources.postcodes import dedup_postcodes, parse_postcode_lines, postcode_coordinates, postcode_drift
from cardscreen.sources.tables import read_table

KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]
MOD60 = DEFAULT_SETTINGS.with_elapsed("mod60")


# ---------------------------------------------------------------- inputs


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction history table."""
    return read_table(spark, folder, "txn_history")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The broker records of the transaction topics."""
    return read_table(spark, folder, "txn_messages")


def cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card master."""
    return read_table(spark, folder, "card_member")


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Member credit scores."""
    return read_table(spark, folder, "member_score")


def coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """postcode -> (lat, lon) from the postcode file, last valid line winning."""
    return postcode_coordinates(read_table(spark, folder, "zip_lines"))


def assembled_lookup(spark: SparkSession, folder: str, settings: ScreeningSettings = DEFAULT_SETTINGS, profile: DataFrame | None = None) -> DataFrame:
    """The card lookup built from the card master, card scores and profiles of the history, or ``profile`` if it is at hand."""
    c = cards(spark, folder)
    if profile is None:
        profile = pf.card_profile(history(spark, folder), settings)
    return lk.assemble_lookup(c, lk.card_score_join(c, scores(spark, folder)), profile)


def lookup_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled lookup written once, for jobs that both score with it and update it."""
    return lk.read_snapshot(spark, lk.write_snapshot(assembled_lookup(spark, folder), scratch_path(spark, "lookup")), LOOKUP)


def screen(spark: SparkSession, folder: str, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Decoded records with lookup record, coordinates and parsed times: the rules' input."""
    return rl.screening_frame(messages(spark, folder), assembled_lookup(spark, folder, settings), coordinates(spark, folder), settings)


def scored(spark: SparkSession, folder: str, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored records with internal columns (position compared with, km, gap, UCL)."""
    return score_backlog(messages(spark, folder), assembled_lookup(spark, folder, settings), coordinates(spark, folder), settings)


# ---------------------------------------------------------------- history and profiles


def genuine_history_filter(spark: SparkSession, folder: str) -> DataFrame:
    """History rows marked GENUINE in any letter case: card_id, amount, transaction_dt, postcode."""
    return pf.genuine_history_filter(history(spark, folder))


def history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Genuine history rows the profile skips because their time text does not parse."""
    return pf.history_quarantine(history(spark, folder))


def txn_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row's time text with its strict UTC timestamp and epoch seconds (NULL when malformed)."""
    h = history(spark, folder)
    ts = parse_txn_time(F.col("transaction_dt"))
    return h.select("card_id", "transaction_dt", ts.alias("transaction_ts"), F.unix_seconds(ts).alias("epoch_s"))


def txn_recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's genuine, dated history rows ranked newest first; ties share a rank and leave gaps."""
    return pf.txn_recency_rank(history(spark, folder))


def recent_genuine_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's genuine history rows of ranks 1 to 9, ties included: the rows a profile is built from."""
    return pf.recent_genuine_topk(history(spark, folder))


def latest_genuine_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's newest genuine history rows (all rows at its latest second)."""
    return pf.latest_genuine_txn(history(spark, folder))


def card_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each card's recent genuine amounts."""
    return pf.card_amount_stats(history(spark, folder))


def card_ucl(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's upper control limit: mean + 3 standard deviations, as decimal(12,2)."""
    return pf.card_ucl(history(spark, folder))


def card_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per card: spending limit and the postcode and time of its latest genuine transaction."""
    return pf.card_profile(history(spark, folder))


def table_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the recent genuine history table from its defining query."""
    location = scratch_path(spark, "recent_genuine")
    return outputs.materialize_table(pf.recent_genuine_topk(history(spark, folder)), "card_transactions_recent", location)


# ---------------------------------------------------------------- postcodes


def postcode_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of the postcode file (header and broken lines dropped)."""
    return parse_postcode_lines(read_table(spark, folder, "zip_lines"))


def postcode_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per postcode: its last valid line in the file."""
    return dedup_postcodes(parse_postcode_lines(read_table(spark, folder, "zip_lines")))


def postcode_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes listed more than once in the postcode file, with the distance the last line moved them."""
    return postcode_drift(parse_postcode_lines(read_table(spark, folder, "zip_lines")))


# ---------------------------------------------------------------- lookup


def card_score_join(spark: SparkSession, folder: str) -> DataFrame:
    """Card master rows joined with their member's credit score (inner join on member id)."""
    return lk.card_score_join(cards(spark, folder), scores(spark, folder))


def member_lookup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Card master and card scores into a lookup snapshot keyed by card_id."""
    c = cards(spark, folder)
    ingested = lk.member_lookup(c, lk.card_score_join(c, scores(spark, folder)))
    path = lk.write_snapshot(ingested, scratch_path(spark, "member_lookup"))
    return spark.read.parquet(path).select("card_id", "holder_id", "score")


def lookup_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """The card lookup: holder, score, last genuine position and limit, one row per card."""
    return assembled_lookup(spark, folder)


def lookup_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup's four-column profile view: card_id, postcode, transaction_dt, ucl."""
    return lk.lookup_profile_view(assembled_lookup(spark, folder))


def lookup_get(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup record of every distinct card id seen as a message key; misses give NULL fields."""
    return lk.lookup_get(messages(spark, folder).select(F.col("msg_key").alias("card_id")), assembled_lookup(spark, folder))


def profile_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The member lookup with each card's profile position and limit published into it."""
    c = cards(spark, folder)
    base = lk.member_lookup(c, lk.card_score_join(c, scores(spark, folder)))
    return lk.publish_profile(base, pf.card_profile(history(spark, folder)))


def card_profile_refresh(spark: SparkSession, folder: str, tables: tuple[str, str, str] = ("recent_genuine", "card_amounts", "card_profiles")) -> DataFrame:
    """Reload history, rebuild ranked, statistics and profile tables, publish into the lookup.

    Every intermediate table is dropped and recreated from its query, and the
    refreshed lookup is written as a new snapshot; running it twice on the
    same inputs gives the same lookup.  ``tables`` names the three tables, so that
    runs in one catalog need not share them.
    """
    work = scratch_path(spark, "profile_refresh")
    loaded = history(spark, folder)
    loaded.write.mode("overwrite").parquet(f"{work}/history")
    hist = spark.read.schema(TXN_HISTORY).parquet(f"{work}/history")
    ranked = outputs.materialize_table(pf.recent_genuine_topk(hist), tables[0], f"{work}/rank")
    stats = outputs.materialize_table(pf.amount_stats(ranked), tables[1], f"{work}/stage")
    latest = ranked.where(F.col("rank") == 1)
    position = F.struct(F.col("postcode"), F.col("transaction_dt"))
    preference = F.struct(F.col("postcode").isNotNull(), F.col("postcode"))
    positions = latest.groupBy("card_id").agg(F.max_by(position, preference).alias("_p"))
    profile = stats.join(positions, "card_id").select(
        "card_id",
        pf.ucl_column(F.col("mov_avg"), F.col("std")).alias("ucl"),
        F.col("_p.postcode").alias("postcode"),
        F.col("_p.transaction_dt").alias("transaction_dt"),
    )
    profile = outputs.materialize_table(profile, tables[2], f"{work}/profile")
    c = cards(spark, folder)
    base = lk.member_lookup(c, lk.card_score_join(c, scores(spark, folder)))
    path = lk.write_snapshot(lk.publish_profile(base, profile), f"{work}/lookup")
    return lk.read_snapshot(spark, path).select(*LOOKUP_COLUMNS)


def lookup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each card's last-seen position into the lookup, as a new snapshot."""
    base = lookup_snapshot(spark, folder)
    updated = lk.upsert_last_seen(base, lk.card_last_seen(score_backlog(messages(spark, folder), base, coordinates(spark, folder))))
    path = lk.write_snapshot(updated, scratch_path(spark, "lookup_upsert"))
    return lk.read_snapshot(spark, path, LOOKUP)


def lookup_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the lookup positions from genuine scored transactions, as a new snapshot."""
    base = lookup_snapshot(spark, folder)
    advanced = lk.advance_lookup(base, score_backlog(messages(spark, folder), base, coordinates(spark, folder)))
    path = lk.write_snapshot(advanced, scratch_path(spark, "lookup_advance"))
    return lk.read_snapshot(spark, path, LOOKUP)


def card_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's last-arrived postcode and time among scored transactions that got a verdict."""
    return lk.card_last_seen(scored(spark, folder))


# ---------------------------------------------------------------- messages and rules


def txn_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record decoded into typed transaction fields, with a malformed flag."""
    return decode_txn_json(messages(spark, folder), "value", keep=KEY_COLUMNS)


def txn_arrival_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record numbered 1..n in arrival order (broker time, topic, partition, offset)."""
    return arrival_sequence(messages(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten broker records with the smallest (topic, partition, offset)."""
    return outputs.preview(messages(spark, folder), KEY_COLUMNS, 10)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside unscoreable records in their own table, score the others into another, and return the first."""
    path = scratch_path(spark, "message_quarantine")
    rp.quarantined_messages(messages(spark, folder)).write.parquet(f"{path}/quarantine")
    scored(spark, folder).where(F.col("reason") != MALFORMED).write.parquet(f"{path}/scored")
    return spark.read.parquet(f"{path}/quarantine")


def txn_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded record with its card's lookup record attached (NULLs when the card is unknown)."""
    return rl.enriched_view(screen(spark, folder))


def known_card_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record's card has a holder in the lookup, i.e. goes through the rules."""
    return rl.known_card(screen(spark, folder))


def low_score_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record's holder scores below 200 (NULL when there is no score)."""
    return rl.low_score(screen(spark, folder))


def elapsed_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Signed seconds from the card's stored time to each record's time, and that gap modulo 60."""
    return rl.elapsed_seconds(screen(spark, folder))


def postcode_pair_join(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each record's postcode and of its card's stored postcode."""
    return rl.postcode_pairs(screen(spark, folder))


def great_circle_km(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in km between each record's postcode and its card's stored postcode."""
    return rl.pair_distance(screen(spark, folder))


def travel_speed_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record implies travel faster than 0.25 km/s from the stored position."""
    return rl.travel_speed(screen(spark, folder))


def verdict_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Every record screened against the lookup position as it stands (no positions carried forward)."""
    return rl.stateless_verdict(screen(spark, folder)).select(*SCORED_COLUMNS)


def unknown_postcode_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct cards per decoded postcode that has no coordinates."""
    decoded = decode_txn_json(messages(spark, folder), "value", keep=[])
    return rp.unknown_postcode_report(decoded, coordinates(spark, folder))


# ---------------------------------------------------------------- scoring


def sequential_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record scored in arrival order per card: status and reason."""
    return scored(spark, folder).select(*SCORED_COLUMNS)


def sequential_scoring_mod60(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog scoring with the legacy rule that keeps only the seconds part of each gap."""
    return scored(spark, folder, MOD60).select(*SCORED_COLUMNS)


def scoring_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For records that reached the travel check: position compared with, km, gap and speed."""
    return rp.scoring_audit(scored(spark, folder))


def late_event_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Records at or before their card's position time when scored, and how they were scored."""
    return rp.late_events(scored(spark, folder))


def verdict_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of scored records per (status, reason) over the whole backlog."""
    return rp.reason_counts(scored(spark, folder))


def amount_above_ucl(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records whose amount exceeds the card's limit; the limit never changes a verdict."""
    return rp.amount_above_ucl(scored(spark, folder))


def card_velocity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and day: records checked for travel speed, records flagged, largest implied km/s."""
    return rp.velocity_report(scored(spark, folder))


def terminal_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and day: records with a verdict, fraudulent ones and their share."""
    return rp.terminal_fraud_rate(scored(spark, folder))


def txn_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored record rendered as a JSON object of its six fields and status."""
    return outputs.json_lines(scored(spark, folder))


def profile_refresh_with_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles rebuilt from the history file plus scored transactions that got a verdict."""
    return _profiles_with_scored(history(spark, folder), scored(spark, folder))


def _profiles_with_scored(past: DataFrame, scored_rows: DataFrame) -> DataFrame:
    as_history = scored_rows.where(F.col("status").isNotNull()).select(
        "card_id",
        F.lit(None).cast("string").alias("member_id"),
        "amount",
        "postcode",
        F.lit(None).cast("string").alias("pos_id"),
        "transaction_dt",
        "status",
    )
    return pf.card_profile(past.unionByName(as_history))


def profile_delta_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh profiles with scored transactions and publish only the cards that change; returns those."""
    base = lookup_snapshot(spark, folder)
    path = scratch_path(spark, "profile_delta")
    score_backlog(messages(spark, folder), base, coordinates(spark, folder)).write.parquet(f"{path}/scored")
    rows = spark.read.parquet(f"{path}/scored")
    # Only genuine transactions enter a profile; other cards' limits may differ by rounding alone.
    touched = rows.where(F.col("status") == GENUINE).select("card_id").distinct()
    fresh = _profiles_with_scored(history(spark, folder), rows).join(touched, "card_id", "left_semi")
    lk.changed_profiles(base, fresh).write.parquet(f"{path}/changed")
    changed = spark.read.parquet(f"{path}/changed")
    lk.write_snapshot(lk.upsert(base, changed, {c: c for c in changed.columns if c != "card_id"}), f"{path}/lookup")
    return changed


def history_append_scored(spark: SparkSession, folder: str) -> DataFrame:
    """A new history, in a folder of its own, that also holds each scored transaction once."""
    path = scratch_path(spark, "history_with_scored")
    pf.append_scored(history(spark, folder), scored(spark, folder)).write.parquet(path)
    return spark.read.schema(TXN_HISTORY).parquet(path)


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules say about the card history, counted against the fraud marks on record."""
    c = cards(spark, folder)
    members = lk.member_lookup(c, lk.card_score_join(c, scores(spark, folder)))
    return rp.backtest(replay_history(history(spark, folder), members, coordinates(spark, folder)))


def compromise_point_search(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals by how many of the cards used there met fraud within the next 30 days."""
    return rp.compromise_points(history(spark, folder))


# ---------------------------------------------------------------- spending and suspicious use


def history_loads(spark: SparkSession, folder: str) -> DataFrame:
    """History entries delivered after the bulk history."""
    return read_table(spark, folder, "history_loads")


def spending_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each card spent above or below its usual level for a while."""
    return spending_shifts(history(spark, folder))


def limit_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated history row against the limit its card had just before it."""
    return past_limits(history(spark, folder))


def card_testing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Large amounts right after several small ones on the same card, over all history."""
    return find_bursts(history(spark, folder).unionByName(history_loads(spark, folder).select(*TXN_HISTORY.names)))


def profile_quantile_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Limits from the bulk history, kept as a snapshot and refreshed with the later entries alone."""
    work = scratch_path(spark, "quantile_limits")
    first = lk.write_snapshot(ql.amount_sketches(history(spark, folder)), work)
    refreshed = ql.merge_sketches(spark.read.parquet(first), ql.amount_sketches(history_loads(spark, folder)))
    return ql.quantile_limits(spark.read.parquet(lk.write_snapshot(refreshed, work)))


def postcode_prefix_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate positions for all used postcodes that the postcode file lacks."""
    used = decode_txn_json(messages(spark, folder), "value", keep=[]).select("postcode")
    return areas.fallback_positions(history(spark, folder).select("postcode").unionAll(used), coordinates(spark, folder))


def fraud_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas with a higher share of recorded fraud than their surroundings, at several sizes."""
    return areas.fraud_hot_spots(history(spark, folder), coordinates(spark, folder))


def terminal_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of terminals used by largely the same cards, such as one registered again under a new id."""
    return terminals.terminal_overlap(history(spark, folder))


def terminal_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals by fraud risk, which spreads to those that the same defrauded cards use."""
    return terminals.terminal_risk_spread(history(spark, folder))
