"""Records and history entries matched as streams: edges of the time limit, odd rows, and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

from cardscreen.schemas import HISTORY_LOADS, TXN_MESSAGES
from cardscreen.sources.messages import kafka_records, read_record_stream
from cardscreen.streaming.history_match import match_history, read_history_match, start_history_match

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def record(offset: int, hours: float, value: str | None) -> tuple:
    return ("pos-txn", 0, offset, START + dt.timedelta(hours=hours), None, value)


def message(card: str, amount: int | None = 5) -> str:
    return json.dumps({"card_id": card, "member_id": "m", "amount": amount, "pos_id": "p", "postcode": "01001", "transaction_dt": "x"})


def entry(number: int, hours: float, card: str, amount: int | None = 5, seconds: float = 0) -> tuple:
    return (number, 1, START + dt.timedelta(hours=hours, seconds=seconds), card, "other", amount, "01001", "p", "x", "GENUINE")


# Made-up traffic, each stream in order of arrival.
RECORDS = [
    record(0, 0, message("on time")),
    record(1, 0, message("last moment")),
    record(2, 0, message("too late")),
    record(3, 1, message("booked first")),
    record(4, 2, message("no amount", None)),
    record(5, 3, None),
    record(6, 4, "{broken"),
    record(7, 5, message("on time")),
    record(8, 300, message("later")),
    record(9, 1000, None),
]
ENTRIES = [
    entry(1, 0.5, "booked first"),
    entry(2, 1, "never passed"),
    entry(3, 2, "no amount", None),
    entry(4, 6, "on time"),
    entry(5, 30, "on time"),
    entry(6, 72, "last moment"),
    entry(7, 72, "too late", seconds=0.000001),
    entry(8, 301, "later"),
    entry(9, 1000, "end"),
]
PAIRS = {(0, 4), (0, 5), (1, 6), (7, 4), (7, 5), (8, 8)}
ALONE = {(2, None), (3, None), (4, None), (5, None), (6, None), (None, 1), (None, 2), (None, 3), (None, 7)}


def stage(spark, rows, schema, folder, index):
    target = os.path.join(folder, f"part-{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.utime(os.path.join(target, name), (1_000_000 + index,) * 2)


def test_tables_match_like_streams(spark):
    found = match_history(spark.createDataFrame(RECORDS, TXN_MESSAGES), spark.createDataFrame(ENTRIES, HISTORY_LOADS)).collect()
    assert {(r.kafka_offset, r.entry_no) for r in found} == PAIRS | ALONE | {(9, None), (None, 9)}
    by_pair = {(r.kafka_offset, r.entry_no): r for r in found}
    assert by_pair[None, 2].card_id == "never passed" and by_pair[None, 2].topic is None and by_pair[None, 2].status == "GENUINE"
    assert by_pair[2, None].card_id == "too late" and by_pair[2, None].status is None


def test_streams_with_a_restart(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        for half, cuts in enumerate([((0, 4), (0, 2)), ((4, 10), (2, 9))]):
            for k, (rows, schema, name) in enumerate([(RECORDS, TXN_MESSAGES, "records"), (ENTRIES, HISTORY_LOADS, "entries")]):
                part = rows[slice(*cuts[k])]
                middle = len(part) // 2
                stage(spark, part[:middle], schema, f"{tmp_path}/{name}", 2 * half)
                stage(spark, part[middle:], schema, f"{tmp_path}/{name}", 2 * half + 1)
            streams = [read_record_stream(spark, f"{tmp_path}/{name}/part-*/*.parquet", schema, 1) for name, schema in (("records", TXN_MESSAGES), ("entries", HISTORY_LOADS))]
            query = start_history_match(*streams, f"{tmp_path}/out", f"{tmp_path}/ckpt", available_now=True)
            query.awaitTermination()
        waiting = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    found = read_history_match(spark, f"{tmp_path}/out").collect()
    # The rows at the end still wait for partners; all others have been given out once and forgotten.
    assert sorted(map(str, ((r.kafka_offset, r.entry_no) for r in found))) == sorted(map(str, PAIRS | ALONE))
    assert waiting == 2


def test_kafka_rows_become_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    raw = spark.createDataFrame([(b"card", "{é}".encode(), "pos-txn", 3, 9, START, 0), (None, None, "ecom-txn", 0, 0, START, 0)], schema)
    found = kafka_records(raw)
    assert found.columns == TXN_MESSAGES.names
    assert [tuple(r)[:3] + tuple(r)[4:] for r in found.collect()] == [("pos-txn", 3, 9, "card", "{é}"), ("ecom-txn", 0, 0, None, None)]


def test_record_stream_delivers_every_record_unchanged(spark, odd, sf001, tmp_path):
    """All records of the raw table, redeliveries, NULL keys and NULL values included, arrive once over several micro-batches."""
    for k, folder in enumerate((odd, sf001)):
        records = spark.read.schema(TXN_MESSAGES).parquet(f"{folder}/txn_messages.parquet")
        records.repartition(5).write.parquet(f"{tmp_path}/in{k}/part-0")
        stream = read_record_stream(spark, f"{tmp_path}/in{k}/part-*/*.parquet", TXN_MESSAGES, 2)
        writer = stream.writeStream.format("parquet").option("path", f"{tmp_path}/out{k}").option("checkpointLocation", f"{tmp_path}/ckpt{k}")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        delivered = spark.read.schema(TXN_MESSAGES).parquet(f"{tmp_path}/out{k}")
        assert delivered.count() == records.count() > 0
        assert delivered.exceptAll(records).count() == 0
        assert records.where("msg_key IS NULL").count() == delivered.where("msg_key IS NULL").count() > 0
