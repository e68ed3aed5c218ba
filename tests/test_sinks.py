"""Console lines, per-batch JSON folders and their retry behaviour (rows made up for the test)."""

import json
import sys

import pyarrow as pa

from cardscreen.sinks.outputs import _print_batches, console_lines, read_batch_folders, write_batch_folder

SCORED = "topic string, kafka_partition int, kafka_offset bigint, card_id string, member_id string, amount bigint, pos_id string, postcode string, transaction_dt string, status string"


def test_console_line_format(spark):
    df = spark.createDataFrame(
        [("t", 0, 1, "900000000000001", "m", 1, "p", "10001", "01-01-2024 00:00:00", "Genuine"), ("t", 0, 2, None, None, None, None, None, None, None)],
        SCORED,
    )
    lines = [r["line"] for r in console_lines(df).orderBy("kafka_offset").collect()]
    assert lines == ["cardnumber 900000000000001 :status :  Genuine", "cardnumber null :status :  null"]


def test_lines_are_printed_many_at_a_time(monkeypatch):
    """Tasks print side by side: a line written in pieces would mix with theirs."""
    written = []
    monkeypatch.setattr(sys, "stdout", type("Out", (), {"write": staticmethod(written.append)}))
    batches = [pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.string())}) for lines in (["one", "two"], [], ["three"])]
    assert sum(b.num_rows for b in _print_batches(iter(batches))) == 0
    assert written == ["one\ntwo\n", "three\n"]


def test_retried_batch_leaves_one_copy(spark, tmp_path):
    df = spark.createDataFrame([("t", 0, i, str(i), None, i, None, "1", None, "Genuine") for i in range(5)], SCORED)
    root = str(tmp_path / "out")
    write_batch_folder(df, root, 0)
    write_batch_folder(df, root, 0)
    write_batch_folder(df.limit(2), root, 1)
    lines = [json.loads(r["json"]) for r in read_batch_folders(spark, root).collect()]
    assert len(lines) == 7
    assert all(set(x) == {"card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "status"} for x in lines)
