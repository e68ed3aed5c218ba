"""Time parsing, distance and the message decoder on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardscreen.functions.geo import great_circle_km, great_circle_km_scalar
from cardscreen.functions.jsoncodec import decode_txn_json, encode_txn_json
from cardscreen.functions.timeparse import epoch_seconds, parse_txn_time

TIME_CASES = [
    ("01-02-2024 03:04:05", dt.datetime(2024, 2, 1, 3, 4, 5)),
    ("29-02-2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("31-02-2024 00:00:00", None),
    ("1-2-2024 00:00:00", None),
    ("2024-02-01 00:00:00", None),
    ("01/02/2024 00:00:00", None),
    ("01-02-2024 00:00", None),
    (" 01-02-2024 00:00:00", None),
    ("01-02-2024 00:00:00 ", None),
    ("01-02-2024 00:00:00\n", None),
    ("01-02-2024 00:00:00\r", None),
    ("01-02-2024 24:00:00", None),
    ("", None),
    (None, None),
]


def test_time_parse_is_strict(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = df.select("t", parse_txn_time(F.col("t")).alias("ts"), epoch_seconds("t").alias("e")).collect()
    for (text, expected), row in zip(TIME_CASES, got):
        assert row["ts"] == expected, text
        if expected is None:
            assert row["e"] is None
        else:
            assert row["e"] == int(expected.replace(tzinfo=dt.timezone.utc).timestamp())


# Made-up coordinates: A, B one degree north, C far south, E one degree east.
POINTS = {"A": (40.0, -75.0), "B": (41.0, -75.0), "C": (10.0, -75.0), "E": (40.0, -74.0)}
EXPECTED_KM = {"A": 0.0, "B": 111.190, "C": 3335.687, "E": 85.176}


def test_distance_from_fixture_points(spark):
    rows = [(k, *POINTS["A"], *v) for k, v in POINTS.items()] + [("Z", 40.0, -75.0, None, None)]
    df = spark.createDataFrame(rows, "k string, lat1 double, lon1 double, lat2 double, lon2 double")
    got = {r["k"]: r["km"] for r in df.select("k", great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("km")).collect()}
    for k, km in EXPECTED_KM.items():
        assert got[k] == pytest.approx(km, abs=1e-3)
        assert great_circle_km_scalar(*POINTS["A"], *POINTS[k]) == pytest.approx(km, abs=1e-3)
    assert got["Z"] is None


def test_equal_points_never_nan(spark):
    pts = [(float(lat) / 7, float(lon) / 3) for lat in range(-600, 600, 37) for lon in range(-500, 500, 41)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    bad = df.select(great_circle_km(F.col("lat"), F.col("lon"), F.col("lat"), F.col("lon")).alias("km")).where(
        F.isnan("km") | F.col("km").isNull() | (F.col("km") > 1e-3)
    )
    assert bad.count() == 0


# Messages below are made up for the test, including the deliberately broken ones.
DECODE_CASES = [
    ('{"card_id":900000000000042,"member_id":"000000000000042","amount":1250000,"pos_id":600000000000007,"postcode":10007,"transaction_dt":"16-01-2024 09:30:00"}',
     ("900000000000042", "000000000000042", 1250000, "600000000000007", "10007", "16-01-2024 09:30:00", False)),
    ('{"card_id":000123,"member_id":000042,"amount":5,"pos_id":"000123","postcode":"01234","transaction_dt":"x"}',
     ("123", "42", 5, "000123", "01234", "x", False)),
    ('{"card_id":"1","amount":5,"channel":"ecom","device":{"id":"d1","trusted":false}}',
     ("1", None, 5, None, None, None, False)),
    ('{\n  "card_id": "7",\n  "amount": 9,\n  "transaction_dt": null\n}', ("7", None, 9, None, None, None, False)),
    ('{“card_id”:1,"amount":5}', (None, None, None, None, None, None, True)),
    ('{"card_id":1,"amount":5', (None, None, None, None, None, None, True)),
    ('{"card_id":"1","amount":"5"}', (None, None, None, None, None, None, True)),
    ('{"card_id":"1","amount":5.7}', (None, None, None, None, None, None, True)),
    ('{"card_id":"1","amount":5,"transaction_dt":7}', (None, None, None, None, None, None, True)),
    ('{"card_id":1.5,"amount":5}', (None, None, None, None, None, None, True)),
    ('{"card_id":true,"amount":5}', (None, None, None, None, None, None, True)),
    ('[{"card_id":"1"}]', (None, None, None, None, None, None, True)),
    ('{"card_id":"1","amount":5} trailing', (None, None, None, None, None, None, True)),
    ('{"card_id":"1","amount":5} {"card_id":"2"}', (None, None, None, None, None, None, True)),
    ('{"card_id":"a}b","amount":5,"device":{"id":"d"}}  ', ("a}b", None, 5, None, None, None, False)),
    ("", (None, None, None, None, None, None, True)),
    (None, (None, None, None, None, None, None, True)),
]


def test_decode(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DECODE_CASES)], "i int, value string")
    got = {r["i"]: tuple(r)[1:] for r in decode_txn_json(df, "value", keep=["i"]).collect()}
    for i, (value, expected) in enumerate(DECODE_CASES):
        assert got[i] == expected, value


def test_encode_keeps_nulls(spark):
    import json

    df = spark.createDataFrame(
        [("1", None, 5, None, "01234", "01-01-2024 00:00:00", None)],
        "card_id string, member_id string, amount bigint, pos_id string, postcode string, transaction_dt string, status string",
    )
    text = df.select(encode_txn_json().alias("j")).first()["j"]
    assert json.loads(text) == {
        "card_id": "1",
        "member_id": None,
        "amount": 5,
        "pos_id": None,
        "postcode": "01234",
        "transaction_dt": "01-01-2024 00:00:00",
        "status": None,
    }


def test_time_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("01-07-2024 12:00:00",), ("01-01-2024 00:00:60",)], "t string")
        got = [r["e"] for r in df.select(epoch_seconds("t").alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [int(dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp()), None]


# Made-up messages: text around one object, and what is left of an id written as a number.
ONE_OBJECT = '{"card_id":"9","amount":1,"postcode":"10001","transaction_dt":"x"}'
REJECTED = [
    f"{ONE_OBJECT},{ONE_OBJECT}",
    f"{ONE_OBJECT} {ONE_OBJECT}",
    ONE_OBJECT + "}",
    ONE_OBJECT + "]}",
    ONE_OBJECT + ',"behind":1}',
    f"[{ONE_OBJECT}]",
    "{'card_id':\"9\"}",
    '{"card_id":"9","extra":NaN}',
    '{"card_id":10.0}',
    '{"card_id":1234567890123456789012.0}',
    '{"card_id":1e3}',
]
NUMBERS = {"000123": "123", "0": "0", "123456789012345678901234567890123456789012": "123456789012345678901234567890123456789012", "12345678901234567890": "12345678901234567890"}


def test_only_one_whole_object_is_a_message(spark):
    accepted = [ONE_OBJECT, ONE_OBJECT + " \n", '{"device":{"a":{}},"card_id":"a}b"}', '{"card_id":"9","tags":[{}]}']
    df = spark.createDataFrame([(t,) for t in REJECTED + accepted], "value string")
    got = {r["value"]: r["malformed"] for r in decode_txn_json(df).collect()}
    assert [t for t in REJECTED if not got[t]] == []
    assert [t for t in accepted if got[t]] == []


def test_bare_integers_keep_their_digits(spark):
    df = spark.createDataFrame([(n, f'{{"card_id":{n}}}') for n in NUMBERS], "n string, value string")
    assert {r["n"]: r["card_id"] for r in decode_txn_json(df).collect()} == NUMBERS
