"""Column-level functions: time parsing, distance and the JSON codec."""

from cardscreen.functions.geo import great_circle_km, great_circle_km_scalar
from cardscreen.functions.jsoncodec import decode_txn_json, encode_txn_json
from cardscreen.functions.timeparse import epoch_seconds, parse_txn_time

__all__ = [
    "great_circle_km",
    "great_circle_km_scalar",
    "decode_txn_json",
    "encode_txn_json",
    "epoch_seconds",
    "parse_txn_time",
]
