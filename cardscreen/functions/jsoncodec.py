"""Decoding of transaction messages and encoding of scored transactions.

A message is one JSON object with the fields ``card_id``, ``member_id``,
``amount``, ``pos_id``, ``postcode`` and ``transaction_dt``.  Producers
disagree on types: ids and postcodes come as JSON strings or as bare
numbers, sometimes with leading zeros (not strict JSON).  The decoder

* keeps a JSON string as it is and turns a bare integer into its decimal
  digits (``000123`` gives ``123``);
* requires ``amount`` to be a bare integer and ``transaction_dt`` a string;
* ignores unknown fields, and reads a missing field or JSON null as NULL;
* marks the record ``malformed`` (all six fields NULL) when the text is
  NULL, is not one valid JSON object (typographic quotes, truncation) or a
  field has another type (an amount as a string or with a fraction).

Parsing runs once per record inside the JVM: the id fields are read as
VARIANT so that their JSON type can be checked, and ``amount`` as BIGINT so
that the parser itself rejects strings and fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.schemas import TXN_FIELDS

_ID_FIELDS = ["card_id", "member_id", "pos_id", "postcode"]

_PARSE_SCHEMA = (
    "card_id variant, member_id variant, amount bigint, pos_id variant, "
    "postcode variant, transaction_dt variant, _corrupt_record string"
)
_STRICT = {"allowNumericLeadingZeros": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {
    **_STRICT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Variant types that only a JSON integer gives.  Other numbers may be integers
# beyond 64 bits or have a fraction, which only their text tells.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _other_number(type_name: Column) -> Column:
    return type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT")


def _digits_as_written(value: Column, name: str) -> Column:
    """Digits of field ``name`` if it is written as an integer, without leading zeros; else NULL."""
    written = F.from_json(value, f"{name} string", _STRICT)[name]
    return F.when(written.rlike(r"^-?[0-9]+\z"), F.regexp_replace(written, r"^(-?)0+(?=[0-9])", "$1"))


def _exactly_one_object(value: Column) -> Column:
    """False when text follows the first JSON object (the parser stops after it).

    A valid object ends with its closing brace.  If there is text behind another
    brace, the text is parsed again as the only element of an array, and as a field
    of an object with one more field behind it; only a single value fits both.
    """
    ends_with_brace = value.rlike(r"\}\s*\z")
    suspicious = value.rlike(r"\}\s*\S")
    element = F.size(F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", _STRICT)) == 1
    field = F.from_json(F.concat(F.lit('{"value":'), value, F.lit(',"behind":1}')), "behind int", _STRICT)["behind"] == 1
    return F.coalesce(ends_with_brace & (~suspicious | F.coalesce(element & field, F.lit(False))), F.lit(False))


def decode_txn_json(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed transaction fields and a ``malformed`` flag for every record of ``df``.

    ``keep`` lists the input columns carried to the output (all by default).
    """
    keep = df.columns if keep is None else keep
    parsed = F.from_json(F.col(value_col), _PARSE_SCHEMA, _PARSE_OPTIONS)
    staged = df.select(
        *keep,
        parsed.alias("_j"),
        F.col(value_col).isNull().alias("_vnull"),
        _exactly_one_object(F.col(value_col)).alias("_single"),
        F.col(value_col).alias("_value"),
    )
    # The JSON type of each variant field, computed once per record.
    typed = staged.select(
        *keep,
        "_j",
        "_vnull",
        "_single",
        "_value",
        *[F.schema_of_variant(F.col(f"_j.{name}")).alias(f"_t_{name}") for name in _ID_FIELDS + ["transaction_dt"]],
    )
    oks = []
    texts = {}
    for name in _ID_FIELDS:
        t = F.col(f"_t_{name}")
        is_text = t == "STRING"
        plain = is_text | t.isin(*_INTEGER_TYPES)
        written = F.when(_other_number(t), _digits_as_written(F.col("_value"), name))
        oks.append(t.isNull() | (t == "VOID") | plain | written.isNotNull())
        texts[name] = F.when(plain, F.col(f"_j.{name}").cast("string")).otherwise(written)
    t_dt = F.col("_t_transaction_dt")
    oks.append(t_dt.isNull() | t_dt.isin("STRING", "VOID"))
    texts["transaction_dt"] = F.when(t_dt == "STRING", F.col("_j.transaction_dt").cast("string"))
    texts["amount"] = F.col("_j.amount")

    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    malformed = (
        F.col("_vnull")
        | F.col("_j").isNull()
        | F.col("_j._corrupt_record").isNotNull()
        | ~F.coalesce(all_ok, F.lit(False))
        | ~F.col("_single")
    )
    flagged = typed.withColumn("malformed", malformed)
    out = [F.col(c) for c in keep]
    for name in TXN_FIELDS:
        out.append(F.when(~F.col("malformed"), texts[name]).alias(name))
    out.append(F.col("malformed"))
    return flagged.select(*out)


def encode_txn_json() -> Column:
    """JSON text of a scored transaction: six fields and status, NULLs written as null."""
    return F.to_json(
        F.struct(
            F.col("card_id"),
            F.col("member_id"),
            F.col("amount"),
            F.col("pos_id"),
            F.col("postcode"),
            F.col("transaction_dt"),
            F.col("status"),
        ),
        {"ignoreNullFields": "false"},
    )
