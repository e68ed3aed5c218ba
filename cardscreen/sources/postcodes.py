"""The postcode dimension: postcode -> latitude, longitude, city, state, post id.

The postcode file is a comma-separated export without quoting, in the layout
``postcode,lat,lon,city,state_name,post_id``.  It comes with a header line,
broken lines (too few fields, semicolons, empty or non-numeric coordinates)
and postcodes that reappear on a later line with moved coordinates; the
later line is the current one.

The parser drops only broken lines (the header is one of them), and the
dedup keeps each postcode's valid line with the greatest line number.  The
dimension does not grow with transaction volume (about ten thousand
postcodes), so joins against it are small enough for Spark's size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A coordinate is a plain decimal: optional minus, digits, optional fraction.
COORDINATE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

POSTCODE_COLUMNS = ["postcode", "lat", "lon", "city", "state_name", "post_id"]


def parse_postcode_lines(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Typed rows of the valid lines: order_col, postcode, lat, lon, city, state_name, post_id."""
    parts = F.split(F.col(line_col), ",", -1)
    staged = lines.select(F.col(order_col), parts.alias("_f"))
    valid = (
        (F.size("_f") >= 6)
        & F.get(F.col("_f"), 1).rlike(COORDINATE_PATTERN)
        & F.get(F.col("_f"), 2).rlike(COORDINATE_PATTERN)
    )
    return staged.where(F.coalesce(valid, F.lit(False))).select(
        F.col(order_col),
        F.get(F.col("_f"), 0).alias("postcode"),
        F.get(F.col("_f"), 1).cast("double").alias("lat"),
        F.get(F.col("_f"), 2).cast("double").alias("lon"),
        F.get(F.col("_f"), 3).alias("city"),
        F.get(F.col("_f"), 4).alias("state_name"),
        F.get(F.col("_f"), 5).alias("post_id"),
    )


def dedup_postcodes(parsed: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per postcode: the values of its valid line that comes last in ``order_col``."""
    payload = F.struct(*[F.col(c) for c in POSTCODE_COLUMNS[1:]])
    return (
        parsed.groupBy("postcode")
        .agg(F.max_by(payload, F.col(order_col)).alias("_v"))
        .select("postcode", *[F.col(f"_v.{c}").alias(c) for c in POSTCODE_COLUMNS[1:]])
    )


def read_postcode_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a postcode CSV file with an order key that follows the file.

    The key is the file's path, the split's start offset and a row id taken
    at the scan, so the last line of a postcode wins the dedup as it would
    when reading the file top to bottom.
    """
    text = spark.read.text(path)
    return text.select(
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("line_order"),
        F.col("value").alias("line"),
    )


# Largest postcode dimension broadcast by row count; beyond it Spark chooses the join.
MAX_BROADCAST_POSTCODES = 2_000_000


def broadcast_if_small(coordinates: DataFrame, max_rows: int = MAX_BROADCAST_POSTCODES) -> DataFrame:
    """Mark the postcode dimension for broadcast once its row count is known to be small.

    The count is an action; call this on a cached dimension.  Above
    ``max_rows`` the frame is returned unchanged and Spark's own size checks
    choose the join.
    """
    return F.broadcast(coordinates) if coordinates.count() <= max_rows else coordinates


def postcode_coordinates(zip_lines: DataFrame) -> DataFrame:
    """postcode -> (lat, lon) for every postcode with a valid line."""
    return dedup_postcodes(parse_postcode_lines(zip_lines)).select("postcode", "lat", "lon")


def postcode_drift(parsed: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Postcodes with more than one valid line: how far the last line moved them from the first.

    An audit of the last-line-wins rule: a large move means transactions were
    scored against coordinates that changed within the file.
    """
    from cardscreen.functions.geo import great_circle_km

    first = F.min_by(F.struct("lat", "lon"), F.col(order_col))
    last = F.max_by(F.struct("lat", "lon"), F.col(order_col))
    agg = (
        parsed.groupBy("postcode")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min(order_col).alias("first_line_no"),
            F.max(order_col).alias("last_line_no"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where(F.col("n_lines") > 1)
    )
    return agg.select(
        "postcode",
        "n_lines",
        "first_line_no",
        "last_line_no",
        great_circle_km(F.col("_first.lat"), F.col("_first.lon"), F.col("_last.lat"), F.col("_last.lon")).alias("km_moved"),
    )
