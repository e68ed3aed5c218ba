"""Splitting the history of very busy cards by time, so that no task holds a whole one.

Jobs that read a card's rows in order work on (card, piece).  Most cards have the single
piece 0.  A busy card's time is cut into pieces of about equal size; rows of the same
second always share a piece, and later pieces have greater numbers.  What one piece
has to know of the earlier ones is added up over the pieces, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows from which on a card is split; more in large tables, so that at most MAX_PIECES cards are.
PIECE_ROWS = 4_000
MAX_PIECES = 50_000


def split_busy_cards(rows: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``rows`` (card_id, at: seconds, ...) with the columns busy and piece.

    The busy cards are at most MAX_PIECES rows, which are broadcast.
    """
    uses = rows.groupBy("card_id").agg(F.count("*").alias("uses"))
    largest, total = uses.agg(F.coalesce(F.max("uses"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0))).first()
    size = max(piece_rows, total // MAX_PIECES)
    if largest <= size:
        return rows.withColumn("busy", F.lit(False)).withColumn("piece", F.lit(0).cast("long"))
    busy = F.broadcast(uses.where(F.col("uses") > size))
    # The middle nine tenths of the time set the pace; stray times fall into the first and last piece.
    times = rows.join(busy, "card_id").groupBy("card_id").agg(F.first("uses").alias("uses"), F.percentile_approx("at", [0.05, 0.95], 1000).alias("at"))
    found = [(r.card_id, r["at"][0], max(1, -(-(r["at"][1] - r["at"][0]) * size // r.uses)), -(-r.uses // size)) for r in times.collect()]
    cuts = rows.sparkSession.createDataFrame(found, "_card string, _from long, _width long, _last long")
    piece = F.greatest(F.lit(0), F.least(F.floor((F.col("at") - F.col("_from")) / F.col("_width")) + 1, "_last"))
    joined = rows.join(F.broadcast(cuts), F.col("card_id") == F.col("_card"), "left")
    return joined.withColumn("busy", F.col("_card").isNotNull()).withColumn("piece", F.coalesce(piece, F.lit(0)).cast("long")).drop("_card", "_from", "_width", "_last")
