"""Where cards are used: positions for unlisted postcodes, and areas with much fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.operators.profile import is_fraud, is_genuine

#: Cell sizes in degrees.
CELL_SIZES = (0.25, 0.5, 1.0, 2.0)


def fallback_positions(postcodes: DataFrame, coordinates: DataFrame) -> DataFrame:
    """An approximate position for each distinct postcode that ``coordinates`` (postcode, lat, lon) lacks.

    It is the mean position of the known postcodes that share the longest beginning with
    it: postcode, prefix, n_known, lat and lon.  Without even a first character in common,
    n_known is 0 and the rest NULL.  The index has every beginning of every known postcode
    once, so an unknown one is looked up, not compared with all others.
    """

    def beginnings(df: DataFrame, longest: int) -> DataFrame:
        length = F.explode(F.sequence(F.lit(1), F.least(F.length("postcode"), F.lit(longest))))
        return df.where(F.length("postcode") > 0).withColumn("size", length).withColumn("prefix", F.expr("substring(postcode, 1, size)"))

    unknown = postcodes.where("postcode IS NOT NULL").select("postcode").distinct().join(coordinates, "postcode", "left_anti")
    longest = coordinates.agg(F.coalesce(F.max(F.length("postcode")), F.lit(1))).first()[0] or 1
    index = beginnings(coordinates, longest).groupBy("prefix").agg(F.count("*").alias("n_known"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    best = F.max_by(F.struct("prefix", "n_known", "lat", "lon"), "size").alias("best")
    found = beginnings(unknown, longest).join(index, "prefix").groupBy("postcode").agg(best)
    placed = unknown.join(found, "postcode", "left")
    return placed.select("postcode", "best.prefix", F.coalesce("best.n_known", F.lit(0)).alias("n_known"), "best.lat", "best.lon")


def fraud_hot_spots(history: DataFrame, coordinates: DataFrame, sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """Cells of the map with a higher share of fraud than the up to eight cells around them.

    For each of ``sizes`` the map is cut into square cells.  Returns size, cell_lat,
    cell_lon, the cell's rows n and fraud rows f, those around it, and ``evidence``: how
    much better two separate shares explain the counts than a common one (log likelihood).
    The history is counted by postcode first; everything after that is small.
    """
    fraud = is_fraud(F.col("status"))
    counts = history.where(fraud | is_genuine(F.col("status"))).groupBy("postcode").agg(F.count("*").alias("n"), F.sum(fraud.cast("long")).alias("f"))
    placed = counts.join(coordinates.where("abs(lat) <= 90 AND abs(lon) <= 180"), "postcode")
    placed = placed.withColumn("size", F.explode(F.lit(list(sizes))))
    place = ["size", "cell_lat", "cell_lon"]
    cells = placed.groupBy("size", *[F.floor(F.col(c) / F.col("size")).alias(f"cell_{c}") for c in ("lat", "lon")]).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))

    # Each cell tells its neighbours; sums meet in the cell itself.
    steps = F.explode(F.lit([-1, 0, 1]))
    told = cells.withColumn("north", steps).withColumn("east", steps)
    at_home = (F.col("north") == 0) & (F.col("east") == 0)
    told = told.select("size", (F.col("cell_lat") + F.col("north")).alias("cell_lat"), (F.col("cell_lon") + F.col("east")).alias("cell_lon"), at_home.alias("own"), "n", "f")
    sums = [F.sum(F.when(F.col("own") == own, F.col(c))).alias(name) for own, c, name in ((True, "n", "n"), (True, "f", "f"), (False, "n", "n_around"), (False, "f", "f_around"))]
    joined = told.groupBy(*place).agg(*sums).where("n > 0 AND n_around > 0")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "f", "n_around", "f_around")}
    hot = joined.where(exact["f"] * exact["n_around"] > exact["f_around"] * exact["n"])

    share = (F.col("f") + F.col("f_around")) / (F.col("n") + F.col("n_around"))
    terms = [F.when(F.col(f) > 0, F.col(f) * F.log(F.col(f) / (share * F.col(n)))).otherwise(0.0) for f, n in (("f", "n"), ("f_around", "n_around"))]
    return hot.select(*place, "n", "f", "n_around", "f_around", (terms[0] + terms[1]).alias("evidence"))
