"""What terminals have in common: pairs used by largely the same cards, and fraud risk passed on by shared cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.operators.profile import is_fraud
from cardscreen.session import scratch_path

#: 64-bit words of a terminal's bitmap of cards.
WORDS = 16
#: Share of a terminal's risk that other terminals hand it; the rest is its own fraud.
PASSED_ON = 0.85
#: Greatest relative error of a risk.
RISK_ERROR = 5e-4


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bit(card: Column) -> tuple[Column, Column]:
    """Word and value of the card's bit in a terminal's bitmap."""
    place = F.pmod(F.xxhash64(card), F.lit(64 * WORDS)).cast("int")
    return F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)


def terminal_overlap(history: DataFrame) -> DataFrame:
    """Pairs of terminals for which the cards seen at both are at least half of those seen at either.

    Returns pos_a < pos_b, n_a, n_b, n_both and overlap.  Two such terminals must share one
    of their rarer cards.  So only terminals that meet in a rare card are compared: first by
    bitmaps, which rule out most pairs, then card by card.  Rarity is graded in steps,
    so that even the largest terminal is ranked over a bounded number of rows.
    """
    seen = _stored(history.where("pos_id IS NOT NULL").select("pos_id", "card_id").distinct(), "terminal-cards")
    uses = seen.groupBy("card_id").agg(F.count("*").alias("uses"))
    rarity = F.floor(F.log2("uses")) * 256 + F.pmod(F.hash("card_id"), F.lit(256))
    graded = seen.join(uses, "card_id").select("pos_id", "card_id", rarity.alias("rarity"))

    word, bit = _bit(F.col("card_id"))
    bitmap = [F.coalesce(F.bit_or(F.when(word == k, bit)), F.lit(0)).alias(f"w{k}") for k in range(WORDS)]
    terminals = _stored(seen.groupBy("pos_id").agg(F.count("*").alias("n"), *bitmap), "terminals")

    # The smaller of two terminals shares two thirds of its cards with the other, the larger one half.
    grades = graded.groupBy("pos_id", "rarity").agg(F.count("*").alias("cards"))
    earlier = Window.partitionBy("pos_id").orderBy("rarity").rowsBetween(Window.unboundedPreceding, -1)
    grades = grades.withColumn("rarer", F.coalesce(F.sum("cards").over(earlier), F.lit(0))).drop("cards")
    rare = graded.join(grades, ["pos_id", "rarity"]).join(terminals.select("pos_id", "n"), "pos_id")
    rare = rare.where(F.col("rarer") <= F.col("n") - F.ceil(F.col("n") / 2)).select("card_id", "pos_id", "n", "rarer")
    small = rare.where(F.col("rarer") <= F.col("n") - F.ceil(2 * F.col("n") / 3)).select("card_id", F.col("pos_id").alias("small"), F.col("n").alias("n_small"))
    large = rare.select("card_id", F.col("pos_id").alias("large"), F.col("n").alias("n_large"))
    fits = (F.col("n_large") <= 2 * F.col("n_small")) & (F.struct("n_small", "small") < F.struct("n_large", "large"))
    met = small.join(large, "card_id").where(fits).select("small", "large").distinct()

    # Each bit that only one of two terminals has stands for a card, at least, that the other one lacks.
    sides = [terminals.select(*[F.col(c).alias(f"{c}_{side}") for c in terminals.columns]).withColumnRenamed(f"pos_id_{side}", side) for side in ("small", "large")]
    pairs = met.join(sides[0], "small").join(sides[1], "large")

    def possible(one: str, other: str) -> Column:
        alone = [F.bit_count(F.col(f"w{k}_{one}").bitwiseAND(F.bitwise_not(f"w{k}_{other}"))) for k in range(WORDS)]
        return F.col(f"n_{one}") - sum(alone[1:], alone[0])

    either = F.col("n_small") + F.col("n_large")
    pairs = pairs.where(3 * F.least(possible("small", "large"), possible("large", "small")) >= either).select("small", "large", "n_small", "n_large")
    cards = pairs.join(seen.withColumnRenamed("pos_id", "small"), "small")
    shared = cards.join(seen.withColumnRenamed("pos_id", "large"), ["large", "card_id"])
    counted = shared.groupBy("small", "large", "n_small", "n_large").agg(F.count("*").alias("n_both")).where(3 * F.col("n_both") >= either)
    in_order = F.col("small") < F.col("large")
    return counted.select(
        F.least("small", "large").alias("pos_a"),
        F.greatest("small", "large").alias("pos_b"),
        F.when(in_order, F.col("n_small")).otherwise(F.col("n_large")).alias("n_a"),
        F.when(in_order, F.col("n_large")).otherwise(F.col("n_small")).alias("n_b"),
        "n_both",
        (F.col("n_both") / (either - F.col("n_both"))).alias("overlap"),
    )


def terminal_risk_spread(history: DataFrame) -> DataFrame:
    """Fraud risk per terminal, spread between terminals that share defrauded cards.

    Returns pos_id, n_cards (defrauded cards seen there) and risk; the risks add up to 1.
    A terminal's own part is its share of all links between a terminal and a card with
    a fraud there.  The rest it gets from its cards, which hand on in equal parts what
    their terminals hand them in equal parts.

    This is repeated until the risks settle.  A step changes no risk by more than c times
    the terminal's share of all links, so all later steps together change it by at most
    c * PASSED_ON / (1 - PASSED_ON) times that share, which must be small beside the risk.
    """
    fraud = F.max(F.coalesce(is_fraud(F.col("status")), F.lit(False)).cast("int"))
    pairs = _stored(history.groupBy("card_id", "pos_id").agg(fraud.alias("fraud")), "card-terminals")
    defrauded = pairs.where("fraud = 1").select("card_id").distinct()
    links = pairs.where("pos_id IS NOT NULL").join(defrauded, "card_id", "left_semi")
    linked = links.groupBy("card_id").agg(F.count("*").alias("n_terminals"))
    links = _stored(links.join(linked, "card_id"), "defrauded-card-terminals")

    frauds = links.agg(F.coalesce(F.sum("fraud"), F.lit(0))).first()[0]
    start = F.sum("fraud") / F.lit(max(frauds, 1))
    risks = links.groupBy("pos_id").agg(F.count("*").alias("n_cards"), start.alias("start"), start.alias("risk"))
    if not frauds:
        return risks.where("false").select("pos_id", "n_cards", "risk")
    risks, settled = _stored(risks, "terminal-risks"), False
    while not settled:
        handed = links.join(risks.select("pos_id", (F.col("risk") / F.col("n_cards")).alias("part")), "pos_id")
        per_card = handed.groupBy("card_id").agg((F.sum("part") / F.first("n_terminals")).alias("part"))
        received = links.join(per_card, "card_id").groupBy("pos_id").agg(F.sum("part").alias("received"))
        risk = (1 - PASSED_ON) * F.col("start") + PASSED_ON * F.col("received")
        risks = _stored(risks.join(received, "pos_id").select("pos_id", "n_cards", "start", risk.alias("risk"), F.abs(risk - F.col("risk")).alias("moved")), "terminal-risks")
        # Some terminals are out of reach of any fraud and keep a risk of 0; others are reached late.
        share = F.when(F.col("risk") > 0, F.col("risk") / F.col("n_cards"))
        step, weakest, reached = risks.agg(F.max(F.col("moved") / F.col("n_cards")), F.min(share), F.count_if(F.expr("risk > 0 AND moved = risk"))).first()
        settled = not reached and step * PASSED_ON / (1 - PASSED_ON) <= RISK_ERROR * weakest
    return risks.select("pos_id", "n_cards", "risk")
