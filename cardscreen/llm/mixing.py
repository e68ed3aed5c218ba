"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order.  A document's virtual finish
time is the number of words its source has served up to its end, divided by the
source's target.  Taking documents by finish time serves every source in
proportion to its target; the queue is cut where the total budget is reached.
Everything is DataFrame expressions over one slim row per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
#: Parts of the virtual time whose sums one task adds up.
TIME_SLOTS = 16_384
#: Steps at which the mix knows exactly how far a source's queue has come.
SLOTS = 64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target of every source in ``sizes`` (source, words).

    Sources in code-point order, NULL last, weigh ``weights`` in turn.  No target
    exceeds ``max_repeats`` times its source; what is cut off goes to the others
    by weight.  With sources in order of cap / weight, the level that fills the
    budget once all earlier sources are at their caps peaks at the right one.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    # These windows see one row for each source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.lit(list(weights)), (turn % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = weighed.withColumn("cap", F.col("source_size") * max_repeats).withColumn("level", left / sharing)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def _queued(items: DataFrame, documents: int) -> DataFrame:
    """``items`` with ``served``: words of the source up to the document's end, in shuffled order.

    A source's queue is split into parts by hash.  There are about as many parts as
    documents in a part, so neither the sums within parts nor those over parts see
    more rows at once than the square root of the table, even for a source that
    holds most of it.
    """
    parts = max(1, math.isqrt(documents))
    items = items.withColumn("turn", F.xxhash64("doc_id")).withColumn("part", F.floor((F.col("turn") / 2.0**64 + 0.5) * parts))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = items.groupBy("source", "part").agg(F.sum("total").alias("part_words"))
    sums = sums.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("part_words").over(before.partitionBy("source")), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "words").rowsBetween(Window.unboundedPreceding, 0)
    joined = items.join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    return joined.withColumn("served", F.col("before") + F.sum("total").over(within)).drop("turn", "part", "_source", "_part", "before")


def _cut(queue: DataFrame, budget: float) -> float:
    """The latest finish time up to which all copies together stay within the budget."""
    copies = queue.select(F.explode("finishes").alias("finish"), "total")
    slot = F.least(F.floor(F.col("finish") * (TIME_SLOTS // 2)), F.lit(TIME_SLOTS)).cast("long")
    copies = copies.where(F.col("finish").isNotNull()).withColumn("slot", slot)
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = copies.groupBy("slot").agg(F.sum("total").alias("words")).withColumn("until", F.sum("words").over(running))
    full = slots.where(F.col("until") > budget).orderBy("slot").first()
    if full is None:
        return float("inf")
    times = copies.where(F.col("slot") == full.slot).groupBy("finish").agg(F.sum("total").alias("words"))
    until = F.sum("words").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)) + (full.until - full.words)
    last = times.withColumn("until", until).where(F.col("until") <= budget).agg(F.max("finish").alias("finish")).first().finish
    # Where not even the slot's first copy fits, everything before the slot is taken.
    return last if last is not None else (copies.where(F.col("slot") < full.slot).agg(F.max("finish")).first()[0] or 0.0)


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, words, row_count, source_size, target, copies and
    first_finish, one row for each distinct doc_id, source and word count;
    ``row_count`` input rows share it and are taken together.  A NULL text has
    no words.  The order depends on doc_id alone, so reruns agree.
    """
    sizes = docs.select("doc_id", F.col("source").cast("string"), word_count().alias("words"))
    items = stored(sizes.groupBy("doc_id", "source", "words").agg(F.count("*").alias("row_count")).withColumn("total", F.col("words") * F.col("row_count")), "mix-sizes")
    targets = source_targets(items.select("source", F.col("total").alias("words")), weights, budget_share, max_repeats).withColumnRenamed("source", "_source")
    all_words, documents = items.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()

    queue = _queued(items, documents).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    finish = [F.try_divide(F.col("served") + F.col("source_size") * r, F.col("target")) for r in range(max_repeats)]
    queue = stored(queue.withColumn("finishes", F.array(*finish)), "mix-queue")
    cut = _cut(queue, all_words * budget_share)
    copies = F.size(F.filter("finishes", lambda f: f <= cut)).cast("long")
    return queue.select("doc_id", "source", "words", "row_count", "source_size", "target", copies.alias("copies"), F.col("finishes")[0].alias("first_finish"))


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, sorted by virtual finish time.

    Within a source, finish times rise with the shuffled order.  So one row for each source
    says up to where its documents are taken once, twice and so on, and how far its queue
    has come at SLOTS steps; each text's place follows where it is read, and texts move
    once only, into the final order.  Between two steps, times are interpolated.

    All columns keep their values, whatever their names; missing sources are a source of
    their own, equal rows are taken alike, and an empty table gives no rows.
    """
    plan = mixing_plan(docs.select("doc_id", "source", "text"), max_repeats=max_repeats, **options)
    turn = F.xxhash64("doc_id") / 2.0**64 + 0.5
    slot = F.least(F.floor(turn * SLOTS), F.lit(SLOTS - 1))
    place = F.struct(F.xxhash64("doc_id").alias("turn"), "doc_id", "words")
    last = [F.max(F.when(F.col("copies") > r, place)).alias(f"last_{r}") for r in range(max_repeats)]
    slots = plan.withColumn("slot", slot).groupBy("source", "slot").agg(
        F.sum(F.col("words") * F.col("row_count")).alias("served"), *[F.first(c).alias(c) for c in ("source_size", "target")], *last
    )
    before = F.sum("served").over(Window.partitionBy("source").orderBy("slot")) - F.col("served")
    steps = F.map_from_entries(F.collect_list(F.struct("slot", F.struct("before", "served")))).alias("steps")
    ends = [F.max(f"last_{r}").alias(f"last_{r}") for r in range(max_repeats)]
    queues = stored(slots.withColumn("before", before).groupBy("source").agg(steps, F.first("source_size").alias("source_size"), F.first("target").alias("target"), *ends), "mix-sources")
    queues = queues.select(F.struct(*queues.columns).alias("queue"))

    # The caller's columns get names that nothing else here has.
    names = [f"column {i}" for i in range(len(docs.columns))]
    own = docs.select(F.struct("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("words"), slot.alias("slot"), turn.alias("turn")).alias("doc"), *docs.columns)
    rows = own.toDF("doc", *names).join(queues, F.col("doc.source").eqNullSafe(F.col("queue.source")))
    place = F.struct(F.xxhash64("doc.doc_id").alias("turn"), F.col("doc.doc_id").alias("doc_id"), F.col("doc.words").alias("words"))
    copies = F.array_compact(F.array(*[F.when(place <= F.col(f"queue.last_{r}"), r) for r in range(max_repeats)]))
    step = F.element_at("queue.steps", F.col("doc.slot"))
    served = step["before"] + step["served"] * (F.col("doc.turn") * SLOTS - F.col("doc.slot"))
    rows = rows.select(*names, "doc.doc_id", served.alias("served"), "queue.source_size", "queue.target", F.explode(copies).alias("lap"))
    rows = rows.withColumn("finish", (F.col("served") + F.col("lap") * F.col("source_size")) / F.col("target")).select(*names, "doc_id", "finish")
    return rows.repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id").select(*names).toDF(*docs.columns)
