"""Document fingerprints that keep every shingle hash below a fixed fraction.

Because the threshold is the same for all texts, the fingerprint of joined texts
is the union of their fingerprints, and the share of a short text's hashes found
in a long one estimates how much of it the long one contains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 4
SPACES = r"[\x20\x09-\x0D]+"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased words, in order."""
    return F.transform(F.filter(F.split(F.lower(text), SPACES), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all shingles; fewer words than ``size`` are one shingle, and no words give NULL.

    ``words`` are word hashes in a plain column or a lambda's variable.
    """
    return F.when(
        F.size(words) >= size,
        F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])),
    ).when(F.size(words) > 0, F.array(F.xxhash64(words)))


def threshold(fraction: float = FRACTION) -> int:
    return -(2**63) + int(fraction * 2**64)


def sketch(words: Column, size: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Sorted distinct shingle hashes below ``fraction`` of the hash range.

    ``words`` are word hashes in a plain column.  Where no hash is below the
    threshold, the smallest is kept, so only a text without words has an empty sketch.
    """
    shingles = shingle_hashes(words, size)
    kept = F.filter(shingles, lambda h: h < F.lit(threshold(fraction)))
    return F.coalesce(F.array_sort(F.array_distinct(F.when(F.size(kept) > 0, kept).otherwise(F.array(F.array_min(shingles))))), F.lit([]).cast("array<bigint>"))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two empty texts, 0 for one."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.greatest(smaller, F.lit(1))
    return F.when(smaller > 0, shared).otherwise((F.size(a) == F.size(b)).cast("double"))


def text_containment(a: Column, b: Column, text_a: Column, text_b: Column) -> Column:
    """``containment`` of the sketches ``a`` and ``b``, also right where a text has no hash below the threshold.

    The other text's sketch normally lacks the hash that stands in there.  So the
    sketch of the text with fewer shingles is looked up among all shingles of the other.
    """

    def every(text: Column) -> Column:  # the lambda binds the word hashes, which are so computed once
        return F.array_distinct(F.get(F.transform(F.array(word_hashes(text)), lambda words: shingle_hashes(words)), 0))

    def share(both: Column) -> Column:
        a_smaller = F.size(both["a"]) <= F.size(both["b"])
        found = F.when(a_smaller, F.size(F.array_intersect(a, both["b"]))).otherwise(F.size(F.array_intersect(b, both["a"])))
        return found / F.when(a_smaller, F.size(a)).otherwise(F.size(b))

    stands_in = (F.get(a, 0) >= threshold()) | (F.get(b, 0) >= threshold())
    looked_up = F.get(F.transform(F.array(F.struct(every(text_a).alias("a"), every(text_b).alias("b"))), share), 0)
    return F.when((F.size(a) > 0) & (F.size(b) > 0) & stands_in, looked_up).otherwise(containment(a, b))


def as_text(hashes: Column) -> Column:
    """Sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the sketch of column ``text`` as column ``name``."""
    return df.withColumn(f"_{name}", word_hashes(F.col(text))).withColumn(name, sketch(F.col(f"_{name}"))).drop(f"_{name}")


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending order of ``key``; the first follows the last.

    Rows are dealt to ranges of the key, whose upper bounds are keys of real rows.
    A range's upper row also goes, as a guest, to the range above, where it follows
    the last row.  So one shuffle suffices and no task sees more than a range.
    NULL keys come last.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    side = math.ceil(math.sqrt(ranges))
    shares = [i / side**2 for i in range(1, side**2)]
    found = df.agg(F.percentile_approx(key, shares or [0.5], 100_000).alias("inner"), F.max(key).alias("top")).first()
    bounds = sorted({*(found.inner or []), *([] if found.top is None else [found.top])})
    if not bounds:
        bounds = [0]
    # Two steps of about the square root of their number find a row's range.
    blocks = [bounds[i : i + side] for i in range(0, len(bounds), side)]
    block = F.least(F.size(F.filter(F.lit([b[-1] for b in blocks]), lambda b: b < F.col(key))), F.lit(len(blocks) - 1))
    inside = F.when(F.col(key).isNotNull(), F.element_at(F.array(*[F.lit(b) for b in blocks]), F.col("_block") + 1))
    df = df.withColumn("_block", block).withColumn("_bounds", inside)
    place = F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col(key))), F.lit(0))
    df = df.withColumn("_place", place).withColumn("_range", F.col("_block") * side + F.col("_place"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("_range") + 1) % len(bounds)).alias("range"), F.lit(True).alias("guest"))
    is_bound = F.coalesce(F.get("_bounds", F.col("_place")) == F.col(key), F.lit(False))
    dealt = df.withColumn("_to", F.explode(F.when(is_bound, F.array(own, guest)).otherwise(F.array(own)))).drop("_block", "_bounds", "_place", "_range")
    dealt = dealt.withColumn("_range", F.col("_to.range")).withColumn("_guest", F.col("_to.guest")).drop("_to")
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).desc_nulls_last())
    follows = F.lead(F.struct(*columns)).over(order)
    out = dealt.withColumn("_next", follows).where(~F.col("_guest"))
    return out.select("*", *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns]).drop("_range", "_guest", "_next")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text) and of texts whose last third comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  The next document is the one with the next smaller
    doc_id, after the smallest the largest.  A NULL text is empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(with_sketch(texts, "text", "hashes"), "doc_id", ["text", "hashes"])
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", n_chars - cut), F.left(F.coalesce("next_text", "text"), cut)))
    rows = with_sketch(rows.withColumn("n_chars", n_chars.cast("long")), "edited", "edited_hashes")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        text_containment(F.col("hashes"), F.col("edited_hashes"), F.col("text"), F.col("edited")).alias("near_edited"),
        text_containment(F.col("hashes"), F.coalesce("next_hashes", "hashes"), F.col("text"), F.coalesce("next_text", "text")).alias("near_next"),
    )
