"""Mix sources to target weights without repeating any of them too often.

Water filling: sources share the size of the mix by weight.  A source that would be
read more than ``epochs`` times stops there, and what it can't give goes to the
others by weight, until no source is above its limit.

Every document of a source is taken as often as whole repetitions fit its target.
The rest of the target is filled by one more repetition of documents in a seeded
random order; the document at which it is full gives only its first words.  A
source's taken words thus equal its target up to rounding, and a rerun takes
the same ones.

The order within a source is found by buckets of it, so a source may hold any
number of documents: only the bucket in which the target is reached is sorted.

Defined results: a null text has no words; documents without a source form a source
of their own; documents that share an id (or lack one) share their place in the order, and
give equal parts if the target is reached there.  All-empty corpora have targets of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import shuffle_partitions, stored

WORD = r"[^\x20\x09-\x0D]+"
SEED = 7


def word_count(text: Column) -> Column:
    """Number of words between white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, place): words of each document and its seeded random place in its source."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place"))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of ``cycle`` over and over."""
    order = [F.col("source").isNull(), F.col("source")]
    ranged = stored(sources.repartitionByRange(shuffle_partitions(sources.sparkSession), *order)
                    .select(*sources.columns, F.spark_partition_id().alias("_range")), "ranged-sources")
    # One row for each range, so this window is small.
    before = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranged.join(before, "_range").withColumn("weight", F.get(weights, (rank % len(cycle)).cast("int"))).select(*sources.columns, "weight")


def fill_targets(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets add up to ``share`` times all sizes, or to ``epochs`` times if that is less.
    """
    limit, weight = F.col("source_size") * F.lit(float(epochs)), F.col("weight")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    clamped, level = -1, 0.0
    while True:
        # Sources that the last level would overfill stay at their limit; the others share the rest.
        over = limit < weight * F.lit(level)
        n, full, open_weight = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, weight))).first()
        if n == clamped or not open_weight:
            break
        clamped, level = n, (total - (full or 0.0)) / open_weight
    return sources.withColumn("target", F.when(over, limit).otherwise(F.least(limit, weight * F.lit(level))))


def cut_places(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source its ``whole`` repetitions, the place ``cut`` at which one more ends, and the ``part`` taken there."""
    size, target = F.col("source_size"), F.col("target")
    shares = targets.withColumn("whole", F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long"))
    shares = shares.withColumn("rest", F.round(target - F.col("whole") * size).cast("long"))
    reached = F.expr("before < rest and rest <= before + held")

    def running(held: DataFrame, order: str) -> DataFrame:
        before = F.sum("held").over(Window.partitionBy("source").orderBy(order)) - F.col("held")
        return held.withColumn("before", before + (F.col("start") if "start" in held.columns else 0))

    placed = documents.where("size > 0").withColumn("bucket", F.shiftright("place", 52))
    buckets = running(placed.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "bucket")
    last = _of_source(buckets, shares.select("source", "rest")).where(reached).select("source", "bucket", "rest", F.col("before").alias("start"))
    inside = _of_source(placed, last, "bucket").groupBy("source", "rest", "start", "place").agg(F.sum("size").alias("held"))
    cuts = running(inside, "place").where(reached).select(
        "source", F.col("place").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("held")).alias("part"))
    return _of_source(shares.drop("rest"), cuts, how="left")


def _of_source(rows: DataFrame, sources: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on the source, a missing one being a source too."""
    own = {c: f"_{c}" for c in ("source", *also)}
    right = sources.withColumnsRenamed(own)
    on = rows["source"].eqNullSafe(right["_source"])
    for c in also:
        on &= rows[c] == right[f"_{c}"]
    return rows.join(right, on, how).drop(*own.values())


def taken_words() -> Column:
    """Words that the mix takes of a document, repetitions included."""
    size, place, cut = F.col("size"), F.col("place"), F.col("cut")
    more = F.when(place < cut, size).when(place == cut, F.round(size * F.col("part")).cast("long")).otherwise(0)
    return size * F.col("whole") + more


def mix(docs: DataFrame, cycle: tuple[float, ...], share: float, epochs: float, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every document in a mix of ``share`` times the corpus."""
    documents = stored(sized(docs, seed), "document-sizes")
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(stored(cycled_weights(sources, cycle), "source-weights"), share, epochs)
    plan = stored(cut_places(documents, targets), "source-shares")
    return _of_source(documents, plan).select("doc_id", "source", "size", "source_size", "target", taken_words().alias("taken"))


def repeated_texts(texts: DataFrame) -> DataFrame:
    """(doc_id, repetition, text): the texts of a mix, one row for each repetition.

    ``texts`` holds doc_id, text, size and taken; the last repetition may be the first words of the text.
    """
    n = F.least("size", F.col("taken") - (F.col("repetition") - 1) * F.col("size"))
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")
    times = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = texts.where("taken > 0").withColumn("repetition", F.explode(times))
    return rows.select("doc_id", "repetition", F.when(n < F.col("size"), first).otherwise(F.col("text")).alias("text"))
