"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a weight schedule: a line of weights at equally spaced moments of training. Its
integral up to a moment is the share of the source's words that training has asked for by then.
Inverting that for a document's place in its source's stream of words gives the moment at which
the document is due, and sorting by that moment gives the training order.

Words are summed along each source in a fixed random order. The order is cut into slices, so that
a source with a third of all documents is summed by many tasks: slices are totalled first, and a
document's place is its slice's start plus the words before it in the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradelake.llm.frames import settled, words_of

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_repeats: float) -> DataFrame:
    """The words to take from each source, given one row per source with its ``source_size``.

    Sources in code-point order, null last, have the weights in turn and divide ``share`` of all
    words by them. A source's target stops at ``most_repeats`` times its size; what is over is
    divided among the others by weight until none is above. That amounts to one level: target =
    least(most_repeats * size, level * weight), and sorting sources by the level at which they
    fill finds it in one pass over the sources.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("weight", cycle[(F.row_number().over(ordered) - 1) % len(weights)])
            .withColumn("most", most_repeats * F.col("source_size"))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("wanted", share * F.sum("source_size").over(all_rows))
            .withColumn("full", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(all_rows)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open_weight"))
            # The first source that its level doesn't fill sets the level for all after it. Rows
            # further on take too many sources for full, which only lowers their level.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level")))
                        .over(all_rows))
            .select("source", "source_size", "weight",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
                    .cast("double").alias("target")))


def due_moment(share: Column, schedule: Column) -> Column:
    """The moment, 0 to 1, by which a schedule has asked for ``share`` of its words.

    ``schedule`` is an array of weights, constant over equal spans of training. Its running
    integral is walked to the span in which the share falls, and inverted there.
    """
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    wanted = share * total
    walked = F.aggregate(
        schedule, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("at")),
        lambda a, w: F.struct(
            (a["sum"] + w).alias("sum"),
            (a["at"] + F.when(w > 0, F.least(F.lit(1.0), F.greatest(
                F.lit(0.0), (wanted - a["sum"]) / w))).otherwise(
                    (wanted > a["sum"]).cast("double"))).alias("at")))
    return walked["at"] / F.size(schedule)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most_repeats: float = 2.0,
        schedules: tuple[tuple[float, ...], ...] = ((3, 2, 1, 1), (1, 1, 1, 1), (1, 1, 2, 3)),
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (the words the mix takes from the document, repeats counted), ``source``
    and ``due``, the moments of training, 0 to 1, at which it is read.

    A source is read in passes over its documents in a fixed random order until its target is
    reached; the last document is then cut short. Sources in code-point order take the
    ``schedules`` in turn. A null source is a source of its own. Documents without words take
    nothing. Repeated rows count each. Other columns are ignored.
    """
    sized = settled(docs.select(
        F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.size(words_of(F.col(text))).cast("long").alias("size"))
        .withColumn("turn", F.xxhash64(F.lit("order"), "doc_id"))
        .withColumn("slice", F.pmod(F.shiftrightunsigned("turn", 40), F.lit(SLICES))))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, most_repeats)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    lines = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    targets = targets.withColumn("schedule", lines[number % len(schedules)])
    started = slices.withColumn("start", F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("words")
    known = started.join(targets, started.source.eqNullSafe(targets.source)).drop(targets.source)
    inside = (Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = (placed.alias("d").join(known.alias("k"), F.expr("d.source <=> k.source and d.slice = k.slice"))
              .select("d.doc_id", "d.size", "d.source", "k.source_size", "k.target", "k.schedule",
                      (F.col("d.before") + F.col("k.start")).alias("place")))
    passes = F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1))
    goal = F.round("target").cast("long")
    parts = F.transform(passes, lambda p: F.greatest(F.lit(0).cast("long"), F.least(
        F.col("size"), goal - p * F.col("source_size") - F.col("place"))))
    moments = F.transform(passes, lambda p: F.when(
        parts[p] > 0, due_moment((p * F.col("source_size") + F.col("place")) / F.col("target"),
                                 F.col("schedule"))))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(parts, F.lit(0).cast("long"), lambda a, n: a + n).alias("taken"), "source",
        F.filter(moments, lambda m: m.isNotNull()).alias("due"))


def _in_order(readings: DataFrame) -> DataFrame:
    """Readings sorted by the moment they are due, partition after partition."""
    return readings.repartitionByRange("_due", "doc_id").sortWithinPartitions("_due", "doc_id")


def with_places(mixed: DataFrame) -> DataFrame:
    """Adds ``starts`` to the rows of ``mix``: for each reading of a document, the words that training has read
    before it.

    Readings are sorted into the training order. Their words are summed within its partitions and over them, so
    no task takes all readings.
    """
    rows = settled(mixed.withColumn("_row", F.monotonically_increasing_id()))
    # Only the last reading can be cut short.
    readings = rows.select("_row", "doc_id", "size", "taken", F.posexplode("due").alias("_time", "_due")).select(
        "_row", "doc_id", "_due", F.least("size", F.col("taken") - F.col("_time") * F.col("size")).alias("_words"))
    ordered = settled(_in_order(readings).select(
        "_row", "_words", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))

    def words_before(words: str, window: Window) -> Column:
        return F.coalesce(F.sum(words).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = ordered.groupBy("_part").agg(F.sum("_words").alias("_total")).select(
        "_part", words_before("_total", Window.orderBy("_part")).alias("_before"))
    inside = words_before("_words", Window.partitionBy("_part").orderBy("_at"))
    starts = (ordered.withColumn("_inside", inside).join(F.broadcast(parts), "_part")
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.col("_before") + F.col("_inside"))).alias("starts")))
    return rows.join(starts, "_row", "left").select(
        *mixed.columns, F.coalesce("starts", F.array().cast("array<long>")).alias("starts"))


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The documents as training reads them: a row per reading, sorted by the moment it is due.

    Documents stay whole: one that ends its source's target is read to its end. Documents that
    the mix takes nothing from are left out.
    """
    due = mix(docs, **settings).select(
        F.col("doc_id").alias("_id"), F.explode("due").alias("_due"))
    return _in_order(docs.join(due, docs.doc_id.eqNullSafe(F.col("_id")))).select(*[docs[c] for c in docs.columns])
