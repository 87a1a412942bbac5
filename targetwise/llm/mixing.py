"""Mixing of sources to target weights along a training curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Relative weight of a source in each equal phase of the training, by its rank
# modulo the number of schedules: rising, falling and even.
SCHEDULES = ((0.5, 1.0, 1.5), (1.5, 1.0, 0.5), (1.0, 1.0, 1.0))
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``rank`` and ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes. No target exceeds ``max_repeats`` times its source's
    size; what is over goes to the others by weight. That leaves every source
    at the smaller of its limit and ``level * weight`` for one common level:
    sources reach their limits in the order of limit / weight, so the level
    follows from running sums in that order.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reach", "rank").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
    full = ranked.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))).withColumn(
        "reach", F.col("limit") / F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0)))
    # The first source whose limit lies above the level it would leave fixes the level of all that follow.
    open_level = full.withColumn("level", level).withColumn("level", F.min(F.when(
        F.col("reach") >= F.col("level"), F.struct("reach", "rank", "level"))).over(everything)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return open_level.select("source", "source_size", "rank", target.alias("target"))


def _training_time(share: Column, rank: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """When, from 0 to 1, a source has used ``share`` of its words.

    The integral of a schedule is the source's cumulative demand: linear within
    each phase, so its inverse is too.
    """
    choice = None
    for i, schedule in enumerate(schedules):
        whole, phases = sum(schedule), len(schedule)
        time = F.lit(1.0)
        for k in reversed(range(phases)):
            before, here = sum(schedule[:k]) / whole, schedule[k] / whole
            if here:
                inside = (F.lit(float(k)) + (share - before) / here) / phases
                time = F.when(share <= before + here, inside).otherwise(time)
        case = rank % len(schedules) == i
        choice = F.when(case, time) if choice is None else choice.when(case, time)
    return F.greatest(F.lit(0.0), choice)


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
) -> DataFrame:
    """How much of each row of ``docs(doc_id, text, source)`` a training mix takes, and when.

    Adds ``size`` (words), ``source_size``, ``target`` (words asked of the
    source), ``taken`` (words of this row, repeats counted) and ``positions``:
    the training time, from 0 to 1, of each repeat.

    A source is read in a random order fixed by a hash of id and text, again
    from its start when it ends, until its target is reached. The last document
    is taken in part, so the words taken equal the target to the nearest word.
    Running totals are summed per source and hash range, then within a range,
    so a source of any size is spread over many tasks.

    A null text has size 0 and is taken 0 times, as are empty ones; a null
    source is a source of its own. Repeated rows count each. The names of the
    added columns, and those starting with ``mix_``, must be free.
    """
    order = F.xxhash64("doc_id", "text")
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "mix_order": order,
        "mix_block": F.shiftright(order, 54),
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
    })
    block = ["mix_source", "mix_block"]
    blocks = sized.groupBy(*block, "source").agg(F.sum("size").alias("words"))
    per_source = source_targets(
        blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    named = per_source.withColumn("mix_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    earlier = Window.partitionBy("mix_source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*block, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("mix_before")).join(
        named.withColumnRenamed("rank", "mix_rank"), "mix_source")
    inside = Window.partitionBy(*block).orderBy("mix_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts, block).withColumn(
        "mix_start", F.col("mix_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    wanted = F.round("target").cast("long")
    left = [F.greatest(F.lit(0), F.least("size", wanted - F.col("source_size") * k - F.col("mix_start")))
            for k in range(max_repeats)]
    times = [_training_time((F.col("source_size") * k + F.col("mix_start")) / F.greatest(F.lit(1.0), "target"),
                            F.col("mix_rank"), schedules) for k in range(max_repeats)]
    parts = F.array(*[F.when(words > 0, F.struct(words.alias("words"), time.alias("at"))) for words, time in zip(left, times)])
    return placed.withColumn("mix_parts", F.array_compact(parts)).withColumns({
        "taken": F.aggregate("mix_parts", F.lit(0).cast("long"), lambda a, x: a + x["words"]),
        "positions": F.col("mix_parts.at"),
    }).select(*docs.columns, "size", "source_size", "target", "taken", "positions")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a training mix in training order, each as often as it is taken.

    ``docs`` and ``settings`` are those of :func:`plan_mix`. Texts stay whole:
    the one document per source that is taken in part counts as a full repeat
    if at least half of it is asked for.
    """
    planned = plan_mix(docs, **settings)
    repeats = F.round(F.col("taken") / F.col("size")).cast("int")
    return (
        planned.where("taken > 0")
        .select(*docs.columns, F.explode(F.slice("positions", F.lit(1), repeats)).alias("mix_position"))
        .orderBy("mix_position", "doc_id").drop("mix_position")
    )
