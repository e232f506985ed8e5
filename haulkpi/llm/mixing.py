"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
finish time is the number of words its source has sent once the document is
through, divided by the source's target. A source whose target exceeds its size
sends its documents again in a further pass. All documents of all passes are then
range-sorted by finish time, and the order is cut where the total budget is spent:
at that moment every source has come as near to its target as whole documents allow.

Running totals are summed in slices of the sorted rows, so a source with a third of
all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import free_name, n_words
from haulkpi.operators.ordering import ordered_rank
from haulkpi.operators.storage import materialize

#: Weights that sources take in turn unless they are named.
WEIGHTS = (3, 1, 2)
#: Up to this many sources, their table goes to every task; more are joined like any other rows.
FEW_SOURCES = 10_000


def _in_order() -> list[Column]:
    """Sources in code point order, null last."""
    return [F.col("source").isNull(), F.col("source")]


def fill_level(sources: DataFrame, budget: float, max_repeats: int) -> float:
    """The words per weight at which ``sources`` (source_size, weight) give ``budget`` words in all.

    No source gives more than ``max_repeats`` times its size; what a full one leaves goes to the
    others by weight. Each round finds the sources that the last level fills up, so few are needed.
    """
    size, weight, level = F.col("source_size") * max_repeats, F.col("weight"), 0.0
    while True:
        full = size <= weight * F.lit(level)
        found = sources.agg(F.sum(F.when(full, size)).alias("full"), F.sum(F.when(~full, weight)).alias("open")).first()
        if not found["open"]:
            return level
        higher = (budget - (found["full"] or 0)) / found["open"]
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def source_targets(rows: DataFrame, weights: Mapping | Sequence, budget_ratio: float, max_repeats: int) -> DataFrame:
    """(source, source_size, start, target) for every source of ``rows``.

    ``start`` counts the words of all sources before it in code point order, null last.
    """
    sizes = ordered_rank(rows.groupBy("source").agg(F.sum("size").alias("source_size")), _in_order(),
                         sum_col="source_size", position_col="position", running_col="end")
    if isinstance(weights, Mapping):
        named = [F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(float(w))) for s, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    else:
        weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights)).cast("int"))
    sizes = materialize(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sizes, budget_ratio * total, max_repeats)
    return sizes.select("source", "source_size", (F.col("end") - F.col("source_size")).alias("start"),
                        F.least(F.col("weight") * F.lit(level), (F.col("source_size") * max_repeats).cast("double")).alias("target"))


def queue_place(id_col: str, text_col: str, seed: int) -> Column:
    """A row's place in the shuffled queue of its source."""
    return F.struct(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("hash"), F.col(id_col).alias("id"))


def training_order(queued: DataFrame, passes: int) -> DataFrame:
    """Every pass of the queued documents in the order of the mix;
    ``words_so_far`` are those of all documents up to and with this one."""
    rows = (queued.filter("target > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
            .withColumn("finish_time", (F.col("running") + F.col("pass") * F.col("source_size")) / F.col("target")))
    return ordered_rank(rows, [F.col(c) for c in ("finish_time", "pass", "place", "source", "size")],
                        sum_col="size", position_col="mix_position", running_col="words_so_far")


def mix_plan(docs: DataFrame, weights: Mapping | Sequence = WEIGHTS, *, budget_ratio: float = 1.5,
             max_repeats: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """What a mix takes, as two tables.

    The first has a row (id, place, source, size) for each document, the second one for
    each source: (source, source_size, target, cuts). ``cuts`` holds for each pass the
    last place that the mix still takes, so ``copies`` tells from a document's place how
    often it is taken.

    ``weights`` maps sources (null is one) to their weights, others have none; or they are
    weights that the sources take in turn, in code point order. ``size`` is the number of
    words, 0 for null and empty texts. Texts may be of any length; rows that repeat are taken
    together. An empty table gives two empty ones.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), queue_place(id_col, text_col, seed).alias("place"),
        F.col(source_col).cast("string").alias("source"), n_words(F.col(text_col)).alias("size")))
    plan = materialize(source_targets(rows, weights, budget_ratio, max_repeats))
    budget = plan.agg(F.sum("target")).first()[0] or 0.0
    queued = ordered_rank(rows, [*_in_order(), F.col("place"), F.col("size")], sum_col="size", position_col=None, running_col="running")
    queued = _with_source(queued, plan).withColumn("running", F.col("running") - F.col("start"))
    taken = training_order(queued, max_repeats).filter(F.col("words_so_far") <= budget + 0.5)
    cuts = (taken.groupBy("source", "pass").agg(F.max("place").alias("cut"))
            .groupBy("source").agg(F.collect_list("cut").alias("cuts")))
    return rows, materialize(_with_source(plan.drop("start"), materialize(cuts), "left"))


def _sent_out_if_few(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES else sources


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Each row with its source's. ``right`` has one row for each source and is stored."""
    right = _sent_out_if_few(right.withColumnRenamed("source", "_source"))
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def copies(place: Column, cuts: Column) -> Column:
    """How often a document is taken, from its place and the cuts of its source."""
    return F.when(cuts.isNull(), 0).otherwise(F.size(F.filter(cuts, lambda c: place <= c)))


def mixed_sizes(docs: DataFrame, weights: Mapping | Sequence = WEIGHTS, *, id_col: str = "doc_id",
                **options) -> DataFrame:
    """(id, source, size, source_size, target, copies): one row per document, taken or not."""
    rows, sources = mix_plan(docs, weights, id_col=id_col, **options)
    return _with_source(rows, sources).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        copies(F.col("place"), F.col("cuts")).alias("copies"))


def mix(docs: DataFrame, weights: Mapping | Sequence = WEIGHTS, *, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 0, **options) -> DataFrame:
    """``docs`` as mixed: each row as often as the mix takes it, with the columns it has.

    Only the cuts of each source are joined to the documents, so no text is shuffled.
    Rows that repeat both id and text stand at one place and are taken together.
    """
    _, sources = mix_plan(docs, weights, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **options)
    again, marks = free_name(docs, "_again"), free_name(docs, "_mix")
    sources = sources.select(F.struct("source", "cuts").alias(marks))
    joined = docs.join(_sent_out_if_few(sources), F.col(source_col).cast("string").eqNullSafe(F.col(f"{marks}.source")))
    times = copies(queue_place(id_col, text_col, seed), F.col(f"{marks}.cuts"))
    return (joined.withColumn(again, F.explode(F.array_repeat(F.lit(0), times)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
