"""Mix sources to target weights, repeating no source more than a few times.

Targets share out the words of all sources by weight. A source whose share is
more than ``MAX_EPOCHS`` times its own size stops there (it is clamped), and
what it can't supply is shared again among the others by weight, until no
target is above its limit. A source's target is then met by whole repetitions
of all its documents and a part of one more: the documents that come first in
a seeded order.

Only DataFrame functions are used. Null texts hold no words; rows with a null
source form a source of their own, last in order. Sources without words get a
target of zero. Repeated rows are rows like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hujan.llm.storage import stored
from hujan.plans.lineage import checkpointed
from hujan.plans.ordering import with_position
from hujan.plans.sizing import small_side

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
# The seeded order is searched by this many steps for each source.
STEPS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Weights are dealt out in turn to the sources in code-point order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").asc_nulls_last()], "__place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(max_epochs))
    sources = stored(ranked.select(
        "source", "source_size", limit.alias("limit"),
        F.element_at(turn, (F.pmod(F.col("__place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight")))
    words, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = (words or 0) / (free or 1), -1
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(level)
        held, free, count = sources.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if count == clamped or not free:
            break
        level, clamped = ((words or 0) - (held or 0)) / free, count
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * F.lit(level)).alias("target"))


def allot(docs: DataFrame, key: str, seed: int = 1, source: str = "source", size: str = "size") -> DataFrame:
    """Add ``source_size``, ``target``, ``epochs`` and ``taken`` to rows that have a word count ``size``.

    ``epochs`` says how often a document is taken (a fraction for the one
    document where the seeded order stops); ``taken`` counts its words.
    ``docs`` is read several times: pass stored rows.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    step = F.pmod(order, F.lit(STEPS)).cast("int")
    sizes = docs.select(F.col(source).alias("source"), F.col(size).alias("size"), order.alias("order"), step.alias("step"))
    targets = source_targets(sizes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    # Where in the seeded order the rest is reached: first the step, then the place inside it.
    steps = checkpointed(sizes.groupBy("source", "step").agg(F.sum("size").alias("words")))
    plan = stored(_reached(steps, plan, "step").withColumnRenamed("at", "last_step"))
    inside = (sizes.alias("d").join(small_side(plan).alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))
                                    & (F.col("d.step") == F.col("q.last_step")))
              .groupBy("d.source", "d.order").agg(F.sum("d.size").alias("words"), F.first("q.rest").alias("rest"),
                                                  F.first("q.before").alias("before")))
    place = F.coalesce(F.expr("sum(words) over (partition by source order by `order` "
                              "rows between unbounded preceding and 1 preceding)"), F.lit(0))
    share = (F.col("rest") - F.col("before") - place) / F.greatest(F.col("words"), F.lit(1))
    inside = stored(inside.select("source", "order", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share")))

    out = (docs.withColumn("__order", order).withColumn("__step", step).alias("d")
           .join(small_side(plan).alias("q"), F.col(f"d.{source}").eqNullSafe(F.col("q.source")), "left")
           .join(small_side(inside).alias("i"), F.col(f"d.{source}").eqNullSafe(F.col("i.source"))
                 & (F.col("d.__order") == F.col("i.order")), "left"))
    more = (F.when(F.col("d.__step") < F.col("q.last_step"), 1.0)
            .when(F.col("d.__step") == F.col("q.last_step"), F.coalesce(F.col("i.share"), F.lit(0.0))).otherwise(0.0))
    epochs = F.col("q.whole") + more
    return out.select(*[F.col(f"d.`{c}`") for c in docs.columns], F.col("q.source_size"), F.col("q.target"),
                      epochs.alias("epochs"), F.round(F.col(f"d.{size}") * epochs).cast("long").alias("taken"))


def _reached(steps: DataFrame, plan: DataFrame, at: str) -> DataFrame:
    """The first step of each source at which the running sum of words reaches ``rest``."""
    running = steps.withColumn("sum", F.expr(f"sum(words) over (partition by source order by {at})"))
    found = (running.alias("r").join(small_side(plan).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
             .where((F.col("r.sum") >= F.col("p.rest")) & (F.col("r.sum") - F.col("r.words") < F.col("p.rest")))
             .select(F.col("r.source").alias("s"), F.col(f"r.{at}").alias("at"), (F.col("r.sum") - F.col("r.words")).alias("before")))
    return (plan.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.s")), "left")
            .select("p.*", F.coalesce("f.at", F.lit(-1)).alias("at"), F.coalesce("f.before", F.lit(0)).alias("before")).alias("p"))


def repeated(docs: DataFrame, key: str, text: str, source: str, seed: int = 1) -> DataFrame:
    """The mix itself: each document as often as it is taken, fractions rounded to whole documents."""
    sized = checkpointed(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")))
    taken = (allot(sized, "key", seed).groupBy("key", "source", "size")
             .agg(F.round(F.max("epochs")).cast("int").alias("times")).where("times > 0").alias("t"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("key"),
                       F.col(source).alias("source"), word_count(text).alias("size")).alias("d")
    match = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ["key", "source", "size"]]
    return rows.join(taken, match[0] & match[1] & match[2]).select(
        "document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")
