"""Mixes sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is repeated in complete epochs. What is left
of the target is a fractional epoch: each document draws an exponential key, scaled
by its quality weight, and the documents with the least keys fill the budget
(Efraimidis and Spirakis). Keys are cut into wide ranges and these into narrow ones. Their
sizes are summed first, so only the narrow range in which a budget ends needs its
documents in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"
LEAST_WEIGHT = 0.05
# Documents that a range of keys holds on average within all documents.
RANGE_ROWS = 500
# Narrow ranges in a wide one.
WIDE = 4096
# Logarithms of keys: few lie below the least one, and none of the least weight above the greatest.
LEAST_LOG = -18.0
LOG_WIDTH = 25.0


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """The number of words that each source should give.

    sizes has one row per source: source and source_size. Sources take the weights in
    turn, in order of code point with null last, and share the total of all sizes by
    weight. No target exceeds max_epochs times its source's size; the excess goes to
    the others by weight. Sources that stop at their limit are those with the least
    limit per weight, so running sums over the sources in that order find them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(turns, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"),
    )
    every = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    # What a unit of weight would get if all earlier sources stopped at their limits.
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    stops = F.col("most") <= F.col("level") * F.col("weight")
    # The first source that does not stop sees the highest level, which all after it share.
    settled = F.max(F.when(~stops, F.col("level"))).over(every)
    target = F.when(stops | settled.isNull(), F.col("most")).otherwise(settled * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def plain_word_share(text: Column) -> Column:
    """Quality of a text: its share of words that are letters with at most one mark behind."""
    return F.try_divide(F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0)), word_count(text))


def with_draws(docs: DataFrame, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Adds mix_size, the words of each text, and mix_key, its exponential draw.

    quality is a weight per row, by default the text's share of plain words: of two
    documents, one of twice the weight is twice as likely to come first. Null, zero and
    negative weights count as the least weight. Draws depend on seed, doc_id and text
    alone, so reruns agree; rows that repeat in both are drawn together.
    """
    weight = plain_word_share(F.col("text")) if quality is None else quality
    weight = F.greatest(F.coalesce(weight, F.lit(LEAST_WEIGHT)), F.lit(LEAST_WEIGHT))
    # Uniform in (0, 1], from 52 bits.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 1) / float(1 << 52)
    return docs.withColumns({"mix_size": word_count(F.col("text")), "mix_key": -F.ln(draw) / weight})


def key_range(ranges: Column) -> Column:
    """The range of a key; ranges are equally wide in the logarithm of the key.

    Keys of any one weight spread over the same width of logarithms, so no weight crowds
    into one range: none holds more than about LOG_WIDTH / e times an even share.
    """
    place = (F.coalesce(F.ln("mix_key"), F.lit(LEAST_LOG)) - LEAST_LOG) / LOG_WIDTH
    return F.greatest(F.lit(0), F.least(F.floor(place * ranges), ranges - 1))


def range_of_end(sums: DataFrame, rests: DataFrame) -> DataFrame:
    """Per source: the range of keys in which its budget ends (last_range), and what is left of it there.

    sums has the words of each source and range, and rests the budget (rest) of each plan_source.
    """
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    return (
        sums.withColumn("before", before)
        .join(rests, F.col("source").eqNullSafe(F.col("plan_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("plan_source", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("rest"))
    )


def plan_mix(drawn: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its size and target, its complete epochs, and the last key of the rest.

    drawn has source, mix_size and mix_key. A source without words gives nothing.
    """
    totals = drawn.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    ranges = F.lit(max(1, drawn.count() // RANGE_ROWS)).cast("long")
    budgets = source_targets(totals, weights, max_epochs).withColumn("epochs", epochs).select(
        F.col("source").alias("plan_source"),
        "source_size",
        "target",
        "epochs",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    budgets = stored(budgets, "mix-budgets")
    same_source = F.col("source").eqNullSafe(F.col("plan_source"))

    ranged = drawn.select("source", "mix_size", "mix_key", key_range(ranges).alias("range"))
    sums = stored(ranged.groupBy("source", "range").agg(F.sum("mix_size").alias("words")), "mix-ranges")
    wide = sums.groupBy("source", F.floor(F.col("range") / WIDE).alias("range")).agg(F.sum("words").alias("words"))
    widest = range_of_end(wide, budgets.select("plan_source", F.col("budget").alias("rest")))
    narrow = sums.join(
        widest.select(F.col("plan_source").alias("wide_source"), "last_range"),
        F.col("source").eqNullSafe(F.col("wide_source")) & (F.floor(F.col("range") / WIDE) == F.col("last_range")),
        "left_semi",
    )
    last = range_of_end(narrow, widest.select("plan_source", "rest"))
    # In the range where a budget ends, a document is taken if over half of it fits.
    through = F.sum("mix_size").over(Window.partitionBy("source").orderBy("mix_key"))
    fits = through - F.col("mix_size") / 2 <= F.col("rest")
    last_keys = (
        ranged.join(last, same_source & (F.col("range") == F.col("last_range")))
        .select("plan_source", "last_range", F.when(fits, F.col("mix_key")).alias("fitting"))
        .groupBy("plan_source", "last_range")
        .agg(F.max("fitting").alias("last_key"))
        .withColumnRenamed("plan_source", "source")
    )
    planned = budgets.join(last_keys, same_source, "left").drop("source", "budget")
    return stored(planned.withColumn("ranges", ranges), "mix-plan")


def with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds to each row how often the mix takes it, and its source's size and target."""
    place = key_range(F.col("ranges"))
    taken = (place < F.col("last_range")) | (
        (place == F.col("last_range")) & (F.col("mix_key") <= F.col("last_key"))
    )
    copies = F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("long")
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    return joined.select(
        *[drawn[name] for name in drawn.columns], "source_size", "target", copies.alias("copies")
    )


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: its words, its source's words and target, and the words taken."""
    drawn = with_draws(docs.select("doc_id", "source", "text")).drop("text")
    drawn = stored(drawn, "mix-draws")
    return with_copies(drawn, plan_mix(drawn)).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("mix_size") * F.col("copies")).alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of docs as often as it is taken, numbered from 1 in `epoch`.

    All columns of docs stay, but for one named epoch.
    """
    plan = plan_mix(stored(with_draws(docs.select("doc_id", "source", "text")).drop("text", "doc_id"), "mix-draws"))
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.drop("epoch").columns).alias("row"))
    taken = with_copies(with_draws(rows), plan).where("copies > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch"))
