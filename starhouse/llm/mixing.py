"""Mix sources to target weights by dependent rounding of copy numbers.

A source's target divided by its size is the number of copies that each of its
documents should have. The whole part is taken as it is; the fraction is a
probability that must be rounded to 0 or 1. Rounding each document on its own
would let a source's total drift, so fractions are rounded in pairs: the first
document gives words to the second or takes some, at random and without bias,
until one of the two is settled, and the other goes on with what is left. The
source's expected number of words never changes on the way.

Pairs are formed along blocks of ``block`` documents, each folded by one task.
A block leaves one open document; those are blocks of the next level, and so on
up a tree whose height is the logarithm of the corpus. A source ends less than
one document away from its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import with_surrogate_keys
from .cluster import prepare

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 128


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) per source of (source, size).

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight. The level at which the
    shares stop growing is found on the per-source totals, a summary with one
    row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (totals.withColumn("turn", F.row_number().over(order))
               .withColumn("weight", F.element_at(cycle, (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # By rising cap per weight, the sources up to some point are full and the
    # rest share what remains. The first source whose even share fits sets the level; it is
    # the highest that fits.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levelled.withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def _settle(state: F.Column, x: F.Column) -> F.Column:
    """One step of the fold: the open document ``state.open`` meets ``x``. Each
    has ``size`` words of which ``mass`` are still to be given out; settled
    documents that get their extra copy are listed in ``state.taken``."""
    a = state["open"]
    room_a, room_x = a["size"] - a["mass"], x["size"] - x["mass"]
    gain, loss = F.least(room_a, x["mass"]), F.least(a["mass"], room_x)
    carry = lambda d, mass: F.struct(d["row"].alias("row"), d["size"].alias("size"), mass.alias("mass"), d["draw"].alias("draw"))
    result = lambda d, mass, *taken: F.struct(
        carry(d, mass).alias("open"), (F.concat(state["taken"], F.array(*taken)) if taken else state["taken"]).alias("taken"))
    up = F.when(room_a <= x["mass"], result(x, x["mass"] - room_a, a["row"])).otherwise(result(a, a["mass"] + x["mass"]))
    down = F.when(a["mass"] <= room_x, result(x, x["mass"] + a["mass"])).otherwise(result(a, a["mass"] - room_x, x["row"]))
    return F.when(a["row"].isNull(), result(x, x["mass"])).when(x["draw"] * (gain + loss) < loss, up).otherwise(down)


def _uniform(*keys) -> F.Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def round_fractions(open_docs: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """The rows (``row``) that get an extra copy, of (row, source_no, size, mass):
    ``row`` numbers the documents from 1 with those of a source in sequence, and
    ``mass`` of a document's ``size`` words are to be taken on average."""
    taken, level = None, 0
    step = open_docs.withColumn("place", F.col("row"))
    while True:
        folded = (
            step.withColumn("draw", _uniform(F.lit(seed), F.lit(level), "row"))
            .groupBy("source_no", F.floor(F.col("place") / block).alias("place"))
            # At most ``block`` rows: places are distinct.
            .agg(F.sort_array(F.collect_list(F.struct("row", "size", "mass", "draw"))).alias("docs"))
            .select("source_no", "place", F.aggregate(
                "docs",
                F.struct(F.struct(F.lit(None).cast("long").alias("row"), F.lit(None).cast("double").alias("size"),
                                  F.lit(None).cast("double").alias("mass"), F.lit(None).cast("double").alias("draw")).alias("open"),
                         F.array().cast("array<bigint>").alias("taken")), _settle).alias("done"))
            .checkpoint())
        new = folded.select(F.explode("done.taken").alias("row"))
        taken = new if taken is None else taken.unionByName(new)
        step = folded.select("source_no", "place", "done.open.row", "done.open.size", "done.open.mass")
        level += 1
        if not folded.where("place > 0").take(1):
            # One open document per source is left; it goes to the nearer side.
            last = step.where(F.col("mass") * 2 > F.col("size"))
            return taken.unionByName(last.select("row"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns (doc_id, size, source_size, target, copies, taken). Every document is
    taken a whole number of times, at most ``most`` rounded up. The same rows give the
    same mix in any order and partitioning. Null texts and texts of white space
    have no words and are never taken; a null source is a source of its own, and
    repeated rows are rounded one by one. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Long documents come first in a source: short ones are left to even out the rest.
    numbered = with_surrogate_keys(sized.withColumn("shortness", -F.col("size")), "row",
                                   ["source", "shortness", "doc_id"]).drop("shortness").checkpoint()
    targets = source_targets(numbered, weights, share, most).withColumn("source_no", F.xxhash64("source")).checkpoint()
    wanted = (numbered.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
              .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
              .withColumn("whole", F.floor("ratio"))
              .select("row", "doc_id", "size", "source_size", "target", "source_no", "whole",
                      ((F.col("ratio") - F.col("whole")) * F.col("size")).alias("mass")))
    extra = round_fractions(wanted.where("size > 0").select(
        "row", "source_no", F.col("size").cast("double").alias("size"), "mass"), seed)
    return (wanted.join(extra.withColumn("extra", F.lit(1)), "row", "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
