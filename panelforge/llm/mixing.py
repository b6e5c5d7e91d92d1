"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again while its target asks
for more than it has.  A document's virtual finish time is the number of words its source has
sent up to and including it, divided by the source's target.  Taking documents in order of finish
time until the word budget is spent gives every source its share to within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ranking import join_null_safe, ranked_running, seeded_hash
from panelforge.session import stored


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` for a table of ``(source, source_size)``.

    Sources take the weights in turn by code point, null last, and share the sum of all sizes by weight.
    A target stops at ``repeats`` times its source's size; the excess goes to the others by weight.
    """
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    s = stored(ranked_running(sizes.withColumn("empty", F.col("source").isNull()),
                              [F.col("empty"), *order[1:]], position="n").withColumn("weight", turn), "sources")
    cap = F.col("source_size") * float(repeats)
    level = 0.0
    while True:  # the level rises as capped sources leave their excess, at most once per source
        full = F.col("weight") * level > cap
        left, weight = s.agg(F.sum("source_size") - F.sum(F.when(full, cap).otherwise(0.0)),
                             F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        new = left / weight if weight else level
        if new <= level or not left:
            break
        level = new
    return s.select("source", "source_size", F.least(F.col("weight") * level, cap).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=(1, 2, 3), repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``size`` counts words; ``taken`` is ``size`` times ``copies``, the number of times (0 to ``repeats``) that
    the mix takes the document.  The order within a source is a seeded hash of the id, so reruns agree.

    A null text has no words and a text without words is never taken; null is a source of its own; rows with
    equal ids are documents of their own, ordered by size; other columns are ignored whatever their names; an
    empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"))
                  .withColumn("h", seeded_hash(seed, "id")).withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    sent = ranked_running(rows.where("size > 0"), [F.col(c) for c in ("h", "id", "size", "row")], ["source"],
                          {"sent": F.col("size")}).select("id", "source", "size", "row", "sent")
    queue = stored(join_null_safe(sent, sources, ["source"]), "queue")
    finish = (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target")
    turns = F.sequence(F.lit(0), F.least(F.ceil(F.col("target") / F.col("source_size")), F.lit(repeats)).cast("int") - 1)
    line = queue.where("target > 0").select("row", "size", "sent", "source_size", "target", F.explode(turns).alias("turn"))
    ranked = ranked_running(line.select("row", "turn", "size", finish.alias("finish")),
                            [F.col(c) for c in ("finish", "row", "turn")], sums={"total": F.col("size")})
    budget = rows.agg(F.sum("size")).first()[0] or 0
    last = ranked.where(F.col("total") <= budget).agg(F.max(F.struct("finish", "row", "turn")).alias("x")).first()[0]
    copies = F.lit(0)
    if last is not None:
        for turn in range(repeats):
            at = (F.lit(turn) * F.col("source_size") + F.col("sent")) / F.col("target")
            end = F.struct(F.lit(last.finish).alias("f"), F.lit(last.row).alias("r"), F.lit(last.turn).alias("t"))
            copies = copies + F.when((F.lit(turn) < F.ceil(F.col("target") / F.col("source_size")))
                                     & (F.struct(at.alias("f"), F.col("row").alias("r"), F.lit(turn).alias("t")) <= end), 1
                                     ).otherwise(0)
    columns = ["id", "size", "source_size", "target"]
    none = join_null_safe(rows.where("size = 0"), sources, ["source"]).select(*columns, F.lit(0).alias("copies"))
    out = queue.select(*columns, copies.alias("copies")).union(none)
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")
