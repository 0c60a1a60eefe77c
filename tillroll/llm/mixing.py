"""Mix sources to target weights without repeating any of them too often.

Targets are found by capped water-filling. All words are shared out by weight; a
source whose share exceeds its words times the allowed repetitions is held at that
cap, and what it can't take is shared out again among the others by weight, until
no source is above its cap. A source is then taken whole as many times as fits its
target, and once more in part: documents of a seeded random order join until the
target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import materialize

SLICES = 4096  # parts of a source's random order that are summed on their own


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, epochs: float = 3) -> DataFrame:
    """Add ``target`` to every row of ``sources`` (``source_size, weight``), each a different source.

    The targets add up to all sizes unless every source with a weight is at its cap of ``epochs`` times
    its size. A source without weight, or without words, gets 0. Each round sends three numbers to the driver.
    """
    cap, weight = F.col("source_size") * float(epochs), F.coalesce("weight", F.lit(0)).cast("double")
    level, held = 0.0, -1
    while True:
        at_cap = cap <= weight * level
        state = sources.agg(
            F.count_if(at_cap).alias("held"),
            F.sum(F.when(~at_cap, weight)).alias("open_weight"),
            (F.sum("source_size") - F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0))).alias("left"),
        ).first()
        if state["held"] == held or not state["open_weight"]:
            return sources.withColumn("target", F.least(cap, weight * level))
        level, held = state["left"] / state["open_weight"], state["held"]


def _fill_up(rows: DataFrame, share: float) -> DataFrame:
    """Take further documents of each source, in random order, while ``share`` of the next one is still ``lacking``.

    A document of which more than that exceeds all that is lacking is passed over. Sums are taken over slices of the order first,
    so a source of any size is spread over many tasks.
    """
    rows = rows.withColumn("open", ~F.col("extra") & (F.col("size") > 0) & (F.col("size") * share <= F.col("lacking"))).withColumn(
        "open_size", F.when(F.col("open"), F.col("size")).otherwise(0)
    )
    earlier = Window.partitionBy("stratum").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("stratum", "slice").agg(F.sum("open_size").alias("here"))
    slices = slices.select("stratum", "slice", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("slices_before"))
    order = Window.partitionBy("stratum", "slice").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("slices_before") + F.coalesce(F.sum("open_size").over(order), F.lit(0))
    joins = F.col("open") & (before + F.col("size") * share <= F.col("lacking"))
    return (
        rows.join(slices, ["stratum", "slice"])
        .withColumn("extra", F.col("extra") | joins)
        .drop("open", "open_size", "slices_before")
    )


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 3, seed: int = 11) -> DataFrame:
    """How often the mixture takes each row of ``docs``.

    Reads ``doc_id, source`` and ``text``; other columns may have any name. ``weights`` has one row
    per ``source`` with its ``weight``; rows without a source are a source of their own, and one that
    ``weights`` lacks is left out of the mixture. Documents are taken whole: ``copies`` is at most
    ``epochs``. An empty ``docs`` gives an empty result. Same input and seed, same mixture.

    Columns: ``doc_id, source, size`` (words), ``source_size, target`` (words of its source, before
    and in the mixture), ``copies, taken`` (words, repeats counted).
    """
    stratum = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum")
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled")
    rows = materialize(docs.select("doc_id", "source", stratum, count_words(F.col("text")).alias("size"), shuffled), "mixing_sizes")
    sizes = rows.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    weights = weights.select(stratum, "weight").dropDuplicates(["stratum"])
    sources = fill_targets(materialize(sizes.join(weights, "stratum", "left"), "mixing_sources"), epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select("stratum", "source_size", "target", whole.alias("whole"))

    spread = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * SLICES)
    rows = rows.join(sources, "stratum").withColumns(
        {"slice": spread, "extra": F.lit(False), "lacking": F.col("target") - F.col("whole") * F.col("source_size")}
    )
    # Whole documents first, as they fit; what stays open is filled with smaller ones, and at last by the nearest.
    for share in (1, 1, 0.5):
        rows = materialize(_fill_up(rows, share), "mixing_choice")
        given = rows.groupBy("stratum").agg(F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("given"))
        wanted = F.col("target") - F.col("whole") * F.col("source_size")
        rows = rows.drop("given").join(given, "stratum").withColumn("lacking", wanted - F.col("given"))
    copies = F.col("whole") + F.col("extra").cast("int")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def draw(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents of the mixture, each as often as :func:`mix` takes it; ``docs`` needs unique ids."""
    copies = mixture.filter("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return docs.join(copies.drop("copy"), "doc_id").select(*docs.columns)
