"""What each quality filter removes, in every order in which the filters could run.

Documents are first counted by the set of filters that they fail, a number whose
bits stand for filters; everything else is computed from these few counts. A
recursive query builds the orders: each level extends every prefix by a filter not
yet in it and counts what that filter removes after the ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import materialize

LETTERS = "ABCDE"
BLANKS = " \t\n\u000b\f\r"

# The counts of a part's documents are joined in as one array, so a level has one row per part and prefix.
PREFIXES = """
WITH RECURSIVE prefixes (part, prefix, applied, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {parts}
    UNION ALL
    SELECT
        p.part,
        concat(p.prefix, f.letter),
        p.applied | f.bit,
        p.step + 1,
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails & (p.applied | f.bit) = 0, x.n, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails & f.bit <> 0 AND x.fails & p.applied = 0, x.n, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails & f.bit <> 0 AND x.fails & p.applied <> 0, x.n, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails = f.bit, x.n, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails & f.bit <> 0 AND x.fails & p.applied = 0, x.good, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.fails & f.bit <> 0 AND x.fails & p.applied = 0, x.toxic, 0L))
    FROM prefixes p
    JOIN {filters} f ON p.applied & f.bit = 0
    JOIN {parts} c ON c.part = p.part
)
SELECT * FROM prefixes LIMIT ALL
"""


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails: few words, repeated words, capitals, signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n = F.size(words)
    failed = [
        n < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the rows of ``docs`` by ``part`` (their ``lang``, empty for null) and the filters they fail.

    Filter E fails a text that a smaller ``doc_id`` has too; of rows that repeat an id and its text one
    counts as the first, and rows without an id come last. Copies are counted before they are compared,
    so a text repeated any number of times is a few rows. A null text counts as empty.

    Columns: ``part, fails, n, good, toxic`` (rows that ``labels`` marks so).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    alike = ["digest", "part", "fails", "good", "toxic"]
    copies = (
        rows.join(marks, "doc_id", "left")
        .withColumns({mark: F.coalesce(mark, F.lit(False)) for mark in ("good", "toxic")})
        .groupBy(*alike)
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), *alike[1:]))
    first = F.struct("fails", F.lit(1).cast("long").alias("n"))
    later = F.struct((F.col("fails") + 16).alias("fails"), F.col("n"))
    others = F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - 1).alias("n"))
    counted = copies.withColumn("place", place).select(
        "part", "good", "toxic", F.inline(F.when(F.col("place") == 1, F.array(first, others)).otherwise(F.array(later)))
    )
    return (
        counted.filter("n > 0")
        .groupBy("part", "fails")
        .agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark) for mark in ("good", "toxic")))
    )


def audit_orders(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Every step of every order of the filters ``letters`` over ``cells``, whose bits follow that order.

    Counts per part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails its filter but was
    gone), ``unique_fails`` (fails its filter alone), ``good_lost`` and ``toxic_lost`` (removed by it),
    and ``shapley``: what its filter removes, summed over all orders. Without cells there are no rows.
    """
    if not 1 <= len(letters) <= 7:
        raise ValueError(f"all orders of {len(letters)} filters cannot be listed; give 1 to 7")
    spark = cells.sparkSession
    parts = materialize(cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells")), "filter_cells")
    filters = spark.createDataFrame([(letter, 1 << bit) for bit, letter in enumerate(letters)], "letter string, bit int")
    steps = materialize(spark.sql(PREFIXES, parts=parts, filters=filters).filter("step > 0").drop("applied"), "filter_steps")
    orders = steps.filter(F.col("step") == len(letters)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("at")
    )
    orders = orders.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("at"))).drop("at")
    same_filter = Window.partitionBy("part", F.substring("prefix", -1, 1))
    return (
        orders.join(steps, ["part", "prefix"])
        .withColumn("shapley", F.sum("removed").over(same_filter))
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
