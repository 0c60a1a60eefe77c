"""Quality rules: simple text statistics and a log-likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. One multinomial
over the buckets is counted on texts that are trusted, another on the whole raw
corpus; a document's score is the mean over its n-grams of ``ln(trusted / raw)``.
Wording that the raw corpus has and trusted text lacks pulls the score down, and
documents under a fixed threshold are rejected, always the same ones.

Everything runs on built-in functions: arrays per row for the statistics, one
aggregation per corpus for the counts. Only the buckets' ratios, whose number is a
parameter, are sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import materialize

BUCKETS = 1 << 16
# Mean log ratio below which a text is rejected, in nats per n-gram. Ordinary text lies near 0.
MIN_RATIO = -0.1
# N-grams added to both counts of a bucket before they are compared.
PRIOR = 20
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"


def _words() -> Column:
    """Runs of characters other than ASCII white space in ``text``."""
    inner = F.trim("text", F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{BLANKS}]+"))


def _with_words(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, the text (a null text is empty) and its words ``w``."""
    return docs.select(*columns, F.coalesce("text", F.lit("")).alias("text")).withColumn("w", _words())


def _word_pairs() -> Column:
    """One row per word with the word after it, ``pair.w`` and ``pair.next`` (null for the last)."""
    return F.explode_outer(F.arrays_zip("w", F.expr("slice(w, 2, size(w)) as next"))).alias("pair")


def _buckets_of(buckets: int) -> list[Column]:
    """The buckets of a word and of the word with the next one, or with the end of the text."""
    word, pair = F.xxhash64("pair.w"), F.xxhash64("pair.w", F.coalesce("pair.next", F.lit("")))
    return [F.pmod(gram, F.lit(buckets)).cast("int") for gram in (word, pair)]


def ngram_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many words and word pairs of all texts of ``docs`` fall in each bucket."""
    pairs = _with_words(docs).select(_word_pairs()).filter("pair.w is not null")
    grams = pairs.select(F.explode(F.array(*_buckets_of(buckets))).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count("*").alias("n"))


def log_ratios(trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, ratio``: ``ln(trusted / raw)`` for every bucket with an n-gram, at most ``buckets`` rows.

    Each bucket's trusted count is compared with the count it would have if trusted text were a
    fair share of the raw corpus, after adding ``PRIOR`` to both: an n-gram needs evidence in the
    corpus, not just in the document at hand, to weigh for or against it. Without any trusted
    n-gram every ratio is 0.
    """
    none = F.lit(0).cast("long")
    good = ngram_counts(trusted, buckets).select("bucket", F.col("n").alias("good"), none.alias("seen"))
    seen = ngram_counts(raw, buckets).select("bucket", none.alias("good"), F.col("n").alias("seen"))
    counts = good.unionByName(seen).groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("seen").alias("seen"))
    every = Window.partitionBy(F.lit(0))
    share = F.sum("good").over(every) / F.greatest(F.sum("seen").over(every), F.lit(1))
    return counts.withColumn("share", share).select(
        "bucket", F.when(F.col("share") > 0, F.ln((F.col("good") + PRIOR) / (F.col("seen") * F.col("share") + PRIOR))).otherwise(0.0).alias("ratio")
    )


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by three-word windows that the text has twice or more.

    Each window's hash has its low bits replaced by its position; after sorting, equal windows are
    neighbours. The full hashes of the neighbours are then compared.
    """
    steps = {
        "h": "transform(w, x -> xxhash64(x))",
        "g": "case when size(h) > 2 then transform(sequence(0, size(h) - 3), i -> xxhash64(h[i], h[i+1], h[i+2])) end",
        "low": "shiftleft(1L, length(bin(size(h)))) - 1",
        "s": "case when size(array_distinct(g)) < size(g) then sort_array(transform(g, (x, i) -> (x & ~low) | i)) end",
        "p": "transform(s, x -> cast(x & low as int))",
        "r": "filter(p, (x, j) -> g[x] = get(g, get(p, j - 1)) or g[x] = get(g, get(p, j + 1)))",
        "covered": "array_union(array_union(r, transform(r, x -> x + 1)), transform(r, x -> x + 2))",
        "n_repeat_words": "cast(coalesce(size(covered), 0) as long)",
    }
    for name, step in steps.items():
        docs = docs.withColumn(name, F.expr(step))
    return docs


def assess(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO, buckets: int = BUCKETS) -> DataFrame:
    """Judge every row of ``docs``; ``trusted`` holds texts of the quality wanted.

    Reads ``doc_id`` and ``text``; other columns may have any name. A null text has no words.
    A text fails the base rules with fewer than 50 words, or when more than half of its words lie
    in repeated three-word windows; it is kept if it passes them and its ratio is at least
    ``min_ratio``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, log_ratio`` (null without words).
    """
    # One row per bucket: small enough for every task, whatever the corpus.
    ratios = materialize(log_ratios(trusted, docs, buckets), "ngram_ratios")
    of_word = F.broadcast(ratios.select(F.col("bucket").alias("word"), F.col("ratio").alias("word_ratio")))
    of_pair = F.broadcast(ratios.select(F.col("bucket").alias("both"), F.col("ratio").alias("pair_ratio")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    facts = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    rows = _repeated_words(_with_words(docs, "doc_id").withColumn("lines", lines)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *[fact.cast("long").alias(name) for name, fact in facts.items()], "w"
    )
    # Repeated rows fall in one group here; the mean is theirs too, and each gets its row back.
    keys = ["doc_id", "text_hash", *facts]
    word, both = _buckets_of(buckets)
    ratio = F.when(F.col("pair.w").isNotNull(), (F.coalesce("word_ratio", F.lit(0.0)) + F.coalesce("pair_ratio", F.lit(0.0))) / 2)
    measured = (
        rows.select(*keys, _word_pairs())
        .withColumns({"word": word, "both": both})
        .join(of_word, "word", "left")
        .join(of_pair, "both", "left")
        .groupBy(*keys)
        .agg(F.avg(ratio).alias("log_ratio"), F.count("*").alias("pairs"))
        .withColumn("copy", F.explode(F.expr("sequence(1, pairs div greatest(n_words, 1))")))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed).select(
            "doc_id", *facts, "base_failed", (~F.col("base_failed") & (F.col("log_ratio") >= min_ratio)).alias("kept"), "log_ratio"
        )
    )
