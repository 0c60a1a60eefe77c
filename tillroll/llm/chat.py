r"""Chat transcripts formatted for training, in windows of a limited number of tokens.

Running sums of the turns' tokens cut a conversation into spans of whole turns. A
window holds the conversation's system turn, the last turns of the span before as
context, and the new turns. Only new assistant texts count for the loss, so every
one is learned once although context repeats.

A turn reads ``<|im_start|>role\ntext<|im_end|>\n``. Inside roles and texts ``<|`` is
written ``<\p`` and a backslash ``\s`` (in roles, a line end ``\n``), so that no text
can pass for a mark, and reading restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = 256  # turn numbers whose running sums one group holds


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def most_tokens(piece: Column) -> Column:
    """The most tokens that a byte-level vocabulary can make of a formatted turn: one for each byte."""
    return F.octet_length(piece)


def _with_spans(turns: DataFrame, half: int) -> DataFrame:
    """Add ``before`` (tokens of all earlier turns of the conversation) and ``span`` to every turn.

    A span's turns begin within the same ``half`` tokens; a turn longer than that, which can only be
    the last to begin there, has a span of its own. Running sums are taken over stretches of turns
    first, so a conversation of any length is spread over many tasks.
    """
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / PART))
    order = Window.partitionBy("conv", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv", "part").agg(F.sum("tokens").alias("n")).select(
        "conv", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before")
    )
    return (
        turns.withColumn("here", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
        .join(parts, ["conv", "part"])
        .withColumn("before", F.col("parts_before") + F.col("here"))
        .withColumn("span", 2 * F.floor(F.col("before") / half) + (F.col("tokens") > half).cast("int"))
        .drop("part", "here", "parts_before")
    )


def format_windows(turns: DataFrame, budget: int = 2048, context: int = 512, tokens: str | None = None) -> DataFrame:
    """Format every row of ``turns`` (``conv_id, turn, role, text``; other columns may have any name).

    ``tokens`` names a column with each turn's exact number of tokens, marks included. Without it every
    byte counts as one, so that the budget holds for any byte-level vocabulary and language; English
    then uses about a quarter of it.

    A window has at most ``budget`` tokens, of which ``context`` are for the system turn (a first turn
    whose role is ``system``) and repeated turns. A system turn beyond that allowance is kept whole and
    a turn longer than half the rest stands alone in its window, so either may exceed the budget; no
    text is cut. Null roles and texts count as empty, turns without a number come first, rows with
    equal numbers are ordered by role and text, and rows without ``conv_id`` form one conversation.

    Columns: ``conv_id, window`` (ascending, with gaps), ``text, fresh_from`` (characters of system turn
    and context before the first new turn), ``loss`` (array of ``start, length`` in characters).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    body = escape(F.col("text"))
    counted = F.col(tokens).cast("long") if tokens else F.lit(None).cast("long")
    turns = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        counted.alias("tokens"),
    ).withColumn("tokens", F.coalesce("tokens", most_tokens(F.concat(head, body, F.lit(END)))))
    turns = _with_spans(turns, (budget - context) // 2).withColumns(
        {"piece": F.concat(head, body, F.lit(END)), "head": F.length(head), "body": F.length(body)}
    )
    systems = turns.filter("before = 0 and role = 'system'").select(
        "conv", F.col("piece").alias("system"), F.col("tokens").alias("system_tokens")
    )
    spans = turns.groupBy("conv", "span").agg(F.max(F.col("before") + F.col("tokens")).alias("end"))
    spans = (
        spans.withColumn("next", F.lead("span").over(Window.partitionBy("conv").orderBy("span")))
        .join(systems.drop("system"), "conv", "left")
        .select("conv", "span", "next", "end", F.coalesce("system_tokens", F.lit(0)).alias("system_tokens"))
    )
    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    repeated = F.col("next").isNotNull() & ~is_system & (F.col("end") - F.col("before") <= context - F.col("system_tokens"))
    uses = F.array(F.struct(F.col("span").alias("window"), F.lit(True).alias("fresh")))
    again = F.array(F.struct(F.col("next").alias("window"), F.lit(False).alias("fresh")))
    placed = turns.join(spans, ["conv", "span"]).select(
        "conv", "conv_id", "before", "role", "piece", "head", "body", F.inline(F.when(repeated, F.concat(uses, again)).otherwise(uses))
    )
    learned = F.col("fresh") & (F.col("role") == "assistant")
    windows = (
        placed.groupBy("conv", "conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("before", "fresh", learned.alias("learned"), "head", "body", "piece"))).alias("pieces"),
            F.min("before").alias("first"),
        )
        .join(systems.drop("system_tokens"), "conv", "left")
        .withColumn("system", F.when(F.col("first") > 0, F.coalesce("system", F.lit(""))).otherwise(F.lit("")))
    )
    loss = F.expr(
        """aggregate(pieces, named_struct('at', length(system), 'loss', cast(array() as array<struct<start:int,length:int>>)),
        (so_far, p) -> named_struct('at', so_far.at + length(p.piece), 'loss', if(p.learned,
        concat(so_far.loss, array(named_struct('start', so_far.at + p.head, 'length', p.body))), so_far.loss))).loss"""
    )
    context_chars = F.expr("length(system) + aggregate(pieces, 0, (n, p) -> n + if(p.fresh, 0, length(p.piece)))")
    return windows.select(
        "conv_id",
        "window",
        F.concat("system", F.array_join("pieces.piece", "")).alias("text"),
        context_chars.alias("fresh_from"),
        loss.alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Add ``turns`` (array of ``role, text``), the new turns of each window, and ``learned``, its texts under the loss."""
    fresh = F.expr("substring(text, fresh_from + 1)")
    marked = F.filter(F.split(fresh, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def turn(marked: Column) -> Column:
        inner = F.substr(marked, F.lit(len(START) + 1))
        cut = F.instr(inner, F.lit("\n"))
        role = unescape(F.replace(F.substr(inner, F.lit(1), cut - 1), F.lit("\\n"), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(inner, cut + 1)).alias("text"))

    return windows.withColumns(
        {
            "turns": F.transform(marked, turn),
            "learned": F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"]))),
        }
    )
