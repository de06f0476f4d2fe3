"""Chat conversations as training texts, with DataFrame functions only.

A template marks each turn: ``[role]`` before it and ``</s>`` behind it.  Escapes
keep texts from looking like marks, and can be undone exactly.

Long conversations are cut into windows that fit a token budget.  Prefix sums of
the turns' tokens assign each turn to a window, so windows always begin and end
between turns.  Each window opens with the system turn and repeats as much of the
preceding turns as a second, smaller budget and the space left in the window allow.
Only assistant turns that a window shows for the first time are targets: repeated
ones lie outside its mask.

Sums run within ranges of turns, on top of the totals of earlier ranges, so a
very long conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens that a window may take, and those of repeated turns among them; a token counts as 4 characters.
BUDGET, HISTORY = 1_024, 256
#: Turn numbers that are summed up in one task.
RANGE = 1_024
CHARACTERS = 4

#: Signs with a meaning in the template, and what stands for them in texts.  The first must stay first.
ESCAPES = (("\\", "\\\\"), ("[", "\\("), ("]", "\\)"), ("<", "\\{"))
END = "</s>"


def escaped(text: Column) -> Column:
    """The text without any sign that the template uses."""
    for sign, stand_in in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(stand_in))
    return text


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    # Doubled backslashes come first in the text, so they are set apart before the others are undone.
    parts = F.split(text, r"\\\\", -1)

    def plain(part: Column) -> Column:
        for sign, stand_in in ESCAPES[1:]:
            part = F.replace(part, F.lit(stand_in), F.lit(sign))
        return part

    return F.array_join(F.transform(parts, plain), "\\")


def _summed(turns: DataFrame) -> DataFrame:
    """Every turn with its marked text, its ``tokens``, those ``before`` it, and the ``total`` of its conversation.

    ``system`` holds the tokens of the conversation's system turn, or 0.  Each range of
    turns gets one more row for what lies before it, which only the sums see.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("opening", F.concat(F.lit("["), escaped(F.col("role")), F.lit("]")))
        .withColumn("body", F.concat(escaped(F.col("text")), F.lit(END)))
        .withColumn("tokens", F.ceil((F.length("opening") + F.length("body")) / CHARACTERS))
        .withColumn("range", F.floor(F.col("turn") / RANGE))
    )
    conversation = Window.partitionBy("conv_id").orderBy("range")
    opening = F.min(F.struct("turn", "role", "text", "tokens"))
    ranges = rows.groupBy("conv_id", "range").agg(F.sum("tokens").alias("sum"), opening.alias("opener"))
    ranges = ranges.withColumn("opener", F.struct(F.col("opener.role").alias("role"), F.col("opener.tokens").alias("tokens")))
    whole = conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opener = F.first("opener").over(whole)
    earlier = ranges.select(
        "conv_id",
        "range",
        F.coalesce(F.sum("sum").over(conversation.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("tokens"),
        F.sum("sum").over(whole).alias("total"),
        F.when(opener["role"] == "system", opener["tokens"]).otherwise(0).alias("system"),
    )
    together = rows.unionByName(earlier, allowMissingColumns=True)
    within = Window.partitionBy("conv_id", "range")
    ordered = within.orderBy(F.col("total").isNull(), "turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return together.select(
        "conv_id",
        "role",
        "opening",
        "body",
        "tokens",
        F.sum("tokens").over(ordered).alias("before"),
        F.max("total").over(within).alias("total"),
        F.max("system").over(within).alias("system"),
    ).where(F.col("opening").isNotNull())


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training texts of all conversations: one row per window.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow in the order of ``turn``, then role and text; nulls come
    first, and repeated rows are turns of their own.  A null role or text is empty.
    A system turn counts as such if it comes first.  It opens every window unless it
    takes more than half of ``budget``; then only the first window shows it.  No window
    exceeds the budget, except where a single new turn does not fit beside the system turn.

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``formatted``, ``new_from``
    (the number of characters that repeat earlier turns) and ``targets``, the loss
    mask: start and end of every assistant text that counts, in characters from 0.
    """
    rows = _summed(turns)
    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    kept = F.when(F.col("system") <= budget // 2, F.col("system")).otherwise(0)
    # New turns that begin within half of the room share a window; the last of them may reach into the other half.
    rows = rows.withColumn("room", budget - kept).withColumn("step", F.greatest(F.lit(1), F.floor(F.col("room") / 2)))
    rows = rows.withColumn("part", F.floor(F.col("before") / F.col("step"))).withColumn("after", F.col("before") + F.col("tokens"))
    part = Window.partitionBy("conv_id", "part")
    rows = rows.select(
        "*", F.min("before").over(part).alias("first"), F.max("before").over(part).alias("last"), F.max("after").over(part).alias("end")
    )
    # A last turn that reaches too far gets a window of its own, with an odd number.
    apart = (F.col("end") - F.col("first") > F.col("room")) & (F.col("last") > F.col("first"))
    alone = apart & (F.col("before") == F.col("last"))
    own = 2 * F.col("part") + alone.cast("int")
    following = F.when(apart & ~alone, 2 * F.col("part") + 1).otherwise(2 * F.floor(F.col("end") / F.col("step")))
    next_start = F.when(apart & ~alone, F.col("last")).otherwise(F.col("end"))
    shown_in = (
        F.when(is_system & (kept > 0), F.sequence(own, 2 * F.floor(F.col("total") / F.col("step")) + 1))
        .when(~is_system & (next_start - F.col("before") <= history), F.array_distinct(F.array(own, following)))
        .otherwise(F.array(own))
    )
    shown = rows.withColumn("own", own).withColumn("window", F.explode(shown_in)).withColumn("new", F.col("window") == F.col("own"))
    columns = F.struct("before", "new", "role", "opening", "body", "tokens", is_system.alias("system"))
    new_tokens = F.sum(F.when(F.col("new") & ~(is_system & (kept > 0)), F.col("tokens")).otherwise(0))
    windows = shown.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(columns)).alias("turns"),
        F.max("new").alias("has_new"),
        F.min(F.when(F.col("new"), F.col("before"))).alias("start"),
        (F.first("room") - new_tokens).alias("left"),
    )
    fits = F.filter("turns", lambda t: t["new"] | t["system"] | (F.col("start") - t["before"] <= F.col("left")))
    windows = windows.where("has_new").withColumn("turns", fits)

    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda total, t: total + F.length(t["opening"]) + F.length(t["body"]))

    def target(turn: Column, at: Column) -> Column:
        start = length(F.slice("turns", F.lit(1), at)) + F.length(turn["opening"])
        span = F.struct(start.alias("start"), (start + F.length(turn["body"]) - len(END)).alias("end"))
        return F.when(turn["new"] & (turn["role"] == "assistant"), span)

    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["body"])), "").alias("formatted"),
        length(F.filter("turns", lambda t: ~t["new"])).alias("new_from"),
        F.filter(F.transform("turns", target), lambda t: t.isNotNull()).alias("targets"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read the turns back from formatted windows, each once: adds ``turns`` (role and text) and ``learned``, the texts under the mask."""
    new = F.expr("substring(formatted, new_from + 1)")
    marked = F.filter(F.split(new, END, -1), lambda t: t != "")
    turns = F.transform(
        marked,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, 2, 2**31 - 1), "]", 1)).alias("role"),
            unescaped(F.substring_index(t, "]", -1)).alias("text"),
        ),
    )
    learned = F.transform(
        "targets", lambda t: unescaped(F.substring(F.col("formatted"), t["start"] + 1, t["end"] - t["start"]))
    )
    return windows.withColumn("turns", turns).withColumn("learned", learned)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and digest what each one holds.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256`` and
    ``formatted_chars``, the characters of all its windows.
    """
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    part = F.struct(
        "window",
        F.array_join(told, "").alias("told"),
        F.array_join("learned", "").alias("learned"),
        F.size("turns").alias("n"),
        F.length("formatted").alias("chars"),
    )
    parts = read_windows(chat_windows(turns)).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def total(name: str) -> Column:
        return F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, p: sum_ + p[name])

    learned = F.array_join(F.col("parts.learned"), "")
    return parts.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(F.array_join(F.col("parts.told"), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
