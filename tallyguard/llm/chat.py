"""Training windows from conversations: turn-aligned spans within a token budget.

Prefix sums of turn tokens place every turn in a window.  Each window starts
with the system turn and a limited stretch of the turns before it; only the
assistant turns that are new in a window count towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
BLOCK_TURNS = 10_000
SYSTEM, TARGET = "system", "assistant"
TURN = r"(?s)<s>([^\n]*)\n(.*?)</s>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash splits each of them, and backslashes are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(?=/?s>|\||</?SYS>)|\[(?=/?INST\])", r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\n"))


def _unescaped_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\"), F.lit("")))
    return F.array_join(parts, "\\")


def _placed(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """Every turn with its ``window``; turns that later windows repeat have a further row for each, but for the system turn."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(r"\S+")) + F.lit(1)).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))

    # Prefix sums inside blocks of turns, then over the totals of the blocks before.
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.min(F.struct("turn", "role", "text", "tokens"))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"), F.count("*").alias("n"), first.alias("first"))
    whole = Window.partitionBy("conv_id")
    opening = F.min("first").over(whole)
    blocks = blocks.select(
        "conv_id",
        "block",
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.when(opening["role"] == SYSTEM, opening["tokens"]).otherwise(0).alias("system_tokens"),
    )
    turns = turns.withColumn("no", F.row_number().over(inside)).withColumn("upto", F.sum("tokens").over(inside))
    turns = turns.join(blocks, ["conv_id", "block"])

    no = F.col("no") + F.col("n_before")
    upto = F.col("upto") + F.col("sum_before") - F.col("system_tokens")
    stride = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system_tokens")) / 2))
    turns = turns.select("conv_id", "role", "text", "tokens", no.alias("no"), upto.alias("upto"), stride.alias("stride"), "system_tokens")
    opens = (F.col("no") == 1) & (F.col("system_tokens") > 0)
    own = F.when(opens, 0).otherwise(F.floor((F.col("upto") - 1) / F.col("stride")))
    # Where the system turn leaves little room, less history is repeated.
    repeated = F.least(F.lit(history), 4 * F.col("stride"))
    repeats = F.when(opens, 0).otherwise(F.greatest(own, F.floor((F.col("upto") - F.col("tokens") + repeated) / F.col("stride"))))
    return turns.select("conv_id", "no", "role", "text", "tokens", opens.alias("opens"), own.alias("own"), F.explode(F.sequence(own, repeats)).alias("window"))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``(conv_id, window, text, loss_spans, repeated, tokens)``, in as many windows as a conversation needs.

    A window holds at most ``budget`` tokens (words, and one for each turn's
    end), or more only if one turn or the system turn alone is longer than its
    share; turns are never cut.  ``loss_spans`` are the ``(start, end)`` code
    points of new assistant texts; the first ``repeated`` turns stood in earlier
    windows and are masked.  Turns are ordered by turn, role and text, a null
    turn first; null roles and texts are empty; rows without conv_id are left out.
    """
    turn = F.struct("no", (F.col("own") == F.col("window")).alias("new"), _escaped_role(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), (F.col("role") == TARGET).alias("target"))
    placed = _placed(conversations, budget, history)
    windows = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("tokens"))
    windows = windows.where(F.exists("turns", lambda t: t["new"]))
    # Only windows that hold a new turn get the system turn, so a long one is not copied for nothing.
    system = placed.where("opens").select("conv_id", F.array(turn.withField("new", F.lit(False))).alias("system"), F.col("tokens").alias("more"))
    later = F.col("system").isNotNull() & (F.col("window") > 0)
    windows = windows.join(system, "conv_id", "left").select(
        "conv_id", "window", F.when(later, F.concat("system", "turns")).otherwise(F.col("turns")).alias("turns"), (F.col("tokens") + F.when(later, F.col("more")).otherwise(0)).alias("tokens")
    )

    def step(done: Column, t: Column) -> Column:
        head = F.concat(F.lit("<s>"), t["role"], F.lit("\n"))
        start = done["at"] + F.length(head)
        end = start + F.length(t["text"])
        span = F.when(t["new"] & t["target"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + 5).alias("at"), F.concat(done["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<s>"), t["role"], F.lit("\n"), t["text"], F.lit("</s>\n"))), "")
    return windows.select(
        "conv_id",
        "window",
        text.alias("text"),
        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss_spans"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"),
        "tokens",
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """``(conv_id, window, turns, loss_text, n_chars)`` read from formatted windows.

    ``turns`` are the new turns ``(role, text)`` as they were before formatting,
    ``loss_text`` the unescaped text under the loss mask.
    """
    part = lambda group: F.regexp_extract_all("text", F.lit(TURN), F.lit(group))
    turns = F.zip_with(part(1), part(2), lambda role, text: F.struct(_unescaped_role(role).alias("role"), unescaped(text).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select(
        "conv_id",
        "window",
        F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns), F.lit(1))).alias("turns"),
        F.array_join(masked, "").alias("loss_text"),
        F.length("text").alias("n_chars"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its formatted windows hold, to compare with the source."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_windows(windows).select("conv_id", F.struct("window", told.alias("told"), "loss_text").alias("part"), F.size("turns").alias("n"), "n_chars")
    joined = lambda name: F.array_join(F.transform(F.array_sort("parts"), lambda p: p[name]), "")
    whole = parts.groupBy("conv_id").agg(F.collect_list("part").alias("parts"), F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"))
    return whole.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.sha2(joined("told"), 256).alias("turns_sha256"),
        F.length(joined("loss_text")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss_text"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
