"""Format conversations as training windows of a limited number of tokens.

Prefix sums of the turns' tokens give every turn a place on its conversation's token line.  The line is cut at equal
distances; turns between two cuts form a window, and a turn across a cut forms one by itself, so windows consist of
whole turns and need no look at earlier decisions.  Each window starts with the conversation's system turn and the
last few turns before it as context.  Only the assistant's texts that are new in a window are under its loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Marks around a turn.  "<|" inside a text is written with a backslash in between, and backslashes are doubled.
TURN, END = "<|turn|>", "<|end|>"

BUDGET = 2048

# What counts as one token: up to two letters with a space before them, or any other byte.  Subword vocabularies of
# usual size need fewer tokens in all, so windows stay within their budget, mostly by about a fifth.
TOKEN = " ?[A-Za-z]{1,2}"

# Turn numbers whose prefix sums one task makes, and windows that are put together at once.  Both bound the work on
# a single conversation, however long it is.
BLOCK_TURNS = 1024
WINDOWS_AT_ONCE = 16


def most_tokens(text: Column) -> Column:
    """An estimate from above of how many tokens a text has."""
    return F.octet_length(F.regexp_replace(text, TOKEN, "x"))


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escaped_role(role: Column) -> Column:
    """A role also has no line feed, which ends it."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<\\n"))


def unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def _on_token_line(turns: DataFrame) -> DataFrame:
    """Turns as they are written, with the tokens before (``start``) and up to (``end``) the end of each."""
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    shown = F.concat(F.lit(TURN), escaped_role(F.col("role")), F.lit("\n"), escaped(F.col("text")), F.lit(END))
    rows = rows.withColumn("shown", shown).withColumns({
        "tokens": most_tokens(F.col("shown")),
        "block": F.floor(F.coalesce(F.col("turn"), F.lit(-2**62)) / BLOCK_TURNS)})
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = rows.withColumn("upto", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
    blocks = blocks.withColumn("offset", F.sum("sum").over(before)).filter("offset > 0")
    blocks = blocks.select(F.struct("conv_id", "block").alias("at"), "offset")
    rows = rows.withColumn("place", F.struct("conv_id", "block"))
    rows = rows.join(blocks, rows.place.eqNullSafe(blocks.at), "left")
    end = F.coalesce("offset", F.lit(0)) + F.col("upto")
    return rows.select("conv_id", "role", "text", "shown", (end - F.col("tokens")).alias("start"), end.alias("end"))


def _loss_spans(fresh: Column, context: Column) -> Column:
    """Where the texts of new assistant turns lie in a window that starts with ``context``."""
    empty = F.array().cast("array<struct<start: int, end: int>>")

    def add(state: Column, turn: Column) -> Column:
        upto = state["length"] + F.length(turn["shown"])
        span = F.struct((state["length"] + F.length(F.lit(TURN)) + F.length(escaped_role(turn["role"])) + 1).alias("start"),
                        (upto - F.length(F.lit(END))).alias("end"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(upto.alias("length"), spans.alias("spans"))

    return F.aggregate(fresh, F.struct(F.length(context).alias("length"), empty.alias("spans")), add,
                       lambda state: state["spans"])


def format_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (rising), ``text``, ``context_turns`` (how many turns at its start are repeated)
    and ``loss`` (half-open character spans of ``text``).  New turns take up to half of ``budget``, repeated ones up
    to a quarter, which leaves a quarter for the system turn.  Turns are never cut: a longer one stands alone and
    exceeds its share.  Tokens are estimated from above (``most_tokens``).  NULL roles and texts are empty ones; turns are
    ordered by number (NULL first), then role and text, and repeated rows stay.
    """
    new, history = budget // 2, budget // 4
    stretch = new * WINDOWS_AT_ONCE
    rows = _on_token_line(turns)
    start, end = F.col("start"), F.col("end")
    cell = F.floor(start / new)
    rows = rows.withColumn("window", 2 * cell + (end > (cell + 1) * new).cast("int"))
    group = F.floor(start / stretch)
    # Turns shortly before the next stretch are sent there as well, as context.
    groups = F.when(end >= (group + 1) * stretch - history, F.array(group, F.floor(end / stretch), F.floor(end / stretch) + 1))
    rows = rows.withColumn("own", group).withColumn("group", F.explode(F.array_distinct(F.coalesce(groups, F.array(group)))))
    turn = F.struct("start", "end", "window", (F.col("own") == F.col("group")).alias("fresh"), "role", "shown")
    whole = rows.groupBy("conv_id", "group").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    system = rows.filter("start = 0 and role = 'system' and own = group").select(
        F.struct("conv_id").alias("of"), F.col("shown").alias("system"))
    whole = whole.withColumn("at", F.struct("conv_id"))
    whole = whole.join(system, whole.at.eqNullSafe(system.of), "left")

    def build(window: Column) -> Column:
        fresh = F.filter("turns", lambda t: t["fresh"] & (t["window"] == window))
        first = fresh[0]["start"]
        before = F.filter("turns", lambda t: (t["end"] <= first) & (t["start"] >= first - history)
                          & (F.col("system").isNull() | (t["start"] > 0)))
        return F.struct(window.alias("window"), fresh.alias("fresh"), before.alias("before"),
                        F.when(first > 0, F.col("system")).alias("system"))

    numbers = F.array_distinct(F.transform(F.filter("turns", lambda t: t["fresh"]), lambda t: t["window"]))
    windows = whole.select("conv_id", F.explode(F.transform(numbers, build)).alias("w")).select("conv_id", "w.*")
    written = [F.array_join(F.transform(name, lambda t: t["shown"]), "") for name in ("before", "fresh")]
    windows = windows.withColumn("context", F.concat(F.coalesce("system", F.lit("")), written[0]))
    return windows.select("conv_id", "window", F.concat("context", written[1]).alias("text"),
                          (F.size("before") + F.col("system").isNotNull().cast("int")).alias("context_turns"),
                          _loss_spans(F.col("fresh"), F.col("context")).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: ``turns`` (role and text of each new turn) and ``targets`` (texts under the mask)."""
    turns = F.split("text", F.lit(END.replace("|", r"\|")))
    new = F.slice(turns, F.col("context_turns") + 1, F.size(turns) - 1 - F.col("context_turns"))

    def parsed(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        return F.struct(unescaped_role(F.substring(role, len(TURN) + 1, 2**31 - 1)).alias("role"),
                        unescaped(F.substr(turn, F.length(role) + 2)).alias("text"))

    targets = F.transform("loss", lambda span: unescaped(
        F.substr(F.col("text"), span["start"] + 1, span["end"] - span["start"])))
    return windows.withColumns({"turns": F.transform(new, parsed), "targets": targets})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Counts and digests per conversation of everything its windows say, each turn once.

    A digest covers a whole conversation, so this check, unlike formatting, holds one conversation's text at a time.
    """
    parts = read_windows(windows).select("conv_id", F.struct(
        "window", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("targets", "").alias("targets")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    said, targets = (F.array_join(F.col("parts")[name], "") for name in ("said", "targets"))

    def total(name: str) -> Column:
        return F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, part: sum_ + part[name])

    return whole.select("conv_id", total("n").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(targets).cast("long").alias("loss_chars"),
                        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"), total("chars").alias("formatted_chars"))
