"""Chat formatting: conversations cut into training windows with a loss mask.

Every turn is written as ``<s>role`` + newline + text + ``</s>``.  Running sums of turn tokens place each turn in
a window, so windows start and end between turns.  A window repeats the conversation's system turn and the last
turns before it, up to a limit; only the assistant turns that are new in a window are under its loss mask, so each
is learned once.  Control strings inside a text are escaped and can be restored exactly.

Only DataFrame functions are used.  Turns are shuffled once, by conversation; sorting and running sums spill to disk,
and nothing larger than one window is gathered into a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What stands for a control string or backslash inside a turn.
ESCAPES = {"\\": "\\-", OPEN: "\\(", CLOSE: "\\)"}
#: A line feed ends the role, so one within a role is escaped as well.
ROLE_ESCAPES = ESCAPES | {"\n": "\\n"}
#: Tokens counted for the marks and the role of a turn.
TURN_OVERHEAD = 4


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for control, mark in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(mark))
    return text


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """Undo ``escape``: the backslash's own mark comes last, so no restored backslash is read as a mark."""
    for control, mark in reversed(escapes.items()):
        text = F.replace(text, F.lit(mark), F.lit(control))
    return text


def count_tokens(text: Column) -> Column:
    """Tokens of a text, estimated as its runs of letters or digits and its single other characters."""
    return F.regexp_count(text, F.lit("[\\p{L}\\p{N}]+|[^\\p{L}\\p{N}\\s]"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256,
                 tokens: Callable[[Column], Column] = count_tokens) -> DataFrame:
    """Training windows of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    Returns ``conv_id, window`` (increasing), ``n_repeated`` (turns at the front seen in an earlier window),
    ``formatted`` and ``loss``, an array of ``start`` (from 0) and ``length`` in characters of ``formatted``.

    A window holds at most ``budget`` tokens, of which up to ``history`` repeat earlier turns.  A turn that exceeds
    half of what the system turn and the history leave gets a window of its own; it is kept whole, however long.  The first turn is the
    system turn if its role is ``system``.  NULL texts and roles count as empty, a NULL ``conv_id`` is a conversation,
    turns with equal numbers are ordered by role and text, and repeated rows stay repeated turns.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    t = t.withColumn("cost", (tokens(F.col("text")) + TURN_OVERHEAD).cast("long"))
    t = t.withColumn("pos", F.row_number().over(by_turn))
    t = t.withColumn("is_system", (F.col("pos") == 1) & (F.col("role") == "system"))
    t = t.withColumns({
        "system_cost": F.coalesce(F.max(F.when(F.col("is_system"), F.col("cost"))).over(so_far), F.lit(0)),
        "system_piece": F.max(F.when(F.col("is_system"), _piece())).over(so_far),
        "start": F.sum(F.when(~F.col("is_system"), F.col("cost")).otherwise(0)).over(so_far) - F.col("cost"),
    })
    room = F.greatest(F.lit(budget - history) - F.col("system_cost"), F.lit(1))
    # A window takes the turns that start within its stretch of tokens, which leaves room for the longest of them to end.
    # Turns of over half the room would make all stretches short, so each stands alone.
    t = t.withColumn("large", ~F.col("is_system") & (2 * F.col("cost") > room))
    longest = F.max(F.when(~F.col("is_system") & ~F.col("large"), F.col("cost"))).over(Window.partitionBy("conv_id"))
    stretch = F.floor(F.col("start") / F.greatest(room - F.coalesce(longest, F.lit(0)), F.lit(1)))
    t = t.withColumn("place", F.when(~F.col("is_system"), F.struct(
        F.count_if("large").over(so_far).alias("after"), F.when(~F.col("large"), stretch).alias("stretch"))))
    t = t.withColumn("opens", F.col("place").isNotNull() & ~F.col("place").eqNullSafe(F.lag("place").over(by_turn)))
    t = t.withColumn("window", F.when(~F.col("is_system"), F.count_if("opens").over(so_far)))
    following = Window.partitionBy("conv_id").orderBy("start").rangeBetween(1, history)
    t = t.withColumn("later", F.collect_list(F.when(F.col("opens"), F.col("window"))).over(following))
    alone = F.count("*").over(Window.partitionBy("conv_id")) == 1
    t = t.withColumn("alone", alone).where(~F.col("is_system") | F.col("alone"))
    seen = F.concat(F.array(F.struct(F.coalesce("window", F.lit(0)).alias("window"), F.lit(False).alias("repeated"))),
                    F.transform("later", lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated"))))
    placed = t.select("conv_id", "pos", "role", "text", "system_piece", "is_system", F.inline(seen))
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    windows = placed.groupBy("conv_id", "window").agg(
        F.max(F.when(~F.col("is_system"), F.col("system_piece"))).alias("system_piece"),
        F.count_if("repeated").cast("int").alias("history"),
        F.sort_array(F.collect_list(F.struct(
            "pos", _piece().alias("piece"), F.when(target, F.length(escape(F.col("text")))).alias("target")))).alias("turns"))
    first = F.min("window").over(Window.partitionBy("conv_id")) == F.col("window")
    head = F.coalesce("system_piece", F.lit(""))
    spans = F.aggregate(
        "turns", F.struct(F.length(head).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["piece"])).alias("at"),
            F.when(x["target"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(x["piece"]) - len(CLOSE) - x["target"]).alias("start"),
                x["target"].alias("length"))))).alias("spans")),
        lambda s: s["spans"])
    return windows.select(
        "conv_id", "window",
        (F.col("history") + (F.col("system_piece").isNotNull() & ~first).cast("int")).alias("n_repeated"),
        F.concat(head, F.array_join(F.transform("turns", lambda x: x["piece"]), "")).alias("formatted"),
        spans.alias("loss"))


def _piece() -> Column:
    return F.concat(F.lit(OPEN), escape(F.col("role"), ROLE_ESCAPES), F.lit("\n"), escape(F.col("text")), F.lit(CLOSE))


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse windows back: per window the new ``turns`` (``role, text``) and the text under the mask, ``learned``."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(OPEN) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"),
                        unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    pieces = F.split("formatted", CLOSE)
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.length("formatted").alias("n_chars"),
                          F.transform(new, turn).alias("turns"), F.array_join(learned, "").alias("learned"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns and learned text as digests, and sizes.

    A digest covers a whole conversation, so this report, unlike ``chat_windows``, joins one conversation's text in a row.
    """
    w = read_windows(windows).select(
        "conv_id", "n_chars", F.size("turns").alias("n"), F.struct("window", F.array_join(F.transform(
            "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"),
            "learned").alias("part"))
    c = w.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
                                 F.sort_array(F.collect_list("part")).alias("parts"))
    learned = F.array_join(F.transform("parts", lambda p: p["learned"]), "")
    everything = F.array_join(F.transform("parts", lambda p: p["all"]), "")
    return c.select("conv_id", F.col("n_turns").cast("long"), F.sha2(everything, 256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long"))
