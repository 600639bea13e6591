"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one window. The system turn is repeated in front of every
window, and so are the last turns before it, as far as they fit. Only new
assistant turns are targets of the loss, so each is learned from once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters that control strings are made of, and what stands for them inside texts. The backslash comes first.
ESCAPES = [("\\", "\\e"), ("<", "\\l"), ("[", "\\b"), ("|", "\\p")]
END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """A text in which no control string of any common chat template can stand."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), escaped(role), F.lit("|>\n"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 2) -> DataFrame:
    """Training windows over conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. New turns take up to half the ``budget`` of tokens, or what the
    system turn leaves of it if that is less. Up to ``history`` earlier turns take
    what is left then, but a quarter at most. A turn that is long for new turns
    stands alone and is never cut, so a window goes over the budget only if its
    system turn and one new turn do so alone. Tokens are counted as words and
    punctuation marks.

    Returns one row per window: ``conv_id``, ``first_turn`` (place of its first
    new turn, from 1), ``n_tokens``, ``text``, ``new_from`` (character at which
    the new turns begin) and ``loss`` (spans of characters that are targets).

    Each turn is new in exactly one window. Null texts and roles count as empty.
    Turns with equal numbers are taken in the order of role and text, repeated
    rows are turns of their own, and rows without ``conv_id`` form one
    conversation. An empty table gives an empty result.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 4)
    rows = rows.withColumn("piece", F.struct(F.row_number().over(order).alias("place"), "role", "text", "tokens"))
    quarter = budget // 4
    rows = rows.withColumn("head", F.first("piece").over(order))
    system_tokens = F.when(F.col("head.role") == "system", F.col("head.tokens")).otherwise(0)
    # A span has less than twice as many tokens as a part of the prefix sums.
    room = F.greatest(F.least(F.lit(quarter), F.floor((budget - system_tokens) / 2)), F.lit(1))
    long = (F.col("tokens") > room).cast("int")
    rows = rows.select(
        "conv_id",
        "piece",
        "head",
        F.array(*[F.lag("piece", k).over(order) for k in range(1, history + 1)]).alias("earlier"),
        # A new span begins where the prefix sum enters the next part, and around long turns.
        F.floor(F.coalesce(F.sum("tokens").over(before), F.lit(0)) / room).alias("part"),
        (F.sum(long).over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce(F.sum(long).over(before), F.lit(0))).alias("around"),
    )
    windows = rows.groupBy("conv_id", "part", "around").agg(
        F.array_sort(F.collect_list("piece")).alias("new"), F.min_by(F.struct("head", "earlier"), "piece.place").alias("old")
    )
    system = F.when((F.col("old.head.role") == "system") & (F.col("new")[0]["place"] > 1), F.array("old.head")).otherwise(F.slice("new", 1, 0))
    own_head = F.col("old.head.role") == "system"
    taken = F.aggregate(F.concat(system, "new"), F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    left = F.least(F.lit(quarter), budget - taken)
    fits = F.aggregate(
        F.filter("old.earlier", lambda t: t.isNotNull() & ~(own_head & (t["place"] == 1))),
        F.struct(F.lit(0).cast("long").alias("tokens"), F.slice("new", 1, 0).alias("kept")),
        lambda s, t: F.struct(
            (s["tokens"] + t["tokens"]).alias("tokens"),
            F.when(s["tokens"] + t["tokens"] <= left, F.concat(F.array(t), s["kept"])).otherwise(s["kept"]).alias("kept"),
        ),
        lambda s: s["kept"],
    )
    shown = windows.select("conv_id", "new", F.concat(system, fits).alias("old"))
    spans = "array<struct<start:int,end:int>>"

    def add(s: Column, t: Column) -> Column:
        head, body = _header(t["role"]), escaped(t["text"])
        start = F.length(s["text"]) + F.length(head)
        target = F.array(F.struct(start.alias("start"), (start + F.length(body)).alias("end")))
        is_target = (t["role"] == "assistant") & (t["place"] >= F.col("new")[0]["place"])
        return F.struct(
            F.concat(s["text"], head, body, F.lit(END)).alias("text"),
            F.when(is_target, F.concat(s["loss"], target)).otherwise(s["loss"]).cast(spans).alias("loss"),
        )

    written = F.aggregate(F.concat("old", "new"), F.struct(F.lit("").alias("text"), F.expr(f"CAST(array() AS {spans})").alias("loss")), add)
    repeated = F.aggregate("old", F.lit(0), lambda n, t: n + F.length(_header(t["role"])) + F.length(escaped(t["text"])) + len(END))
    return shown.select(
        "conv_id",
        F.col("new")[0]["place"].alias("first_turn"),
        F.aggregate(F.concat("old", "new"), F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        repeated.alias("new_from"),
        written.alias("written"),
    ).select("conv_id", "first_turn", "n_tokens", "written.text", "new_from", "written.loss")


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold, by conversation: ``turns`` (role and text), ``learned`` (all target text) and ``chars``."""
    loss = F.transform("loss", lambda s: unescaped(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    new = F.filter(F.split(F.expr("substring(text, new_from + 1)"), r"<\|end\|>\n"), lambda t: t != "")
    turns = F.transform(F.transform(new, lambda t: F.split(t, r"\|>\n", 2)), lambda t: F.struct(unescaped(F.substring(t[0], 3, 1 << 30)).alias("role"), unescaped(t[1]).alias("text")))
    parts = windows.select("conv_id", F.length("text").alias("chars"), F.struct("first_turn", turns.alias("turns"), F.array_join(loss, "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("chars"))
    return whole.select("conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.learned", "").alias("learned"), "chars")
