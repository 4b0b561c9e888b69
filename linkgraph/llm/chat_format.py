"""Format conversations as training windows of bounded length.

Prefix sums of the turns' words cut a conversation into windows at turn
boundaries.  Each window repeats the system turn and a little history, and its
loss mask covers only assistant texts that no earlier window has trained on.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n``.  ``<|`` inside a text
becomes ``<||``, so no text can imitate a mark, and reading back undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import join_path

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make every ``<|`` of a text harmless."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_windows(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", window_words: int = 1024, history_words: int = 256) -> DataFrame:
    """One row per window: ``conversation, window, formatted, repeated, loss_spans``.

    Turns enter new windows in steps of ``window_words``; a turn belongs to the
    window in whose step it begins, so a longer turn stays whole.  At most
    ``history_words`` before a window's first step are repeated, and the first
    turn too if its role is ``system``.  ``repeated`` counts those turns, which
    stand first.  ``loss_spans`` holds start (from 0) and length, in
    characters of ``formatted``, of the assistant texts that are new.

    Null roles and texts are empty.  Turns without a number come last; turns
    with equal numbers follow their role and text, and repeated rows are turns
    of their own.  Rows without a conversation id form one conversation.
    """
    if history_words >= window_words:
        raise ValueError("history_words must be below window_words")
    said = F.coalesce(text, F.lit(""))
    by_turn = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), said.alias("text"),
                        F.regexp_count(said, F.lit(r"\S+")).cast("long").alias("words"))
    rows = (rows.withColumn("at", F.row_number().over(by_turn))
            .withColumn("before", F.sum("words").over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
            .withColumn("own", F.floor(F.col("before") / window_words)))
    last = F.max("own").over(Window.partitionBy("conversation"))
    until = F.when((F.col("at") == 1) & (F.col("role") == "system"), last).otherwise(
        F.least(last, F.floor((F.col("before") + history_words) / window_words)))
    placed = rows.withColumn("until", until).withColumn("window", F.explode(F.sequence("own", "until")))
    lead = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    pieces = placed.select("conversation", "window", "at", (F.col("window") > F.col("own")).alias("again"),
                           (F.col("role") == "assistant").alias("learn"), F.length(lead).alias("lead"),
                           F.length(escape(F.col("text"))).alias("size"),
                           F.concat(lead, escape(F.col("text")), F.lit(END)).alias("piece"))
    upto = Window.partitionBy("conversation", "window").orderBy("at")
    pieces = pieces.withColumn("start", F.sum(F.length("piece").cast("long")).over(upto) - F.length("piece") + F.col("lead"))
    parts = F.array_sort(F.collect_list(F.struct("at", "piece", "again", "learn", "start", "size")))
    windows = pieces.groupBy("conversation", "window").agg(parts.alias("parts"), F.min("again").alias("old"))
    new = F.filter("parts", lambda p: p["learn"] & ~p["again"])
    return windows.where("not old").select(
        F.col("conversation").alias(conversation), "window",
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: p["again"])).alias("repeated"),
        F.transform(new, lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"))).alias("loss_spans"))


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows: ``conversation, turns, loss_text, formatted_chars``.

    ``turns`` holds role and text of each turn once, in order; ``loss_text``
    joins all text under the loss masks.
    """
    pieces = F.split("formatted", F.lit(r"<\|im_end\|>\n"))
    new = F.slice(pieces, F.col("repeated") + 1, F.greatest(F.size(pieces) - F.col("repeated") - 1, F.lit(0)))
    turn = F.transform(new, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["size"].cast("int")))), "")
    read = windows.select(conversation, F.struct("window", turn.alias("turns"), masked.alias("loss")).alias("part"),
                          F.length("formatted").cast("long").alias("chars"))
    grouped = read.groupBy(conversation).agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                             F.sum("chars").alias("formatted_chars"))
    return grouped.select(conversation, F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
                          F.array_join(F.transform("parts", lambda p: p["loss"]), "").alias("loss_text"),
                          "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, from what is read back, their turns and trained texts."""
    read = read_windows(format_windows(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")
