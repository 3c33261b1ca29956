"""Links replies to the messages they quote and orders conversations by reply.

Quote markers at the start of a line give its level.  Each quoted line is
normalised, hashed and led back to the latest message before it that wrote it
itself in the same conversation; a reply answers the latest message it quotes at the lowest
level.  The quotes are then dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.operators.ordered import with_latest, with_running_sum
from partsflow.session import stored

MARKS = r"^(?:[ \t]{0,3}>)+"
# Quoted lines, with the line before them that says who wrote them.
QUOTED = r"(?md)^(?:On [^\n]{1,200} wrote:[ \t]*\n(?=[ \t]{0,3}>))?(?:[ \t]{0,3}>)+[^\n]*(?:\n|\z)"


def without_quotes(text: Column) -> Column:
    """The text without quoted lines and without blanks around it."""
    return F.regexp_replace(F.regexp_replace(text, QUOTED, ""), r"^\s+|\s+\z", "")


def _lines(messages: DataFrame) -> DataFrame:
    """conv_id, turn, level (0: own words) and hash of each line with words."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", MARKS, "")), r"[^\p{L}\p{M}\p{N}]+", " "))
    return lines.select("conv_id", "turn", F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 0), "[^>]", "")).alias("level"),
                        words.alias("words")).where("words <> ''").select("conv_id", "turn", "level", F.xxhash64("words").alias("hash"))


def _led_back(links: DataFrame) -> DataFrame:
    """Adds ``thread`` and ``depth`` to conv_id, turn and reply_to.

    Turns that each answer the one before form a run, which is followed from
    its first turn by counting, so only the runs' first turns are led back.
    """
    starts = F.when(F.col("reply_to") == F.col("turn") - 1, 0).otherwise(1)
    turns = stored(with_running_sum(links.withColumn("starts", starts), ["conv_id"], ["turn"], "starts", "run"), "reply-runs")
    heads = turns.where("starts = 1").select("conv_id", "run", F.col("turn").alias("head"), "reply_to")
    answered = turns.select("conv_id", F.col("turn").alias("reply_to"), F.col("run").alias("up")).join(
        heads.select("conv_id", F.col("run").alias("up"), F.col("head").alias("up_head")), ["conv_id", "up"])
    paths = stored(heads.join(answered, ["conv_id", "reply_to"], "left").select(
        "conv_id", "run", "head", F.coalesce("up", "run").alias("up"), F.coalesce("up_head", "head").alias("thread"),
        F.coalesce(F.col("reply_to") - F.col("up_head") + 1, F.lit(0)).alias("depth"), F.col("up").isNull().alias("done")), "reply-paths")

    # Every round doubles the stretch of replies that a run has been led back over.
    while paths.where("not done").limit(1).count():
        above = paths.select("conv_id", F.col("run").alias("up"), F.col("up").alias("higher"), F.col("thread").alias("first"),
                             F.col("depth").alias("more"), F.col("done").alias("ended"))
        paths = stored(paths.where("not done").join(above, ["conv_id", "up"]).select(
            "conv_id", "run", "head", F.col("higher").alias("up"), F.col("first").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")).unionByName(paths.where("done")), "reply-paths")
    return turns.join(paths.select("conv_id", "run", "head", "thread", F.col("depth").alias("above")), ["conv_id", "run"]).select(
        "conv_id", "turn", "reply_to", "thread", (F.col("above") + F.col("turn") - F.col("head")).cast("int").alias("depth"))


def reply_ordered(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text without quotes, ``reply_to``, ``thread`` (the
    turn that the replies lead back to) and ``depth`` (replies from there).

    Sorted by conv_id, thread, depth and turn, each message follows the one it
    answers.  A message that quotes nothing known answers the turn before it,
    if there is one.  Repeated rows stay and get the same links; rows without
    conv_id or turn start a thread; a null text stays null.
    """
    lines = _lines(messages).where("conv_id is not null and turn is not null").distinct()
    # Within a turn its own words come last, so that no message quotes itself.
    lines = lines.select("conv_id", "hash", "turn", (-F.col("level")).alias("rank"), F.when(F.col("level") == 0, F.col("turn")).alias("source"))
    quoted = with_latest(lines, ["conv_id", "hash"], ["turn", "rank"], ["source"]).where("rank < 0 and source is not null").groupBy("conv_id", "turn").agg(
        F.max(F.struct("rank", "source")).getField("source").alias("quoted"))
    turns = messages.select("conv_id", "turn").where("conv_id is not null and turn is not null").distinct()
    before = turns.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("turn").alias("before"))
    links = stored(turns.join(quoted, ["conv_id", "turn"], "left").join(before, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", F.coalesce("quoted", "before").alias("reply_to")), "reply-links")

    known = _led_back(links)
    return messages.select("conv_id", "turn", "role", without_quotes(F.col("text")).alias("text")).join(known, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
