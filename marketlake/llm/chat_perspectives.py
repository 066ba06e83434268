"""Render every dialogue once from the perspective of each participant.

The chosen speaker becomes the assistant, all others named users, and a mask
marks the characters that a model should learn to write. A dialogue with p
speakers gives p records, built from built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT, USER = "assistant\n", "user\n"


def written_name(role: str) -> Column:
    """A role as it stands in a header: on one line, without marks, and different for different roles."""
    name = F.col(role)
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("<|", "<\\|")):
        name = F.replace(name, F.lit(plain), F.lit(escaped))
    return name


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One record per conversation and participant, from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, perspective (the role rendered as assistant), n_turns, text
    and loss_spans: [start, end) ranges of characters of ``text`` that hold what
    the assistant says, its end mark included. Turns are ordered by turn, then
    role and text; turns repeated in full count once. Another speaker's header
    reads ``user name=<role>``; line breaks, backslashes and marks in a role are
    escaped there. Roles are told apart exactly as written. A null text is an empty
    turn. A null role, or one of white space only, is an unnamed user and has no
    perspective of its own; a conversation without named speakers gives no record.
    Marks of this format inside a text are split by a space, so they can't open or
    close a turn.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    speaker = F.when(F.col("role").rlike(r"\S"), F.col("role"))
    as_user = F.coalesce(F.concat(F.lit("user name="), written_name("speaker"), F.lit("\n")), F.lit(USER))
    rows = turns.select("conv_id", "turn", speaker.alias("speaker"), said.alias("said")).distinct()
    rows = rows.withColumns({"header": as_user, "body": F.concat("said", F.lit(TURN_END))})
    # Where each turn begins if all speakers are users. An own turn's header is shorter
    # or longer by the same number of characters each time, so earlier ones are counted.
    order = Window.partitionBy("conv_id").orderBy("turn", "speaker", "said")
    length = F.length("header") + F.length("body") + len(TURN_START)
    own_before = F.row_number().over(Window.partitionBy("conv_id", "speaker").orderBy("turn", "said")) - 1
    start = F.sum(length).over(order) - length + own_before * (len(ASSISTANT) - F.length("header")) + len(TURN_START + ASSISTANT)
    rows = rows.withColumn("start", start).withColumn("end", F.col("start") + F.length("body"))
    turn = F.struct("turn", "speaker", "said", "header", "body", F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    dialogue = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rotated = dialogue.select("*", F.explode(F.array_distinct(F.filter("turns.speaker", lambda s: s.isNotNull()))).alias("perspective"))

    def own(t: Column) -> Column:
        return t["speaker"].eqNullSafe(F.col("perspective"))

    rendered = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), F.when(own(t), ASSISTANT).otherwise(t["header"]), t["body"]))
    return rotated.select(
        "conv_id",
        "perspective",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.transform(F.filter("turns", own), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )
