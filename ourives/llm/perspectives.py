"""Dialogues seen through the eyes of each participant.

For every speaker of a conversation, that speaker's messages become the assistant's, to be
learned, and all others are named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OWN, _SYSTEM, _END = "<|assistant|>\n", "<|system|>\n", "<|end|>\n"


def _user(role: Column) -> Column:
    return F.when(role == "", "<|user|>\n").otherwise(F.concat(F.lit("<|user:"), role, F.lit("|>\n")))


def render_perspectives(messages: DataFrame, part_messages: int | None = None, system_role: str = "system") -> DataFrame:
    """Render ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) once for each of its speakers.

    Returns ``conv_id``, ``speaker``, ``part``, ``messages`` (their number), ``text`` and ``learn``: spans
    ``(start, length)`` in characters of ``text`` that are the speaker's own words with the end mark.

    Dialogues stay whole (part 0) unless ``part_messages`` is given: they are then cut after every so many
    messages, each part begins with all system messages, and speakers get the parts in which they
    speak. Give it where a single dialogue can be too long for one row.

    System messages are shown to all and never learned, nor do they make a speaker. Messages
    without a role come from a user without a name. Null texts are empty; null turns
    come first, equal turns in the order of role and text. A repeated row counts once. A conversation without
    speakers gives nothing.
    """
    said = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    is_system = F.col("role") == system_role
    if part_messages:
        order = Window.partitionBy("conv_id", is_system).orderBy("turn", "role", "text")
        said = said.withColumn("part", F.floor((F.row_number().over(order) - 1) / part_messages))
        parts = said.where(~is_system).select("conv_id", "part").distinct()
        shared = said.where(is_system).drop("part").alias("s").join(parts.alias("p"), F.expr("s.conv_id <=> p.conv_id")).select("s.*", "part")
        said = said.where(~is_system).unionByName(shared)
    else:
        said = said.withColumn("part", F.lit(0).cast("long"))

    # where each message begins if nobody is the assistant; a speaker's own earlier ones then shift it
    head = F.when(is_system, _SYSTEM).otherwise(_user(F.col("role")))
    order = Window.partitionBy("conv_id", "part").orderBy(*[~is_system] * bool(part_messages), "turn", "role", "text")
    placed = said.withColumns({"head": head, "body": F.concat("text", F.lit(_END))})
    placed = placed.withColumns({
        "place": F.row_number().over(order),
        "at": F.sum(F.length("head") + F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("head") - F.length("body")})
    talks = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "role", "head", "body", "at"))).alias("said"))
    speakers = F.array_distinct(F.transform(F.filter("said", lambda m: ~m["role"].isin("", system_role)), lambda m: m["role"]))
    seen = talks.select("*", F.explode(speakers).alias("speaker"))
    shift = F.lit(len(_OWN)) - F.length(_user(F.col("speaker")))
    learn = F.transform(F.filter("said", lambda m: m["role"] == F.col("speaker")), lambda m, k: F.struct(
        (m["at"] + k * shift + len(_OWN)).cast("int").alias("start"), F.length(m["body"]).alias("length")))
    text = F.array_join(F.transform("said", lambda m: F.concat(F.when(m["role"] == F.col("speaker"), _OWN).otherwise(m["head"]), m["body"])), "")
    return seen.select("conv_id", "speaker", "part", F.size("said").alias("messages"), text.alias("text"), learn.alias("learn"))
