"""Chat transcripts from logged turns, one for each conversation that went on.

Chat services often log a conversation anew after every turn. Such snapshots
are prefixes of the longest one and would teach a model the same turns many
times. A rolling hash over the turns identifies every prefix of every
conversation; one whose own hash is a shorter prefix of another is dropped by
an anti-join, and of equal conversations the one with the smallest id stays.

Odd input: turns without ``conv_id`` belong to no conversation and are left
out. Turns stand in the order of ``turn``, null first, then by role and text;
repeated rows count once. A null role reads ``user``, a null text is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, turns`` of each conversation that no other one continues."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    so_far = Window.partitionBy("conv_id").orderBy("pos")
    prefixes = (
        whole.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("pos", "t"))
        .select("conv_id", "n_turns", "pos", F.xxhash64("pos", "t.role", "t.text").alias("hash"))
        .withColumn("hash", F.bit_xor("hash").over(so_far))
        .withColumn("length", F.col("pos") + 1)
    )
    complete = prefixes.where("length = n_turns").groupBy("hash", "length").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("length < n_turns").select("hash", "length").distinct()
    return whole.join(complete.join(continued, ["hash", "length"], "left_anti").select("conv_id"), "conv_id", "left_semi")


def render_chats(conversations: DataFrame, before_role: str = "<|", after_role: str = "|>\n", after_turn: str = "\n") -> DataFrame:
    """Return ``conv_id, n_turns, text``: the turns of ``maximal_conversations`` as one text."""
    one = lambda t: F.concat(F.lit(before_role), t["role"], F.lit(after_role), t["text"], F.lit(after_turn))
    return conversations.select("conv_id", F.size("turns").alias("n_turns"), F.concat_ws("", F.transform("turns", one)).alias("text"))
