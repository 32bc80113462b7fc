"""Chat transcripts from cumulative logs, one text for each whole conversation.

Chat services often log a conversation anew after every turn, so most logged
conversations are the beginning of a longer one. A rolling hash over the turns
gives every beginning of a conversation a key; a conversation whose full key is
the key of a longer one's beginning is dropped by an anti-join, and of equal
conversations one stays. Only hashes are compared; texts are read again for the
conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"
MARK, BROKEN_MARK = "<|im_", "<| im_"  # how both begin


def _turns(logs: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    number = F.coalesce(F.col(turn).cast("long"), F.lit(-1))
    return logs.select(F.col(conversation).alias("conv_id"), number.alias("turn"), F.floor(number / PART_TURNS).alias("part"),
                       F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text")) \
        .where("conv_id is not null")


def prefix_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, length, key_a, key_b, turns): a 128-bit key for the first ``length`` turns of a conversation.

    The running hashes are taken within parts of a conversation and continued
    from the totals of the parts before, so a very long conversation is spread
    over many tasks.
    """
    part = Window.partitionBy("conv_id", "part")
    within = part.orderBy("turn", "said", "said_too").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    said = turns.select("conv_id", "part", "turn", F.xxhash64("role", F.lit("|"), "text").alias("said"),
                        F.xxhash64(F.lit("too"), "text", F.lit("|"), "role").alias("said_too")).distinct()
    counts = said.groupBy("conv_id", "part").agg(F.count("*").alias("own"))
    counts = counts.withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0))) \
        .withColumn("turns", F.sum("own").over(Window.partitionBy("conv_id")))
    placed = said.withColumn("at", F.row_number().over(part.orderBy("turn", "said", "said_too"))) \
        .join(counts.select("conv_id", "part", "before", "turns"), ["conv_id", "part"]) \
        .withColumn("length", F.col("before") + F.col("at"))
    hashes = placed.select("*", F.xxhash64("length", "said").alias("a"), F.xxhash64("length", "said_too").alias("b"))
    totals = hashes.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    totals = totals.select("conv_id", "part", *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}_before")
                                               for x in ("a", "b")])
    rolled: list[Column] = [F.bit_xor(x).over(within).bitwiseXOR(F.col(f"{x}_before")).alias(f"key_{x}") for x in ("a", "b")]
    return hashes.join(totals, ["conv_id", "part"]).select("conv_id", "length", "turns", *rolled)


def maximal_conversations(keys: DataFrame) -> DataFrame:
    """(conv_id, turns): one conversation of each text that is not the beginning of a longer one."""
    key = ["length", "key_a", "key_b"]
    whole = keys.where("length = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = keys.where("length < turns").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id", F.col("length").alias("turns"))


def render_conversations(logs: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Render the maximal conversations of a log in the ChatML layout.

    Returns (conv_id, turns, text), one row a conversation. Turns go by number; rows
    with equal numbers by role and text; repeated rows count once. A NULL number
    comes first, a NULL role is ``unknown`` and a NULL text is empty. Of equal
    conversations the smallest id stays. Rows without a conversation id are left
    out; an empty log gives no rows. Layout marks inside a role or a text are broken
    up, so nothing that was said can pass for a turn.
    """
    turns = _turns(logs, conversation, turn, role, text).withColumns(
        {"role": F.coalesce("role", F.lit("unknown")), "text": F.coalesce("text", F.lit(""))})
    kept = maximal_conversations(prefix_keys(turns))
    harmless = lambda column: F.replace(column, F.lit(MARK), F.lit(BROKEN_MARK))
    rendered = F.concat(F.lit(START), harmless(F.col("role")), F.lit("\n"), harmless(F.col("text")), F.lit(f"{END}\n")).alias("said")
    said = F.array_sort(F.collect_set(F.struct("turn", "role", "text", rendered)))
    return turns.join(kept, "conv_id").groupBy("conv_id", "turns").agg(said.alias("said")) \
        .select("conv_id", "turns", F.array_join("said.said", "").alias("text"))
