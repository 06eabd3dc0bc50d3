"""Preference pairs as prompt and masked completions.

A pair holds two conversations, the chosen one and the rejected one.  The turns
in which both agree from the start are rendered once as the prompt; what follows
on either side is a completion.  With each completion come the character ranges
to train on: the assistant's words and their end marks, nothing else.

Turns render as ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break.  A ``<|`` inside a text gets a space, so that a text can't fake a turn.

Defined results: a missing role renders as ``unknown`` and a missing text as
empty; a missing conversation has no turns.  Equal conversations give the whole
text as the prompt and empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns as an array of (role, text), repeated turns once."""
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t))), "")


def _trained(turns: Column) -> Column:
    """Character ranges (start, end) of the assistant's words in the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Format ``pairs`` (pair_id, chosen, rejected), conversations as arrays of (role, text).

    Returns pair_id, n_prompt_turns, prompt, chosen, rejected and the ranges to
    train on, chosen_train and rejected_train.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select("pair_id", F.coalesce("chosen", empty).alias("c"), F.coalesce("rejected", empty).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    shared = both.withColumn("n", F.when(differs > 0, differs - 1).otherwise(F.size("c")))
    rest = shared.select("pair_id", "n", F.slice("c", F.lit(1), F.col("n")).alias("p"), *(
        F.slice(side, F.col("n") + 1, F.size(side)).alias(side) for side in ("c", "r")))
    return rest.select("pair_id", F.col("n").alias("n_prompt_turns"), _rendered(F.col("p")).alias("prompt"),
                       _rendered(F.col("c")).alias("chosen"), _rendered(F.col("r")).alias("rejected"),
                       _trained(F.col("c")).alias("chosen_train"), _trained(F.col("r")).alias("rejected_train"))
