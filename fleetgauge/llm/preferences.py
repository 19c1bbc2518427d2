"""Chat pairs for preference training.

A chosen and a rejected conversation mostly begin alike.  Their longest common
prefix of turns is rendered once, as the prompt; what follows is rendered for
each side, with a mask that trains on assistant answers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _side(turns: DataFrame, name: str) -> DataFrame:
    """Distinct turns of one side, numbered apart where a turn repeats."""
    rows = turns.where("pair_id is not null and turn is not null").select("pair_id", "turn", "role", "text").distinct()
    nth = F.row_number().over(Window.partitionBy("pair_id", "turn").orderBy("role", "text"))
    return rows.select(
        F.col("pair_id").alias(f"{name}_pair"), F.col("turn").alias(f"{name}_turn"), nth.alias(f"{name}_nth"), F.struct("role", "text").alias(name)
    )


def render(turn: Column, opening: str, closing: str) -> tuple[Column, Column]:
    """A turn as text, and where its trained part begins (null: nowhere)."""
    role = F.coalesce(turn["role"], F.lit("unknown"))
    head = F.concat(F.lit(opening), role, F.lit("\n"))
    whole = F.concat(head, F.coalesce(turn["text"], F.lit("")), F.lit(closing))
    return whole, F.when(role == "assistant", F.length(head))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>\n"
) -> DataFrame:
    """Prompt and masked completions of each pair, a row per rendered turn.

    Both inputs hold ``pair_id, turn, role, text``.  Returns ``pair_id, part``
    (``prompt``, ``chosen`` or ``rejected``), ``turn``, ``nth`` (above 1 for
    further rows of one turn), ``text`` and ``train_from``: the character from
    which the turn counts for the loss, null where none does, as throughout
    the prompt.  The parts of a pair, in order of ``turn, nth``, join to its
    texts; no conversation has to fit in one row.

    Exact repeats of a turn count once.  A null text is empty and a null role
    ``unknown``; rows without a pair or turn have no place and are left out.
    Pairs that are equal throughout have a prompt only.
    """
    a, b = _side(chosen, "chosen"), _side(rejected, "rejected")
    keys = [F.col(f"chosen_{k}") == F.col(f"rejected_{k}") for k in ("pair", "turn", "nth")]
    rows = a.join(b, keys, "full").select(
        *(F.coalesce(f"chosen_{k}", f"rejected_{k}").alias(n) for k, n in (("pair", "pair_id"), ("turn", "turn"), ("nth", "nth"))), "chosen", "rejected"
    )
    apart = F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.struct("turn", "nth"))
    splits = rows.groupBy(F.col("pair_id").alias("of")).agg(F.min(apart).alias("split"))
    common = F.col("split").isNull() | (F.struct("turn", "nth") < F.col("split"))

    def part(name: str, side: str) -> Column:
        text, start = render(F.col(side), opening, closing)
        return F.struct(F.lit(name).alias("part"), text.alias("text"), (F.lit(None) if name == "prompt" else start).cast("int").alias("train_from"))

    sides = F.filter(F.array(*(F.when(F.col(s).isNotNull(), part(s, s)) for s in ("chosen", "rejected"))), lambda x: x.isNotNull())
    parts = rows.join(splits, F.col("pair_id") == F.col("of")).withColumn("out", F.explode(F.when(common, F.array(part("prompt", "chosen"))).otherwise(sides)))
    return parts.select("pair_id", "out.part", "turn", "nth", "out.text", "out.train_from")
