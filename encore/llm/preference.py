"""Preference formatting: pairs of conversations as one shared prompt and two masked completions.

A chosen and a rejected conversation with the same id form a pair. Their longest common prefix of
turns is rendered once, as the prompt; the turns after it are rendered as the ``chosen`` and the
``rejected`` completion. In a completion, the assistant's words count for the loss, while headers
and other roles are masked.

The result has one row per rendered turn, so that even a conversation of millions of turns never
has to fit into one task: ordered by turn (then role and text), the rows of a pair's part are its
text. Turns are compared by hashes summed up per turn number, without sorting or collecting them.

Turns with a null number come last; several rows with one number are compared as a whole, in any
order. A null role is rendered as ``user`` and a null text as empty. Null ids form a pair of their
own. If two conversations are equal, all is prompt. If only one side has an id, its prompt is
empty. Empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_TURN = (1 << 63) - 1


def format_preferences(chosen: DataFrame, rejected: DataFrame, conv_id: str = "conv_id",
                       turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows conv_id, part (prompt, chosen or rejected), turn, role, rendered, loss_start, loss_end.

    ``loss_start`` and ``loss_end`` bound the trained characters of ``rendered``; both are null
    where everything is masked.
    """
    def side(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.col(f"`{conv_id}`").alias("conv_id"), F.lit(sign).alias("side"),
            F.coalesce(F.col(f"`{turn}`").cast("bigint"), F.lit(LAST_TURN)).alias("turn"),
            F.coalesce(F.col(f"`{role}`"), F.lit("user")).alias("role"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    turns = side(chosen, 1).unionAll(side(rejected, -1))
    # Equal sides cancel out. Hashes are cut to 40 bits so that their sums can't overflow.
    differ = [F.sum(F.col("side") * F.shiftrightunsigned(F.xxhash64("role", "text", F.lit(k)), 24))
              != 0 for k in range(2)]
    per_turn = turns.groupBy("conv_id", "turn").agg(
        (differ[0] | differ[1] | (F.sum("side") != 0)).alias("differs"))
    splits = per_turn.groupBy(F.col("conv_id").alias("pair_id")).agg(
        F.min(F.when(F.col("differs"), F.col("turn"))).alias("first_difference"))
    joined = turns.join(splits, F.col("conv_id").eqNullSafe(F.col("pair_id")))
    in_prompt = F.col("first_difference").isNull() | (F.col("turn") < F.col("first_difference"))
    part = F.when(in_prompt, "prompt").when(F.col("side") == 1, "chosen").otherwise("rejected")
    header = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    trained = ~in_prompt & (F.col("role") == "assistant")
    return (joined.filter((F.col("side") == 1) | ~in_prompt)
            .select("conv_id", part.alias("part"),
                    F.when(F.col("turn") < LAST_TURN, F.col("turn")).alias("turn"), "role",
                    F.concat(header, "text", F.lit("<|end|>\n")).alias("rendered"),
                    F.when(trained, F.char_length(header)).alias("loss_start"),
                    F.when(trained, F.char_length(header) + F.char_length("text")
                           + len("<|end|>")).alias("loss_end")))
