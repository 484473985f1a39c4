"""Chat training texts from every participant's point of view.

A conversation is rendered once per participant: that speaker's turns become
the assistant's, which are trained on, and all others become named users.
System turns stay system turns and speak for nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.session import read_table

PART_TURNS = 512
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"

_RENDERED = f"""transform(turns, t -> named_struct(
    'head', concat('{_OPEN}', case when t.speaker = 'system' then 'system'
                                   when t.speaker = perspective then 'assistant'
                                   else concat('user name=', t.name) end, '\\n'),
    'body', concat(t.text, '{_CLOSE}'),
    'trained', t.speaker = perspective))"""

_SPANS = """aggregate(segments,
    named_struct('at', 0L, 'spans', cast(array() as array<struct<start bigint, end bigint>>)),
    (state, s) -> named_struct(
        'at', state.at + length(s.head) + length(s.body) + 1,
        'spans', if(s.trained, concat(state.spans, array(named_struct(
            'start', state.at + length(s.head), 'end', state.at + length(s.head) + length(s.body)))), state.spans)),
    state -> state.spans)"""


def _harmless(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part of the conversation.

    Needs conv_id, turn, role and text.  Columns: conv_id, perspective, part,
    n_turns, text, and trained_spans, the character ranges [start, end) of
    ``text`` that the loss covers.  Conversations longer than ``part_turns``
    turn numbers come in several parts, whose texts join up in order, so no
    row grows without limit; turns without a number form the last part.
    Turns that share a number are ordered by speaker and text, and repeated
    rows stay.  A null role speaks as ``unknown``, a null text is empty, and
    ``<|`` in a text or name is broken up so that it can't pose as a marker;
    neither can a line break in a name, which becomes a space.  A
    conversation with system turns alone has no participant and no row.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    said = turns.select(
        "conv_id", F.floor(F.coalesce(F.col("turn") / part_turns, F.lit(2.0 ** 53))).alias("part"),
        F.struct("turn", speaker.alias("speaker"), _harmless(F.coalesce("text", F.lit(""))).alias("text"),
                 F.regexp_replace(_harmless(speaker), r"\s+", " ").alias("name")).alias("turn"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    people = (said.where(F.col("turn.speaker") != "system")
              .groupBy(F.col("conv_id").alias("of"), F.col("turn.speaker").alias("perspective")).agg(F.lit(1).alias("_one")))
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    rendered = views.select("conv_id", "perspective", "part", F.size("turns").alias("n_turns"),
                            F.expr(_RENDERED).alias("segments"))
    lines = F.transform("segments", lambda s: F.concat(s["head"], s["body"], F.lit("\n")))
    return rendered.select("conv_id", "perspective", "part", "n_turns", F.array_join(lines, "").alias("text"),
                           F.expr(_SPANS).alias("trained_spans"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, rendered for each of their participants."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
