"""Chat formatting by prefix-target expansion, in built-in functions.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Wherever a role or a text holds
``<``, any backslashes and then ``|``, one more backslash goes between them. No control string can
thus be forged, all other text stays as it is, and the escape can be undone.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.expressions import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Stands for a line break inside a role, where a real one would end the header.
ROLE_SEPARATOR = "<|newline|>"
EXAMPLES_PER_TASK = 32


def expand_replies(
    turns: DataFrame, trained_role: str = "assistant", *, keep_unanswered: bool = False
) -> DataFrame:
    """Make one training example of every reply, with all turns before it as context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``n_turns`` (in this example), its ``text``, the only trainable span as
    ``loss_start`` (code points before it) and ``loss_length``, and ``is_last`` if it ends the
    conversation. With ``keep_unanswered``, turns after the last reply are kept in one more example,
    whose span is null.

    A null role or text counts as empty, and null ids form one conversation. Turns are ordered by
    ``turn``, nulls last, then by role and text; a repeated row is a turn of its own. An empty table
    gives no rows. Nothing is truncated, so a conversation has to fit in one string, as its last
    example does. Its examples grow with the square of its turns, so those of a long conversation
    are made by many tasks.
    """
    transcripts = _build_transcripts(turns, trained_role, keep_unanswered)
    count = F.size("targets")
    firsts = F.explode(F.sequence(F.lit(1), count, F.lit(EXAMPLES_PER_TASK)))
    shares_of_long = (
        transcripts.filter(count > EXAMPLES_PER_TASK)
        .withColumn("first", firsts)
        .withColumn("targets", F.slice("targets", "first", EXAMPLES_PER_TASK))
        .repartition("conv_id", "first")
        .drop("first")
    )
    work = transcripts.filter(count <= EXAMPLES_PER_TASK).unionByName(shares_of_long)
    return work.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.substring("transcript", 1, F.col("end")).alias("text"),
        "loss_start",
        "loss_length",
        "is_last",
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example, as they were before."""

    def parse(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        name = F.substr(header, F.lit(len(TURN_START) + 1))
        role = F.replace(name, F.lit(ROLE_SEPARATOR), F.lit("\n"))
        text = F.substr(turn, F.length(header) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse
    )


def trainable_text() -> Column:
    """The text under an example's loss mask, as it was before; null if it has no mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, "loss_length"))


def escape(text: Column) -> Column:
    """A text in which ``<|``, the opening of every control string, cannot occur."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _build_transcripts(
    turns: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Each conversation written out once, with the ``targets`` at which its examples end."""
    role, text = F.col("role"), F.col("text")
    cleaned = turns.select(
        "conv_id",
        "turn",
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    )
    header = F.replace(escape(role), F.lit("\n"), F.lit(ROLE_SEPARATOR))
    written = F.concat(
        F.lit(TURN_START), header, F.lit("\n"), F.col("body"), F.lit(TURN_END)
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        cleaned.repartition("conv_id")
        .withColumn("body", escape(text))
        .withColumn("written", written)
        .withColumn("loss_length", F.when(role == trained_role, F.length("body")))
        .withColumn("n_turns", F.row_number().over(in_order))
        .withColumn("end", F.sum(F.length("written")).over(so_far).cast("int"))
        .withColumn("is_last", F.lead(role).over(in_order).isNull())
    )
    loss_start = (F.col("end") - len(TURN_END) - F.col("loss_length")).alias(
        "loss_start"
    )
    is_target = (role == trained_role) | (F.col("is_last") & F.lit(keep_unanswered))
    target = F.when(
        is_target, F.struct("n_turns", "end", loss_start, "loss_length", "is_last")
    )
    all_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))
    return placed.groupBy("conv_id").agg(
        F.concat_ws("", all_turns["written"]).alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )
