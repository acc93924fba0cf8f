"""Chat logs turned into training text, with DataFrame functions only.

A chat is logged as events: streamed pieces of a message, edits and regenerations. The events of each conversation
are folded, in order of their sequence, into its final messages. These are rendered with marks around each turn,
and a loss mask covers what the assistant said. Texts that hold marks themselves are escaped, so the formatted text
reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds of event: more text for a message, a new text in place of the old, or a fresh start for a reply.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
USER, ASSISTANT = "user", "assistant"
# Marks before and after a turn: of a user, of the assistant, of any other role.
_USER, _ASSISTANT, _OTHER = ("[INST] ", " [/INST]"), ("<s> ", " </s>"), ("[ROLE ", " [/ROLE]")
# A mark inside a text gets one more backslash after its bracket.
_MARK = r"/?INST\]|/?s>|ROLE |/ROLE\]"
_TURN = r"(?s)\[INST\] .*? \[/INST\]|<s> .*? </s>|\[ROLE [^\]]*\] .*? \[/ROLE\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)(?={_MARK})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)(?={_MARK})", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages (``conv_id``, ``message``, ``role``, ``text``) that the events of each conversation end in.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation), ``sequence``, ``kind``, ``role`` and
    ``text``. An edit or regeneration drops what the message held before. Events may come in any order; one that is
    delivered again counts once. Null texts and roles are empty; a null conversation is one of its own.
    """
    event = F.struct("sequence", (F.col("kind") != DELTA).alias("restarts"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    latest_first = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event), asc=False).alias("e"))
    restart = F.array_position("e.restarts", True)
    valid = F.slice("e.text", F.lit(1), F.when(restart > 0, restart.cast("int")).otherwise(F.size("e")))
    return latest_first.select("conv_id", "message", F.col("e")[0]["role"].alias("role"), F.array_join(F.reverse(valid), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``, the spans (start, length) of assistant texts.

    Spans count characters of the formatted text from 0.
    """
    role = F.col("role")
    marked = lambda user, assistant, other: F.when(role == USER, user).when(role == ASSISTANT, assistant).otherwise(other)
    opening = marked(F.lit(_USER[0]), F.lit(_ASSISTANT[0]), F.concat(F.lit(_OTHER[0]), F.url_encode(role), F.lit("] ")))
    closing = marked(*(F.lit(marks[1]) for marks in (_USER, _ASSISTANT, _OTHER)))
    turns = messages.select("conv_id", "message", "role", opening.alias("opening"), escape(F.col("text")).alias("body"), closing.alias("closing"))
    width = F.length("opening") + F.length("body") + F.length("closing")
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(width).over(earlier), F.lit(0)) + F.length("opening")
    placed = turns.select("conv_id", "message", F.concat("opening", "body", "closing").alias("turn"),
                          F.when(role == ASSISTANT, F.struct(start.alias("start"), F.length("body").alias("length"))).alias("span"))
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "turn"))).alias("turns"),
                                            F.sort_array(F.collect_list("span")).alias("loss"))
    return ordered.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation."""

    def turn(whole: Column) -> Column:
        other = whole.startswith(_OTHER[0])
        role = F.when(whole.startswith(_USER[0]), USER).when(other, F.url_decode(F.regexp_extract(whole, r"^\[ROLE ([^\]]*)\]", 1))).otherwise(ASSISTANT)
        body = F.regexp_replace(whole, r"^(?:\[INST\] |<s> |\[ROLE [^\]]*\] )| (?:\[/INST\]|</s>|\[/ROLE\])\z", "")
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def learnt_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda span: unescape(F.substring(formatted, span["start"].cast("int") + 1, span["length"]))), "")
