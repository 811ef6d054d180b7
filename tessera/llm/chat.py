"""Conversations as training text, checked by parsing the text back.

A turn is written as ``[INST] `` (anyone but the assistant) or ``<s>`` (the assistant), the role, a line feed,
the text and ``</s>``.  These marks are the whole grammar, so a parser that splits at them recovers every
turn.  Each turn is first written as it is and parsed; if the result differs from the source, because the text
itself holds a mark, a backslash is set inside each mark of the text (``<\\/s>``) and the turn is parsed again.
Marks that already hold backslashes get one more, so reading takes one away and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "(<|\\[)(\\\\*)(/?(?:s>|INST\\]))"
_ESCAPED = "(<|\\[)\\\\(\\\\*)(/?(?:s>|INST\\]))"
_END = "</s>"
_OPEN = "^(?:<s>|\\[INST\\] )"
#: Characters that a role can't hold in its line, and how they are written there.
_ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B")]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _parse_turn(piece: Column) -> Column:
    """Role and text of one turn without its end mark."""
    body = F.regexp_replace(piece, _OPEN, "")
    at = F.instr(body, "\n")
    role = _replaced(F.substr(body, F.lit(1), at - 1), [(code, c) for c, code in reversed(_ROLE_CODES)])
    return F.struct(role.alias("role"),
                    unescape(F.substr(body, at + 1)).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, _END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), _parse_turn)


def _write(role: Column, text: Column) -> Column:
    start = F.when(role == "assistant", "<s>").otherwise("[INST] ")
    return F.concat(start, _replaced(role, _ROLE_CODES), F.lit("\n"), text, F.lit(_END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one training text.

    Returns ``conv_id``, ``formatted`` and ``segments``, the same text in pieces (``text``, ``loss``): ``loss``
    marks what the model learns to write, which is the assistant's texts.  Null roles and texts count as
    empty; turns are in order of ``turn``, equal ones by role and text, and repeated rows stay.  A conversation
    that can't be recovered from its text stops the job.  Other columns are ignored.

    Turns are written and checked row by row; only the finished pieces of a conversation meet in one row.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("plain", _write(F.col("role"), F.col("text"))) \
        .withColumn("written", F.when(parse(F.col("plain")) == source, F.col("text")).otherwise(escape(F.col("text"))))
    whole = _write(F.col("role"), F.col("written"))
    rows = rows.withColumn("whole", F.when(parse(whole) == source, whole).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be formatted: "), F.col("conv_id").cast("string")))))
    at = F.length("whole") - F.length("written") - len(_END)
    learned = F.col("role") == "assistant"
    rows = rows.select("conv_id", F.struct("turn", "role", "text", F.when(learned, F.array(
        F.struct(F.substr("whole", F.lit(1), at).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.col("written").alias("text"), F.lit(True).alias("loss")),
        F.struct(F.lit(_END).alias("text"), F.lit(False).alias("loss")),
    )).otherwise(F.array(F.struct(F.col("whole").alias("text"), F.lit(False).alias("loss")))).alias("pieces")).alias("part"))
    joined = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return joined.select("conv_id", F.flatten(F.col("parts.pieces")).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text and the loss mask alone.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text to learn) and ``formatted_chars``.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
