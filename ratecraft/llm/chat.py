"""Chat transcripts from event logs, formatted for training with a loss mask.

A log holds, per conversation and in sequence, streamed pieces of messages
(``delta``), replacements of a whole message (``edit``) and answers begun anew
(``regenerate``).  Folding it gives the final messages.  The template puts each
between two markers.  Where a text holds something like a marker, a backslash
goes into it, and reading the transcript back takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of the messages that remain.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``role``, ``kind`` and
    ``text``.  An edit replaces what its message said before.  A regeneration
    drops its message's text so far and all later turns so far.  A null text is
    empty, a null role too; events of one ``seq`` apply by turn.
    """
    conv, turn = ["conv_id"], ["conv_id", "turn"]
    later = Window.partitionBy(*conv).orderBy("seq", "turn").rowsBetween(1, Window.unboundedFollowing)
    log = events.withColumn("redone", F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later))
    log = log.where("redone is null or redone > turn")
    edited = F.max(F.when(F.col("kind") == "edit", F.col("seq"))).over(Window.partitionBy(*turn))
    log = log.withColumn("edited", edited).where("edited is null or seq >= edited")
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return log.groupBy(*turn).agg(
        F.coalesce(F.min_by("role", "seq"), F.lit("")).alias("role"), F.array_join(pieces["text"], "").alias("text")
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def rendered(messages: DataFrame) -> DataFrame:
    """One transcript per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans (``start``, ``end``, in bytes of UTF-8) hold the texts of the
    assistant, without markers.
    """
    role = F.replace(F.replace(F.col("role"), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    parts = messages.select("conv_id", "turn", "role", escaped(role).alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("piece", F.concat(F.lit(OPEN), "head", F.lit("\n"), "body", F.lit(CLOSE)))
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.octet_length("piece")).over(so_far) - len(CLOSE)
    span = F.when(F.col("role") == "assistant", F.struct((end - F.octet_length("body")).alias("start"), end.alias("end")))
    placed = parts.select("conv_id", "turn", "piece", span.alias("span"))
    all_parts = F.array_sort(F.collect_list(F.struct("turn", "piece")))
    return placed.groupBy("conv_id").agg(
        F.array_join(all_parts["piece"], "").alias("formatted"), F.array_sort(F.collect_list("span")).alias("loss_spans")
    )


def read_back(transcripts: DataFrame) -> DataFrame:
    """``conv_id``, the ``turns`` (``role``, ``text``) and the texts under the loss mask, ``loss``."""
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda p: p != "")
    body = F.transform(pieces, lambda p: F.substring(p, F.lit(len(OPEN) + 1), F.length(p)))

    def turn(p: Column) -> Column:
        head = F.substring_index(p, "\n", 1)
        role = F.replace(F.replace(unescaped(head), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(F.substring(p, F.length(head) + 2, F.length(p))).alias("text"))

    data = F.col("formatted").cast("binary")
    under = lambda s: unescaped(F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string"))
    return transcripts.select("conv_id", "formatted", F.transform(body, turn).alias("turns"), F.transform("loss_spans", under).alias("loss"))


def transcript_digests(events: DataFrame) -> DataFrame:
    """What the transcripts of an event log hold when read back, one row per conversation.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` of the texts
    under the loss mask, and ``formatted_chars``.  An empty log gives no rows.
    """
    back = read_back(rendered(final_messages(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
