"""Chat formatting: rebuild conversations from their event log and render them for training.

Events belong to a message of a conversation and carry a sequence number:

* ``message`` starts a message with its text, ``edit`` replaces the text,
* ``delta`` adds a streamed part, ``regenerate`` discards the text so far.

A message's final text is what its events leave from the last of ``message``,
``edit`` or ``regenerate`` on. Messages stand in the order of their first event.

Each message is rendered as ``<s>[INST:role] text [/INST]</s>``, one row each, so
that no row or task has to hold a long conversation; a training text is its rows'
texts in order. Inside role and text a backslash is put into anything that reads
like a marker, which ``unescaped`` takes out again. The loss mask covers the text of
assistant messages and nothing else.

Null text and null role are empty, a null kind is a ``message``. Events of one
message that share a sequence number are taken in the order of kind and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
SEGMENT = re.compile(r"<s>\[INST:([^\]]*)\] (.*) \[/INST\]</s>", re.DOTALL)


def escaped(text: Column) -> Column:
    """``<s>``, ``</s>``, ``[INST`` and ``[/INST`` get a backslash after the bracket, and so do they with backslashes already."""
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST))", r"$1\\$2")


def unescaped(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*/?(?:s>|INST))", r"\1\2", text)


def messages(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, seq, role, text): final messages of events (conv_id, message_id, seq, kind, role, text)."""
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logs = events.groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1))
    since = logs.withColumn("restart", F.array_max(restarts))
    final = F.filter(F.slice("log", F.col("restart"), F.size("log")), lambda e: e["kind"] != "regenerate")
    return since.select("conv_id", "message_id", F.get("log", F.lit(0))["seq"].alias("seq"), F.get("log", F.lit(0))["role"].alias("role"), F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"))


def render(final: DataFrame) -> DataFrame:
    """Add ``formatted`` and the loss mask [loss_start, loss_end) in code points to each message; drop role and text."""
    role = F.regexp_replace(F.regexp_replace(F.col("role"), "%", "%25"), "\\]", "%5D")
    opening, body = F.concat(F.lit("<s>[INST:"), escaped(role), F.lit("] ")), escaped(F.col("text"))
    trained = F.col("role") == TRAINED_ROLE
    return final.select(
        "conv_id", "message_id", "seq",
        F.concat(opening, body, F.lit(" [/INST]</s>")).alias("formatted"),
        F.when(trained, F.length(opening)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(opening) + F.length(body)).otherwise(0).alias("loss_end"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered messages of an event log, in no particular order; sort by conv_id, seq, message_id."""
    return render(messages(events))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest each conversation while its messages stream past in order; only running hashes are held."""
    current, turns, loss = None, hashlib.sha256(), hashlib.sha256()
    counts = [0, 0, 0]
    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
            if conv != current:
                if current is not None:
                    done.append((current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
                current, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = SEGMENT.fullmatch(formatted).groups()
            role = unescaped(role).replace("%5D", "]").replace("%25", "%")
            trained = unescaped(formatted[start:end])
            turns.update(f"{role}\n{unescaped(text)}\n".encode())
            loss.update(trained.encode())
            counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(formatted)]
        yield pd.DataFrame(done, columns=DIGEST_COLUMNS)
    if current is not None:
        yield pd.DataFrame([(current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])], columns=DIGEST_COLUMNS)


DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations again: turns, their digest, and length and digest of the text under the loss mask.

    ``conv_id`` is a long and never null.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
