"""Conversations in reply order, without the text that replies quote.

A reply repeats passages of earlier messages behind quote marks, nested once
per level. Each quoted passage is normalised and hashed, as a whole and by
paragraphs and lines; the hashes join it to the messages that said it. Messages
are then ordered so that replies follow the message they answer, with all
quotes removed.
"""

from __future__ import annotations

import re
import uuid
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import map_slices
from moneytrail.operators.numbering import running_max
from moneytrail.session import storage_path

# Quote marks at the start of a line, one for each level.
MARKS = re.compile(r"[ \t]*((?:>[ \t]?)*)")
PASSAGES = pa.list_(pa.struct([("hash", pa.binary()), ("level", pa.int32()), ("size", pa.int32())]))


def passages(runs: list[list[str]]) -> dict[str, None]:
    """What can be quoted of runs of lines: all of them, each run, each paragraph and each line.

    In lower case with single spaces, so wrapped and copied passages compare
    equal. Paragraphs and lines without a letter or digit say nothing.
    """
    wholes, parts = [[line for run in runs for line in run], *runs], []
    for run in runs:
        parts += [list(lines) for blank, lines in groupby(run, lambda line: not line.strip()) if not blank]
        parts += [[line] for line in run]
    plain = lambda lines: " ".join(" ".join(lines).lower().split())
    found = dict.fromkeys(map(plain, wholes)) | dict.fromkeys(
        text for text in map(plain, parts) if any(map(str.isalnum, text)))
    found.pop("", None)
    return found


def parse(text: str | None) -> tuple[str, int, list[dict]]:
    """Own text of a message, its deepest quote level, and the passages of each level (0: its own)."""
    runs: dict[int, list[list[str]]] = {0: []}
    last = None
    for line in (text or "").replace("\r\n", "\n").split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">")
        if level != last:
            runs.setdefault(level, []).append([])
        runs[level][-1].append(line[marks.end():])
        last = level
    own = "\n".join(line for run in runs[0] for line in run).strip(" \t\r\n")
    return own, max(runs), [{"hash": blake2b(said.encode(), digest_size=16).digest(), "level": level, "size": len(said)}
                            for level, at in runs.items() for said in passages(at)]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Each message with the earlier message it answers, and its own text without quotes.

    ``messages`` has conv_id, turn, role and text. Returns conv_id, turn,
    role, own_text, quote_levels (deepest level quoted), reply_to (turn of the
    message it answers), thread_order (1, 2, ... in reply order) and depth.
    The answered message is the one that said the longest known passage of the
    outermost level with any, whether quoted whole or in part; of several, the
    latest earlier one. Messages without a quote, or quoting nothing known,
    answer none and start a branch of their own. Only rows equal in all
    columns are merged; different messages of one turn stay apart. Messages
    without a turn are linked to none and end their conversation. A null text
    is empty.
    """
    one = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    # Equal rows have the same variant, different messages of one turn don't.
    base = (messages.select("conv_id", "turn", "role", "text")
            .withColumn("variant", F.dense_rank().over(one)).withColumn("_last", F.lag("variant").over(one))
            .where("_last IS NULL OR _last < variant").drop("_last"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, levels, said = zip(*map(parse, batch.column("text").to_pylist()))
        return pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept], pa.array(own, pa.string()), pa.array(levels, pa.int32()),
             pa.array(said, PASSAGES)], [*kept, "own_text", "quote_levels", "passages"])
    kept = ["conv_id", "turn", "role", "variant"]
    schema = ", ".join(f"{c} {base.schema[c].dataType.simpleString()}" for c in kept)
    parsed = base.mapInArrow(map_slices("text", work), (
        f"{schema}, own_text string, quote_levels int, passages array<struct<hash: binary, level: int, size: int>>"))
    # Stored once, so that keys stay the same and links and order read only keys and hashes.
    spark, path = messages.sparkSession, storage_path(messages.sparkSession, "quotations", uuid.uuid4().hex)
    parsed.withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    ordered = _reply_order(_answers(stored))
    return stored.join(ordered, "key").select(
        "conv_id", "turn", "role", "own_text", "quote_levels", "reply_to", "thread_order", "depth")


def _answers(parsed: DataFrame, chunk_turns: int = 1 << 16) -> DataFrame:
    """Every message with ``reply_to`` and ``above``, turn and key of the message it answers.

    Quotes and originals with the same hash are put in one order, and each
    quote takes the latest original before it. A passage said and quoted many
    times makes no pairs, and long conversations are read in chunks.
    """
    messages = parsed.select("key", "conv_id", "turn", "variant")
    turn = F.col("turn").cast("long")
    sides = (parsed.where("conv_id IS NOT NULL AND turn IS NOT NULL")
             .select("key", "conv_id", "turn", "variant", F.explode("passages").alias("passage"))
             .select("key", "conv_id", "turn", "passage.*", (turn * 2 + (F.col("level") == 0).cast("int")).alias("at"),
                     F.when(F.col("level") == 0, F.struct("turn", "variant", "key")).alias("said")))
    latest = running_max(sides, ["said"], "at", F.floor(F.col("turn") / chunk_turns), ["conv_id", "hash"])
    found = latest.where("level > 0 AND said_so_far IS NOT NULL").groupBy("key").agg(
        F.max(F.struct(-F.col("level"), "size", "said_so_far")).getField("said_so_far").alias("best"))
    return messages.join(found, "key", "left").select(
        *messages.columns, F.col("best.turn").alias("reply_to"), F.col("best.key").alias("above"))


def _reply_order(linked: DataFrame) -> DataFrame:
    """Order messages depth first along their replies, those without a turn last.

    The path of a message lists the messages from the start of its branch to
    itself. Paths double in length each round by joining a message with the
    path of the message its own path starts under, so rounds grow with the
    logarithm of the deepest branch.
    """
    state = linked.withColumn("path", F.array(F.struct("turn", "variant"))).drop("variant").checkpoint()
    while not (unfinished := state.where("above IS NOT NULL")).isEmpty():
        upper = state.select(F.col("key").alias("above"), F.col("path").alias("_path"), F.col("above").alias("_above"))
        longer = unfinished.join(upper, "above").select(
            "key", "conv_id", "turn", "reply_to", F.col("_above").alias("above"), F.concat("_path", "path").alias("path"))
        state = state.where("above IS NULL").unionByName(longer).checkpoint()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").isNull(), "path")
    return state.select("key", "reply_to", F.row_number().over(order).alias("thread_order"),
                        (F.size("path") - 1).alias("depth"))
