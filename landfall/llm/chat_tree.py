"""Format conversations for training as a prefix tree.

Conversations that begin with the same turns share them: each turn of the tree
is written once, depth first, into one long stream of characters.  Every written
turn carries its position (how many characters of its conversation come before
it) and the parts of the stream that its run may attend to, which are its
ancestors.  Turns are marked by control strings, and what looks like one inside
a text is escaped, so that every conversation can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.staging import staged

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END), re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``; one that holds backslashes already gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its escaped text begins and ends."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_turn(turn: str) -> tuple[str, str]:
    """Role and text of a marked turn."""
    role, text = TURN.fullmatch(turn).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


TURN_FIELDS = (
    "conv_id long, depth int, node binary, segment string, chars long, position long, loss_start long, loss_stop long"
)


def _name_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns and name each by all turns up to it.  Holds one name at a time."""
    current, depth, at, name = object(), 0, 0, b""
    for batch in batches:
        rows = []
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                current, depth, at, name = conv, 0, 0, b""
            segment, begin, end = format_turn(role or "", text or "")
            name = hashlib.blake2b(name + segment.encode(), digest_size=16).digest()
            loss = (begin, end) if role == TRAINED_ROLE else (None, None)
            rows.append((conv, depth, name, segment, len(segment), at, *loss))
            depth, at = depth + 1, at + len(segment)
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.string(), *[pa.int64()] * 4]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        names = [f.split()[0] for f in TURN_FIELDS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def format_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Write all conversations into one stream of turns.

    Returns ``(stream, index)``.  ``stream`` has a row for each turn of the tree:
    ``run`` (turns written one after another for the same conversation), ``depth,
    segment, position, start, stop`` (its place in the stream), ``loss_start`` and
    ``loss_stop`` (the text to train on, if any) and ``ancestors``, the runs and
    parts of the stream before its own run that it may attend to.  ``index`` maps
    each ``conv_id`` to its last run and ``stop``.

    Turns are sorted by ``turn``, then role and text; null turns come first.  Null
    roles and texts are empty.  Repeated rows are turns of their own.  Rows without
    a ``conv_id`` form one conversation.  Other columns are ignored.  A task holds
    the names of one conversation's turns, 16 bytes each, but never their texts.
    """
    rows = conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    turns = staged(rows.select("conv_id", "role", "text").mapInArrow(_name_turns, TURN_FIELDS), "chat-turns")

    # Paths in order of their names: conversations that share turns stand together, the shorter first.
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias("path"))
    paths = staged(paths.withColumn("last", F.element_at("path", -1)), "chat-paths")
    distinct = paths.groupBy("last").agg(F.min(F.struct(F.col("conv_id").isNull().alias("no_id"), "conv_id", "path")).alias("x"))
    runs = distinct.select("last", "x.conv_id", "x.path").repartitionByRange("path").sortWithinPartitions("path")
    runs = staged(runs.withColumn("run", F.monotonically_increasing_id()), "chat-runs")

    # A turn is written with the first run that has it.
    steps = runs.select("run", F.posexplode("path").alias("depth", "node"))
    owners = staged(steps.groupBy("node").agg(F.min("run").alias("owner"), F.first("depth").alias("depth")), "chat-owners")
    first = owners.groupBy("owner").agg(F.min("depth").alias("first"))
    own = runs.join(first, F.col("run") == F.col("owner")).select(F.col("conv_id").alias("c"), "run", "first")
    written = turns.join(own, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("depth") >= F.col("first"))).drop("conv_id", "c", "first")

    # Places in the stream: earlier partitions, earlier runs, earlier turns of the run.
    lengths = written.groupBy("run").agg(F.sum("chars").alias("chars")).withColumn("part", F.shiftright("run", 33))
    lengths = staged(lengths, "chat-lengths")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = lengths.groupBy("part").agg(F.sum("chars").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0)))
    offsets = offsets.join(parts.select(F.col("part").alias("p"), "base"), F.col("part") == F.col("p"))
    offsets = offsets.select(F.col("run").alias("r"), (F.col("base") + F.col("inside")).alias("offset"), "chars")
    offsets = staged(offsets, "chat-offsets")
    earliest = F.min("position").over(Window.partitionBy("run"))
    written = written.join(offsets.drop("chars"), F.col("run") == F.col("r")).withColumn(
        "start", F.col("offset") + F.col("position") - earliest
    )
    written = staged(written.select(
        "run", "depth", "node", "segment", "position", "start", (F.col("start") + F.col("chars")).alias("stop"),
        (F.col("start") + F.col("loss_start")).alias("loss_start"), (F.col("start") + F.col("loss_stop")).alias("loss_stop"),
    ), "chat-written")

    # Ancestors outside the own run, one part of the stream for each run they were written with.
    places = written.select(F.col("node").alias("n"), F.col("run").alias("owner"), "start", "stop")
    shared = steps.join(places, (F.col("node") == F.col("n")) & (F.col("owner") < F.col("run")))
    shared = shared.groupBy("run", "owner").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    part = F.struct(F.col("owner").alias("run"), "start", "stop")
    ancestors = shared.groupBy(F.col("run").alias("r")).agg(F.sort_array(F.collect_list(part)).alias("ancestors"))
    ancestors = staged(ancestors, "chat-ancestors")
    none = F.array().cast("array<struct<run:bigint,start:bigint,stop:bigint>>")
    stream = written.join(ancestors, F.col("run") == F.col("r"), "left").withColumn("ancestors", F.coalesce("ancestors", none))
    index = paths.join(runs.select(F.col("last").alias("l"), "run"), F.col("last") == F.col("l")).select("conv_id", "run")
    return staged(stream.drop("r", "node"), "chat-stream"), staged(index, "chat-index")


def read_conversations(stream: DataFrame, index: DataFrame) -> DataFrame:
    """The written turns of every conversation: ``conv_id`` and the columns of the stream."""
    heads = stream.groupBy("run").agg(F.first("ancestors").alias("ancestors"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    heads = heads.withColumn("parts", F.concat("ancestors", F.array(F.struct("run", "start", "stop"))))
    heads = staged(heads.select(F.col("run").alias("last"), "parts"), "chat-parts")
    parts = index.join(heads, F.col("run") == F.col("last")).select("conv_id", F.explode("parts").alias("part"))
    inside = (F.col("run") == F.col("part.run")) & F.col("start").between(F.col("part.start"), F.col("part.stop") - 1)
    return parts.join(stream, inside).drop("part", "ancestors")


DIGEST_FIELDS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest sorted turns, one conversation at a time, without holding it."""
    names = [f.split()[0] for f in DIGEST_FIELDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    open_, done = None, []

    def close() -> None:
        conv, n, turns, chars, loss, total = open_
        done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), total))

    def emit() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for conv, segment, start, loss_start, loss_stop in zip(*(c.to_pylist() for c in batch.columns)):
            if open_ is None or open_[0] != conv:
                if open_:
                    close()
                open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse_turn(segment)
            open_[1] += 1
            open_[2].update(f"{role}\n{text}\n".encode())
            open_[5] += len(segment)
            if loss_start is not None:
                trained = unescape(segment[loss_start - start : loss_stop - start])
                open_[3] += len(trained)
                open_[4].update(trained.encode())
        yield emit()
        done = []
    if open_:
        close()
        yield emit()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the stream and digest what was read."""
    turns = read_conversations(*format_conversations(conversations))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "depth")
    return turns.select("conv_id", "segment", "start", "loss_start", "loss_stop").mapInArrow(_digest, DIGEST_FIELDS)
