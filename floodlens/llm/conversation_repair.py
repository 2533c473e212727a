"""Repair of chat transcripts to alternating user and assistant messages at least cost.

A repaired transcript is empty, or an optional system message and then user and assistant
in turn. Messages may be kept, given another role, deleted, or inserted without text.
Knuth's lightest-derivation agenda finds the cheapest edits: an item says "after this many
messages, the transcript is in this state", an edit deduces the next item from it, and items
leave the agenda in order of (cost, edits so far), which no edit can lower.

Transcripts of any length are cut into blocks. Each block derives its cheapest edits between
all states on its own, and joining two blocks is a deduction of the same kind.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlens.llm.storage import store

# State after a role's message, by (state before, first letter of the role).
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    (START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER,
}
COMPLETE = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1  # costs
BLOCK_MESSAGES = 256

Message = tuple[str, str, int]  # first letter of the role, fault, number of copies
Edits = dict[tuple[int, int], tuple[int, str]]  # cheapest (cost, edits) between two states


def cheapest_edits(messages: list[Message], starts: Iterable[int]) -> Edits:
    """Cheapest edits of a block from each of ``starts`` to every state that they can reach."""
    found: Edits = {}
    for start in starts:
        agenda, final = [(0, "", 0, start)], set()
        while agenda:
            cost, edits, at, state = heapq.heappop(agenda)
            if (at, state) in final:
                continue
            final.add((at, state))
            push = partial(heapq.heappush, agenda)
            for role in ROLES:
                if (state, role) in NEXT:
                    push((cost + INSERT, edits + "I", at, NEXT[state, role]))
            if at == len(messages):
                found[start, state] = cost, edits
                continue
            letter, fault, copies = messages[at]
            push((cost + DELETE * copies, edits + "D" * copies, at + 1, state))
            if fault in ("", "truncated"):
                extra = UNFINISHED if fault else 0
                if (state, letter) in NEXT:
                    push((cost + KEEP + extra, edits + "K", at + 1, NEXT[state, letter]))
                for role in ROLES:
                    if (state, role) in NEXT:
                        push((cost + REROLE + extra, edits + "R", at + 1, NEXT[state, role]))
    return found


def join_edits(first: Edits, second: Edits) -> Edits:
    """Cheapest edits of two blocks one after the other."""
    found: Edits = {}
    for (start, middle), (cost, edits) in first.items():
        for (state, end), (more, rest) in second.items():
            if state == middle:
                found[start, end] = min(found.get((start, end), (cost + more, edits + rest)), (cost + more, edits + rest))
    return found


def _text_order() -> list[Column]:
    """Short columns that order equal turns by role and text; a null is one space."""
    return [F.substring("text", 1, 64).alias("head"), F.md5(F.col("text").cast("binary")).alias("text_key")]


def _plain(rows: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long"), role, text)


def message_faults(rows: DataFrame) -> DataFrame:
    """One row per distinct message with its number of copies and its fault.

    ``fault`` is blank (nothing but white space), duplicate (the role and text came in an earlier
    turn), truncated (the last character that isn't white space ends no sentence) or empty.
    Further copies of a message are duplicates.
    """
    messages = _plain(rows).select(
        "conv_id", "turn", "role", *_text_order(),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
    )
    distinct = messages.groupBy(*messages.columns).agg(F.count("*").alias("copies"))
    distinct = store(distinct, "messages")
    when = F.coalesce("turn", F.lit(-(1 << 63)))
    firsts = distinct.groupBy("conv_id", "role", "text_key").agg(F.min(when).alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.expr("m.conv_id <=> f.conv_id and m.role = f.role and m.text_key = f.text_key")
    fault = (
        F.when(F.col("blank"), "blank").when(when > F.col("first"), "duplicate").when(~F.col("ended"), "truncated").otherwise("")
    )
    return distinct.alias("m").join(firsts.alias("f"), same, "left").select("m.*", fault.alias("fault"))


def _blocks(messages: DataFrame) -> DataFrame:
    """Cheapest edits of every block of up to ``BLOCK_MESSAGES`` messages, in order of ``block``."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, rows = TaskContext.get().partitionId() << 33, []
        names = ["conv_id", "block", "start", "end", "cost", "edits", "illegal", "first", "last"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 9, kinds)], names=names)

        for nth, (conv, own) in enumerate(groupby(rows_of(batches), itemgetter(0))):
            block, begins = [], nth > 0
            for more in (*own, None):
                if more is not None:
                    _, letter, fault, copies = more
                    block.append((letter, fault, 1))
                    if copies > 1:
                        block.append((letter, fault if fault == "blank" else "duplicate", copies - 1))
                if block and (more is None or len(block) >= BLOCK_MESSAGES):
                    letters = [letter for letter, _, _ in block]
                    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:])) + sum(copies - 1 for *_, copies in block)
                    # Only a task's first conversation may have begun elsewhere.
                    for (start, end), (cost, edits) in cheapest_edits(block, [START] if begins else range(4)).items():
                        rows.append((conv, number, start, end, cost, edits, illegal, letters[0], letters[-1]))
                    number, block, begins = number + 1, [], False
                if len(rows) >= 4096:
                    yield out()
                    rows.clear()
        yield out()

    order = ["conv_id", "turn", "role", "head", "text_key"]
    ordered = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "conv_id long, block long, start int, end int, cost long, edits string, illegal long, first string, last string"
    return ordered.select("conv_id", F.substring("role", 1, 1), "fault", "copies").mapInArrow(derive, schema)


def _joined_blocks(blocks: DataFrame) -> DataFrame:
    """conv_id, illegal, cost and audit of every conversation; a task holds no more than one's edits."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, own in groupby(rows, itemgetter("conv_id")):
            edits, illegal, last = {(START, START): (0, "")}, 0, None
            for _, block in groupby(own, itemgetter("block")):
                block = list(block)
                edits = join_edits(edits, {(row["start"], row["end"]): (row["cost"], row["edits"]) for row in block})
                illegal += block[0]["illegal"] + (last is not None and last + block[0]["first"] not in LEGAL_PAIRS)
                last = block[0]["last"]
            cost, audit = min(edits[START, state] for state in COMPLETE if (START, state) in edits)
            columns = [pa.array([conv], pa.int64()), pa.array([illegal]), pa.array([cost]), pa.array([audit])]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "illegal", "cost", "audit"])

    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(join, "conv_id long, illegal long, cost long, audit string")


def diagnose_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (conv_id, turn, role, text), and its cheapest repair.

    Messages are taken by turn, nulls first; role and text order equal turns. A null role or text
    counts as one space, and rows without a conv_id are one conversation. Returns per conversation:
    gaps (missing turn numbers), blank, duplicate and truncated messages, illegal (neighbours whose
    roles may not follow each other), cost, and audit: one letter per edit for Keep, Rerole, Delete
    and Insert. Of equally cheap repairs, the first in alphabetical order is taken. Repeated rows are
    duplicates. Other columns are ignored; an empty table gives no rows.
    """
    messages = store(message_faults(rows.withColumn("conv_id", F.col("conv_id").cast("long"))), "message-faults")
    turns = messages.groupBy("conv_id", "turn").agg(
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("copies")).otherwise(F.col("copies") - 1)).alias("duplicate"),
        F.sum(F.when(F.col("fault") == "truncated", 1).otherwise(0)).alias("truncated"),
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    counts = turns.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    repairs = _joined_blocks(_blocks(messages))
    return counts.alias("c").join(repairs.alias("r"), F.expr("c.conv_id <=> r.conv_id")).select(
        "c.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def repaired_messages(rows: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The messages (conv_id, position, role, text) that remain after the edits of ``diagnoses``.

    Messages of a conversation stream through one task in order, so only its audit is held.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        conv, audit, at, state, position = None, "", 0, START, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, state, position
            while at < len(audit) and audit[at] == "I":
                letter = next(role for role in ROLES if (state, role) in NEXT)
                yield conv, position, ROLES[letter], ""
                at, state, position = at + 1, NEXT[state, letter], position + 1

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    conv, audit, at, state, position = row["conv_id"], row["audit"], 0, START, 0
                    out.extend(inserted())
                    continue
                letter, at = audit[at], at + 1
                if letter != "D":
                    role = row["role"] if letter == "K" else next(ROLES[r] for r in ROLES if (state, r) in NEXT)
                    out.append((conv, position, role, row["text"]))
                    state, position = NEXT[state, role[0]], position + 1
                out.extend(inserted())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 4, kinds)], names=names)

    rows = rows.withColumn("conv_id", F.col("conv_id").cast("long"))
    plain = _plain(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", *_text_order(), "text")
    heads = diagnoses.select("conv_id", "audit")
    both = heads.unionByName(plain, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "head", "text_key")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(edit, "conv_id long, position long, role string, text string")


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as ``repaired_sha256``; texts pass through one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv, own in groupby(rows, itemgetter(0)):
            total = hashlib.sha256()
            for _, position, role, text in own:
                total.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([total.hexdigest()])], names=["conv_id", "repaired_sha256"])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "position", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
