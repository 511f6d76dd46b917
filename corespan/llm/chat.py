"""Chat transcripts with recovered speaker roles, rendered as canonical turns.

Each line of a transcript is one step of a hidden Markov model whose states
are the roles.  A line shows a speaker marker (the role named for its message,
or one written at its start) or none, and features of its wording; the Viterbi
path over the lines says who speaks.  How often each role shows each feature
is counted over the labelled messages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.session import write_job_table

ROLES = ("system", "user", "assistant")
SPEAKERS = {"system": "system", "user": "user", "human": "user", "customer": "user", "question": "user",
            "assistant": "assistant", "ai": "assistant", "bot": "assistant", "model": "assistant", "answer": "assistant"}
MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|\[|<\|?)?(" + "|".join(SPEAKERS) + r")(?:\*\*)?\s*(?::\*\*|[:\]]|\|?>)\s*", re.IGNORECASE)
# Chance of the next role at the start of a conversation, at a new message, and within one.
START = {"system": 0.3, "user": 0.6, "assistant": 0.1}
TURN = {"system": {"system": 0.02, "user": 0.93, "assistant": 0.05},
        "user": {"system": 0.01, "user": 0.09, "assistant": 0.9},
        "assistant": {"system": 0.01, "user": 0.9, "assistant": 0.09}}
STAY = 0.98
MOVE_TURN = {role: {to: math.log(p) for to, p in row.items()} for role, row in TURN.items()}
MOVE_LINE = {role: {to: math.log(STAY if to == role else (1 - STAY) / 2) for to in ROLES} for role in ROLES}
TRUST = 0.995
SEGMENT = 512
BLOCK = 1024


def line_feature(line: Column) -> Column:
    """A small number that stands for a line's length class, final question mark and code-like signs."""
    size = F.least(F.lit(7), F.floor(F.log2(F.length(line) + 1)))
    return (size * 4 + F.when(line.rlike(r"\?\s*$"), 2).otherwise(0)
            + F.when(line.rlike(r"[{};=]"), 1).otherwise(0)).cast("int")


def _feature(line: str) -> int:
    size = min(7, int(math.log2(len(line) + 1)))
    return size * 4 + 2 * bool(re.search(r"\?\s*$", line)) + bool(re.search(r"[{};=]", line))


def line_chances(chats: DataFrame) -> dict[str, list[float]]:
    """For each role the log chance of every line feature, counted over all labelled messages."""
    lines = chats.where(F.lower("role").isin(list(ROLES))).select(
        F.lower("role").alias("role"), F.explode(F.split("text", "\n")).alias("line"))
    counts = {(r.role, r.feature): r["count"] for r in
              lines.groupBy("role", line_feature(F.col("line")).alias("feature")).count().collect()}
    totals = {role: sum(counts.get((role, f), 0) + 1 for f in range(32)) for role in ROLES}
    return {role: [math.log((counts.get((role, f), 0) + 1) / totals[role]) for f in range(32)] for role in ROLES}


Lines = list[tuple[bool, str | None, str]]


def _evidence(lines: Lines, chances: dict[str, list[float]]) -> list[tuple[bool, dict[str, float]]]:
    """For each line (starts a message, marked role, text) whether it starts one, and every role's log chance to write it."""
    seen = []
    for starts, marked, text in lines:
        shown = _feature(text)
        seen.append((starts, {role: chances[role][shown] + (
            math.log(TRUST if role == marked else (1 - TRUST) / 2) if marked else 0.0) for role in ROLES}))
    return seen


def _scores(evidence: list[tuple[bool, dict[str, float]]], entry: str | None) -> tuple[dict[str, float], list[dict[str, str]]]:
    """The best score that ends in each role, and the role before each line on the way there.

    ``entry`` is the role before the first line, None at the start of a conversation.
    """
    best: dict[str, float] = {}
    back: list[dict[str, str]] = []
    for starts, seen in evidence:
        if not back:
            first = START if entry is None else TURN[entry]
            best = {role: seen[role] + math.log(first[role]) for role in ROLES}
            back.append({})
            continue
        scores, came = {}, {}
        for role in ROLES:
            reached = {r: best[r] + (MOVE_TURN if starts else MOVE_LINE)[r][role] for r in ROLES}
            came[role] = max(ROLES, key=reached.__getitem__)
            scores[role] = seen[role] + reached[came[role]]
        best = scores
        back.append(came)
    return best, back


def speakers(lines: Lines, chances: dict[str, list[float]], entry: str | None = None, leave: str | None = None) -> list[str]:
    """The most likely role of each line, given the role before the first line and that of the last, if known."""
    best, back = _scores(_evidence(lines, chances), entry)
    role = leave or max(ROLES, key=best.__getitem__)
    path = [role]
    for came in reversed(back[1:]):
        role = came[role]
        path.append(role)
    return path[::-1]


Messages = list[tuple[int | None, str | None, str | None]]


def _lines(messages: Messages) -> tuple[Lines, list[int]]:
    """The lines of all messages (turn, role, text) and the place of each line's message.

    Only messages without a role are searched for written markers, which are
    removed: in others such a line start belongs to the text.
    """
    lines, owners = [], []
    for at, (_, role, text) in enumerate(messages):
        for i, line in enumerate((text or "").split("\n")):
            written = None if (role or "").strip() else MARKER.match(line)
            marked = SPEAKERS[written[1].lower()] if written else SPEAKERS.get((role or "").lower()) if i == 0 else None
            lines.append((i == 0 or written is not None, marked, line[written.end():] if written else line))
            owners.append(at)
    return lines, owners


def segment_scores(messages: Messages, chances: dict[str, list[float]]) -> list[float]:
    """The best score for every pair of the role before these messages (first: none) and the role at their end."""
    evidence = _evidence(_lines(messages)[0], chances)
    return [_scores(evidence, entry)[0][role] for entry in (None, *ROLES) for role in ROLES]


def chain(tables: list[list[float]]) -> list[tuple[str | None, str]]:
    """The roles before and at the end of each segment of a conversation on its most likely path."""
    n = len(ROLES)
    best, back = tables[0][:n], []
    for table in tables[1:]:
        came = [max(range(n), key=lambda r: best[r] + table[n * (r + 1) + e]) for e in range(n)]
        best = [best[r] + table[n * (r + 1) + e] for e, r in enumerate(came)]
        back.append(came)
    ends = [max(range(n), key=best.__getitem__)]
    for came in reversed(back):
        ends.append(came[ends[-1]])
    names = [ROLES[e] for e in reversed(ends)]
    return list(zip([None, *names], names))


def turns(messages: Messages, chances: dict[str, list[float]], entry: str | None = None,
          leave: str | None = None) -> list[tuple[int | None, int, str, str]]:
    """(turn, part, role, text) for the messages (turn, role, text) of one conversation, or a segment of it, in order.

    A message without a role is cut into parts where the speaker changes.
    Roles with other names than the three known ones stay as they are.
    """
    lines, owners = _lines(messages)
    found: list[tuple[int, str, list[str]]] = []
    for at, role, (_, _, text) in zip(owners, speakers(lines, chances, entry, leave), lines):
        given = (messages[at][1] or "").strip()
        if given:
            role = SPEAKERS.get(given.lower(), given)
        if found and found[-1][:2] == (at, role):
            found[-1][2].append(text)
        else:
            found.append((at, role, [text]))
    out, part, before = [], 0, -1
    for at, role, text in found:
        part = part + 1 if at == before else 0
        before = at
        out.append((messages[at][0], part, role, "\n".join(text).strip()))
    return out


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Neighbouring rows that agree in ``keys``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=itemgetter(*keys)):
        yield list(group)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while block := list(islice(rows, BLOCK)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)


def _segment_ends(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """The roles before and at the end of each segment, for conversations of several segments.

    Every segment is summed up by its best score for each pair of these roles;
    only these small tables of a conversation meet in one task.
    """
    long = write_job_table(rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")).where("first < last").select("long_id"), "long-chats")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((g[0]["conv_id"], g[0]["segment"], segment_scores([(r["turn"], r["role"], r["text"]) for r in g], shared.value))
                 for g in _groups(batches, "conv_id", "segment"))
        yield from _batches(found, pa.schema({"conv_id": pa.int64(), "segment": pa.int64(), "scores": pa.list_(pa.float64())}))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((r["conv_id"], r["segment"], *ends) for g in _groups(batches, "conv_id")
                 for r, ends in zip(g, chain([r["scores"] for r in g])))
        yield from _batches(found, pa.schema({"conv_id": pa.int64(), "segment": pa.int64(), "entry": pa.string(), "leave": pa.string()}))

    split = rows.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    scored = (split.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "turn", "text")
              .mapInArrow(score, "conv_id long, segment long, scores array<double>"))
    return (scored.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
            .mapInArrow(link, "conv_id long, segment long, entry string, leave string"))


def format_chats(chats: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``part``, ``role``, ``text`` and ``rendered`` for every message of ``chats``.

    ``chats`` has conv_id, turn, role and text; further columns are ignored.
    A message in which several speakers are found gives one row per part.
    ``rendered`` is ``<|role|>``, the text and ``<|end|>`` on lines of their
    own; joined in order they are the formatted chat.

    Null and blank roles are recovered from the rest, others are kept, with
    ``human`` and the like under their common name.  Null texts are empty turns, and rows without turn number come first.  Rows that repeat a
    turn number follow each other in the order of their text.  Conversations
    are decoded in segments of 512 turn numbers, so one of any length is spread
    over many tasks.  The roles at the segments' ends are those of the most
    likely path through the whole conversation, so the result is the same as
    if it were decoded in one piece.
    """
    shared = chats.sparkSession.sparkContext.broadcast(line_chances(chats))
    segment = F.floor(F.coalesce("turn", F.lit(0)) / SEGMENT).cast("long")
    rows = chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", segment.alias("segment"))
    ends = write_job_table(_segment_ends(rows, shared), "chat-segments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def decoded() -> Iterator[tuple]:
            for group in _groups(batches, "conv_id", "segment"):
                known = group.pop(0) if group[0]["ends"] else {"role": None, "text": None}
                messages = [(r["turn"], r["role"], r["text"]) for r in group]
                for turn, part, role, text in turns(messages, shared.value, known["role"], known["text"]):
                    yield group[0]["conv_id"], turn, part, role, text, f"<|{role}|>\n{text}\n<|end|>\n"

        yield from _batches(decoded(), pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "part": pa.int32(),
                                                  "role": pa.string(), "text": pa.string(), "rendered": pa.string()}))

    # The roles at a segment's ends travel as a first row of the segment.
    known = ends.select("conv_id", F.lit(None).cast("long").alias("turn"), F.col("entry").alias("role"),
                        F.col("leave").alias("text"), "segment", F.lit(True).alias("ends"))
    together = rows.withColumn("ends", F.lit(False)).unionByName(known).repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", F.desc("ends"), "turn", "text")
    return together.mapInArrow(run, "conv_id long, turn long, part int, role string, text string, rendered string")
