"""Repair of damaged conversations by lightest derivations.

Every way to repair the first turns of a conversation is an item. A deduction takes
an item and a turn and derives an item for one turn more: the turn is kept, gets another
role or is deleted, or a missing turn is put before it. Items have a weight, the pair of
cost and audit (the initials of the edits), which no deduction makes smaller; so an
agenda that always takes the lightest item finalises each at its true weight, and the
goal is the lightest whole repair.

Conversations of any length are cut into parts. A part derives the lightest way from each
state in which it can be entered to each in which it can be left, and these ways are joined in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.llm.written import written

# A sound conversation may open with the system; then user and assistant take turns.
# States: nothing said yet, after the system, after the user, after the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns to put behind the last one until a conversation is whole.
MISSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
SOUND_PAIRS = frozenset(("su", "ua", "au"))
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
PART_TURNS = 64


def fault(text: str, repeated: bool) -> str:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
    return "blank" if not last else "duplicate" if repeated else "" if last in ".!?" else "truncated"


def deductions(turn: dict, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, audit and state that a turn adds to a repair in ``state``.

    Further copies of a turn are duplicates, which are always deleted.
    """
    copies = turn["copies"] - 1
    yield DELETE * (copies + 1), "D" * (copies + 1), state
    if turn["fault"] in ("blank", "duplicate"):
        return
    cost, copied = DELETE * copies + TRUNCATED * (turn["fault"] == "truncated"), "D" * copies
    if after := FOLLOWS.get((state, turn["role"][:1])):
        yield cost, "K" + copied, after
    for initial in "ua":
        if after := FOLLOWS.get((state, initial)):
            yield cost + REROLE, "R" + copied, after


def lightest_repairs(turns: list[dict], entry: int) -> list[tuple[int, int, int, str]]:
    """The lightest way through ``turns`` from the state ``entry`` to each other state.

    Returns ``(entry, exit, cost, audit)``. No audit ends with an insertion, so of
    two audits neither is the beginning of the other and their order holds whatever follows.
    """
    agenda, final, ways = [(0, "", 0, entry)], set(), []
    while agenda:
        cost, audit, done, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(turns):
            ways.append((entry, state, cost, audit))
            continue
        for more, edits, after in deductions(turns[done], state):
            heappush(agenda, (cost + more, audit + edits, done + 1, after))
        for initial in "ua":
            if after := FOLLOWS.get((state, initial)):
                heappush(agenda, (cost + INSERT, audit + "I", done, after))
    return ways


def join_ways(parts: Iterable[list[dict]]) -> list[tuple[int, int, int]]:
    """Choose a way through each part so that the whole repair is the lightest.

    Returns entry, exit and number of turns to add behind, for each part.
    Between parts only costs and the order of the audits are kept.
    """
    best, back = {EMPTY: (0, 0)}, []
    for ways in parts:
        reached: dict[int, tuple[int, int, str, int]] = {}
        for way in ways:
            if way["entry"] in best:
                cost, rank = best[way["entry"]]
                item = (cost + way["cost"], rank, way["audit"], way["entry"])
                reached[way["exit"]] = min(item, reached.get(way["exit"], item))
        order = sorted(reached, key=lambda state: reached[state][1:3])
        best = {state: (reached[state][0], rank) for rank, state in enumerate(order)}
        back.append({state: item[3] for state, item in reached.items()})
    state = min(best, key=lambda s: (best[s][0] + INSERT * MISSING[s], best[s][1]))
    chosen, tail = [], MISSING[state]
    for entries in reversed(back):
        chosen.append((entries[state], state, tail))
        state, tail = entries[state], 0
    return chosen[::-1]


def apply_edits(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The repaired turns, for edits that start in ``state``."""
    repaired, given = [], (turn for turn in turns for _ in range(turn["copies"]))
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(given)
        if edit == "D":
            continue
        state = FOLLOWS[state, turn["role"][:1]] if edit == "K" else USER if state != USER else ASSISTANT
        repaired.append({"role": turn["role"] if edit == "K" else ROLES[state], "text": turn["text"]})
    return repaired


WAY = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()), ("fault", pa.string())])
SAID = pa.struct([("role", pa.string()), ("text", pa.string())])
COUNTS = ("n_blank", "n_duplicate", "n_truncated", "n_illegal")
FIRST_COLUMNS = ("part", "first_turn", "last_turn", "n_turn_numbers", "opens", "closes", *COUNTS)
FIRST_TYPES = "part long, first_turn long, last_turn long, n_turn_numbers long, opens string, closes string, " + "".join(f"{c} long, " for c in COUNTS)


def _rows(batches: Iterable[pa.RecordBatch], size: int = 256) -> Iterator[dict]:
    """Rows of Arrow batches, a few of them as Python objects at a time."""
    return (row for batch in batches for k in range(0, len(batch), size) for row in batch.slice(k, size).to_pylist())


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema)


def _part(number: int, chat, turns: list[dict], entries: Iterable[int]) -> dict:
    """A part of a conversation with its faults and the ways through it."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    said = [{"role": t["role"], "text": t["text"], "copies": t["copies"], "fault": fault(t["text"], t["repeated"])} for t in turns]
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    illegal = sum(a["role"][:1] + b["role"][:1] not in SOUND_PAIRS for a, b in zip(said, said[1:]))
    for turn in said:
        counts[turn["fault"]] += 1
        counts["blank" if turn["fault"] == "blank" else "duplicate"] += turn["copies"] - 1
        illegal += turn["copies"] - 1
    ways = [dict(zip(("entry", "exit", "cost", "audit"), way)) for entry in entries for way in lightest_repairs(said, entry)]
    return {"chat": chat, "part": number, "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
            "n_turn_numbers": len(set(numbers)), "opens": said[0]["role"][:1], "closes": said[-1]["role"][:1],
            **dict(zip(COUNTS, (counts["blank"], counts["duplicate"], counts["truncated"], illegal))), "ways": ways, "turns": said}


def _cut(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict]:
            number = TaskContext.get().partitionId() << 40
            for k, (chat, turns) in enumerate(groupby(_rows(batches), lambda row: row["chat"])):
                # Only the first conversation of a sorted partition can have begun in an earlier one.
                entries, kept = range(4) if k == 0 else (EMPTY,), []
                for turn in turns:
                    if len(kept) == PART_TURNS:
                        yield _part(number, chat, kept, entries)
                        number, entries, kept = number + 1, range(4), []
                    kept.append(turn)
                yield _part(number, chat, kept, entries)
                number += 1
        return _batches(parts(), schema)
    return run


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def picks() -> Iterator[dict]:
        for _, parts in groupby(_rows(batches), lambda row: row["chat"]):
            numbers: list[int] = []
            ways = (numbers.append(part["part"]) or part["ways"] for part in parts)
            for (entry, leave, tail), number in zip(join_ways(ways), numbers):
                yield {"part": number, "entry": entry, "exit": leave, "tail": tail}
    return _batches(picks(), pa.schema([("part", pa.int64()), ("entry", pa.int32()), ("exit", pa.int32()), ("tail", pa.int32())]), 10_000)


def _render(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[dict]:
            for row in _rows(batches):
                way = next(w for w in row["ways"] if (w["entry"], w["exit"]) == (row["entry"], row["exit"]))
                audit = way["audit"] + "I" * row["tail"]
                yield {**row, "cost": way["cost"] + INSERT * row["tail"], "audit": audit,
                       "repaired": apply_edits(row["turns"], audit, row["entry"])}
        return _batches(repaired(), schema)
    return run


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Mend each conversation with the cheapest edits that make it sound.

    Sound is an optional system turn, then user and assistant in turn, ending with the assistant;
    nothing at all is sound too. Edits are Keep (cost 0), Rerole (1), Delete (2) and Insert of an empty turn (5).
    Blank and repeated turns must go; one whose text breaks off costs 5 more if it stays. Among equally cheap repairs the
    one with the least audit wins, the initials of its edits in order.

    Turns are taken by number (nulls first), then role and text. A missing role or text reads as one space, a null
    conversation is one of its own, and other columns are ignored. An empty table gives an empty one.

    Returns one row for each part of up to 64 different turns, ``part`` rising along the conversation:
    ``<conversation_col>, part, first_turn, last_turn, n_turn_numbers``, the initials of its first and last role
    (``opens, closes``), its faults (``n_blank, n_duplicate, n_truncated, n_illegal``: roles out of turn), ``cost``, ``audit`` and the ``repaired``
    turns. ``summarise_repairs`` adds the parts up.
    """
    rows = turns.select(F.col(conversation_col).alias("chat"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(speaker_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    # Copies are counted first, so that a turn that is there a million times is one row.
    counted = rows.groupBy("chat", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("words", F.sha2("text", 256))
    said = ["chat", "role", "words"]
    first = counted.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    known = first.select(*[F.col(c).alias(f"of_{c}") for c in said], "first")
    same = F.col("chat").eqNullSafe(F.col("of_chat")) & (F.col("role") == F.col("of_role")) & (F.col("words") == F.col("of_words"))
    marked = counted.join(known, same, "left").select(
        "chat", "turn", "role", "text", "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeated"))
    order = ["chat", "turn", "role", "text"]
    chat = turns.schema[conversation_col].dataType.simpleString()
    chat_field = pa.field("chat", turns.select(conversation_col).limit(0).toArrow().schema.field(0).type)
    longs = {"opens": pa.string(), "closes": pa.string()}
    facts = [chat_field, *((c, longs.get(c, pa.int64())) for c in FIRST_COLUMNS)]
    parts = written(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut(pa.schema([*facts, ("ways", pa.list_(WAY)), ("turns", pa.list_(TURN))])),
        f"chat {chat}, {FIRST_TYPES} ways array<struct<entry: int, exit: int, cost: long, audit: string>>, "
        "turns array<struct<role: string, text: string, copies: long, fault: string>>"), "repairs")
    picks = parts.select("chat", "part", "ways").repartition("chat").sortWithinPartitions("chat", "part").mapInArrow(
        _choose, "part long, entry int, exit int, tail int")
    return parts.join(picks, "part").mapInArrow(
        _render(pa.schema([*facts, ("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(SAID))])),
        f"chat {chat}, {FIRST_TYPES} cost long, audit string, repaired array<struct<role: string, text: string>>",
    ).withColumnRenamed("chat", conversation_col)


def _sum_up(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chats() -> Iterator[dict]:
            for chat, parts in groupby(_rows(batches), lambda row: row["chat"]):
                total, audit, text, opened = dict.fromkeys((*COUNTS, "cost"), 0), [], hashlib.sha256(), False
                first = last = closes = None
                numbers = 0
                for part in parts:
                    for name in total:
                        total[name] += part[name]
                    total["n_illegal"] += closes is not None and closes + part["opens"] not in SOUND_PAIRS
                    # A turn number can go on from the part before.
                    numbers += part["n_turn_numbers"] - (last is not None and part["first_turn"] == last)
                    first, last, closes = part["first_turn"] if first is None else first, part["last_turn"] if last is None or part["last_turn"] is not None else last, part["closes"]
                    audit.append(part["audit"])
                    for turn in part["repaired"]:
                        text.update(("\n" * opened + turn["role"] + ":" + turn["text"]).encode())
                        opened = True
                yield {"chat": chat, **total, "n_gaps": 0 if first is None else last - first + 1 - numbers, "audit": "".join(audit), "repaired_sha256": text.hexdigest()}
        return _batches(chats(), schema)
    return run


def summarise_repairs(parts: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Add up the parts of each conversation that ``repair_conversations`` returns.

    Gives one row per conversation: ``n_blank, n_duplicate, n_truncated, n_illegal, cost``, ``n_gaps`` (turn numbers left out), the whole
    ``audit`` and the SHA-256 of the repaired turns as lines of ``role:text``. The parts stream by in order, so
    a long conversation takes time but no memory.
    """
    chat = parts.schema[conversation_col].dataType.simpleString()
    chat_field = pa.field("chat", parts.select(conversation_col).limit(0).toArrow().schema.field(0).type)
    sums = (*COUNTS, "cost", "n_gaps")
    return parts.withColumnRenamed(conversation_col, "chat").repartition("chat").sortWithinPartitions("chat", "part").mapInArrow(
        _sum_up(pa.schema([chat_field, *((c, pa.int64()) for c in sums), ("audit", pa.string()), ("repaired_sha256", pa.string())])),
        f"chat {chat}, " + "".join(f"{c} long, " for c in sums) + "audit string, repaired_sha256 string").withColumnRenamed("chat", conversation_col)
