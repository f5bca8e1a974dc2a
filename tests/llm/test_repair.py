"""Repairs of conversations against all possible ones. The turns are made up for these tests."""

import hashlib
import random
import re

from dishflow.llm.repair import apply_edits, fault, join_ways, lightest_repairs, repair_conversations, summarise_repairs

SOUND = re.compile(r"(s?(ua)+)?")
BEGUN = re.compile(r"(s?(ua)*u?)?")


def all_repairs(turns):
    """Every useful repair as (cost, audit, initials), from turns given as (role, text, fault)."""
    def grow(done):
        for cost, audit, said in done:
            yield cost, audit, said
            for first in "ua":
                yield cost + 5, audit + "I", said + first
                yield from ((cost + 10, audit + "II", said + first + second) for second in "ua")

    done = [(0, "", "")]
    for role, _, wrong in turns:
        longer = []
        for cost, audit, said in grow(done):
            longer.append((cost + 2, audit + "D", said))
            if wrong not in ("blank", "duplicate"):
                more = 5 * (wrong == "truncated")
                longer.append((cost + more, audit + "K", said + role[:1]))
                longer += [(cost + more + 1, audit + "R", said + other) for other in "ua"]
        done = [x for x in set(longer) if BEGUN.fullmatch(x[2])]
    return [x for x in grow(done) if SOUND.fullmatch(x[2])]


def as_rows(turns):
    return [{"role": r, "text": t, "copies": 1, "fault": f} for r, t, f in turns]


def test_repairs_are_the_lightest_of_all():
    draw = random.Random(1)
    for _ in range(400):
        turns = [(draw.choice(["system", "user", "assistant", "user", "assistant", " "]), f"t{k}", draw.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for k in range(draw.randrange(0, 5))]
        cost, audit, initials = min(all_repairs(turns))
        rows = as_rows(turns)
        for size in (1, 2, 5):
            pieces = [rows[k: k + size] for k in range(0, len(rows), size)]
            ways = [[dict(zip(("entry", "exit", "cost", "audit"), w)) for e in range(4) for w in lightest_repairs(piece, e)] for piece in pieces]
            total, edits, said = 0, "", []
            for piece, offered, (entry, leave, tail) in zip(pieces, ways, join_ways(ways)):
                way = next(w for w in offered if (w["entry"], w["exit"]) == (entry, leave))
                total += way["cost"] + 5 * tail
                edits += way["audit"] + "I" * tail
                said += apply_edits(piece, way["audit"] + "I" * tail, entry)
            assert (total, edits, "".join(t["role"][0] for t in said)) == (cost, audit, initials), turns


def expected(rows):
    """What a conversation given as (turn, role, text) needs, read turn by turn."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    seen, turns = set(), []
    for _, role, text in rows:
        turns.append((role, text, fault(text, (role, text) in seen)))
        seen.add((role, text))
    best = {"": (0, "", ())}
    for role, text, wrong in turns:
        longer = {}

        def offer(said, item):
            key = {"": "", "s": "s", "u": "u", "a": "ua"}[said[-1:]]
            longer[key] = min(item, longer.get(key, item))
        for said, (cost, audit, kept) in [*best.items()]:
            for n in range(3):
                state, more = said, kept
                for _ in range(n):
                    state = state + ("a" if state.endswith("u") else "u")
                    more = (*more, "user:" if state.endswith("u") else "assistant:")
                spent, edits = cost + 5 * n, audit + "I" * n
                offer(state, (spent + 2, edits + "D", more))
                if wrong not in ("blank", "duplicate"):
                    spent += 5 * (wrong == "truncated")
                    if BEGUN.fullmatch(state + role[0]):
                        offer(state + role[0], (spent, edits + "K", (*more, f"{role}:{text}")))
                    other = "assistant" if state.endswith("u") else "user"
                    offer(state + other[0], (spent + 1, edits + "R", (*more, f"{other}:{text}")))
        best = longer
    ends = [(c + 5 * n, a + "I" * n, (*k, *(["user:", "assistant:"][2 - n:] if n else []))) for s, (c, a, k) in best.items()
            for n in [{"": 0, "s": 2, "u": 1, "a": 0}[s[-1:]]]]
    cost, audit, kept = min(ends)
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [r[0] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(w == kind for _, _, w in turns) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_conversations_of_any_length(spark):
    draw, chats = random.Random(2), {}
    for chat in [None, *range(40)]:
        size = 700 if chat == 7 else 130 if chat in (3, None) else draw.randrange(1, 12)
        rows = []
        for k in range(size):
            role = draw.choice(["user", "assistant", "system", None]) if draw.random() < 0.2 else ("user", "assistant")[k % 2]
            text = draw.choice([None, "", " \n", "Same.", "cut off", f"say {k}", "Déjà vu! "]) if draw.random() < 0.3 else f"Turn {k}."
            rows.append((None if draw.random() < 0.05 else k - draw.randrange(2), role, text))
            rows += rows[-1:] * (draw.random() < 0.1)
        chats[chat] = rows
    chats[50] = [(1, "user", "Again.")] * 5000 + [(2, "assistant", "Yes.")]
    table = spark.createDataFrame([(chat, *row, "x") for chat, rows in chats.items() for row in rows],
                                  "conv_id long, turn int, role string, text string, part string")
    got = summarise_repairs(repair_conversations(table)).select(
        "conv_id", "n_gaps", "n_blank", "n_duplicate", "n_truncated", "n_illegal", "cost", "audit", "repaired_sha256").collect()
    assert len(got) == len(chats)
    for row in got:
        assert tuple(row)[1:] == expected(chats[row.conv_id]), row.conv_id


def test_an_empty_table_gives_an_empty_one(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], "conv_id string, turn long, role string, text string"))).collect() == []
