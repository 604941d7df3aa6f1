"""Repair of damaged conversations: the cheapest edits that give alternating user and assistant turns.

A turn's role and first fault make one symbol. What a stretch of symbols costs is a small table: for each
state of the dialogue before and after it, the cheapest edits. Tables of neighbouring stretches combine
by a min-plus product, so a stretch that many conversations share needs to be worked out once. Re-Pair
finds such stretches: it keeps replacing the most frequent pair of symbols by a new one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
CLOSING = ".!?"

#: States of a dialogue by the initial of its last turn: nothing yet, system, user, assistant. A system turn may only open it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: The user or assistant turn that each state calls for, which is what inserted and re-labelled turns become.
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Symbol of a turn that must go. Others are the role's initial, or ``o`` for other roles, in capitals when the text breaks off.
GONE = "-"

#: Symbols that Re-Pair sees at once; longer conversations are several stretches.
STRETCH = 64

#: Edits as a rope: a string, or the ropes of two neighbouring stretches.
Rope = str | tuple["Rope", "Rope"]


class Edits(NamedTuple):
    """The cheapest edits between two states; ``rank`` orders the edits of one table as strings."""

    cost: int
    rank: int
    rope: Rope


Table = dict[tuple[int, int], Edits]


def turn_table(symbol: str) -> Table:
    """The table of one turn: up to two insertions before it, then the turn's own edit."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    role, broken = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for before in range(4):
        state, cost, audit = before, 0, ""
        for _ in range(3):
            choices = [(cost + DELETE, audit + "D", state)]
            if symbol != GONE:
                choices.append((cost + REROLE + broken, audit + "R", ANSWER[state]))
                if (state, role) in NEXT:
                    choices.append((cost + broken, audit + "K", NEXT[state, role]))
            for price, edits, after in choices:
                found[before, after] = min(found.get((before, after), (price, edits)), (price, edits))
            state, cost, audit = ANSWER[state], cost + INSERT, audit + "I"
    order = sorted({edits for _, edits in found.values()})
    return {way: Edits(cost, order.index(edits), edits) for way, (cost, edits) in found.items()}


def joined(left: Table, right: Table) -> Table:
    """The table of two neighbouring stretches.

    All edits of a stretch end with the edit of its last turn, so none is the beginning of another. The
    order of joined edits is therefore that of their two ranks, and no strings are compared.
    """
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    for (before, middle), a in left.items():
        for (state, after), b in right.items():
            if state == middle:
                way = (a.cost + b.cost, a.rank, b.rank, middle)
                if (before, after) not in best or way < best[before, after]:
                    best[before, after] = way
    place = {ranks: i for i, ranks in enumerate(sorted({way[1:3] for way in best.values()}))}
    return {
        (before, after): Edits(cost, place[a, b], (left[before, middle].rope, right[middle, after].rope))
        for (before, after), (cost, a, b, middle) in best.items()
    }


def written(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        piece = todo.pop()
        if isinstance(piece, str):
            parts.append(piece)
        else:
            todo += (piece[1], piece[0])
    return "".join(parts)


def re_pair(stretches: list[list]) -> dict[int, tuple]:
    """Replace repeated pairs in ``stretches`` by numbers, the most frequent first; returns each number's pair."""
    rules: dict[int, tuple] = {}
    count: Counter = Counter()
    places: dict[tuple, set[int]] = defaultdict(set)

    def enter(i: int, pairs: Iterable[tuple]) -> None:
        for pair in pairs:
            count[pair] += 1
            places[pair].add(i)

    for i, stretch in enumerate(stretches):
        enter(i, zip(stretch, stretch[1:]))
    # Symbols are letters or numbers, so ties are settled by their text.
    queue = [(-n, str(pair), pair) for pair, n in count.items() if n > 1]
    heapify(queue)
    while queue:
        n, _, pair = heappop(queue)
        if -n != count[pair]:
            if count[pair] > 1:
                heappush(queue, (-count[pair], str(pair), pair))
            continue
        rules[number := len(rules)] = pair
        fresh = set()
        for i in places.pop(pair):
            old, new, at = stretches[i], [], 0
            while at < len(old):
                hit = tuple(old[at : at + 2]) == pair
                new.append(number if hit else old[at])
                at += 2 if hit else 1
            if len(new) < len(old):
                count.subtract(zip(old, old[1:]))
                enter(i, zip(new, new[1:]))
                fresh.update(p for p in zip(new, new[1:]) if number in p)
                stretches[i] = new
        for p in fresh:
            if count[p] > 1:
                heappush(queue, (-count[p], str(p), p))
    return rules


def cheapest_edits(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits for each conversation, given as a string of turn symbols.

    Edits are Keep, Rerole, Delete and Insert by their initials; of equally cheap ones the first in
    ASCII order is taken. All conversations share one grammar and the tables of its rules.
    """
    wanted = [c for c in dict.fromkeys(conversations) if c]
    numbers = {s: i for i, s in enumerate(dict.fromkeys(c[at : at + STRETCH] for c in wanted for at in range(0, len(c), STRETCH)))}
    stretches = [list(s) for s in numbers]
    rules = re_pair(stretches)
    tables: dict = {symbol: turn_table(symbol) for symbol in set("".join(numbers))}
    for number, (left, right) in rules.items():
        tables[number] = joined(tables[left], tables[right])

    def product(parts: list[Table]) -> Table:
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    whole = [product([tables[symbol] for symbol in stretch]) for stretch in stretches]
    result = {"": (0, "")}
    for c in wanted:
        table = product([whole[numbers[c[at : at + STRETCH]]] for at in range(0, len(c), STRETCH)])
        closing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, after = min((e.cost + INSERT * len(closing[after]), e.rank, after) for (before, after), e in table.items() if before == START)
        result[c] = (cost, written(table[START, after].rope) + closing[after])
    return result


def faults(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """The symbols of a conversation's roles and texts, and how many turns have each fault as their first.

    A turn without any character but white space is blank, one whose role and text came before is a duplicate,
    and one whose last character does not close a sentence is truncated. ``illegal`` counts neighbours
    whose roles may not follow each other.
    """
    symbols, seen, n = [], set(), Counter(blank=0, duplicate=0, truncated=0)
    for turn in turns:
        role, text = turn[0][:1], turn[1].rstrip(SPACE)
        fault = "blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in CLOSING else ""
        seen.add(turn)
        n[fault] += 1
        initial = role if role and role in "sua" else "o"
        symbols.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [role[:1] for role, _ in turns]
    n["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return "".join(symbols), n


def repaired(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits of ``audit``."""
    out, state, rows = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = NEXT[state, role[0]] if edit == "K" else ANSWER[state]
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name, by ``conv_id``,
    conversations that have lost all their turns. Turns are ordered by number, NULL first, then role and text;
    a NULL role or text counts as empty. ``gaps`` are the numbers missing between the first and the last.

    The result reads ``(system? (user assistant)+)?``. Keeping a turn is free, a new role and an inserted
    empty turn cost 2, deletion costs 3 and is the only way for blank and repeated turns; a truncated turn
    that stays adds 1. ``audit`` lists the edits. Conversations without turns have zeros and empty results.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["row"].dataType).alias("row")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    schema = f"conv_id {whole.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired array<struct<role:string,text:string>>"
    text_pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, texts = [], []
            for rows in batch.column(1).to_pylist():
                numbers.append({row["turn"] for row in rows} - {None})
                texts.append([(row["role"], row["text"]) for row in rows])
            found = [faults(t) for t in texts]
            edits = cheapest_edits(symbols for symbols, _ in found)
            out: dict[str, list] = {c: [n[c] for _, n in found] for c in COUNTS}
            out["gaps"] = [max(n) - min(n) + 1 - len(n) if n else 0 for n in numbers]
            out["cost"] = [edits[symbols][0] for symbols, _ in found]
            audits = [edits[symbols][1] for symbols, _ in found]
            columns = [batch.column(0), *(pa.array(out[c], pa.int64()) for c in COUNTS), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(map(repaired, texts, audits), text_pair)], ["conv_id", *COUNTS, "audit", "repaired"])

    return whole.mapInArrow(repair, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repair of every conversation with a digest of the repaired turns instead of their text."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
