"""Repair of conversation structure by the cheapest edits.

A conversation should be ``(s?(ua)+)?`` by the initials of its roles: at most one
system turn, then user and assistant in turn, ending with the assistant. Turns
without text or that repeat an earlier one must go; a turn that breaks off in
mid-sentence may stay at a price. Edits and their costs:

====== ===== ==================================================================
K(eep)   0   the turn stays as it is; 5 if it is truncated
R(ole)   1   it becomes a user or assistant turn; 5 more if it is truncated
D(elete) 2
I(nsert) 5   an empty user or assistant turn
====== ===== ==================================================================

The ways to repair a conversation are the paths of a lattice: so many turns read,
and the last role written. Two searches by cost, one from the start and one from
the end, meet in it; once every cheapest crossing is known, the path whose edits
spell the first string in ASCII order is taken.

After five sound turns in alternating roles, every cheapest path keeps the middle
one: leaving the rhythm and coming back costs more than it can save. The lattice is
cut there, and what lies before is settled and leaves the memory. Conversations are
read as sorted streams, so a very long one needs no more room than a short one.

Null roles and texts count as one blank, so such a text goes and such a role is
rewritten. Turns sort by number, then role and text; null numbers come first. Exact
copies of a row are repeated turns. A null conversation id is a conversation of its
own. An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}     # last role written -> what may come next
ALTERNATING = {"ua", "au"}
PINNED = 5                                               # sound turns whose middle one is always kept
BLOCK = 1_000_000                                        # characters returned at once


def lattice(turns: str) -> dict[tuple, list[tuple]]:
    """Node (turns read, last role) -> its edits (letter, cost, next node), in ASCII order.

    A turn is the initial of its role, a capital if it is truncated, or ``-`` if it must go.
    """
    edits = {}
    for i in range(len(turns) + 1):
        for last, follow in FOLLOWS.items():
            out = edits[i, last] = []
            turn = turns[i:i + 1]
            if turn:
                out.append(("D", 2, (i + 1, last)))
            out += [("I", 5, (i, role)) for role in follow if role in NAMES]
            if turn and turn != "-":
                role, price = turn.lower(), 5 * turn.isupper()
                if role in follow:
                    out.append(("K", price, (i + 1, role)))
                out += [("R", 1 + price, (i + 1, new)) for new in follow if new in NAMES and new != role]
    return edits


def _turned(edits: dict) -> dict:
    back = {node: [] for node in edits}
    for node, out in edits.items():
        for letter, cost, to in out:
            back[to].append((letter, cost, node))
    return back


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, first: str = "", last: str = "") -> tuple[int, str]:
    """Cost and letters of the cheapest repair, from role ``first`` to role ``last``.

    Without ``last`` the conversation ends here: with an assistant turn, or empty.
    """
    start = (0, first)
    ends = {(len(turns), role) for role in ([last] if last else ["a", ""])}
    ways = lattice(turns)
    sides = [(ways, {start: 0}, [(0, start)]), (_turned(ways), dict.fromkeys(ends, 0), [(0, end) for end in sorted(ends)])]
    settled, best = [{}, {}], inf
    reach = lambda side: sides[side][2][0][0] if sides[side][2] else inf
    while reach(0) + reach(1) <= best and min(reach(0), reach(1)) < inf:
        side = int(reach(1) < reach(0))
        edits, known, heap = sides[side]
        cost, node = heappop(heap)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        best = min(best, cost + sides[1 - side][1].get(node, inf))
        for _, price, to in edits[node]:
            if cost + price < known.get(to, inf):
                known[to] = cost + price
                heappush(heap, (cost + price, to))
    # Nodes nearer than a search has reached have their final distance.
    ahead = {node: cost for node, cost in settled[0].items() if cost < reach(0)}
    left = {node: cost for node, cost in settled[1].items() if cost < reach(1)}
    # From the crossings back to the start: nodes of the first search on a cheapest path.
    useful = [node for node, cost in ahead.items()
              if node in ends and cost == best or any(cost + price + left.get(to, inf) == best for _, price, to in ways[node])]
    on_path = set(useful)
    while useful:
        node = useful.pop()
        for _, price, before in sides[1][0][node]:
            if before not in on_path and ahead.get(before, inf) + price == ahead[node]:
                on_path.add(before)
                useful.append(before)
    node, spent, letters = start, 0, []
    while node not in ends or spent < best:
        letter, price, node = next(
            edit for edit in ways[node] if spent + edit[1] + left.get(edit[2], inf) == best
            or edit[2] in on_path and spent + edit[1] == ahead[edit[2]])
        spent += price
        letters.append(letter)
    return best, "".join(letters)


class Conversation:
    """One conversation, read turn by turn."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.low = self.high = None
        self.numbers = 0
        self.before = None      # initial of the turn before
        self.role = ""          # last role of the settled part
        self.turns, self.codes, self.sound = [], "", 0

    def read(self, number: int | None, role: str, text: str, again: bool) -> Iterator[tuple]:
        """Take the next turn; yields the edits that this settles."""
        if number is not None and number != self.high:
            self.low = number if self.low is None else self.low
            self.high, self.numbers = number, self.numbers + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        said = text.rstrip(BLANKS)
        cut = False
        if not said:
            self.blank += 1
        elif again:
            self.duplicate += 1
        elif cut := said[-1] not in ".!?":
            self.truncated += 1
        code = "-" if not said or again else role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.sound = 0 if cut or code not in NAMES else self.sound + 1 if self.codes[-1:] + code in ALTERNATING else 1
        self.turns.append((role, text))
        self.codes += code.upper() if cut else code
        if self.sound >= PINNED:
            yield from self.settle(len(self.codes) - PINNED // 2, self.codes[-1 - PINNED // 2])

    def settle(self, upto: int, last: str = "") -> Iterator[tuple]:
        """(edit, role, text) of the first ``upto`` turns; role and text are null for deleted ones."""
        cost, letters = cheapest_edits(self.codes[:upto], self.role, last)
        self.cost += cost
        turns = iter(self.turns[:upto])
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(turns)
            if letter == "D":
                yield letter, None, None
                continue
            if letter != "K":
                role = NAMES["a" if self.role == "u" else "u"]
            self.role = role[:1]
            yield letter, role, text
        self.turns, self.codes = self.turns[upto:], self.codes[upto:]

    def end(self) -> Iterator[tuple]:
        yield from self.settle(len(self.codes))

    @property
    def gaps(self) -> int:
        return 0 if self.low is None else self.high - self.low + 1 - self.numbers


def _edits(batches) -> Iterator[tuple]:
    """(conversation id, Conversation, edit) of sorted turns; the edit is null at each conversation's end."""
    key = found = None
    for batch in batches:
        for conv_id, number, role, text, listed, again in zip(*(c.to_pylist() for c in batch.columns)):
            if found is None or conv_id != key:
                if found:
                    yield from ((key, found, edit) for edit in found.end())
                    yield key, found, None
                key, found = conv_id, Conversation()
            if not listed:
                yield from ((key, found, edit) for edit in found.read(number, role, text, again))
    if found:
        yield from ((key, found, edit) for edit in found.end())
        yield key, found, None


def _turn_rows(batches) -> Iterator[tuple]:
    place = 0
    for key, _, edit in _edits(batches):
        if edit is None:
            place = 0
            continue
        letter, role, text = edit
        place += letter != "D"
        yield key, None if letter == "D" else place, letter, role, text


def _report_rows(batches) -> Iterator[tuple]:
    letters, lines, digest = [], 0, hashlib.sha256()
    for key, found, edit in _edits(batches):
        if edit is None:
            yield (key, found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost,
                   "".join(letters), digest.hexdigest())
            letters, lines, digest = [], 0, hashlib.sha256()
            continue
        letter, role, text = edit
        letters.append(letter)
        if letter != "D":
            digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
            lines += 1


def _mapped(turns: DataFrame, ids: DataFrame | None, rows, columns: str) -> DataFrame:
    """``rows`` over the sorted turns of all conversations, as a table of conv_id and ``columns``."""
    from pyspark.sql.pandas.types import to_arrow_type

    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), value("role"), value("text"),
                         F.lit(False).alias("listed"))
    if ids is not None:
        given = given.union(ids.select("conv_id").distinct().select(
            "conv_id", F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(True)))
    # One shuffle serves both orders: equal turns beside each other, then turns by number.
    same = Window.partitionBy("conv_id", "listed", "role", "text").orderBy(F.asc_nulls_first("turn"))
    in_order = given.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
    key_type = to_arrow_type(turns.schema["conv_id"].dataType)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        import pyarrow as pa

        types = {"long": pa.int64(), "string": pa.string()}
        fields = [pa.field("conv_id", key_type)] + [pa.field(*c.split()[:1], types[c.split()[1]]) for c in columns.split(", ")]
        block, size = [], 0
        for row in rows(batches):
            block.append(row)
            size += 100 + len(row[-1] or "") + len(row[-2] or "")
            if size > BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), fields)], schema=pa.schema(fields))
                block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), fields)], schema=pa.schema(fields))

    return in_order.mapInArrow(run, f"conv_id {kind}, {columns}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit in order: conv_id, place among the remaining turns, edit, role and text."""
    return _mapped(turns, None, _turn_rows, "place long, edit string, role string, text string")


def structure_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and its cheapest repair as edits, cost and hash.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles may
    not follow each other. ``audit`` has a letter for each edit; ``repaired_sha256``
    hashes the repaired turns as ``role:text`` lines. A conversation that only
    ``ids`` names has no turns and nothing to repair.
    """
    return _mapped(turns, ids, _report_rows, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                   "cost long, audit string, repaired_sha256 string")
