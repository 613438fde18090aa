"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns may be kept, given another role or deleted, and empty
ones inserted; each edit has a cost.  The cheapest edits are found while a
conversation's turns go by in order.  For each state that the repaired turns
can be in (nothing yet, after a system, a user or an assistant turn) one
survivor is carried along, its cheapest edits so far.  Survivors share most of
these, as a tree: a part of it is freed once no survivor refers to it, and what
all survivors have in common is settled and handed out.  So a task holds the
few turns that are still open, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANKS = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
FOLLOW = {"su", "ua", "au"}
ROWS_OUT = 1000


@dataclass(frozen=True)
class Costs:
    """What each edit costs; ``truncated`` is added for a turn that is kept although its last sentence breaks off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _next(state: int) -> int:
    """The state after a turn of the only role but system that may follow."""
    return ASSISTANT if state == USER else USER


def _with_inserts(survivors: dict, costs: Costs) -> dict:
    """Survivors ``(cost, order, inserted, ...)``, also those that end in inserted turns."""
    for _ in range(2):
        for state, (cost, order, inserted, *rest) in list(survivors.items()):
            longer = (cost + costs.insert, order, inserted + 1, *rest)
            if longer < survivors.get(_next(state), (float("inf"),)):
                survivors[_next(state)] = longer
    return survivors


@lru_cache(maxsize=100_000)
def _step(survivors: tuple, initial: str, bad: bool, truncated: bool, costs: Costs) -> tuple[tuple, int, tuple]:
    """The survivors after one more turn, what all of them cost more, and which edits each adds to which survivor.

    A survivor is ``(state, cost, order, inserted)``.  Those of equal ``order``
    have the same edits up to their last ``inserted`` ones; others compare as
    their edits do, letter by letter.
    """
    found: dict[int, tuple] = {}
    for state, cost, order, inserted in survivors:
        options = [(state, costs.delete, "D")]
        if not bad:
            more = costs.truncated if truncated else 0
            options.append((_next(state), costs.rerole + more, "R"))
            if (initial, state) in AFTER:
                options.append((AFTER[initial, state], more, "K"))
        for new, added, edit in options:
            option = (cost + added, (order, "I" * inserted + edit), 0, state, edit)
            found[new] = min(found.get(new, option), option)
    orders = {order: i for i, order in enumerate(sorted({order for _, order, *_ in found.values()}))}
    found = {s: (cost, orders[order], *rest) for s, (cost, order, *rest) in found.items()}
    found = _with_inserts(found, costs)
    least = min(cost for cost, *_ in found.values())
    # From any state, two inserts and a delete are enough to go on as from another.
    most = least + 2 * costs.insert + costs.delete
    found = {s: f for s, f in found.items() if f[0] <= most}
    return (
        tuple((s, cost - least, order, inserted) for s, (cost, order, inserted, *_) in found.items()),
        least,
        tuple((s, state, edit + "I" * inserted) for s, (_, _, inserted, state, edit) in found.items()),
    )


class Part:
    """Edits that some survivors share; ``refers`` lists the parts that go on from here."""

    __slots__ = ("above", "edits", "refers")

    def __init__(self, above: Part | None, edits: str):
        self.above, self.edits, self.refers = above, bytearray(edits.encode()), []
        if above is not None:
            above.refers.append(self)


class Conversation:
    """One conversation whose turns are added in order."""

    def __init__(self, costs: Costs):
        self.costs = costs
        start = _with_inserts({NOTHING: (0, 0, 0)}, costs)
        self.survivors = tuple((state, *rest) for state, rest in start.items())
        self.root = Part(None, "")
        self.ends = {state: Part(self.root, "I" * inserted) for state, _, _, inserted in self.survivors}
        self.open: deque[tuple[str, str]] = deque()
        self.state, self.cost = NOTHING, 0
        self.faults: Counter[str] = Counter()
        self.last: tuple | None = None
        self.first_turn = self.turns = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple[str, str, str]]:
        """Take one more turn; returns the turns that are settled by now, as ``edit, role, text``."""
        words = text.rstrip(BLANKS)
        truncated = False
        if not words:
            fault = "blank"
        elif repeated or (turn, role, text) == self.last:
            fault = "duplicate"
        else:
            truncated = words[-1] not in ".!?"
            fault = "truncated" if truncated else ""
        self.faults[fault] += 1
        if self.last is not None and self.last[1][:1] + role[:1] not in FOLLOW:
            self.faults["illegal"] += 1
        if turn is not None:
            if self.first_turn is None:
                self.first_turn, self.turns = turn, 1
            elif turn != self.last[0]:
                self.turns += 1
        self.last = (turn, role, text)
        bad = fault in ("blank", "duplicate")
        self.open.append((role, "" if bad else text))
        self.survivors, cost, moves = _step(self.survivors, role[:1], bad, truncated, self.costs)
        self.cost += cost
        self._grow(moves)
        return self._settled(self.root)

    def _grow(self, moves: tuple) -> None:
        """Put each survivor's new edits on the tree, and free the parts that no survivor refers to any more."""
        goes_on = Counter(before for _, before, _ in moves)
        dead = [part for before, part in self.ends.items() if before not in goes_on]
        ends = {}
        for state, before, edits in moves:
            ends[state] = self.ends[before] if goes_on[before] == 1 else Part(self.ends[before], "")
            ends[state].edits += edits.encode()
        fewer = []
        while dead:
            part = dead.pop()
            part.above.refers.remove(part)
            (fewer if part.above.refers else dead).append(part.above)
        for part in fewer:
            while len(part.refers) == 1:  # a part with one reference left is one with the part that refers to it
                (below,) = part.refers
                part.edits += below.edits
                part.refers, below.refers = below.refers, []
                for other in part.refers:
                    other.above = part
                ends = {state: part if end is below else end for state, end in ends.items()}
        self.ends = ends

    def _settled(self, part: Part) -> Iterator[tuple[str, str, str]]:
        edits, part.edits = part.edits.decode(), bytearray()
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.open.popleft()
            if edit != "D":
                self.state = AFTER[role[:1], self.state] if edit == "K" else _next(self.state)
                if edit != "K":
                    role = "user" if self.state == USER else "assistant"
            yield edit, role, text

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """The turns that were still open."""
        allowed = [(cost, order, inserted, s) for s, cost, order, inserted in self.survivors if s in (NOTHING, ASSISTANT)]
        cost, *_, state = min(allowed)
        self.cost += cost
        parts = [self.ends[state]]
        while parts[-1].above is not None:
            parts.append(parts[-1].above)
        for part in reversed(parts):
            yield from self._settled(part)

    def gaps(self) -> int:
        """Turn numbers that are missing between the first and the last."""
        return 0 if self.first_turn is None else self.last[0] - self.first_turn + 1 - self.turns


def _in_order(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, turn, role, text, repeated`` with each conversation's turns in order in one partition.

    Only texts that occur more than once are matched with their rows, so the
    turns themselves move once.  ``repeated`` leaves out copies of one turn
    number, which follow each other.
    """
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    turns = df.select(
        F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").cast("bigint").alias("turn"),
        blank(role_col).alias("role"), blank(text_col).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    key = ["conv", "role", "digest"]
    # A NULL turn comes first, as it does in a struct.
    copies = turns.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = copies.select(*(F.col(c).alias(f"__{c}") for c in key), "first")
    same = [turns[c].eqNullSafe(copies[f"__{c}"]) for c in key]
    marked = turns.join(copies, same[0] & same[1] & same[2], "left").select(
        "conv", "turn", "role", "text", F.coalesce(F.struct("turn") != F.col("first"), F.lit(False)).alias("repeated")
    )
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    return marked.repartition("conv").sortWithinPartitions(*order)


def _conversations(batches: Iterable[pa.RecordBatch], costs: Costs) -> Iterator[tuple[object, Conversation, tuple | None]]:
    """Each conversation's id and state with each settled turn, and once more, with None, when it has ended."""
    now, open_ = None, None
    for batch in batches:
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text", "repeated"))):
            if open_ is None or conv != now:
                if open_ is not None:
                    yield from ((now, open_, t) for t in (*open_.finish(), None))
                now, open_ = conv, Conversation(costs)
            for settled in open_.add(*turn):
                yield now, open_, settled
    if open_ is not None:
        for settled in open_.finish():
            yield now, open_, settled
        yield now, open_, None


REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def report(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    One row for each different ``conv_col``, NULL being one.  ``gaps`` counts
    missing turn numbers; ``blank``, ``duplicate`` (role and text occurred
    earlier) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count turns
    by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other.  ``audit`` has a letter for each edit, in order: K keep,
    R other role, D delete, I insert; of equally cheap edits the first in
    alphabetical order.  ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.  Turns are taken by number, NULL first, then by role
    and text.  NULL roles and texts are read as a space.  A role is known by
    its first letter.
    """
    turns = _in_order(df, conv_col, turn_col, role_col, text_col)
    kind = turns.schema["conv"].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        audit: list[str] = []
        digest, joint = hashlib.sha256(), b""
        for conv, found, settled in _conversations(batches, costs):
            if settled is not None:
                edit, role, text = settled
                audit.append(edit)
                if edit != "D":
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
                continue
            faults = (found.faults[f] for f in ("blank", "duplicate", "truncated", "illegal"))
            yield conv, found.gaps(), *faults, found.cost, "".join(audit), digest.hexdigest()
            audit, digest, joint = [], hashlib.sha256(), b""

    return _mapped(turns, rows, f"conv {kind}, {REPORT}").withColumnRenamed("conv", conv_col)


def repair(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """The repaired conversations: ``conv_col``, ``place`` from 0, ``edit`` (K, R or I, as in ``report``), ``role``, ``text``.

    Conversations without a usable turn have no row.
    """
    turns = _in_order(df, conv_col, turn_col, role_col, text_col)
    kind = turns.schema["conv"].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conv, _, settled in _conversations(batches, costs):
            if settled is None:
                place = 0
            elif settled[0] != "D":
                yield conv, place, *settled
                place += 1

    schema = f"conv {kind}, place bigint, edit string, role string, text string"
    return _mapped(turns, rows, schema).withColumnRenamed("conv", conv_col)


def _mapped(turns: DataFrame, rows: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows`` makes of each partition, in batches of bounded size."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(batches)
        while held := list(islice(made, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)

    return turns.mapInArrow(mapped, schema)
