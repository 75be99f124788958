"""Repair of the turn structure of conversations by generalised LR parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
The parser reads the initials of the roles. For every turn it may keep it, give it another role or delete
it, and it may insert an empty turn anywhere; each edit has a cost. All ways to go on are followed at once
in a graph-structured stack: a stack is known by its top and what lies directly below, all else is shared,
and of two parses that lead to equal stacks the one with the smaller (cost, audit) stays. The audit names
the edits in order by their initials: D(elete), I(nsert), K(eep), R(erole).

Long conversations are parsed in blocks. Where a block does not begin a conversation, it is parsed from
every stack that can occur, so blocks need not wait for each other and fit together afterwards. Texts travel
once, in order, to be hashed; no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickcast.llm.tables import stored

#: ASCII white space.
SPACE = " \t\n\v\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Turns that are parsed together.
BLOCK_TURNS = 1000

# The LR automaton of  chat = | turns | s turns;  turns = u a | turns u a.
SHIFTS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 6}, 5: {"u": 6}, 6: {"a": 7}}
REDUCES = {3: 2, 7: 3}  # state: symbols that become ``turns``
AFTER_TURNS = {0: 4, 1: 5}
ACCEPTING = (0, 4, 5)

Stack = tuple[int, ...]
Parse = tuple[int, str]  # cost and audit


def _read(stack: Stack, symbol: str) -> Stack | None:
    """The stack after shifting ``symbol`` and reducing what is complete; None if it does not fit."""
    if symbol not in SHIFTS[stack[-1]]:
        return None
    stack = (*stack, SHIFTS[stack[-1]][symbol])
    if stack[-1] in REDUCES:
        stack = stack[:-REDUCES[stack[-1]]]
        stack = (*stack, AFTER_TURNS[stack[-1]])
    return stack


def _all_moves() -> dict[Stack, dict[str, Stack]]:
    """Every stack that can occur, with where each symbol leads. They are few, since ``turns`` absorbs all pairs."""
    moves, todo = {}, [(0,)]
    while todo:
        stack = todo.pop()
        if stack not in moves:
            moves[stack] = {s: after for s in ROLES if (after := _read(stack, s))}
            todo.extend(moves[stack].values())
    return moves


MOVES = _all_moves()
STACKS = sorted(MOVES)


@dataclass(frozen=True)
class EditCosts:
    """What an edit costs; a truncated turn that is not deleted costs ``truncated`` more."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _better(tops: dict[Stack, Parse], stack: Stack, parse: Parse) -> bool:
    if stack in tops and tops[stack] <= parse:
        return False
    tops[stack] = parse
    return True


def _with_inserts(tops: dict[Stack, Parse], costs: EditCosts) -> dict[Stack, Parse]:
    todo = list(tops)
    while todo:
        stack = todo.pop()
        cost, audit = tops[stack]
        for symbol, after in MOVES[stack].items():
            if symbol != "s" and _better(tops, after, (cost + costs.insert, audit + "I")):
                todo.append(after)
    return tops


def parse_turns(turns: list[tuple[str, bool, bool]], costs: EditCosts, start: Stack = (0,)) -> dict[Stack, Parse]:
    """The best parse of ``turns`` (initial of the role, must be deleted, is truncated) for each stack at the end."""
    tops = _with_inserts({start: (0, "")}, costs)
    for initial, unusable, truncated in turns:
        after: dict[Stack, Parse] = {}
        extra = costs.truncated if truncated else 0
        for stack, (cost, audit) in tops.items():
            _better(after, stack, (cost + costs.delete, audit + "D"))
            for symbol, to in () if unusable else MOVES[stack].items():
                if symbol == initial:
                    _better(after, to, (cost + extra, audit + "K"))
                elif symbol != "s":
                    _better(after, to, (cost + extra + costs.rerole, audit + "R"))
        tops = _with_inserts(after, costs)
    return tops


@dataclass
class Block:
    """Counts and parses of consecutive turns of one conversation."""

    turns: list[tuple[str, bool, bool]] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)  # distinct turn numbers in order, null left out
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0

    def add(self, number: int | None, initial: str, end: str, seen: bool) -> None:
        blank, duplicate = not end, bool(end) and seen
        truncated = not blank and not duplicate and end not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self.turns.append((initial, blank or duplicate, truncated))
        if number is not None and (not self.numbers or self.numbers[-1] != number):
            self.numbers.append(number)

    def row(self, chat: object, block: int, costs: EditCosts, begins: bool) -> tuple:
        initials = [initial for initial, *_ in self.turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        parses = [{"start": STACKS.index(start), "end": STACKS.index(end), "cost": cost, "audit": audit}
                  for start in ([(0,)] if begins else STACKS) for end, (cost, audit) in parse_turns(self.turns, costs, start).items()]
        return (chat, block, initials[0], initials[-1], illegal, self.numbers[0] if self.numbers else None,
                self.numbers[-1] if self.numbers else None, len(self.numbers), self.blank, self.duplicate, self.truncated, parses)


BLOCK_FIELDS = ("block long, first string, last string, illegal long, low long, high long, numbers long, blank long, duplicate long, "
                "truncated long, parses array<struct<start: int, end: int, cost: long, audit: string>>")
RESULT_FIELDS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _parse_blocks(facts: DataFrame, costs: EditCosts) -> DataFrame:
    """Blocks of turns from rows that lie in order; a task's first block may continue a conversation of the task before."""
    schema = StructType([facts.schema["conv_id"], *StructType.fromDDL(BLOCK_FIELDS).fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chat, before, count, begins, done = Block(), None, None, 0, False, []
        for batch in batches:
            for own, number, digest, initial, end, seen in zip(*(column.to_pylist() for column in batch.columns)):
                if block.turns and (own != chat or len(block.turns) == BLOCK_TURNS):
                    done.append(block.row(chat, count, costs, begins))
                    block, count, begins = Block(), count + 1, own != chat
                block.add(number, initial, end, seen or (own, number, digest) == before)
                chat, before = own, (own, number, digest)
            yield from rows(done)
            done = []
        if block.turns:
            yield from rows([block.row(chat, count, costs, begins)])

    def rows(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=arrow)

    arrow = to_arrow_schema(schema)
    return facts.mapInArrow(parse, schema).withColumn("part", F.spark_partition_id())


class Repair:
    """One conversation: its blocks come first, then its turns in order, of which only a hash is kept."""

    def __init__(self, chat: object):
        self.chat, self.parses, self.last, self.high, self.low = chat, {(0,): (0, "")}, None, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "numbers"), 0)
        self.hash, self.audit, self.at, self.written, self.system = hashlib.sha256(), None, 0, 0, False

    def add_block(self, block: dict) -> None:
        for name in self.counts:
            self.counts[name] += block[name]
        if self.last is not None:
            self.counts["illegal"] += self.last + block["first"] not in ("su", "ua", "au")
            self.counts["numbers"] -= block["low"] is not None and block["low"] == self.high
        self.last = block["last"]
        if block["low"] is not None:
            self.low, self.high = block["low"] if self.low is None else self.low, block["high"]
        parses: dict[Stack, Parse] = {}
        for part in block["parses"]:
            if (before := self.parses.get(STACKS[part["start"]])) is not None:
                _better(parses, STACKS[part["end"]], (before[0] + part["cost"], before[1] + part["audit"]))
        self.parses = parses

    def finish_parse(self) -> None:
        self.cost, self.audit = min(parse for stack, parse in self.parses.items() if stack[-1] in ACCEPTING)
        self.system = (len(self.audit) - self.audit.count("D")) % 2 == 1  # all others come in pairs

    def write(self, role: str | None, text: str) -> None:
        """Add a turn to the repaired conversation; without a role it takes the one that fits there."""
        fitting = ("user", "assistant")[(self.written - self.system) % 2]
        self.hash.update(("\n" * (self.written > 0) + (role or fitting) + ":" + text).encode())
        self.written += 1

    def write_inserts(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.write(None, "")
            self.at += 1

    def add_turn(self, role: str, text: str) -> None:
        if self.audit is None:
            self.finish_parse()
        self.write_inserts()
        edit = self.audit[self.at]
        if edit != "D":
            self.write(role if edit == "K" else None, text)
        self.at += 1

    def row(self) -> tuple:
        self.write_inserts()
        gaps = self.high - self.low + 1 - self.counts["numbers"] if self.low is not None else 0
        return (self.chat, gaps, *(self.counts[name] for name in ("blank", "duplicate", "truncated", "illegal")),
                self.cost, self.audit, self.hash.hexdigest())


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    Turns are taken in order of ``turn``, null first; those with equal numbers by role and a digest of role
    and text. Null roles and texts count as one space. A turn is blank if it has no character but ASCII
    white space, else a duplicate if role and text occurred earlier, else truncated if it does not end with
    ``.``, ``!`` or ``?`` before white space. Blank and duplicate turns must be deleted. ``gaps`` counts the
    missing turn numbers, ``illegal`` the neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` are those of the cheapest edits, of equally cheap ones the first by audit;
    ``repaired_sha256`` is the hash of the repaired turns, as lines ``role:text``. Rows without ``conv_id``
    form one conversation; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turns = turns.withColumn("digest", digest)
    order = ["conv_id", "turn", "role", "digest"]
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    facts = turns.select(*order, F.substring("role", 1, 1).alias("initial"), end.alias("end"))
    first = facts.groupBy(F.col("conv_id").alias("chat"), F.col("digest").alias("known")).agg(
        F.count("*").alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("first")).where("n > 1")
    # null comes before every number, so with a null among the copies each numbered one is a repeat
    repeated = F.coalesce(F.col("turn").isNotNull() & ((F.col("numbered") < F.col("n")) | (F.col("turn") > F.col("first"))), F.lit(False))
    facts = facts.join(first, facts["conv_id"].eqNullSafe(first["chat"]) & (facts["digest"] == first["known"]), "left")
    facts = facts.withColumn("seen", repeated).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(_parse_blocks(facts.select("conv_id", "turn", "digest", "initial", "end", "seen"), costs), "turn-blocks")
    both = blocks.unionByName(turns, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("part").isNull(), "part", "block", *order[1:])
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(RESULT_FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            chats, parts, roles, texts = (batch.column(name).to_pylist() for name in ("conv_id", "part", "role", "text"))
            for i, part in enumerate(parts):
                if current is None or current.chat != chats[i]:
                    if current is not None:
                        done.append(current.row())
                    current = Repair(chats[i])
                if part is None:
                    current.add_turn(roles[i], texts[i])
                else:
                    current.add_block({name: batch.column(name)[i].as_py() for name in blocks_columns})
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=arrow)
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, current.row()))], schema=arrow)

    blocks_columns = [name for name in blocks.columns if name not in ("conv_id", "part", "block")]
    return both.drop("turn", "digest").mapInArrow(repair, schema)
