"""Repair of conversations whose turns are missing, repeated, cut off or under a wrong role.

A sound conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant. The cheapest edits that lead there are a shortest path
through a lattice of turns read and roles written; it is searched from both ends at once. The
search sees a letter or two per turn. The texts pass by once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.lines import BLANKS
from skyweave.llm.text import blocks

#: Turns that one search looks at; longer conversations are searched piece by piece.
PIECE = 1024

#: The initial of the role that an inserted or changed turn gets after each other one ("" for none).
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
PREVIOUS = {"": (), "s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ahead(turns: tuple[str, ...], node: tuple[int, str]) -> Iterator[tuple[tuple[int, str], int, str]]:
    """The nodes (turns read, last initial written) after one, each with the edit that leads there and its cost."""
    read, last = node
    yield (read, NEXT[last]), INSERT, "I"
    if read < len(turns):
        initial, fault = turns[read]
        yield (read + 1, last), DELETE, "D"
        if fault in "-t":
            extra = TRUNCATED if fault == "t" else 0
            yield (read + 1, NEXT[last]), REROLE + extra, "R"
            if last in PREVIOUS.get(initial, ()):
                yield (read + 1, initial), extra, "K"


def _behind(turns: tuple[str, ...], node: tuple[int, str]) -> Iterator[tuple[tuple[int, str], int, str]]:
    """The nodes before one, each with the edit that leads from there and its cost."""
    read, last = node
    initial, fault = turns[read - 1] if read else ("", "b")
    extra = TRUNCATED if fault == "t" else 0
    if read:
        yield (read - 1, last), DELETE, "D"
    for before in PREVIOUS[last]:
        if last != "s":
            yield (read, before), INSERT, "I"
        if fault in "-t":
            if last != "s":
                yield (read - 1, before), REROLE + extra, "R"
            if initial == last:
                yield (read - 1, before), extra, "K"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[str, ...], entry: str, exits: tuple[str, ...]) -> tuple[int, str] | None:
    """The least cost, and of equally cheap edits the first in ASCII order, from initial `entry` to one of `exits`.

    Each turn is two letters: its role's initial and its fault, `b`lank, `d`uplicate,
    `t`runcated or `-`. Both searches take nodes by cost and then by turns read, as only a kept
    turn costs nothing; so a node's edits are final when it is taken. They go on until no
    crossing can be as cheap as the best one.
    """
    labels = {(0, entry): (0, "")}, {(len(turns), last): (0, "") for last in exits}
    heaps = [(0, 0, (0, entry))], [(0, 0, (len(turns), last)) for last in exits]
    done, best = (set(), set()), 0 if labels[0].keys() & labels[1].keys() else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        own, other = labels[back], labels[not back]
        cost, _, node = heappop(heaps[back])
        if node in done[back]:
            continue
        done[back].add(node)
        audit = own[node][1]
        for reached, step, edit in (_behind if back else _ahead)(turns, node):
            label = cost + step, edit + audit if back else audit + edit
            if reached not in done[back] and (reached not in own or label < own[reached]):
                own[reached] = label
                heappush(heaps[back], (label[0], len(turns) - reached[0] if back else reached[0], reached))
                if reached in other:
                    best = min(best, label[0] + other[reached][0])
    crossings = labels[0].keys() & labels[1].keys()
    return min(((labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1]) for n in crossings), default=None)


class _Conversation:
    """What is known of a conversation so far: counts, and the cheapest edits for each role that it may have come to."""

    def __init__(self, key):
        self.key, self.piece, self.last, self.turn = key, [], None, None
        self.least, self.distinct, self.illegal = None, 0, 0
        self.faults = {"b": 0, "d": 0, "t": 0, "-": 0}
        self.routes = {"": (0, "")}

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if len(self.piece) == PIECE:
            self.routes = {last: route for last in NEXT if (route := self._best((last,)))}
            self.piece = []
        if turn is not None and turn != self.turn:
            self.least = turn if self.least is None else self.least
            self.turn, self.distinct = turn, self.distinct + 1
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        self.faults[fault] += 1
        self.piece.append(initial + fault)

    def _best(self, exits: tuple[str, ...]) -> tuple[int, str] | None:
        found = ((route, cheapest_edits(tuple(self.piece), entry, exits)) for entry, route in self.routes.items())
        return min(((cost + more[0], audit + more[1]) for (cost, audit), more in found if more), default=None)

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.turn - self.least + 1 - self.distinct
        return self.key, gaps, self.faults["b"], self.faults["d"], self.faults["t"], self.illegal, *self._best(("", "a"))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        schema = pa.schema([("conv_id", batch.schema[0].type), *((n, pa.int64()) for n in names), ("audit", pa.string())])
        found = []
        for key, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or key != current.key:
                if current is not None:
                    found.append(current.row())
                current = _Conversation(key)
            current.add(turn, initial, fault)
        yield _table(found, schema)
    if current is not None:
        yield _table([current.row()], schema)


def _plain(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    `audit` has a letter per edit, in order: `K`eep a turn, `R`ename its role to user or assistant,
    `D`elete it, or `I`nsert an empty one. Blank turns and those that repeat role and text of an
    earlier one must go; the others may be truncated, which means that they don't end with
    `.`, `!` or `?`. `gaps` are numbers missing between turns, and `illegal` neighbours have roles
    that can't follow each other. Turns without a number come first, and those that share one
    are ordered by role and a digest of the text. A null role or text is one space. Turns
    without `conv_id` form one conversation. An empty table has none.

    A conversation passes through one task, a few bytes for each turn.
    """
    bare = F.rtrim(F.col("text"), F.lit(BLANKS))
    marks = _plain(turns).select("conv_id", "turn", "role", "digest", (F.length(bare) == 0).alias("blank"),
                                 (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    copy = F.row_number().over(earlier)
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(F.col("truncated"), "t").otherwise("-")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    ordered = marks.withColumn("copy", copy).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
    return ordered.select("conv_id", "turn", initial.alias("initial"), fault.alias("fault")).mapInArrow(
        _audits, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {AUDIT}")


class _Repair:
    """Applies the edits of one conversation to its turns as they come by."""

    def __init__(self, key, audit: str):
        self.key, self.audit, self.at, self.last, self.position = key, audit, 0, "", 0
        self.size, self.sha = len(audit) - audit.count("D"), hashlib.sha256()

    def _write(self, edit: str, role: str, text: str) -> tuple:
        self.sha.update(("\n" if self.position else "").encode() + f"{role}:{text}".encode())
        self.position += 1
        return self.key, self.position, edit, role, text, self.sha.hexdigest(), self.position == self.size

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at, self.last = self.at + 1, NEXT[self.last]
            yield self._write("I", ROLES[self.last], "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            self.last = role[0]
            yield self._write(edit, role, text)
        elif edit == "R":
            self.last = NEXT[self.last]
            yield self._write(edit, ROLES[self.last], text)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema[0].type), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                            ("text", pa.string()), ("sha256", pa.string()), ("is_last", pa.bool_())])
        for block in blocks(batch, "text"):
            found = []
            for key, audit, role, text in zip(*(c.to_pylist() for c in block.columns), strict=True):
                if audit is None:
                    found += current.turn(role, text)
                else:
                    if current is not None:
                        found += current.inserted()
                    current = _Repair(key, audit)
            yield _table(found, schema)
    if current is not None:
        yield _table(list(current.inserted()), schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of their audits, numbered from 1 by `position`.

    Each has its `edit`, role and text, and `sha256`, the digest of the conversation up to
    there (`role:text` in lines). A conversation that loses all its turns has no rows. Turns pass
    by in order and aren't gathered, however long a conversation is.
    """
    plan = audits.select("conv_id", "audit")
    both = _plain(turns).unionByName(plan, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _repairs, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, edit string, role string, text string, "
                  "sha256 string, is_last boolean")


def repair_report(turns: DataFrame, conversations: DataFrame, path: str) -> DataFrame:
    """For each `conv_id` of `conversations` its faults and edits, and a digest of the repaired turns.

    Those without a turn have no faults and need no edits. Audits are stored under `path`, so
    that they are made once.
    """
    audit_conversations(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    last = repair_conversations(turns, audits).where("is_last").select("conv_id", F.col("sha256").alias("repaired_sha256"))
    rows = conversations.select("conv_id").distinct()
    for found in (audits, last):
        found = found.withColumnRenamed("conv_id", "own_id")
        rows = rows.join(found, F.col("conv_id").eqNullSafe(F.col("own_id")), "left").drop("own_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
