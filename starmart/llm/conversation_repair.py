"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. Edits lead through a lattice: a node is a number
of turns read and the role of the last turn written. Two searches by cost, from
the start and from the ends, meet in the middle; every crossing that is as cheap
as the best is finished, and the alphabetically least list of edits is taken.

Conversations are read in blocks of turns. All ways through a full block are
searched by a task of its own, so one very long conversation is shared out.
Texts stay out of all this: they are sorted once and edited as they pass.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ranking import with_position

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns of a conversation that are searched at once.
BLOCK_TURNS = 256
#: What the last turn written was: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after a turn whose role starts with this letter, by the state before it.
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The same after a new or changed turn, which is the user's or the assistant's.
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

WAYS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                 T.StructField("cost", T.LongType()), T.StructField("letters", T.StringType())]))
Node = tuple[int, int]


def _edits(turns: str, node: Node) -> Iterator[tuple[int, str, Node]]:
    """The cost, letter and result of each edit that is possible at a node.
    ``turns`` has two letters a turn: its role's initial and its fault."""
    read, state = node
    yield INSERT, "I", (read, WRITTEN[state])
    if 2 * read == len(turns):
        return
    role, fault = turns[2 * read:2 * read + 2]
    yield DELETE, "D", (read + 1, state)
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        yield REROLE + extra, "R", (read + 1, WRITTEN[state])
        if role in AFTER[state]:
            yield extra, "K", (read + 1, AFTER[state][role])


@functools.lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, start: int = START, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """The least cost, and the least letters at that cost, from the state
    ``start`` through all ``turns`` to one of ``ends``; None if there is no way.

    Equal costs are taken in the order of the turns, so all equally cheap ways
    to a node are known before it is left."""
    length = len(turns) // 2
    edges = {(read, state): list(_edits(turns, (read, state))) for read in range(length + 1) for state in AFTER}
    into: dict[Node, list[tuple[int, str, Node]]] = {node: [] for node in edges}
    for node, found in edges.items():
        for cost, letter, after in found:
            into[after].append((cost, letter, node))
    labels = ({(0, start): (0, "")}, {(length, end): (0, "") for end in ends})
    heaps = ([(0, 0, (0, start))], [(0, 0, (length, end)) for end in ends])
    done: tuple[set[Node], set[Node]] = (set(), set())
    best = (0, "") if not length and start in ends else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] <= heaps[0][0][0]
        known, heap, ways = labels[back], heaps[back], (edges, into)[back]
        node = heapq.heappop(heap)[2]
        if node in done[back]:
            continue
        done[back].add(node)
        so_far, letters = known[node]
        for cost, letter, other in ways[node]:
            label = so_far + cost, letter + letters if back else letters + letter
            if other in done[not back]:  # the searches cross on this edit
                rest, more = labels[not back][other]
                whole = label[0] + rest, more + label[1] if back else label[1] + more
                best = whole if best is None else min(best, whole)
            if other not in done[back] and (other not in known or label < known[other]):
                known[other] = label
                heapq.heappush(heap, (label[0], length - other[0] if back else other[0], other))
    return best


def _ways(turns: str) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a block from each state to each other."""
    found = [(start, end, cheapest_edits(turns, start, (end,))) for start in AFTER for end in AFTER]
    return [(start, end, *way) for start, end, way in found if way]


def _joined(blocks: Iterable[tuple[str, list | None]]) -> tuple[int, str]:
    """The cheapest edits of a conversation from its blocks, last block first."""
    blocks = list(blocks)
    if len(blocks) == 1:
        return cheapest_edits(blocks[0][0])
    rest = {end: (0, "") for end in ENDS}
    for turns, ways in reversed(blocks):
        before: dict[int, tuple[int, str]] = {}
        for start, end, cost, letters in (_ways(turns) if ways is None else ways):
            if end in rest:
                whole = cost + rest[end][0], letters + rest[end][1]
                before[start] = min(before.get(start, whole), whole)
        rest = before
    return rest[START]


@F.pandas_udf(WAYS)
def _ways_through(blocks: pd.Series) -> pd.Series:
    """The ways through each full block; the ends of conversations are left to :func:`_solve`."""
    return blocks.map(lambda turns: [dict(zip(("start", "end", "cost", "letters"), way, strict=True)) for way in _ways(turns)]
                      if len(turns) == 2 * BLOCK_TURNS else None)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch.column("blocks").to_pylist():
            turns = "".join(b["turns"] for b in blocks)
            roles, faults = turns[::2], turns[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            ways = ((b["turns"], b["ways"] and [tuple(w.values()) for w in b["ways"]]) for b in blocks)
            rows.append((*map(faults.count, "bdt"), illegal, *_joined(ways)))
        found = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *(pa.array(c, pa.int64()) for c in found[:5]),
             pa.array(found[5], pa.string())],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _prepared(turns: DataFrame) -> DataFrame:
    """The turns with what they are sorted by. A null role or text is one space."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumn("digest", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken in order of their number, null first, then of their
    role and text's digest. A turn has at most one fault: ``blank`` (no text),
    else ``duplicate`` (role and text occurred earlier in the conversation), else
    ``truncated`` (its last character isn't one of ``.!?``).

    Returns for each conversation the counts of these, ``gaps`` (numbers missing
    between the least and the greatest), ``illegal`` (neighbours whose roles may
    not follow each other), ``cost`` and ``audit``, a letter for each edit: Keep
    (0), Rerole to user or assistant (2), Delete (3; blank and duplicate turns
    must go), Insert an empty turn (2). A truncated turn that stays costs 1 more.
    An empty table gives an empty result.
    """
    text = F.btrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    rows = _prepared(turns).select(
        "conv_id", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(text == "", "b").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    rows = with_position(rows, [F.asc("conv_id"), F.asc("turn"), F.asc("role"), F.asc("digest")], "place")
    first = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    letters = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", fault).alias("letters"))))
    blocks = rows.join(first, "place", "left").groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.array_join(F.transform(letters, lambda row: row["letters"]), "").alias("turns"))
    blocks = blocks.withColumn("ways", _ways_through("turns")).groupBy(F.struct("conv_id").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("block", "turns", "ways"))).alias("blocks"))
    numbers = rows.groupBy(F.struct("conv_id").alias("key")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return blocks.join(numbers, "key").select("key.conv_id", "gaps", "blocks").mapInArrow(
        _solve, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 1, ``turn`` (null for a new
    one), ``role``, ``text`` and the ``edit`` that gave them.

    ``repairs`` comes from :func:`find_repairs` over the same turns. Each
    conversation's turns lie together and in order in one partition. They pass
    through a task one by one, so a conversation may be longer than its memory.
    """
    rows = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                         for c in ("turn", "role", "text", "digest")], "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "position", "turn", "role", "text", "edit"]
        conversation, audit, at, out = None, "", 0, []

        def write(letter: str, turn: int | None, role: str, text: str) -> None:
            nonlocal last, position
            if letter in "IR":
                role = "assistant" if last == "u" else "user"
            last, position = role[:1], position + 1
            out.append((conversation, position, turn, role, text, letter))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                write("I", None, "", "")
                at += 1

        last, position = "", 0
        for batch in batches:
            for conv, turn, role, text, letters in zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit")), strict=True):
                if letters is not None:
                    insert()
                    conversation, audit, at, last, position = conv, letters, 0, "", 0
                    continue
                insert()
                if audit[at] != "D":
                    write(audit[at], turn, role, text)
                at += 1
            yield _batch(out, names, batch.schema.field("conv_id").type)
            out.clear()
        insert()
        if out:
            yield _batch(out, names, batch.schema.field("conv_id").type)

    return rows.unionByName(audits).repartition("conv_id").sortWithinPartitions(
        F.asc("conv_id"), F.col("audit").isNull(), F.asc("turn"), F.asc("role"), F.asc("digest")).mapInArrow(
        edit, f"conv_id {kind}, position long, turn long, role string, text string, edit string")


def _batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    types = {"conv_id": kind, "position": pa.int64(), "turn": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns, strict=True)], names=names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` turns, joined by line feeds.
    ``repaired`` must come straight from :func:`apply_repairs`, whose order it uses."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, running = None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 1:
                    if running:
                        done.append((conversation, running.hexdigest()))
                    conversation, running = conv, hashlib.sha256()
                running.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield _batch(done, ["conv_id", "sha256"], batch.schema.field("conv_id").type)
        if running:
            yield _batch([(conversation, running.hexdigest())], ["conv_id", "sha256"], batch.schema.field("conv_id").type)

    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")
