"""Conversation repair: the cheapest edits that make the roles of a chat alternate.

A repaired conversation is empty, or holds an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept (K, free), given the other role (R, 3) or deleted (D, 4), and empty
turns can be inserted (I, 3). Blank turns and turns that repeat an earlier one have to go; a turn that
breaks off costs 3 unless it is deleted. The edits in order form the audit, such as ``KKDIK``. Of all
cheapest audits the least in ASCII order is taken.

A dynamic program finds the cost from every point of a conversation to its end, which leaves a graph of
the edits that lie on a cheapest way. These edits are ranked by the audits that begin with them, of 1, 2,
4, 8 ... letters: two ranks side by side rank twice the length. The ranks choose the edit at each point,
and pointers doubled along the way spell the audit out in as many steps.

Long conversations are cut into segments. A segment's costs between its first and last state form a
4 x 4 table, and these tables tell every segment what follows it, so segments are solved apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.corpus import staged
from chatlens.operators.sequence import numbered

#: Turns solved together; a longer conversation has several segments.
SEGMENT = 4096
#: Turns (with padding) whose costs are held at a time.
CELLS = 1 << 17
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40
# States: what the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted turn or one with a new role, by the state before.
TURNED = np.array([USER, USER, ASSISTANT, USER])
#: The state after keeping a turn, by its role's initial (s, u, a, other) and the state before; 4: not possible.
KEPT = np.array([[SYSTEM, 4, 4, 4], [USER, USER, 4, USER], [4, 4, ASSISTANT, 4], [4, 4, 4, 4]])
#: What may end a conversation.
ENDS = [0, NEVER, NEVER, 0]
LETTERS = np.frombuffer(b"DIKR\n", np.uint8)


def diagnosed(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``place`` (from 0 in each conversation, by
    turn, nulls first; equal turns by role and text), ``initial`` (s, u, a or - for any other role) and
    ``fault``: b for a blank text, d if an earlier turn has the same role and text, t if the text doesn't end
    in a full stop, question or exclamation mark, else a dot. Null roles and texts count as empty."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = staged(numbered(rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                           by=["conv_id"], out="place", start=0), "turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        F.col("conv_id").alias("_conv"), F.col("place").alias("_first"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(end == "", "b").when(F.col("_first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("."))
    initial = F.substring("role", 1, 1)
    return rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_first")), "left").select(
        *rows.columns, F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"))


def _costs(initials: np.ndarray, faults: np.ndarray, ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least cost from each state before each turn to the end: turns x conversations x states. The
    turns stand at the right; cells of padding have the fault 0."""
    n, width = faults.shape
    costs = np.full((width + 1, n, 5), NEVER)

    def with_inserts(cost: np.ndarray) -> np.ndarray:
        once = np.minimum(cost, cost[:, TURNED] + INSERT)
        return np.minimum(once, once[:, TURNED] + INSERT)

    costs[width, :, :4] = np.where(last[:, None], with_inserts(ends), ends)
    for t in range(width - 1, -1, -1):
        after, fault = costs[t + 1], faults[:, t, None]
        stay = np.minimum(np.take_along_axis(after, KEPT[initials[:, t]], 1), after[:, TURNED] + REROLE)
        stay = np.where((fault == ord("b")) | (fault == ord("d")), NEVER, stay + TRUNCATED * (fault == ord("t")))
        costs[t, :, :4] = np.where(fault == 0, after[:, :4], with_inserts(np.minimum(stay, after[:, :4] + DELETE)))
    return np.minimum(costs, NEVER)


def _audits(initials: np.ndarray, faults: np.ndarray, costs: np.ndarray, last: np.ndarray,
            starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least audit from each point of ``starts`` (conversations x states) as rows of letters that end in
    line breaks, and the state in which it ends."""
    n, width = faults.shape
    point = np.arange((width + 1) * n * 4).reshape(width + 1, n, 4)
    here, after = costs[:, :, :4], np.concatenate([costs[1:], np.full((1, n, 5), NEVER)])
    later = np.concatenate([point[1:], point[-1:]])
    role = np.concatenate([initials, np.full((n, 1), 3)], 1).T
    fault = np.concatenate([faults, np.zeros((n, 1), np.uint8)], 1).T[:, :, None]
    extra = np.where((fault == ord("b")) | (fault == ord("d")), NEVER, TRUNCATED * (fault == ord("t")))
    kept = KEPT[role]
    inserts = (fault != 0) | (np.arange(width + 1) == width)[:, None, None] & last[None, :, None]
    # Four edits leave a point: D, I, K, R, each with its cost and where it leads.
    price = np.stack([after[:, :, :4] + DELETE, np.where(inserts, here[:, :, TURNED] + INSERT, NEVER),
                      np.take_along_axis(after, kept, 2) + extra, after[:, :, TURNED] + REROLE + extra], 3)
    target = np.stack([later, point[:, :, TURNED], np.take_along_axis(later, np.minimum(kept, 3), 2),
                       later[:, :, TURNED]], 3).reshape(-1, 4)
    optimal = ((price == here[..., None]) & (here[..., None] < NEVER) & (fault != 0)[..., None]).reshape(-1, 4)
    optimal[point[-1].ravel()] = ((price[-1] == here[-1][..., None]) & (here[-1] < NEVER)[..., None]).reshape(-1, 4)
    edits = np.flatnonzero(optimal)
    # One more edit stands for the end; it follows itself.
    end = len(edits)
    rank = np.append(edits % 4 + 1, 0)
    leads = target.ravel()[edits]

    def least(rank: np.ndarray) -> np.ndarray:
        """The edit of the least rank at every point, or the end."""
        table = np.full(optimal.size, end + 5)
        table[edits] = rank[:-1]
        at = table.reshape(-1, 4).argmin(1)
        number = np.full(optimal.size, end)
        number[edits] = np.arange(end)
        return number[np.arange(len(optimal)) * 4 + at]

    hops = [np.append(least(rank)[leads], end)]
    while (hops[-1] != end).any():
        pairs = rank * (end + 6) + rank[hops[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        hops.append(hops[-1][hops[-1]])
    way = least(rank)[starts.ravel()][:, None]
    for hop in hops:
        way = np.concatenate([way, hop[way]], 1)
    final = np.where(way[:, 0] == end, starts.ravel(), 0)
    steps = (way != end).sum(1)
    some = steps > 0
    final[some] = leads[way[some, steps[some] - 1]]
    letters = np.append(LETTERS[edits % 4], LETTERS[4])[way]
    return letters, final % 4


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of segments of like length, and their initials and faults side by side at the right."""
    initials, faults = (batch.column(c).to_pylist() for c in ("initials", "faults"))
    order = sorted(range(len(faults)), key=lambda i: len(faults[i]))
    while order:
        width = max(len(faults[order[-1]]), 1)
        take, order = order[-max(1, CELLS // width):], order[:-max(1, CELLS // width)]
        side = lambda texts, fill: np.frombuffer("".join(texts[i].rjust(width, fill) for i in take).encode(),
                                                 np.uint8).reshape(len(take), width)
        codes = np.full(256, 3)
        codes[list(b"sua")] = range(3)
        yield np.array(take), codes[side(initials, "-")], side(faults, "\0")


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros((batch.num_rows, 16), np.int64)
        for rows, initials, faults in _blocks(batch):
            for state in range(4):
                ends = np.full((len(rows), 4), NEVER)
                ends[:, state] = 0
                costs = _costs(initials, faults, ends, np.zeros(len(rows), bool))
                out[rows, state::4] = costs[0, :, :4]
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("conv_id", "part")} | {"costs": _lists(out)})


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), rows.ravel())


def _following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each segment but the last has after it, from the tables of a conversation's segments."""
    for batch in batches:
        out = []
        for conv, tables in zip(batch.column("conv_id").to_pylist(), batch.column("tables").to_pylist()):
            ends = _costs(np.zeros((1, 0), int), np.zeros((1, 0), np.uint8), np.array([ENDS]), np.ones(1, bool))[0, 0, :4]
            for i in range(len(tables) - 1, 0, -1):
                ends = np.minimum((np.array(tables[i]["costs"]).reshape(4, 4) + ends).min(1), NEVER)
                out.append((conv, tables[i]["part"] - 1, ends.tolist()))
        columns = list(zip(*out)) or [[], [], []]
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(columns[0], batch.schema.field("conv_id").type),
                                          "part": pa.array(columns[1], pa.int64()),
                                          "ends": pa.array(columns[2], pa.list_(pa.int64()))})


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = batch.column("ends").to_pylist()
        audits, states, spent = ([None] * batch.num_rows for _ in range(3))
        for rows, initials, faults in _blocks(batch):
            last = np.array([known[r] is None for r in rows])
            ends = np.array([known[r] or ENDS for r in rows])
            costs = _costs(initials, faults, ends, last)
            first = (faults == 0).sum(1)
            starts = ((first * len(rows) + np.arange(len(rows)))[:, None] * 4 + np.arange(4))
            letters, final = _audits(initials, faults, costs, last, starts)
            words = [bytes(row).rstrip(b"\n").decode() for row in letters]
            for i, r in enumerate(rows):
                audits[r], states[r] = words[4 * i:4 * i + 4], final[4 * i:4 * i + 4].tolist()
                spent[r] = int(costs[0, i, 0])
        kept = {n: batch.column(n) for n in ("conv_id", "part", "initials", "faults")}
        yield pa.RecordBatch.from_pydict(kept | {
            "cost": pa.array(spent, pa.int64()), "audits": pa.array(audits, pa.list_(pa.string())),
            "states": pa.array(states, pa.list_(pa.int32()))})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: the place of the turn that stays (null: inserted)
    and its new role (null: as it was)."""
    for batch in batches:
        out = []
        for conv, initials, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initials", "audit"))):
            state, place, position = START, 0, 0
            for edit in audit:
                if edit != "D":
                    state = int(KEPT["sua".find(initials[place]), state] if edit == "K" else TURNED[state])
                    role = None if edit == "K" else ("user", "assistant")[state == ASSISTANT]
                    out.append((conv, position, None if edit == "I" else place, role))
                    position += 1
                place += edit != "I"
        for at in range(0, len(out), 10_000):
            columns = zip(*out[at:at + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string()))],
                ["conv_id", "position", "place", "new_role"])


def audited(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (as :func:`diagnosed` returns them): its turns that are ``blank``,
    ``duplicate`` and ``truncated``, its ``illegal`` neighbours (roles other than system and user, user and
    assistant, assistant and user), the ``cost`` of the cheapest repair and its ``audit``. ``initials`` has
    a letter for every turn."""
    key = rows.schema["conv_id"].dataType.simpleString()
    part = F.floor(F.col("place") / SEGMENT).alias("part")
    turns = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    segments = staged(rows.groupBy("conv_id", part).agg(turns.alias("turns")).select(
        "conv_id", "part", F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults")), "segments")
    several = segments.groupBy("conv_id").agg(F.max("part").alias("_last")).where("_last > 0").select(
        F.col("conv_id").alias("_conv"))
    tables = segments.join(several, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi").mapInArrow(
        _tables, f"conv_id {key}, part long, costs array<long>")
    following = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("tables")).mapInArrow(
        _following, f"conv_id {key}, part long, ends array<long>").select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), "ends")
    solved = segments.join(following, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")), "left").mapInArrow(
        _solved, f"conv_id {key}, part long, initials string, faults string, cost long, audits array<string>, states array<int>")
    parts = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("part", "initials", "faults", "cost", "audits", "states"))).alias("parts"))
    step = lambda done, part: F.struct(F.get(part["states"], done["state"]).alias("state"),
                                       F.concat(done["audit"], F.get(part["audits"], done["state"])).alias("audit"))
    joined = parts.select("conv_id", F.array_join("parts.initials", "").alias("initials"),
                          F.array_join("parts.faults", "").alias("faults"), F.col("parts")[0]["cost"].alias("cost"),
                          F.aggregate("parts", F.struct(F.lit(0).alias("state"), F.lit("").alias("audit")), step)["audit"].alias("audit"))
    count = lambda fault: F.regexp_count("faults", F.lit(fault)).cast("long")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    return joined.select("conv_id", "initials", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
                         (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")


def repaired(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``. ``rows`` comes from
    :func:`diagnosed` and ``audits`` from :func:`audited`. A conversation without a turn worth keeping has no rows."""
    key = rows.schema["conv_id"].dataType.simpleString()
    edits = audits.select("conv_id", "initials", "audit").mapInArrow(
        _edited, f"conv_id {key}, position long, place long, new_role string")
    old = rows.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "role", "text")
    return edits.join(old, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """``gaps``: how many turn numbers are missing between a conversation's first and last; null turns don't count."""
    return turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
