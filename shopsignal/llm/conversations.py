"""Repair of conversations so that their turns alternate.

A sound conversation is empty or reads user, assistant, user, assistant, ..., with
at most one system turn in front. Turns are aligned to every length of that
pattern by edit distance and the cheapest edits win. An audit names the edits
in order: D deletes a turn, I inserts an empty one, K keeps one and R gives it
another role.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_FAR = 1 << 40
_SPACE = " \t\n\x0b\x0c\r"
_RESULT = "struct<duplicate:bigint,truncated:bigint,cost:bigint,audit:string,places:array<int>>"


def _first_guess(turns: str) -> int:
    """Cost of one way to repair ``turns``, found in one pass; no cheapest way costs more."""
    cost, at = 0, 0
    for turn in turns:
        if turn == "-":
            cost += DELETE
            continue
        role = turn.lower()
        cost += TRUNCATED * (turn != role)
        if role == "ua"[at % 2]:
            at += 1
        elif role in "ua":
            cost, at = cost + INSERT, at + 2
        else:
            cost, at = cost + REROLE, at + 1
    return cost + INSERT * (at % 2)


def _distances(turns: str, width: int) -> np.ndarray:
    """Cost of aligning the turns from ``i`` on to the last ``k`` places of the pattern, for all ``i``.

    Every length of the pattern ends alike, so that one table serves all. Its
    columns stay within ``width`` of as many places as there are turns left to
    use: further off, insertions and deletions alone cost more than the first guess.
    """
    shift = np.arange(-width, width + 1)
    table = np.full((len(turns) + 1, 2 * width + 1), _FAR)
    table[-1, width:] = INSERT * shift[width:]
    left = 0
    for i in range(len(turns) - 1, -1, -1):
        below, turn = table[i + 1], turns[i]
        if turn == "-":
            table[i] = below + DELETE
            continue
        left += 1
        role = turn.lower()
        places = left + shift
        wanted = role == np.where(places % 2, "a", "u")
        cost = below + np.where(wanted, 0, REROLE) + TRUNCATED * (turn != role)
        cost[:-1] = np.minimum(cost[:-1], below[1:] + DELETE)
        # A turn that is used needs a place; with none left it can only go.
        none = np.flatnonzero(places == 0)
        cost[none] = below[none + 1] + DELETE if len(none) and none[0] < 2 * width else _FAR
        cost[places < 0] = _FAR
        table[i] = np.minimum.accumulate(cost - INSERT * shift) + INSERT * shift
    return table


def _backtrace(turns: str, table: np.ndarray, left: np.ndarray, i: int, k: int) -> str:
    """The ASCII-least of the cheapest audits that align ``turns[i:]`` to the last ``k`` places."""
    width = table.shape[1] // 2

    def cost(i: int, k: int) -> int:
        column = k - left[i] + width
        return table[i, column] if 0 <= column <= 2 * width else _FAR

    audit = []
    while i < len(turns) or k:
        here = cost(i, k)
        if i < len(turns) and cost(i + 1, k) + DELETE == here:
            audit.append("D")
            i += 1
        elif k and cost(i, k - 1) + INSERT == here:
            audit.append("I")
            k -= 1
        else:
            audit.append("K" if turns[i].lower() == "ua"[k % 2] else "R")
            i, k = i + 1, k - 1
    return "".join(audit)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and audit of ``turns``, one character each; of equal costs the ASCII-least audit counts.

    ``s``, ``u`` and ``a`` are roles and ``x`` any other, in upper case where the
    text is truncated; ``-`` is a turn that must go.
    """
    use = np.array([t != "-" for t in turns], np.int64)
    sure = DELETE * (len(turns) - use.sum()) + TRUNCATED * sum(t.isupper() for t in turns)
    width = int(_first_guess(turns) - sure) // 2 + 1
    table = _distances(turns, width)
    left = np.append(np.cumsum(use[::-1])[::-1], 0)

    # Even lengths start anywhere; odd ones with a system turn after deleted ones.
    starts = [("", 0, 0, 0)]
    before = 0
    for i, turn in enumerate(turns):
        if turn in "sS":
            starts.append(("D" * i + "K", before + TRUNCATED * (turn == "S"), i + 1, 2))
        before += DELETE
        if before > sure + 2 * width:
            break
    ends = []
    for head, spent, i, least in starts:
        lengths = left[i] + np.arange(-width, width + 1)
        fits = (lengths >= least) & (lengths % 2 == 0)
        ends += [(int(spent + c), head, i, int(k)) for c, k in zip(table[i][fits], lengths[fits], strict=True)]
    cost = min(end[0] for end in ends)
    return cost, min(head + _backtrace(turns, table, left, i, k) for c, head, i, k in ends if c == cost)


def _places(audit: str) -> list[int]:
    """Turn behind each place of the result: ``i`` if kept, ``-2 - i`` if given another role, -1 if new."""
    out, i = [], 0
    for edit in audit:
        if edit != "D":
            out.append({"K": i, "R": -2 - i, "I": -1}[edit])
        i += edit != "I"
    return out


def _repair_batch(roles: pa.Array, names: pa.Array) -> pa.Array:
    """Edits of conversations given as one character and one hash of role and text per turn."""
    sizes = np.diff(names.offsets.to_numpy())
    conversation = np.repeat(np.arange(len(sizes)), sizes)
    hashes = names.flatten().to_numpy()
    order = np.lexsort((hashes, conversation))
    repeated = np.zeros(len(hashes), bool)
    same = (np.diff(hashes[order]) == 0) & (np.diff(conversation[order]) == 0)
    repeated[order[1:][same]] = True
    turns = np.frombuffer("".join(roles.to_pylist()).encode(), np.uint8).copy()
    repeated &= turns != ord("-")
    turns[repeated] = ord("-")
    text, bounds = turns.tobytes().decode(), np.concatenate([[0], np.cumsum(sizes)])
    rows = []
    for i in range(len(sizes)):
        own = text[bounds[i]:bounds[i + 1]]
        cost, audit = cheapest_edits(own)
        rows.append({"duplicate": int(repeated[bounds[i]:bounds[i + 1]].sum()),
                     "truncated": sum(t.isupper() for t in own),
                     "cost": cost, "audit": audit, "places": _places(audit)})
    return pa.array(rows, pa.struct([("duplicate", pa.int64()), ("truncated", pa.int64()), ("cost", pa.int64()),
                                     ("audit", pa.string()), ("places", pa.list_(pa.int32()))]))


def _turn_code(turn: Column) -> Column:
    """One character for a turn: its role's initial, in upper case if truncated, or ``-`` if blank."""
    text = F.btrim(turn["text"], F.lit(_SPACE))
    role = F.when(F.left(turn["role"], F.lit(1)).isin("s", "u", "a"), F.left(turn["role"], F.lit(1))).otherwise("x")
    return (F.when(text == "", "-").when(F.right(text, F.lit(1)).isin(".", "!", "?"), role).otherwise(F.upper(role)))


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repaired turns.

    Turns are taken by number, nulls first, then by role and text. ``gaps`` counts missing
    numbers. A turn is ``blank``, else a ``duplicate`` of an earlier role and text, else
    ``truncated`` if its text doesn't end with ``.``, ``!`` or ``?``. ``illegal`` counts
    neighbours whose roles don't follow each other. Blank and duplicate turns are always
    deleted. ``cost`` and ``audit`` describe the cheapest edits; ``repaired`` holds the
    resulting turns (role, text). Null roles and texts count as one space; turns
    without a conv_id form one conversation. Other columns are left out. A
    conversation is repaired in one task, which holds its texts.
    """
    ship_package(turns.sparkSession)
    # Declared here, so that no Spark session is needed to import this module.
    edits = F.arrow_udf(_repair_batch, _RESULT)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).cast("long").alias("span"))
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    pairs = F.zip_with(F.slice(initials, 1, F.greatest(F.size("turns") - 1, F.lit(0))), F.slice(initials, 2, F.size("turns")),
                       lambda a, b: F.concat(a, b))
    coded = gathered.select(
        "conv_id", "turns",
        (F.col("span") - F.size(F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull())))).alias("gaps"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(F.transform("turns", _turn_code), "").alias("codes"),
        F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("names"))
    found = coded.withColumn("found", edits("codes", "names"))
    places = F.col("found.places")

    def placed(place: Column, at: Column) -> Column:
        source = F.get("turns", F.when(place < -1, -2 - place).otherwise(place))
        role = F.when((F.size(places) - at) % 2 == 0, "user").otherwise("assistant")
        return F.struct(F.when(place >= 0, source["role"]).otherwise(role).alias("role"),
                        F.when(place == -1, "").otherwise(source["text"]).alias("text"))

    blank = F.length("codes") - F.length(F.replace("codes", F.lit("-")))
    return found.select("conv_id", "gaps", blank.cast("long").alias("blank"), "found.duplicate", "found.truncated",
                        "illegal", "found.cost", "found.audit", F.transform(places, placed).alias("repaired"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair` for every conv_id of ``conversations``, with a digest instead of the repaired turns.

    The digest is the SHA-256 of the lines ``role:text``. A conversation without
    turns has no faults, no edits and the digest of an empty text.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
    found = found.withColumnRenamed("conv_id", "_conv_id")
    every = conversations.select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (every.join(found, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
