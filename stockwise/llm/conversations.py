"""Repair of conversations whose turns were lost, doubled, cut off or given the wrong role.

A sound conversation is empty, or has user and assistant turns in alternation, a user's first and
an assistant's last, perhaps after one system turn. The cheapest edits that make a conversation
sound are found by a generalised LR parser: a graph-structured stack holds every way to read the
turns so far, and ways that end in the same stack top merge into the one with the smallest
(cost, audit). An audit has one letter for each edit: K keeps a turn, R gives it another role,
D deletes it, I inserts an empty turn. The grammar has no nesting, so the top alone decides how a
stack can go on.

Turns lie in storage in the order of their conversations and are parsed in stretches of bounded
length, each from every top it could start with. Results of stretches combine, so a conversation
may span any number of tasks. A last pass reads the texts once, in order, and applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import stored

STRETCH_BITS = 15  # a stretch has at most 2^15 turns
REMEMBERED_TURNS = 64  # short stretches often look alike, so their results are kept
# Where each stack top can go: role initial -> next top. "" is the empty stack.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
TOPS = tuple(SHIFTS)
ENDS = ("", "a")
RULING = {"u": "user", "a": "assistant"}
DELETE_COST, REROLE_COST, INSERT_COST, CUT_OFF_COST = 3, 2, 2, 1
WAYS = "array<struct<start: string, end: string, cost: bigint, audit: string>>"
BLANKS = r"\x20\x09-\x0D"


def inserted(top: str) -> list[tuple[str, int]]:
    """Tops that up to two inserted turns lead to, with their number. A third would lead back."""
    found = [(top, 0)]
    for n in (1, 2):
        at = found[-1][0]
        found.append((next(SHIFTS[at][r] for r in RULING if r in SHIFTS[at]), n))
    return found


@lru_cache(maxsize=100_000)
def ways(marks: str, starts: tuple[str, ...] = TOPS) -> list[tuple[str, str, int, str]]:
    """The best (start, end, cost, audit) for each pair of stack tops that a stretch can join.

    ``marks`` has a letter for each turn: the role's initial, x for any other role, in upper case
    if the text is cut off, or - if the turn has to go. Nodes of the stack link back to the node
    they came from. All audits of one level are different and none starts another, so comparing
    their order so far and then the new letters compares them as a whole.
    """
    found = []
    for start in starts:
        level, links = {start: (0, 0)}, []  # top -> (cost, place of its audit in order)
        for mark in marks:
            options: dict[str, tuple[int, int, str, str]] = {}

            def offer(end: str, cost: int, order: int, letters: str, came: str) -> None:
                way = (cost, order, letters, came)
                if end not in options or way < options[end]:
                    options[end] = way

            role, extra = mark.lower(), CUT_OFF_COST if mark.isupper() else 0
            for top, (cost, order) in level.items():
                offer(top, cost + DELETE_COST, order, "D", top)
                if mark == "-":
                    continue
                for at, n in inserted(top):
                    paid, before = cost + n * INSERT_COST + extra, "I" * n
                    if role in SHIFTS[at]:
                        offer(SHIFTS[at][role], paid, order, before + "K", top)
                    for new in RULING:
                        if new in SHIFTS[at]:
                            offer(SHIFTS[at][new], paid + REROLE_COST, order, before + "R", top)
            ranked = sorted(options, key=lambda end: options[end][1:3])
            level = {end: (options[end][0], ranked.index(end)) for end in options}
            links.append({end: way[2:] for end, way in options.items()})
        for end, (cost, _) in level.items():
            letters, at = [], end
            for link in reversed(links):
                new, at = link[at]
                letters.append(new)
            found.append((start, end, cost, "".join(reversed(letters))))
    return found


def joined(stretches: list[list[tuple[str, str, int, str]]]) -> tuple[int, str]:
    """Cost and audit of the best way through all stretches, in order, to a sound end."""
    level = {"": (0, "")}
    for stretch in stretches:
        after: dict[str, tuple[int, str]] = {}
        for start, end, cost, audit in stretch:
            if start in level:
                way = (level[start][0] + cost, level[start][1] + audit)
                after[end] = min(after.get(end, way), way)
        level = after
    return min((cost + n * INSERT_COST, audit + "I" * n)
               for top, (cost, audit) in level.items() for at, n in inserted(top) if at in ENDS)


def in_order(turns: DataFrame) -> list[Column]:
    """Sort keys of the turns within a conversation: by number, missing ones first. Turns with
    the same number follow by role and text, told apart by its first letters and a checksum."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 100),
            F.xxhash64("text")]


def plain(turns: DataFrame) -> DataFrame:
    """The four columns in use; a null role or text counts as one blank."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def faults(turns: DataFrame) -> DataFrame:
    """A row for each turn, stored in order, with its ``place`` and first fault, if any: blank,
    duplicate (role and text came before in the conversation) or truncated (the text doesn't end
    in a full stop, exclamation or question mark)."""
    last = F.regexp_extract("text", rf"([^{BLANKS}])[{BLANKS}]*\z", 1)
    initial = F.substring("role", 1, 1)
    rows = turns.select(
        "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"),
        *[key.alias(f"_{i}") for i, key in enumerate(in_order(turns)[1:])])
    # The row's own number spreads equal rows over partitions.
    rows = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "_0", "_1", "_2",
                        F.monotonically_increasing_id())
    placed = stored(rows.select("conv_id", "turn", "initial", "fault", "said",
                                F.monotonically_increasing_id().alias("place")), "turns")
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place"))
    repeated = F.col("first").isNull() & F.coalesce(F.col("fault") != "blank", F.lit(True))
    return (placed.join(first.select("place", F.lit(True).alias("first")), "place", "left")
            .select("conv_id", "turn", "initial", "place",
                    F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault")))


def best_edits(found: DataFrame) -> DataFrame:
    """For each conversation its ``cost`` and ``audit``, and ``illegal``: how many neighbours have
    roles that may not follow each other. ``found`` comes from :func:`faults`."""
    mark = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    in_turn = F.array_sort(F.collect_list(F.struct("place", mark.alias("mark"), "initial")))
    stretches = (found.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
                 .agg(in_turn.alias("t"))
                 .select("conv_id", "stretch", F.array_join("t.mark", "").alias("marks"),
                         F.array_join("t.initial", "").alias("initials")))

    @F.pandas_udf(WAYS)
    def parsed(marks: pd.Series) -> pd.Series:
        return marks.map(lambda m: ways(m) if len(m) <= REMEMBERED_TURNS else ways.__wrapped__(m))

    @F.arrow_udf("struct<cost: bigint, audit: string>")
    def best(stretches: pa.Array) -> pa.Array:
        found = [joined([[tuple(way.values()) for way in part] for part in parts])
                 for parts in stretches.to_pylist()]
        return pa.array([{"cost": cost, "audit": audit} for cost, audit in found],
                        pa.struct([("cost", pa.int64()), ("audit", pa.string())]))

    @F.pandas_udf("bigint")
    def broken(initials: pd.Series) -> pd.Series:
        return initials.map(lambda roles: sum(b not in SHIFTS.get(a, ()) for a, b in pairwise(roles)))

    parts = stretches.select("conv_id", "stretch", parsed("marks").alias("ways"), "initials")
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("stretch", "ways", "initials"))).alias("s"))
    return (whole.withColumn("best", best("s.ways"))
            .select("conv_id", "best.*", broken(F.array_join("s.initials", "")).alias("illegal")))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    Rows of a conversation lie together and in order. They stream through their task behind
    the conversation's audit, so a long conversation takes no more memory than a short one.
    """
    keys = in_order(turns)
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text",
                        *[key.alias(f"_{i}") for i, key in enumerate(keys[1:])])
    both = rows.unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    together = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "_0", "_1", "_2")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, place, top = "", 0, 0, 0, ""
        for batch in batches:
            out = []

            def add(name: object, edit: str, role: str, text: str) -> None:
                nonlocal place, top
                top = SHIFTS[top][role[:1]]
                out.append((name, place, role, text, edit))
                place += 1

            def insert(name: object) -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    add(name, "I", next(RULING[r] for r in SHIFTS[top] if r in RULING), "")
                    at += 1

            for name, new, role, text in zip(*[batch.column(c).to_pylist() for c in (
                    "conv_id", "audit", "role", "text")], strict=True):
                if new is not None:
                    audit, at, place, top = new, 0, 0, ""
                    last = len(audit.rstrip("I"))  # what follows is inserted at the end
                    continue
                insert(name)
                edit, at = audit[at], at + 1
                if edit == "R":
                    role = next(RULING[r] for r in SHIFTS[top] if r in RULING)
                if edit != "D":
                    add(name, edit, role, text)
                if at == last:
                    insert(name)
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values), field) for values, field in zip(columns, (
                    batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(),
                    pa.string()), strict=True)], ["conv_id", "place", "role", "text", "edit"])

    return together.select("conv_id", "audit", "role", "text").mapInArrow(
        apply, f"conv_id {kind}, place bigint, role string, text string, edit string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines. ``repaired`` has the rows of each
    conversation together and in order, as :func:`repaired_turns` returns them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name, field = None, None, pa.null()

        def result(done: list[tuple[object, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in done], field), pa.array([h for _, h in done], pa.string())],
                ["conv_id", "repaired_sha256"])

        for batch in batches:
            done, field = [], batch.schema.field("conv_id").type
            for new, place, role, text in zip(*[batch.column(c).to_pylist() for c in (
                    "conv_id", "place", "role", "text")], strict=True):
                if place == 0:
                    if held:
                        done.append((name, held.hexdigest()))
                    held, name = hashlib.sha256(), new
                held.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield result(done)
        if held:
            yield result([(name, held.hexdigest())])

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conversation.

    ``turns`` has conv_id, turn, role and text. ``gaps`` counts missing turn numbers between the
    smallest and the largest. Rows without a conversation id form one conversation. A role that
    starts with none of s, u and a fits nowhere. ``conversations`` may name further ids; those
    without turns get zeros, an empty audit and the digest of empty text, like conversations of
    which nothing stays.
    """
    turns = plain(turns)
    found = faults(turns)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind)
          for kind in ("blank", "duplicate", "truncated")])
    edits = stored(best_edits(found), "edits")
    digests = transcript_digests(repaired_turns(turns, edits))
    report = (conversations or turns).select("conv_id").distinct()
    for part in (counts, edits, digests):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, report["conv_id"].eqNullSafe(part["_id"]), "left").drop("_id")
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return report.fillna({**zeros, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "repaired_sha256")
