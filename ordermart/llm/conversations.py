"""Repair of conversations: the cheapest edits after which user and assistant take turns.

Every turn becomes one letter for its role and its fault, so a conversation is a short word.
The words of all conversations are joined from their ends into one automaton: words that end
alike share the states of that ending.  What the rest of a conversation costs, and the first
edit of the cheapest and first-sorted repair, are worked out once per state and once per
place in the turn-taking rule, however many conversations pass through it.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize
from ordermart.operators.ranking import with_global_position
from ordermart.session import ship_package

# Letters of a signature: the role's initial (other initials as "o") times the fault.
ROLES = "suao"
FAULTS = ("none", "blank", "duplicate", "truncated")
# Letters that are put together first where a conversation is long.
PART = 4096

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# Places in the rule (s?(ua)+)?: nothing yet, after the system turn, after a user's, after an
# assistant's.  Whose turn is next there, and where that leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_PLACE = (USER, USER, ASSISTANT, USER)
MAY_END = (START, ASSISTANT)

SPACE = r"\x20\x09-\x0D"


def _with_inserts(plain: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """The best (cost, first edit) per place when turns may be inserted here as well."""
    best = list(plain)
    for _ in NEXT_PLACE:
        best = [min(plain[place], (INSERT + best[NEXT_PLACE[place]][0], "I")) for place in range(4)]
    return best


END = _with_inserts([(0, "") if place in MAY_END else (float("inf"), "") for place in range(4)])


def _kept_place(letter: int, place: int) -> int | None:
    """Where a turn kept with its role leads, if the rule allows it here."""
    role = ROLES[letter // len(FAULTS)]
    if role == "s" and place == START:
        return SYSTEM
    return NEXT_PLACE[place] if role == NEXT_ROLE[place][0] else None


def step_back(letter: int, after: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """The best (cost, first edit) per place before a turn, from those after it.

    Costs being equal, the edit that sorts first wins.  No two edits of one turn share an
    initial, so that also gives the audit that sorts first as a whole.
    """
    fault = FAULTS[letter % len(FAULTS)]
    plain = []
    for place in range(4):
        options = [(DELETE + after[place][0], "D")]
        if fault in ("none", "truncated"):
            cut_off = CUT_OFF if fault == "truncated" else 0
            options.append((REROLE + cut_off + after[NEXT_PLACE[place]][0], "R"))
            kept = _kept_place(letter, place)
            if kept is not None:
                options.append((cut_off + after[kept][0], "K"))
        plain.append(min(options))
    return _with_inserts(plain)


def follow(letters: bytes, states: list[list[tuple[float, str]]]) -> str:
    """The audit of one signature; ``states[k]`` is the state before its last k letters."""
    audit, place, left = [], START, len(letters)
    while edit := states[left][place][1]:
        audit.append(edit)
        if edit == "K":
            place = _kept_place(letters[-left] - 65, place)
        elif edit != "D":
            place = NEXT_PLACE[place]
        left -= edit != "I"
    return "".join(audit)


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """signature, cost and audit for every row of ``signature``, which should not repeat.

    Sorted from their ends, signatures that end alike follow each other.  A task so walks
    through its part of the automaton holding only the states of the current signature.
    """
    ship_package(signatures.sparkSession)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, before = [END], b""
        for batch in batches:
            costs, audits = [], []
            for signature in batch.column(0).to_pylist():
                letters = signature.encode()
                shared, most = 0, min(len(letters), len(before))
                while shared < most and letters[-shared - 1] == before[-shared - 1]:
                    shared += 1
                del states[shared + 1 :]
                for k in range(shared + 1, len(letters) + 1):
                    states.append(step_back(letters[-k] - 65, states[-1]))
                before = letters
                costs.append(states[-1][START][0])
                audits.append(follow(letters, states))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signature", "cost", "audit"]
            )

    from_the_end = F.reverse("signature")
    dealt = signatures.select("signature").repartitionByRange(from_the_end).sortWithinPartitions(from_the_end)
    return dealt.mapInArrow(plan, "signature string, cost long, audit string")


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and position, which orders all rows by conversation and turn.

    Null turns come first; equal turns are ordered by role and text.  Null roles and texts
    become one space.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return materialize(with_global_position(rows, order), "turns")


def _letters(numbered: DataFrame) -> DataFrame:
    """conv_id, turn, position and the letter of each turn."""
    said = F.sha2(F.concat_ws("\n", "role", "text"), 256)
    first = numbered.groupBy("conv_id", F.length("role"), said).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), 1)
        .when(F.col("first").isNull(), 2)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), 3)
        .otherwise(0)
    )
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES[:3]))
    role = F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(3)
    return numbered.join(first, "position", "left").select(
        "conv_id", "turn", "position", F.char(65 + role * len(FAULTS) + fault).alias("letter")
    )


def _joined(order: str, part: str) -> Column:
    """Strings of a group, end to end in the order of a column."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda pair: pair[part]), "")


def describe(numbered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`number_turns`: conv_id, start (its first position),
    gaps (turn numbers missing between the smallest and the largest) and signature.

    A signature is put together from parts, so that a very long conversation takes a task's
    memory for one letter per turn only.
    """
    letters = _letters(numbered)
    parts = letters.groupBy("conv_id", F.floor(F.col("position") / PART).alias("part")).agg(
        F.min("position").alias("start"), _joined("position", "letter").alias("letters")
    )
    words = parts.groupBy("conv_id").agg(F.min("start").alias("start"), _joined("part", "letters").alias("signature"))
    turns = numbered.groupBy("conv_id", "turn").agg(F.min("position").alias("start"))
    turns = turns.groupBy("conv_id").agg(
        F.min("start").alias("start"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    return words.join(turns.select("start", "gaps"), "start")


def _count(letters: str) -> Column:
    return F.length("signature") - F.length(F.translate("signature", letters, ""))


def _with_fault(fault: str) -> str:
    return "".join(chr(65 + role * len(FAULTS) + FAULTS.index(fault)) for role in range(len(ROLES)))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations (conv_id, turn, role, text) and mend them as cheaply as can be.

    Of each turn the first fault counts: blank; a duplicate of an earlier role and text of the
    conversation; truncated, where the last character but white space is none of ``.!?``.  To
    keep a turn costs 0, a new role 1, deletion 2 and must be for blank and duplicate turns, an
    inserted turn without text 5, and a truncated turn that stays 5 more.  What remains must be
    an optional system turn and pairs of user and assistant, or nothing.

    Returns two tables.  The first has a row for each conversation: conv_id, start, gaps,
    blank, duplicate, truncated, illegal (neighbours whose roles don't follow each other), cost
    and audit, the edits' initials.  The second one has the repaired turns: start, place, role
    and text.  ``start`` numbers the conversations in both.  A null conv_id is a conversation of
    its own, roles are told apart by their initials, and an empty table gives two empty ones.
    """
    numbered = number_turns(turns)
    described = materialize(describe(numbered), "described")
    plans = plan_repairs(described.select("signature").distinct())
    found = materialize(described.join(plans, "signature"), "repairs")
    initials = F.translate("signature", "".join(_with_fault(f) for f in FAULTS), ROLES * len(FAULTS))
    # A neighbour that follows the rule is marked by a lookahead, which lets pairs overlap.
    legal = F.length(F.regexp_replace(initials, "s(?=u)|u(?=a)|a(?=u)", "##")) - F.length("signature")
    summary = found.select(
        "conv_id",
        "start",
        "gaps",
        *[_count(_with_fault(fault)).cast("long").alias(fault) for fault in FAULTS[1:]],
        (F.length("signature") - 1 - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )

    def kept(start: int, signature: str, audit: str) -> Iterator[tuple]:
        """Conversation, place, the turn that stands there and its new role."""
        place, position = START, start
        for number, edit in enumerate(audit):
            if edit == "K":
                yield start, number, position, None
                place = _kept_place(ord(signature[position - start]) - 65, place)
            elif edit != "D":
                yield start, number, position if edit == "R" else None, NEXT_ROLE[place]
                place = NEXT_PLACE[place]
            position += edit != "I"

    fields = pa.schema([("start", pa.int64()), ("place", pa.int64()), ("position", pa.int64()), ("new_role", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planned = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for rows in batched(chain.from_iterable(starmap(kept, planned)), PART):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    edits = found.select("start", "signature", "audit").mapInArrow(edit, "start long, place long, position long, new_role string")
    repaired = edits.join(numbered.select("position", "role", "text"), "position", "left").select(
        "start", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """start and sha256 of each conversation's lines ``role:text``, joined by line feeds.

    The lines are read in order and never gathered, whatever a conversation's length.
    """

    def as_batch(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        starts, found = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(found)], names=["start", "sha256"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            done = []
            for start, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if start != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = start, sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            if done:
                yield as_batch(done)
        if current is not None:
            yield as_batch([(current, state.hexdigest())])

    lines = repaired.repartition("start").sortWithinPartitions("start", "place")
    return lines.select("start", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, "start long, sha256 string")

