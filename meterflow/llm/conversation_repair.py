"""Finding faults in conversations, and the cheapest edits that give them a sound structure again.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, beginning with a user and ending with an assistant; or it
has no turns at all. For the edits only a turn's role and fault matter, so a
conversation is spelled as a word of one letter per turn. The words of all
conversations share their endings in an automaton built from the end: a node is
one letter followed by one node. What the rest of a conversation costs, and
which edits are best there, is worked out once per node and state of the
grammar, however many conversations end that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import checkpointed

#: What each edit costs: keep, change the role, delete, insert an empty turn; and what an unfinished text that stays adds.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
#: States of the grammar, by what came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or changed turn gets in each state, which is the next state.
DUE = (USER, USER, ASSISTANT, USER)
#: The next state after keeping a turn whose role starts with the letter, by state.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A character of a word, and the characters that end a finished text.
WORD_CHARACTER, END = r"[^\x20\x09-\x0D]", ".!?"
#: Letter of a turn that has to go, whatever its role.
MUST_GO = "-"


@dataclass(frozen=True)
class Node:
    """The end of a word: per state, the least cost from here on, the first edit on that way and the state after it."""

    costs: tuple[int, ...]
    edits: tuple[tuple[str, int] | None, ...]


#: Behind the last turn: a conversation must not stop after a system or user turn.
LAST = Node((0, 2 * INSERT, INSERT, 0), (None, ("I", USER), ("I", ASSISTANT), None))


def node_before(letter: str, rest: Node) -> Node:
    """The node of `letter` followed by `rest`. Among equal costs the edit whose initial comes first wins.

    In one state every edit has another initial, so the first edit alone decides
    which of several cheapest ways comes first in the alphabet.
    """
    options: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        ways = [(DELETE + rest.costs[state], "D", state)]
        if letter != MUST_GO:
            extra = UNFINISHED if letter.isupper() else 0
            kept = KEPT.get(letter.lower(), {}).get(state)
            if kept is not None:
                ways.append((KEEP + extra + rest.costs[kept], "K", kept))
            ways.append((REROLE + extra + rest.costs[DUE[state]], "R", DUE[state]))
        options.append(ways)
    # More than one insertion in a row only leads back to where it started, but for the start and a system turn.
    for state in (USER, ASSISTANT, START, SYSTEM):
        due = DUE[state]
        options[state].append((INSERT + min(options[due])[0], "I", due))
    best = [min(ways) for ways in options]
    return Node(tuple(cost for cost, _, _ in best), tuple((edit, state) for _, edit, state in best))


def best_edits(nodes: list[Node]) -> list[tuple[str, int | None, str | None]]:
    """The cheapest edits along `nodes`, first turn first: initial, the turn's place from 1, and the new role."""
    edits, state, place = [], START, 0
    while nodes[place].edits[state] is not None:
        edit, state = nodes[place].edits[state]
        edits.append((edit, None if edit == "I" else place + 1, ROLES[state] if edit in "IR" else None))
        place += edit != "I"
    return edits


def checked_turns(df: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """`conversation`, `place` (from 1), `turn`, `role`, `text`, `fault` and `letter` of every row.

    Turns are in order of number, null first, then of role and text. The fault
    is `blank` (no word), `duplicate` (role and text seen earlier in the
    conversation), `truncated` (the last character that isn't white space ends
    no sentence) or null. A null role or text counts as empty; a null
    conversation is one like any other. Windows stream through a task, so a
    long conversation needs no memory of its size.
    """
    turns = df.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                      F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    last = F.regexp_extract("text", rf"({WORD_CHARACTER})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(*END), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*KEPT), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known))
    return placed.withColumn("fault", fault).withColumn("letter", letter.otherwise(known))


def fault_counts(turns: DataFrame) -> DataFrame:
    """Per conversation of `checked_turns`: `gaps` in the numbers, rows by fault, `illegal` neighbours and its `word`."""
    order = Window.partitionBy("conversation").orderBy("place")
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    marked = turns.select("conversation", "place", "turn", "fault", "letter",
                          (~pair.isin("su", "ua", "au")).alias("illegal"),
                          (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new"))
    numbers = F.count_if(F.col("new") & F.col("turn").isNotNull())
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda p: p["letter"])
    return marked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.array_join(letters, "").alias("word"))


def with_best_edits(words: DataFrame) -> DataFrame:
    """`words` with the least `cost`, the `edits` (initial, place, new role) and their initials as `audit`.

    Conversations are sorted by their word read backwards, so those with a common
    ending follow each other, and a task keeps only the nodes of the present
    word. A word that very many conversations share is spread over tasks.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields)
    edit_type = pa.list_(pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # nodes[i] is the end of `ending` after its first i letters, read backwards.
        ending, nodes, edits = "", [LAST], best_edits([LAST])
        for batch in batches:
            costs, found = [], []
            for word in batch.column(batch.schema.get_field_index("word")).to_pylist():
                backwards = word[::-1]
                if backwards != ending:
                    shared = len(commonprefix([ending, backwards]))
                    del nodes[shared + 1:]
                    for letter in backwards[shared:]:
                        nodes.append(node_before(letter, nodes[-1]))
                    ending, edits = backwards, best_edits(nodes[::-1])
                costs.append(nodes[-1].costs[START])
                found.append([dict(zip(("edit", "place", "role"), edit)) for edit in edits])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(found, edit_type)],
                                             names=[*batch.schema.names, "cost", "edits"])

    sorted_words = (words.withColumn("backwards", F.reverse("word")).repartitionByRange("backwards", "conversation")
                    .sortWithinPartitions("backwards").select(words.columns))
    solved = sorted_words.mapInArrow(run, f"{schema}, cost long, edits array<struct<edit: string, place: int, role: string>>")
    return solved.withColumn("audit", F.array_join(F.transform("edits", lambda e: e["edit"]), ""))


def repaired_turns(turns: DataFrame, solved: DataFrame) -> DataFrame:
    """The turns after the edits of `with_best_edits`: `conversation`, `step`, `role`, `text` and `edit`.

    `step` is the edit's place in the audit, from 0; deleted turns are left out.
    """
    edits = (solved.select(F.col("conversation").alias("c"), F.posexplode("edits").alias("step", "e"))
             .where("e.edit != 'D'").select("c", "step", "e.edit", F.col("e.place").alias("p"), F.col("e.role").alias("new_role")))
    there = F.col("c").eqNullSafe(F.col("conversation")) & (F.col("p") == F.col("place"))
    return edits.join(turns.select("conversation", "place", "role", "text"), there, "left").select(
        F.col("c").alias("conversation"), "step", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_conversations(df: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the turns of the repaired conversations.

    The report has `conversation`, `gaps`, `blank`, `duplicate`, `truncated`,
    `illegal`, `cost` and `audit`, the initials of the edits in order: keep,
    rerole, delete, insert. Blank and repeated turns must go. See `checked_turns`
    for the faults and for nulls, and `repaired_turns` for the second table.
    Other columns are ignored; an empty table gives no rows.
    """
    turns = checked_turns(df, conversation_col, turn_col, role_col, text_col)
    solved = checkpointed(with_best_edits(fault_counts(turns)))
    return solved.drop("word", "edits"), repaired_turns(turns, solved)
