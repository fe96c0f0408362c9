"""Repair the structure of conversations with minimum-cost edits.

Spark sorts the turns and flags their faults. A streaming Viterbi search then emits each row with
its edit as soon as all survivor paths agree on it; see :mod:`cabflow.llm.survivors`.

A conversation with more than ``spark.cabflow.maxGroupRows`` rows is split into pieces. Each piece
is first searched from every state, and a second search over those outcomes finds the best path's
entry and exit state for each piece. The pieces are then repaired in parallel, producing exactly the
same edits as a single pass.

Rows are ordered by ``turn`` (nulls first), then role and text. A null role or text is treated as a
single space, and rows with a null ``conv_id`` form one conversation. A repeated row counts as a
duplicate. Texts are checked in full regardless of length. Other columns are ignored whatever their
names, and empty input produces no edits.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    isnotnull,
    lead,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    try_subtract,
    try_sum,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from cabflow.functions.vectorized import expand_ranges
from cabflow.llm.batches import sizes_to_offsets
from cabflow.llm.turn_grammar import (
    BLANK,
    CLOSED,
    DELETE,
    DUPLICATE,
    EMPTY,
    END_SYMBOL,
    FAULTS,
    INSERT,
    OPEN_STATES,
    TRUNCATED,
    EditCosts,
    TurnGrammar,
    encode_turn_symbol,
)
from cabflow.operators.joins import broadcast_if_small, join_null_safe
from cabflow.operators.sequences import (
    PIECE,
    Sequences,
    group_sum,
    previous_row,
    running_sum,
)
from cabflow.runtime import materialize, store

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_EDIT_SCHEMA = "edit string, new_role string, cost bigint, step int, is_last boolean"
_OUTCOMES_TYPE = "array<struct<entry: int, exit: int, cost: bigint>>"


@dataclass(frozen=True)
class RepairResult:
    """The edits that repair a set of conversations.

    Attributes:
        edits: one row per edit, ordered by ``place`` and ``step`` within each ``conv_id``.
            ``edit`` is the initial of Keep, Rerole, Delete or Insert, ``role`` and ``text`` are the
            repaired values, and ``cost`` includes any truncation cost. ``turn``, ``found_role``,
            ``fault``, ``illegal`` (invalid role transition from the previous row) and ``gap``
            (count of missing turn numbers before it) describe the input row, and are null for an
            insertion. ``is_last`` marks the end of a conversation.
        in_one_run: whether each conversation's edits are contiguous and sorted in one partition.
    """

    edits: DataFrame
    in_one_run: bool = False

    def conversations(self) -> DataFrame:
        """Return the repaired ``conv_id``, ``turn``, ``role`` and ``text``, renumbered from 0."""
        retained = self.edits.where(col("edit") != DELETE)
        retained = store(retained.select("conv_id", "place", "step", "role", "text"))
        turns = Sequences.of(retained, ["conv_id"], ["place", "step"]).scan(
            turn=running_sum(lit(1))
        )
        return turns.rows.select(
            "conv_id", (col("turn") - 1).alias("turn"), "role", "text"
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Summarise the faults and applied edits, with one row per conversation.

        The columns are ``conv_id``, ``gaps``, the count of each fault, ``illegal``, ``cost``, the
        initials of all edits as ``audit``, and ``repaired_sha256``, the digest of the
        newline-joined ``role:text`` lines. The digest must be computed sequentially, so each
        conversation streams through a single task, which holds only one batch at a time.

        Args:
            expected_ids: additional ``conv_id`` values. Those without rows are reported as empty
                conversations.
        """
        report_cols = ["conv_id", "gap", "fault", "illegal", "cost"]
        line = when(
            col("edit") != DELETE, concat_ws(":", "role", "text").cast("binary")
        )
        lines = self.edits.select(
            *report_cols, "place", "step", "edit", "is_last", line.alias("line")
        )
        if not self.in_one_run:
            lines = lines.repartition("conv_id").sortWithinPartitions(
                "conv_id", "place", "step"
            )
        with_signatures = lines.mapInArrow(
            partial(_add_edit_signatures, keep=report_cols),
            _extend_schema(
                lines.select(*report_cols), "audit string, repaired_sha256 string"
            ),
        )
        if expected_ids is not None:
            with_signatures = with_signatures.unionByName(
                expected_ids.select("conv_id"), allowMissingColumns=True
            )
        return with_signatures.groupBy("conv_id").agg(
            coalesce(try_sum("gap"), lit(0)).alias("gaps"),
            *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
            count_if("illegal").alias("illegal"),
            coalesce(F.sum("cost"), lit(0)).alias("cost"),
            coalesce(F.max("audit"), lit("")).alias("audit"),
            coalesce(F.max("repaired_sha256"), sha2(lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation well formed.

    Each row gets the first fault that applies: blank if it contains only ASCII whitespace,
    duplicate if its role and text appeared earlier, and truncated unless its last non-whitespace
    character is one of ``.!?``. Blank rows and duplicates are always deleted. Ties between
    equal-cost repairs are broken by the ASCII order of their edit initials.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    grammar = TurnGrammar(costs)
    sequences = _flag_faults(turns)
    keys = sequences.piece_keys
    if sequences.pieces:
        rows = store(sequences.rows)
        states = broadcast_if_small(
            _resolve_boundary_states(rows, grammar), sequences.pieces
        )
        rows = join_null_safe(rows, states, keys, "left").fillna(
            {"entry": EMPTY, "exit": CLOSED}
        )
        rows = rows.repartition(*keys)
    else:
        rows = sequences.rows.withColumns({"entry": lit(EMPTY), "exit": lit(CLOSED)})

    source_cols = ["turn", "found_role", "fault", "illegal", "gap"]
    keep = ["conv_id", "place", "text", *source_cols]
    exit_state = when(col("ends_piece"), col("exit")).alias("exit")
    rows = rows.sortWithinPartitions(*keys, "place").withColumnRenamed(
        "role", "found_role"
    )
    decoded = rows.select(*keep, "symbol", "entry", exit_state).mapInArrow(
        partial(_decode_edits, grammar=grammar, keep=keep),
        _extend_schema(rows.select(*keep), _EDIT_SCHEMA),
    )
    is_source_row = col("edit") != INSERT
    edits = decoded.select(
        *("conv_id", "place", "step", "edit", "cost"),
        coalesce("new_role", "found_role").alias("role"),
        when(is_source_row, col("text")).otherwise("").alias("text"),
        *(when(is_source_row, col(name)).alias(name) for name in source_cols),
        "is_last",
    )
    return RepairResult(edits, in_one_run=not sequences.pieces)


def _flag_faults(turns: DataFrame) -> Sequences:
    """Add each row's 1-based position (``place``), fault columns and grammar ``symbol``."""
    filled_cols = (
        coalesce(col(name).cast("string"), lit(" ")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select("conv_id", col("turn").cast("bigint"), *filled_cols)
    sequences = Sequences.of(normalized, ["conv_id"], ["turn", "role", "text"]).scan(
        place=running_sum(lit(1)),
        total=group_sum(lit(1)),
        before=previous_row("turn", "role"),
    )
    sequences = _flag_duplicate_turns(sequences)
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("repeats"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    role_pair = concat(substring("before.role", 1, 1), substring("role", 1, 1))
    piece_window = Window.partitionBy(*sequences.piece_keys).orderBy("place")
    return sequences.with_columns(
        fault=fault,
        illegal=coalesce(~role_pair.isin(*_VALID_ROLE_PAIRS), lit(False)),
        gap=greatest(try_subtract("turn", "before.turn") - 1, lit(0)),
        ends_piece=lead("place").over(piece_window).isNull(),
    ).with_columns(symbol=encode_turn_symbol(col("role"), col("fault")))


def _flag_duplicate_turns(sequences: Sequences) -> Sequences:
    """Add ``repeats``: whether the role and text already appeared in this or an earlier piece."""
    keys = [*sequences.piece_keys, "role", "digest"]
    rows = sequences.rows.withColumn("digest", unhex(sha2("text", 256)))
    is_duplicate = row_number().over(Window.partitionBy(*keys).orderBy("place")) > 1
    if sequences.pieces:
        first_piece = F.min(PIECE).over(Window.partitionBy("conv_id", "role", "digest"))
        seen = rows.where(col(PIECE) > 0).select(*keys).distinct()
        seen = seen.withColumn("heard", col(PIECE) > first_piece).where("heard")
        rows, is_duplicate = join_null_safe(
            rows, seen, keys, "left"
        ), is_duplicate | isnotnull("heard")
    return sequences.transform(lambda _: rows.withColumn("repeats", is_duplicate))


def _resolve_boundary_states(rows: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Find the best path's ``entry`` and ``exit`` state for each piece of a split conversation."""
    symbols = sort_array(collect_list(struct("place", "symbol")))["symbol"]
    is_last_piece = F.max("place") == F.max("total")
    pieces = rows.where(col(PIECE) > 0).groupBy("conv_id", PIECE)
    pieces = pieces.agg(
        when(is_last_piece, array_append(symbols, END_SYMBOL))
        .otherwise(symbols)
        .alias("read")
    )

    def find_best_path(outcomes: pa.Table) -> pa.Table:
        outcomes = outcomes.sort_by(PIECE)
        search = grammar.search()
        states = [EMPTY]
        for paths in outcomes["ways"]:
            transitions = defaultdict(list)
            for path in paths.as_py():
                transitions[path["entry"]].append(
                    (path["exit"], path["cost"], path["exit"])
                )
            states += search.advance(transitions)
        states = pa.array(states, pa.int32())
        keys = outcomes.drop_columns("ways")
        return keys.append_column("entry", states[:-1]).append_column(
            "exit", states[1:]
        )

    piece_outcomes = pieces.select(
        "conv_id", PIECE, _compute_outcomes(col("read"), grammar).alias("ways")
    )
    schema = _extend_schema(piece_outcomes.drop("ways"), "entry int, exit int")
    return materialize(
        piece_outcomes.groupBy("conv_id").applyInArrow(find_best_path, schema)
    )


def _compute_outcomes(symbols: Column, grammar: TurnGrammar) -> Column:
    """Compute the survivor paths from every entry state, in lexicographic order per state."""

    def iter_survivors(piece_symbols: list[int]) -> Iterator[tuple[int, int, int]]:
        for entry_state in OPEN_STATES:
            search = grammar.search(entry_state)
            for symbol in piece_symbols:
                search.advance(grammar.moves[symbol])
            yield from ((entry_state, *survivor) for survivor in search.costs.items())

    def search_pieces(pieces: pa.Array) -> pa.Array:
        outcome_type = pa.struct(
            {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()}
        )
        return pa.array(
            [list(iter_survivors(piece.as_py())) for piece in pieces],
            pa.list_(outcome_type),
        )

    return arrow_udf(search_pieces, _OUTCOMES_TYPE)(symbols)


def _decode_edits(
    batches: Iterator[pa.RecordBatch], grammar: TurnGrammar, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Run the Viterbi search over sorted rows, buffering each row only until its step is final."""
    edits = pa.RecordBatch.from_pylist(
        [edit._asdict() for step in grammar.steps for edit in step]
    )
    offsets = sizes_to_offsets([len(step) for step in grammar.steps])
    consumes_row = np.array(
        [any(edit.edit != INSERT for edit in step) for step in grammar.steps]
    )
    search, pending = None, []
    for batch in batches:
        labels = []
        for symbol, entry_state, exit_state in zip(
            *batch.drop_columns(keep).to_pydict().values()
        ):
            search = search or grammar.search(entry_state)
            labels += search.advance(grammar.moves[symbol])
            if exit_state == CLOSED:
                labels += search.advance(grammar.moves[END_SYMBOL])
            if exit_state is not None:
                labels += search.finish(exit_state)
                search = None
        pending.append(batch.select(keep))
        if not labels:
            continue

        labels = np.array(labels)
        rows = pa.concat_batches(pending)
        label_to_row = np.cumsum(consumes_row[labels]) - 1
        label_index, edit_index = expand_ranges(offsets[labels], offsets[labels + 1])
        row_index = label_to_row[label_index]
        step = np.arange(len(row_index)) - np.searchsorted(row_index, row_index)
        is_last = np.isin(row_index, label_to_row[~consumes_row[labels]]) & (
            np.diff(row_index, append=-1) != 0
        )
        columns = [
            *rows.take(row_index).columns,
            *edits.take(edit_index).columns,
            step.astype("i4"),
            is_last,
        ]
        yield pa.record_batch(
            columns, names=[*keep, *edits.schema.names, "step", "is_last"]
        )
        pending = [rows[label_to_row[-1] + 1 :]]


def _add_edit_signatures(
    batches: Iterator[pa.RecordBatch], keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Add each conversation's edit initials and repaired-text digest to its last edit."""
    initials = bytearray()
    hasher = hashlib.sha256()
    separator = b""
    for batch in batches:
        audits = [None] * len(batch)
        digests = [None] * len(batch)
        edits = zip(*batch.select(["edit", "line", "is_last"]).to_pydict().values())
        for row_index, (edit, line, is_last) in enumerate(edits):
            initials.append(ord(edit))
            if line is not None:
                hasher.update(separator + line)
                separator = b"\n"
            if is_last:
                audits[row_index], digests[row_index] = (
                    initials.decode(),
                    hasher.hexdigest(),
                )
                initials = bytearray()
                hasher = hashlib.sha256()
                separator = b""
        with_audit = batch.select(keep).append_column(
            "audit", pa.array(audits, pa.string())
        )
        yield with_audit.append_column(
            "repaired_sha256", pa.array(digests, pa.string())
        )


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)]).toNullable()
