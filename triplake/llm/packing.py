"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous iterations.

Each iteration range-sorts the pending pieces together with the gaps (free capacity) of the open
sequences, largest first. Assignment then reduces to bracket matching, with gaps as opening
brackets and pieces as closing ones: each piece matches the smallest gap that fits it and is not
taken by a higher-ranked piece. A running total gives the nesting depth, and a piece's gap is the
preceding row at the same depth. The gaps are then updated, the largest unmatched pieces open new
sequences, and the next iteration starts.

The number of iterations depends on the length distribution, not on the number of pieces.
Only counts by length, at most ``capacity`` of them, are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from triplake.llm.expressions import tie_breaker
from triplake.llm.running import running_total
from triplake.sources.literals import create_literal_df
from triplake.storage.scratch import ScratchDirectory, materialize

# Only pieces longer than this fraction of the longest pending piece open new sequences. Shorter
# ones are deferred to fill the resulting gaps. A higher ratio adds iterations for little gain.
_OPENING_LENGTH_RATIO = 0.6

Counts = Mapping[int, int]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, based on its ``length`` in tokens.

    Sequences are filled contiguously from offset 0, longest piece first, up to ``capacity``
    tokens. Every row is placed, including duplicates. Raises ``ValueError`` if a length is null
    or outside 1 to ``capacity``. Other columns pass through the shuffles, so drop large ones
    first. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with ScratchDirectory(pieces.sparkSession) as scratch:
        piece = struct(tie_breaker(pieces), struct("*").alias("row")).alias("piece")
        pending = scratch.keep(
            pieces.select(col("length").cast("long").alias("size"), piece)
        )
        if not pending.filter(~coalesce("size", lit(0)).between(1, capacity)).isEmpty():
            raise ValueError(f"every length must be from 1 to {capacity}")
        gaps, n_sequences = (
            create_literal_df(pieces.sparkSession, [], "sequence_id long, size long"),
            0,
        )
        length_counts, gap_counts = _count_sizes(pending, gaps)
        placed = pending.limit(0).withColumn("sequence_id", lit(0).cast("long"))

        while length_counts:
            match_results = scratch.keep(
                _match_pieces_to_slots(
                    pending, _build_gap_slots(gaps, gap_counts, length_counts), scratch
                )
            )
            matched = match_results.filter(
                "piece IS NOT NULL AND sequence_id IS NOT NULL"
            )
            unmatched = match_results.filter("sequence_id IS NULL").drop("sequence_id")
            gaps = _remaining_gaps(match_results)
            length_counts, gap_counts = _count_sizes(unmatched, gaps)

            threshold = max(
                [
                    _new_sequence_threshold(max(length_counts, default=0), capacity),
                    *gap_counts,
                ]
            )
            opening_counts = {
                size: count for size, count in length_counts.items() if size > threshold
            }
            new_sequence_pieces, new_gap_counts = _open_sequences(
                unmatched, opening_counts, n_sequences, capacity
            )
            new_gaps = new_sequence_pieces.groupBy("sequence_id").agg(
                (capacity - F.sum("size")).alias("size")
            )

            gaps, gap_counts = gaps.unionByName(new_gaps), gap_counts + new_gap_counts
            n_sequences += new_gap_counts.total()
            pending = unmatched.filter(col("size") <= threshold).select("size", "piece")
            length_counts = {
                size: count
                for size, count in length_counts.items()
                if size <= threshold
            }
            for assigned in (matched, new_sequence_pieces):
                placed = placed.unionByName(assigned.select(placed.columns))

        preceding_window = (
            Window.partitionBy("sequence_id")
            .orderBy(desc("size"), "piece.tie")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = coalesce(F.sum("size").over(preceding_window), lit(0))
        return materialize(
            placed.select("piece.row.*", "sequence_id", offset.alias("offset"))
        )


def assemble_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack the output of :func:`~triplake.llm.tokenizing.token_pieces` into training sequences.

    Returns one row per sequence, with ``sequence_id``, the token ``ids``, and the ``doc_ids`` and
    ``lengths`` of its pieces for attention masking. Token ids are joined back only after packing.
    """
    keyed_pieces = materialize(
        pieces.withColumn("serial", monotonically_increasing_id())
    )
    placements = pack(keyed_pieces.select("serial", "length"), capacity).drop("length")
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        keyed_pieces.join(placements, "serial")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _build_gap_slots(
    gaps: DataFrame, gap_counts: Counts, length_counts: Counts
) -> DataFrame:
    """Expand each gap into slots that can each hold one piece.

    A gap's successive slots shrink by the longest piece length, so any pieces assigned to them
    fit together. Slots per gap are capped at the number needed to give every piece a slot.
    """
    max_length = max(length_counts)
    n_pending = sum(length_counts.values())

    def count_full_slots(slot_limit: int) -> int:
        return sum(
            count * min(slot_limit, size // max_length)
            for size, count in gap_counts.items()
        )

    max_slots = max(gap_counts, default=0) // max_length + 1
    slots_per_gap = bisect_left(range(max_slots), n_pending, key=count_full_slots)
    slots = gaps.select(
        "*", explode(sequence(lit(0), lit(slots_per_gap - 1))).alias("turn")
    )
    return slots.select(
        "sequence_id",
        when(col("turn") == 0, col("size")).alias("gap"),
        (col("size") - col("turn") * max_length).alias("size"),
    ).filter(col("size") >= min(length_counts))


def _match_pieces_to_slots(
    pending: DataFrame, slots: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Union pieces and slots, giving each piece the ``sequence_id`` of its best-fit slot, if any.

    Unmatched pieces get depths 0, -1, -2 and so on, largest first. Each depth has at most one
    slot and one piece of each size, so partitioning by depth produces no hot keys.
    """
    is_piece = isnotnull("piece")
    sort_cols = [desc("size"), is_piece, "sequence_id", "piece.tie"]
    events = pending.unionByName(slots, allowMissingColumns=True)
    with_depth = running_total(
        events, sort_cols, when(is_piece, -1).otherwise(1), "depth", scratch
    )
    depth_aligned = with_depth.withColumn("depth", col("depth") + is_piece.cast("int"))
    matched_sequence_id = lag("sequence_id").over(
        Window.partitionBy("depth").orderBy(*sort_cols[:2])
    )
    return depth_aligned.withColumn(
        "sequence_id", coalesce("sequence_id", matched_sequence_id)
    )


def _remaining_gaps(match_results: DataFrame) -> DataFrame:
    capacity_delta = when(isnull("piece"), col("gap")).otherwise(-col("size"))
    sequence_rows = match_results.filter("sequence_id IS NOT NULL")
    return sequence_rows.groupBy("sequence_id").agg(F.sum(capacity_delta).alias("size"))


def _new_sequence_threshold(max_length: int, capacity: int) -> int:
    """Return the length above which pieces open sequences. Pieces over half capacity go first."""
    return (
        capacity // 2
        if max_length > capacity // 2
        else int(_OPENING_LENGTH_RATIO * max_length)
    )


def _open_sequences(
    unmatched: DataFrame, length_counts: Counts, first_sequence_id: int, capacity: int
) -> tuple[DataFrame, Counter]:
    """Pack pieces of the given lengths into new sequences, using next-fit in rank order.

    Returns those pieces with a ``sequence_id`` starting at ``first_sequence_id``, and the counts
    of the new gaps by size.
    """
    rules = []
    gap_counts = Counter()
    rank = 0
    free_space = 0
    for size, count in sorted(length_counts.items(), reverse=True):
        # First fill the space left in the last sequence of larger pieces.
        n_fillers = min(count, free_space // size)
        per_sequence = capacity // size
        rules.append(
            (
                size,
                rank + n_fillers,
                per_sequence,
                first_sequence_id + gap_counts.total(),
            )
        )
        gap_counts[free_space] -= 1
        rank = rank + count
        free_space = free_space - n_fillers * size
        gap_counts[free_space] += 1
        if count > n_fillers:
            n_full_sequences, remainder = divmod(count - n_fillers - 1, per_sequence)
            free_space = capacity - (remainder + 1) * size
            gap_counts[capacity % size] += n_full_sequences
            gap_counts[free_space] += 1
    schema = "size long, rank long, each long, first long"
    rules_df = create_literal_df(unmatched.sparkSession, rules, schema)
    relative_rank = -col("depth") - col("rank")
    sequence_id = col("first") + floor(relative_rank / col("each"))
    with_rules = unmatched.join(broadcast(rules_df), "size")
    return (
        with_rules.select("size", "piece", sequence_id.alias("sequence_id")),
        gap_counts,
    )


def _count_sizes(pieces: DataFrame, gaps: DataFrame) -> tuple[Counter, Counter]:
    sizes = pieces.selectExpr("size", "true AS piece").union(
        gaps.selectExpr("size", "false")
    )
    rows = sizes.groupBy("size", "piece").count().collect()
    return (
        Counter({size: count for size, is_piece, count in rows if is_piece}),
        Counter({size: count for size, is_piece, count in rows if not is_piece}),
    )
