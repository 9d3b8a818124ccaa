"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are processed longest first. Each is assigned to the sequence that satisfies
all three limits and is left with the smallest weighted residual norm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support.tables import write_intermediate
from tidemark.llm.support.workers import map_groups
from tidemark.llm.tokens import TOKEN_ID_DTYPE, Encoder, unpack_token_ids, token_ids

_PLACEMENT_SCHEMA = pa.schema(
    {"serial": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a training sequence.

    Attributes:
        attention: Maximum attention cost. Defaults to the cost of one full-length piece.
            Documents are split so that no single piece exceeds it.
        weights: Weights for the unused fraction of token, document and attention capacity.
            By default, the last two only break ties between nearly equal fits.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum length of a single piece, in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    encoder: Encoder | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, the packed ``ids``, ``sequence_id`` and ``offset``. Each document ends with the end
    token and is split only if it does not fit in a sequence. All of its pieces have the maximum
    length except possibly the first.

    Pieces that fill a sequence are never shuffled. The rest are hash-partitioned into groups of
    about ``pieces_per_group``, and each group is packed by one task using only the lengths.

    Null or empty text produces a one-token piece. Rows with null ids and duplicate rows are packed
    normally, and length ties are broken by input order. Empty input produces empty output.
    Sequence ids are unique but not consecutive.
    """
    pieces = write_intermediate(
        _split_documents(docs, encoder or Encoder(), capacity.longest_piece)
    )
    is_full = F.col("length") == capacity.tokens
    full_placement = {"sequence_id": F.col("serial"), "offset": F.lit(0).cast("long")}
    short_pieces = pieces.filter(~is_full)
    num_groups = max(1, math.ceil(short_pieces.count() / pieces_per_group))
    group_key = F.pmod(F.xxhash64("serial"), F.lit(num_groups))
    pack_group = partial(_pack_group, capacity=capacity)
    placements = map_groups(
        short_pieces.select("serial", "length"),
        group_key,
        pack_group,
        _PLACEMENT_SCHEMA,
    )
    packed = short_pieces.join(write_intermediate(placements), "serial")
    return (
        pieces.filter(is_full)
        .withColumns(full_placement)
        .unionByName(packed)
        .drop("serial")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``input_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            unpack_token_ids(concatenated_ids).alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence index and offset of each.

    Sequences are indexed in creation order.
    """
    limits = np.array(capacity.limits, np.float64)
    scale = (capacity.weights / limits) ** 2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    remaining = np.tile(limits, (len(lengths), 1))
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, demand in enumerate(demands):
        target = num_sequences
        candidates = (remaining[:num_sequences, 0] >= demand[0]).nonzero()[0]
        if len(candidates):
            residuals = remaining.take(candidates, axis=0) - demand
            norms = np.where(
                np.minimum(residuals[:, 1], residuals[:, 2]) >= 0,
                residuals**2 @ scale,
                np.inf,
            )
            if norms[best := norms.argmin()] < np.inf:
                target = candidates[best]
        num_sequences = max(num_sequences, target + 1)
        sequence_indices[i], offsets[i] = target, capacity.tokens - remaining[target, 0]
        remaining[target] -= demand
    return sequence_indices, offsets


def _split_documents(docs: DataFrame, encoder: Encoder, max_length: int) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_length`` tokens.

    The result must be materialized before ``serial`` can be used as a unique key.
    """
    n_tokens = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    ends = F.sequence(
        (n_tokens - 1) % max_length + 1, n_tokens, F.lit(max_length).cast("long")
    )
    start = F.greatest(F.col("end") - max_length, F.lit(0))
    length = F.col("end") - start
    first_byte = start * TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = length * TOKEN_ID_DTYPE.itemsize
    ids = F.substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    return (
        docs.select("doc_id", token_ids(F.col("text"), encoder).alias("ids"))
        .select("*", F.posexplode(ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _pack_group(pieces: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    """Pack one group of pieces. Each sequence's id is the ``serial`` of its first piece."""
    pieces = pieces.sort_by([("length", "descending"), ("serial", "ascending")])
    serials = pieces["serial"].to_numpy()
    sequence_indices, offsets = pack_best_fit(pieces["length"].to_numpy(), capacity)
    sequence_ids = serials[offsets == 0]
    return pa.table(
        [serials, sequence_ids[sequence_indices], offsets], schema=_PLACEMENT_SCHEMA
    )
