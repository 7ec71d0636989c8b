"""Cost-balanced packing of tokenised documents into training sequences.

With per-document attention masking, a piece of n tokens costs a*n + b*n^2, so equally full sequences can differ
widely in cost, and the slowest delays its whole batch. Pieces are therefore assigned greedily, longest first, to the
lowest-cost sequence with enough free capacity. Documents are hash-partitioned into *pools* of a few hundred sequences,
which are packed independently. Hashing prevents skew from any one source, duplicate group or repeated row.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.documents import text_chunks, select_text_columns
from quadrel.llm.tokenizing import Encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class AttentionCost:
    """Cost model in units of one token's dense-layer cost. For hidden size d, `quadratic` is about 1 / (6*d)."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def of(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return self.linear * n_tokens + self.quadratic * n_tokens**2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack each row's token ids, followed by `eos_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` in the document, `doc_tokens`, `sequence_id`, `offset` in
    the sequence, `cost`, and `ids` as little-endian uint32 values. A document is split only if it does not fit in any
    sequence. Each pool holds about `pool_bytes` of text and uses the minimum number of sequences for its tokens.

    Null or empty texts produce only the EOS token. Long texts span as many sequences as needed. Duplicate rows and rows
    with null or duplicate ids are all packed. Ties are broken by `doc_id`, so the packing of distinct rows does not
    depend on input partitioning. Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = Encoder(
        docs.sparkSession, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_type = encoder.id_type
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_pools = (n_rows * _ROW_OVERHEAD_BYTES + (n_bytes or 0)) // pool_bytes + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(count)
        for chunk in text_chunks(batches):
            keys = chunk.drop_columns("text")
            salts = pa.array(
                [next(counters[key]) for key in zip(*keys.to_pydict().values())]
            )
            yield keys.append_column("repeat", salts).append_column(
                "ids", encoder.encode(chunk["text"])
            )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        n_ids, ids = arrays.read_binary_column(pool["ids"], id_type)
        tokens = np.insert(ids.astype("<u4"), np.cumsum(n_ids), eos_id)
        doc_lengths = n_ids + 1
        doc_indices, starts, lengths, seq_indices, offsets = place_pieces(
            doc_lengths, capacity, cost_model
        ).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": seq_indices * n_pools + key[0].as_py(),
                "offset": offsets,
                "cost": cost_model.of(lengths.astype(float)),
                "ids": arrays.binary_column(arrays.lengths_to_offsets(lengths), tokens),
            }
        )

    encoded = select_text_columns(docs).mapInArrow(
        encode, "doc_id long, text_hash long, repeat long, ids binary"
    )
    pooled = encoded.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text_hash", "repeat"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def place_pieces(
    doc_lengths: np.ndarray, capacity: int, cost_model: AttentionCost
) -> np.ndarray:
    """Assign pieces to sequences. Return (document, start, length, sequence, offset) rows in document token order."""
    n_full, remainders = np.divmod(doc_lengths, capacity)
    free_space = np.full(-(-remainders.sum() // capacity), capacity)
    costs = np.zeros(len(free_space))
    full_pieces = (
        (doc_idx, part * capacity)
        for doc_idx in np.flatnonzero(n_full)
        for part in range(n_full[doc_idx])
    )
    pieces = [
        (doc_idx, start, capacity, seq_idx, 0)
        for seq_idx, (doc_idx, start) in enumerate(full_pieces, len(free_space))
    ]
    for doc_idx in np.argsort(-remainders, kind="stable"):
        remaining = remainders[doc_idx]
        while remaining:
            length = min(remaining, free_space.max())
            seq_idx = np.where(free_space >= length, costs, np.inf).argmin()
            pieces.append(
                (
                    doc_idx,
                    doc_lengths[doc_idx] - remaining,
                    length,
                    seq_idx,
                    capacity - free_space[seq_idx],
                )
            )
            free_space[seq_idx] -= length
            costs[seq_idx] += cost_model.of(length)
            remaining -= length
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, per-piece `doc_ids` and `lengths` for the attention mask, and `ids`.

    Token ids are padded to `capacity` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_bytes = 4 * F.when(
        F.bit_count("n_tokens") == 1, F.col("n_tokens")
    ).otherwise(capacity).cast("int")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
