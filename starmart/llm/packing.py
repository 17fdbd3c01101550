"""Pack documents into fixed-length training sequences, keeping related documents adjacent.

Documents are concatenated in Hilbert curve order and the token stream is split into sequences, so
only the last sequence needs padding. Ordering and positions are computed from a few numeric columns
per document; token ids are encoded once and shuffled once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from starmart.llm.curve import compute_hilbert_keys
from starmart.llm.ragged import (
    RaggedArray,
    lengths_to_row_indices,
    positions_within_rows,
)
from starmart.llm.rows import add_prefix_sum, sanitize_text
from starmart.llm.tasks import add_computed_columns, blocks
from starmart.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from starmart.sources.scratch import ScratchSpace

_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, ids binary"""


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences numbered from 0.

    Each piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    binary-packed ``ids``. It is placed at ``offset`` in sequence ``sequence_id``. Documents are
    ordered by ``curve_key`` and then ``doc_id``, so the result is independent of input partitioning.

    Every row is packed as a document, even if its id is null or duplicated. A null or empty text
    yields only the end-of-document token, and a long text spans as many sequences as needed. Other
    columns are ignored, and empty input yields empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    narrow = np.min_scalar_type(encoder.largest_id)

    def encode_batch(texts: pa.Array) -> list:
        token_ids = broadcast_encoder.value.encode(texts)
        return [
            compute_hilbert_keys(token_ids, seed),
            token_ids.lengths,
            token_ids.to_bytes(narrow),
        ]

    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    schema = "curve_key bigint, doc_tokens bigint, ids binary"
    encoded_df = add_computed_columns(
        texts_df, sanitize_text("text"), encode_batch, schema
    ).drop("text")
    scratch = ScratchSpace(documents.sparkSession, "packing")
    stored_df = scratch.store(
        encoded_df.withColumn("row", monotonically_increasing_id())
    )

    sort_keys = ("curve_key", "doc_id", "row")
    positions_df = add_prefix_sum(
        stored_df.drop("ids"), sort_keys, "doc_tokens", "position", scratch
    )
    positioned_df = stored_df.join(positions_df.select("row", "position"), "row")
    return positioned_df.mapInArrow(
        partial(_cut, sequence_length, narrow), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and padded ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(
                concatenated_ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
        )
    )


def _cut(
    sequence_length: int, narrow: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[block] for batch in batches for block in blocks(batch["ids"])
    ):
        token_ids = RaggedArray.from_bytes(documents["ids"], narrow)
        doc_starts = documents["position"].to_numpy()
        doc_ends = doc_starts + token_ids.lengths
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        doc_indices = lengths_to_row_indices(piece_counts)
        sequence_ids = doc_starts[
            doc_indices
        ] // sequence_length + positions_within_rows(piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": token_ids.lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "curve_key": documents["curve_key"].take(doc_indices),
                "ids": RaggedArray.from_lengths(
                    token_ids.values, piece_lengths
                ).to_bytes(TOKEN_ID_DTYPE),
            }
        )
