"""Store a tokenized corpus as searchable shards, each a compressed wavelet matrix.

A folder holds the shard files and ``index.parquet``, which lists each shard with the corpus
position of its first token. The index is written last, and readers open only the files it lists.

A shard file is a single checksummed Zstandard frame with this little-endian layout:

- the 8-byte magic ``WAVELET1``, then the plane, document and token counts, 64 bits each;
- three arrays of one 64-bit integer per document: ids, null flags (1 if null) and token counts;
- the bit planes, most significant bit first, each padded to a multiple of 512 bits.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, xxhash64

from starmart.llm.files import qualify_path, create_file, create_folder, open_file
from starmart.llm.ragged import RaggedArray, lengths_to_offsets
from starmart.llm.rows import add_prefix_sum, sanitize_text
from starmart.llm.tasks import blocks, ship_library
from starmart.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from starmart.llm.wavelet import WaveletMatrix
from starmart.operators.frames import spread
from starmart.sources.scratch import ScratchSpace

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQQ")
_INDEX_FILE = "index.parquet"
_INDEX_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_OCCURRENCE_BATCH_SIZE = 1 << 16


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 4_000_000,
) -> TokenShards:
    """Tokenize ``text`` and write shards in ascending ``doc_id`` order to a new or empty folder.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents never
    span shards. Every row is a document: null ids sort first, and rows with duplicate ids are
    ordered by a hash of their text. A null or empty text is encoded as just the end token.
    Other columns are ignored, and empty input produces a folder with no shards.
    """
    spark = documents_df.sparkSession
    ship_library(spark)
    folder = create_folder(spark, folder)
    texts_df = documents_df.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    write_partition = partial(
        _write_shards, folder, spark.sparkContext.broadcast(encoder), shard_tokens
    )
    shards_df = texts_df.orderBy("doc_id", xxhash64("text")).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    with ScratchSpace(spark, "token-shards") as scratch:
        index_df = add_prefix_sum(
            scratch.store(shards_df), ["file"], "n_tokens", "start", scratch
        )
        index_df.write.parquet(f"{folder}/{_INDEX_FILE}")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for a folder of token shards. Queries run in parallel, one shard at a time per task.

    Positions are zero-based token offsets into the whole corpus.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        self._folder = qualify_path(spark, folder)
        reader = spark.read.schema(f"{_INDEX_SCHEMA}, start bigint")
        self.index = reader.parquet(f"{self._folder}/{_INDEX_FILE}")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` position, ``n_tokens`` and packed ``ids``."""

        def query_shard(shard: _Shard) -> Iterator[dict]:
            token_ids = RaggedArray(shard.matrix.values(), shard.offsets)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_bytes(TOKEN_ID_DTYPE),
            }

        return self._ask(
            query_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, opening only the shards needed."""
        requested = np.unique(np.array(positions, np.int64))

        def query_shard(shard: _Shard) -> Iterator[dict]:
            in_shard = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.size)
            ]
            yield {
                "position": in_shard,
                "token_id": shard.matrix.access(in_shard - shard.start),
            }

        last_position = expr("start + n_tokens - 1")
        shard_filter = exists(
            lit(requested), lambda pos: pos.between(col("start"), last_position)
        )
        return self._ask(
            query_shard,
            "position bigint, token_id bigint",
            self.index.where(shard_filter),
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, omitting tokens that never occur."""
        requested = np.unique(np.array(token_ids, np.int64))

        def query_shard(shard: _Shard) -> Iterator[dict]:
            yield {
                "token_id": requested,
                "found": shard.matrix.rank(requested, shard.matrix.size),
            }

        counts_df = self._ask(query_shard, "token_id bigint, found bigint").where(
            "found > 0"
        )
        return counts_df.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and ``offset`` in the document."""

        def query_shard(shard: _Shard) -> Iterator[dict]:
            (total,) = shard.matrix.rank(np.array([token_id]), shard.matrix.size)
            for batch_start in range(0, total, _OCCURRENCE_BATCH_SIZE):
                ranks = np.arange(
                    batch_start, min(total, batch_start + _OCCURRENCE_BATCH_SIZE)
                )
                local_positions = shard.matrix.select(token_id, ranks)
                doc_indices = (
                    np.searchsorted(shard.offsets, local_positions, side="right") - 1
                )
                yield {
                    "position": shard.start + local_positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": local_positions - shard.offsets[doc_indices],
                }

        return self._ask(query_shard, "position bigint, doc_id bigint, offset bigint")

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema_ddl: str,
        index_df: DataFrame | None = None,
    ) -> DataFrame:
        folder = self._folder

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = _load_shard(f"{folder}/{entry['file']}", entry["start"])
                yield from map(pa.record_batch, query_fn(shard))

        return spread(self.index if index_df is None else index_df).mapInArrow(
            query_partition, schema_ddl
        )


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def _write_shards(
    folder: str,
    encoder: Broadcast,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's shards. File names sort in corpus order, and retries are idempotent."""
    encoded_blocks = (
        (batch["doc_id"][block], encoder.value.encode(batch["text"][block]))
        for batch in batches
        for block in blocks(batch["text"])
    )
    for shard_index, (doc_ids, token_ids) in enumerate(
        _split_into_shards(encoded_blocks, shard_tokens)
    ):
        file_name = (
            f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.wavelet"
        )
        _save_shard(f"{folder}/{file_name}", doc_ids, token_ids)
        entry = {
            "file": file_name,
            "n_documents": len(doc_ids),
            "n_tokens": len(token_ids.values),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _split_into_shards(
    encoded_blocks: Iterator[tuple[pa.Array, RaggedArray]], shard_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    token_buffer = []
    for block_doc_ids, token_ids in encoded_blocks:
        doc_ids = pa.concat_arrays([doc_ids, block_doc_ids])
        lengths = np.append(lengths, token_ids.lengths)
        token_buffer.append(token_ids.values)
        while lengths.sum() >= shard_tokens:
            offsets = lengths_to_offsets(lengths)
            num_docs = np.searchsorted(offsets, shard_tokens)
            shard_values, *token_buffer = np.split(
                np.concatenate(token_buffer), [offsets[num_docs]]
            )
            yield doc_ids[:num_docs], RaggedArray(shard_values, offsets[: num_docs + 1])
            doc_ids = doc_ids[num_docs:]
            lengths = lengths[num_docs:]
    if len(doc_ids):
        yield doc_ids, RaggedArray.from_lengths(np.concatenate(token_buffer), lengths)


def _save_shard(path: str, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
    matrix = WaveletMatrix.build(token_ids.values)
    header = _HEADER.pack(_MAGIC, len(matrix.planes), len(doc_ids), matrix.size)
    doc_metadata = np.array(
        [doc_ids.fill_null(0), doc_ids.is_null(), token_ids.lengths], "<i8"
    )
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    with create_file(path) as file:
        file.write(
            compressor.compress(
                header + doc_metadata.tobytes() + matrix.planes.tobytes()
            )
        )


def _load_shard(path: str, start: int) -> _Shard:
    with open_file(path) as file:
        content = zstandard.decompress(file.read())
    magic, num_planes, num_docs, num_tokens = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError(f"{path} is not a token shard")
    doc_metadata = np.frombuffer(content, "<i8", 3 * num_docs, _HEADER.size).reshape(
        3, num_docs
    )
    planes = np.frombuffer(content, np.uint8, offset=_HEADER.size + doc_metadata.nbytes)
    doc_ids = pa.array(doc_metadata[0], mask=doc_metadata[1] != 0)
    matrix = WaveletMatrix(
        planes.reshape(num_planes, WaveletMatrix.plane_bytes(num_tokens)), num_tokens
    )
    return _Shard(start, doc_ids, lengths_to_offsets(doc_metadata[2]), matrix)
