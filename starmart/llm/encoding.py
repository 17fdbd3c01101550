"""Byte-level BPE encoding and decoding of DataFrame text columns."""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starmart.llm.byte_pairs import BytePairCodec
from starmart.llm.ragged import RaggedArray
from starmart.llm.rows import sanitize_text
from starmart.llm.tasks import add_computed_columns
from starmart.llm.tokens import TOKEN_ID_DTYPE

_ENCODED_SCHEMA = "n_tokens bigint, ids binary"
_DECODED_SCHEMA = "decoded string"


class BytePairEncoding:
    """A BPE tokenizer that is loaded once and broadcast, so executors do not need its file.

    Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
    Encoding and decoding handle rows of any length and require no shuffle. All rows, including
    duplicates, and all columns are preserved, except that existing columns with the output names
    are replaced. Empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._codec = spark.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_tokens`` and the packed token ``ids``. Null or empty text yields no tokens.

        A special token that appears literally in the text is encoded as that token.
        """
        return add_computed_columns(
            documents,
            sanitize_text(text_col),
            partial(_encode, self._codec),
            _ENCODED_SCHEMA,
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode packed token ids into a ``decoded`` column, keeping special tokens.

        Null decodes to an empty string. Unknown ids are skipped, and a sequence that ends
        mid-character yields a replacement character.
        """
        packed = coalesce(ids_col, lit(b""))
        return add_computed_columns(
            encoded_df, packed, partial(_decode, self._codec), _DECODED_SCHEMA
        )

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Run ``encode`` and then ``decode``, using one Python worker per task instead of two."""
        round_trip_fn = partial(_encode_and_decode, self._codec)
        return add_computed_columns(
            documents,
            sanitize_text(text_col),
            round_trip_fn,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        )


def _encode(codec: Broadcast, texts: pa.Array) -> list:
    token_ids = codec.value.encode(texts)
    return [token_ids.lengths, token_ids.to_bytes()]


def _decode(codec: Broadcast, packed: pa.Array) -> list:
    return [codec.value.decode(RaggedArray.from_bytes(packed, TOKEN_ID_DTYPE))]


def _encode_and_decode(codec: Broadcast, texts: pa.Array) -> list:
    lengths, packed = _encode(codec, texts)
    return [lengths, packed, *_decode(codec, packed)]
