"""Packed token id columns, and text encoding with the ``tokenizers`` library.

All operators store token ids as one binary value per row, packed as little-endian uint32. Spark
can shuffle, slice and hash this format without per-token work, and trainers can read it zero-copy.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from starmart.llm.ragged import RaggedArray
from starmart.llm.tasks import add_computed_columns

TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMO_BYTES = 48 << 20
_TOKENIZER_BATCH_SIZE = 4096

_WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = b'.,;:!?#$%&*)"'
# Per-word encoding is enabled only if it matches the library's output on this text.
_PROBE_TEXT = (
    " It's  two\tplain words,\r\n12 34\v. .\fe.g.: a; b! c? d# e$ f% g& h* i) j\" "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def unpack_ids(df: DataFrame, column: str = "ids") -> DataFrame:
    """Convert a column of packed token ids to integer arrays. Nulls become empty arrays."""
    packed = coalesce(column, lit(b""))
    return add_computed_columns(df, packed, _unpack_to_lists, f"`{column}` array<int>")


def _unpack_to_lists(packed: pa.Array) -> list[pa.Array]:
    return [RaggedArray.from_bytes(packed, "<i4").to_lists()]


class MemoizedFunction:
    """Caches recent results of an expensive vectorized function of byte strings."""

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array]):
        self._compute = compute_fn
        self._keys = self._results = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.cast(pa.binary()).dictionary_encode()
        distinct_keys = encoded_keys.dictionary
        # Use the larger set of cached keys as the probe side to keep the hash table small.
        matches = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_keys), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._keys) + np.arange(len(misses))
            new_keys = distinct_keys.take(misses)
            self._results = pa.concat_arrays([self._results, self._compute(new_keys)])
            self._keys = pa.concat_arrays([self._keys, new_keys])
        results = self._results.take(cache_indices)
        if self._keys.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._keys, self._results = distinct_keys, results
        return results.take(encoded_keys.indices)


class DocumentEncoder:
    """Encodes texts with ``tokenizers``, adding no special tokens except a trailing ``end_id``.

    If the tokenizer drops whitespace and splits punctuation from words, a text's ids are the
    concatenated ids of its words, so each distinct word is encoded once and cached. Otherwise,
    texts are encoded whole. Broadcast the encoder so each worker reuses its cache across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe_texts = pa.array(
            [_PROBE_TEXT, *(f"a{token.content}a" for token in added_tokens)]
        )
        per_word_ids = _encode_by_word(probe_texts, self._encode_words).to_bytes()
        self._by_word = per_word_ids == self._encode_whole(probe_texts).to_bytes()

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = (
            _encode_by_word(texts, self._memo)
            if self._by_word
            else self._encode_whole(texts)
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return RaggedArray.from_lengths(terminated_ids, ids.lengths + 1)

    @cached_property
    def _memo(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        return _rows_to_ragged(self._library_ids(texts.to_pylist()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Lowercase ASCII words (a-z) skip normalization and pre-tokenization."""
        words, tokenize = words.cast(pa.string()), self._tokenizer.model.tokenize
        is_ascii_lower = np.array(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        words = words.to_numpy(zero_copy_only=False)
        fallback_ids = self._library_ids(words[~is_ascii_lower].tolist())
        return _rows_to_ragged(
            (
                [token.id for token in tokenize(word)]
                if use_fast_path
                else next(fallback_ids)
            )
            for word, use_fast_path in zip(words, is_ascii_lower.tolist())
        ).to_bytes()

    def _library_ids(self, texts: list[str]) -> Iterator[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
            batch = texts[start : start + _TOKENIZER_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Encode texts word by word, splitting at whitespace and where punctuation follows an ASCII letter."""
    data, text_offsets = RaggedArray.from_bytes(texts)
    raw_bytes = data.tobytes()

    def match_bytes(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(b in characters for b in range(256))), bool
        )

    is_space = match_bytes(_WHITE_SPACE)
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = (
        is_space[:-1]
        | match_bytes(ascii_letters.encode())[:-1] & match_bytes(_PUNCTUATION)[1:]
    )
    is_word_start[text_offsets] = True
    non_space_indices = np.flatnonzero(~is_space)
    word_offsets = np.append(
        np.flatnonzero(is_word_start.take(non_space_indices)), len(non_space_indices)
    )
    word_ids = RaggedArray.from_bytes(
        encode_words(
            RaggedArray(data.take(non_space_indices), word_offsets).to_bytes()
        ),
        TOKEN_ID_DTYPE,
    )
    return word_ids.merge_rows(
        np.searchsorted(word_offsets, np.searchsorted(non_space_indices, text_offsets))
    )


def _rows_to_ragged(rows: Iterator[list[int]]) -> RaggedArray:
    values, offsets = [], [0]
    for row in rows:
        values += row
        offsets.append(len(values))
    return RaggedArray(np.array(values, TOKEN_ID_DTYPE), np.array(offsets))
