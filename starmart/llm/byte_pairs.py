"""Vectorized byte-level BPE that splits batches of text at positions no token can span.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token are never
merged, and splitting a text between them does not change its token ids. The pre-tokenizer regex
and special tokens provide additional split points. The resulting fragments are short and repeat
often, so each distinct fragment is encoded independently and the ids are reassembled in order.
"""

import json
import re
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.ragged import RaggedArray, lengths_to_offsets, positions_within_rows
from starmart.llm.tokens import TOKEN_ID_DTYPE, MemoizedFunction

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
# Suffixes that the pre-tokenizer regex keeps attached to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.uint32).max


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        tokens = {
            token_id: bytes(alphabet[c] for c in token)
            for token, token_id in vocab.items()
        }
        self._special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(alphabet, key=alphabet.get)], TOKEN_ID_DTYPE
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], TOKEN_ID_DTYPE
        )
        self._joinable = np.zeros((256, 256), bool)
        for left_byte, right_byte in {
            pair for token in tokens.values() for pair in zip(token, token[1:])
        }:
            self._joinable[left_byte, right_byte] = True

        tokens |= {token_id: content for content, token_id in self._special_ids.items()}
        # Append an empty sentinel token that all out-of-range ids map to.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.from_bytes(texts)
        split_points = self.cuts(data, offsets)
        fragment_ids = RaggedArray.from_bytes(
            self._memo(RaggedArray(data, split_points).to_bytes()), TOKEN_ID_DTYPE
        )
        return fragment_ids.merge_rows(np.searchsorted(split_points, offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = self._tokens.take(np.minimum(ids.values, len(self._tokens) - 1))
        texts = RaggedArray.from_bytes(tokens).merge_rows(ids.offsets).to_bytes()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions that no token spans in the texts delimited by ``offsets``."""
        special_spans = self._special_spans(data, offsets)
        is_split_point = _find_word_starts(
            data, np.append(offsets, np.array(special_spans, np.int64))
        )
        is_split_point[1:-1] |= ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        for start, end in special_spans:
            is_split_point[start + 1 : end] = False
        return np.flatnonzero(is_split_point)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        content = data.tobytes()
        present_tokens = sorted(
            (s for s in self._special_ids if s in content), key=len, reverse=True
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_spans = zip(offsets[:-1], offsets[1:])
        return [
            match.span()
            for text_span in text_spans
            for match in pattern.finditer(content, *text_span)
        ]

    @cached_property
    def _memo(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_fragments)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self._pairs)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments as a batch, applying each one's lowest-rank merge per iteration."""
        content = RaggedArray.from_bytes(fragments)
        symbols = self._byte_ids[content.values]
        lengths = content.lengths
        active_rows = np.arange(len(fragments))
        finished_rows = []
        encoded_chunks = []
        while len(active_rows):
            offsets = lengths_to_offsets(lengths)
            pairs = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
            ranks = self._ranks.get_indexer(pairs).astype(np.uint32)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])

            is_done = min_ranks == _NO_MERGE
            keep_mask = np.repeat(~is_done, lengths)
            finished_rows.append(active_rows[is_done])
            encoded_chunks.append(
                RaggedArray.from_lengths(
                    symbols[~keep_mask], lengths[is_done]
                ).to_bytes()
            )

            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
            symbols = symbols[keep_mask]
            lengths = lengths[~is_done]
            active_rows = active_rows[~is_done]

        order = np.argsort(np.concatenate(finished_rows))
        for index, (special_token, token_id) in enumerate(
            self._special_ids.items(), len(fragments)
        ):
            encoded_chunks.append(
                pa.array([np.array(token_id, TOKEN_ID_DTYPE).tobytes()])
            )
            if (row := fragments.index(special_token).as_py()) >= 0:
                order[row] = index
        return pa.concat_arrays(encoded_chunks).take(order)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges to "aa" and "a"."""
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    return positions[
        positions_within_rows(np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


def _find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where the byte-level pre-tokenizer starts a word.

    A word is a contraction, a run of whitespace, or a run of letters, digits or other symbols with
    an optional leading space. A whitespace run before a word excludes its last character.
    """
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[boundaries] = True
    char_classes, widths = _classify_characters(data)
    is_class_change = (char_classes[1:] != char_classes[:-1]) & ~is_boundary[
        1 : len(data)
    ]
    is_word_start = is_boundary[: len(data) + 1].copy()
    is_word_start[1:-1] |= is_class_change & (data[:-1] != ord(" "))
    whitespace_ends = np.flatnonzero(is_class_change & (char_classes[:-1] == _SPACE))
    is_word_start[whitespace_ends + 1 - widths[whitespace_ends]] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(contraction)] = True
    return is_word_start


def _classify_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and byte width of the character that each UTF-8 byte belongs to."""
    char_classes = np.array(
        [_classify_code_point(code % 128) for code in range(256)], np.uint8
    )[data]
    widths = np.ones(len(data), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_counts = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    unique_codes, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii] = np.repeat(
        np.fromiter(map(_classify_code_point, unique_codes.tolist()), np.uint8)[
            inverse
        ],
        byte_counts,
    )
    widths[non_ascii] = np.repeat(byte_counts, byte_counts)
    return char_classes, widths


@cache
def _classify_code_point(code: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, c in samples.items()
            if len(pre_tokenize(c + chr(code))) == 1
        ),
        _SPACE,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and unprintable bytes are written from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(b) if b in remapped_bytes else b): b
        for b in range(256)
    }


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
