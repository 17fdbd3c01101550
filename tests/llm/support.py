"""Synthetic text and reference implementations for the LLM operator tests."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.crosscheck import crosscheck_sql
from starmart.llm.corpus import EOS_TOKEN_ID, WORD_TOKENIZER
from starmart.llm.tokens import resolve_tokenizer_path
from tests.support import ALL_TABLES, assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases: unusual whitespace, non-Latin scripts, control characters and
# special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's  they'RE we'll've 'tis ''s\n\n\n  indented\x0b\x0cend ",
    "no break em 　 wide\x85next\x1cfile\x00nul",
    "ÉCOLE é ́ İstanbul ΟΔΥΣΣΕΥΣ straße ﬁn",
    "日本語のテキスト 🙂👩‍👩‍👧 ١٢٣ ½ 12345678",
    "a<|endoftext|>b <|startoftext|> <|endoftext|><|endoftext|>  <|endoftext",
    "a" * 1001 + " " + "=" * 500,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that are very unlikely to share a long n-gram with another seed's."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "nen",
        "or",
        "pa",
        "ru",
        "sti",
        "ta",
        "ve",
        "wo",
        "zu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def document_token_ids(text: str | None) -> list[int]:
    return [*reference_token_ids(text, WORD_TOKENIZER), EOS_TOKEN_ID]


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def reference_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(result: DataFrame, job, source_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in (*ALL_TABLES, "documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        expected = connection.execute(crosscheck_sql(job)).fetchall()
        assert result.columns == [name for name, *_ in connection.description]
    assert_same_rows(result.collect(), expected)
