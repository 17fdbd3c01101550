import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.byte_pairs import BytePairCodec
from starmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from starmart.llm.encoding import BytePairEncoding
from starmart.llm.ragged import RaggedArray
from starmart.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    library_tokenizer,
    packed,
    generate_text,
)
from tests.support import (
    get_executed_plan,
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    *"'''   stmdS1.\n\té 　語🙂",
    "re",
    "ve",
    "ll",
    "aaa",
    "qzj",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER))


def assert_matches_reference_tokenizer(codec: BytePairCodec, texts: list[str]) -> None:
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_lists().to_pylist() == [
        reference_token_ids(text, BYTE_TOKENIZER) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_arbitrary_texts_match_reference_tokenizer_and_round_trip(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_mixed_contractions_and_whitespace_match_reference_tokenizer(codec):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(codec, texts)


def test_long_unbroken_runs_match_reference_tokenizer(codec):
    rng = random.Random(10)
    runs = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("a", "ACGT", "-=", " ")
    ]
    assert_matches_reference_tokenizer(
        codec, [*runs, generate_text(1, 10_000).replace(" ", "")]
    )


def test_splits_words_at_byte_pairs_absent_from_vocabulary(codec):
    vocabulary = library_tokenizer(BYTE_TOKENIZER).get_vocab()
    word = "thequickqzjumpxqfox"
    adjacent_pairs = {pair for token in vocabulary for pair in pairwise(token)}
    split_offsets = [
        offset
        for offset, pair in enumerate(pairwise(word), 1)
        if pair not in adjacent_pairs
    ]
    assert split_offsets
    assert codec.cuts(*RaggedArray.from_bytes(pa.array([word]))).tolist() == [
        0,
        *split_offsets,
        len(word),
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec):
    rng = random.Random(11)
    rows = [
        [rng.randrange(rng.choice([256, 50_400])) for _ in range(8)]
        for _ in range(2000)
    ]
    decoded = codec.decode(
        RaggedArray.from_bytes(pa.array(map(packed, rows)), TOKEN_ID_DTYPE)
    )
    reference_tokenizer = library_tokenizer(BYTE_TOKENIZER)
    assert decoded.to_pylist() == reference_tokenizer.decode_batch(
        rows, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))


def test_preserves_rows_and_passthrough_columns(spark):
    encoding = BytePairEncoding(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    schema = f"{DOCUMENTS_SCHEMA}, ids int, decoded int"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "twice")] * 2,
        (50, generate_text(1, 200_000)),
    ]
    result_df = encoding.decode(encoding.encode(create_dataframe(spark, schema, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "ids", "decoded") == sort_rows(
        (doc_id, packed(reference_token_ids(text, BYTE_TOKENIZER)), text or "")
        for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_rows(
        encoding.decode(create_dataframe(spark, "ids binary", [(None,)]))
    ) == [(None, "")]
    assert encoding.encode(create_dataframe(spark, schema, [])).collect() == []


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for row in read_raw_rows(sample_dir, "documents"):
        token_ids = reference_token_ids(row["text"], BYTE_TOKENIZER)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(token_ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(jobs.encode_and_decode(spark, sample_dir)) == sort_rows(
        expected
    )
