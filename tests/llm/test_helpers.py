import random
import re
import string
from collections import Counter
from itertools import accumulate, combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, lit, struct

from starmart.llm import tokens
from starmart.llm.components import find_connected_components
from starmart.llm.corpus import BYTE_TOKENIZER, load_document_encoder
from starmart.llm.ragged import RaggedArray
from starmart.llm.rows import (
    deduplicate_by_id,
    add_prefix_sum,
    materialize_for_join,
    sanitize_text,
)
from starmart.llm.tasks import blocks
from starmart.llm.tiles import TILE_COLUMNS, assign_tiles
from starmart.llm.tokens import (
    DocumentEncoder,
    MemoizedFunction,
    resolve_tokenizer_path,
    unpack_ids,
)
from starmart.llm.words import hash_words, split_words
from starmart.sources.scratch import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_token_ids,
    reference_token_ids,
    packed,
    reference_components,
)
from tests.support import (
    get_executed_plan,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\x00 \t\n\x1c ", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    hashes = hash_words(split_words(pa.array(["skipped", *texts])[1:]))
    words_per_text = [
        re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts
    ]
    assert hashes.lengths.tolist() == [len(words) for words in words_per_text]
    word_hash_pairs = set(zip(sum(words_per_text, []), hashes.values.tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(hashes.values.tolist()))
    )


def test_ragged_array_round_trips_slices_at_any_offset():
    values = pa.array([str(n) for n in range(30)])
    for start in range(30):
        assert RaggedArray.from_bytes(values[start:]).to_bytes() == values[start:].cast(
            pa.binary()
        )


def test_blocks_cover_all_values_within_size_limit():
    values = pa.array(["x" * 1_000_000] * 10 + [""] * 20_000 + ["y" * 9_000_000])
    chunks = [values[block] for block in blocks(values)]
    assert pa.concat_arrays(chunks) == values
    assert all(chunk.nbytes < 5_000_000 or len(chunk) == 1 for chunk in chunks)


def test_memoized_function_computes_each_key_once_until_cache_is_full(monkeypatch):
    computed_keys = []

    def double(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([key * 2 for key in keys.to_pylist()])

    memoized_double = MemoizedFunction(double)
    assert memoized_double(pa.array(["a", "b", "a"])).to_pylist() == [
        b"aa",
        b"bb",
        b"aa",
    ]
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 0)
    assert memoized_double(pa.array(["c", "b"])).to_pylist() == [b"cc", b"bb"]
    assert memoized_double(pa.array(["a", "c"])).to_pylist() == [b"aa", b"cc"]
    assert computed_keys == [b"a", b"b", b"c", b"a"]


def test_per_word_encoding_matches_reference_tokenizer_on_full_texts():
    rng = random.Random(1)
    fragments = [
        fragment for text in EDGE_CASE_TEXTS[1:-1] for fragment in re.split("( )", text)
    ]
    fragments += string.punctuation
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=12)) for _ in range(5000)),
    ]
    actual = load_document_encoder().encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [document_token_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = DocumentEncoder(resolve_tokenizer_path(BYTE_TOKENIZER), end_id=50256)
    actual = encoder.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_lists().to_pylist()
    assert actual == [
        [*reference_token_ids(text, BYTE_TOKENIZER), 50256]
        for text in EDGE_CASE_TEXTS[1:]
    ]


def test_unpack_ids_converts_binary_to_arrays(spark):
    df = create_dataframe(
        spark, "n int, ids binary", [(1, packed([7, 70_000])), (2, None)]
    )
    assert collect_sorted_rows(unpack_ids(df)) == [(1, [7, 70_000]), (2, [])]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Deliberately corrupted for the test.
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert collect_sorted_rows(invalid_utf8_df.select(sanitize_text("text"))) == [
        ("a�b",)
    ]


def test_deduplicate_keeps_min_row_per_id_and_distinct_rows_with_null_id(spark):
    expected = [(1, "a"), (2, "z"), (3, None), (None, "m"), (None, "n")]
    df = create_dataframe(
        spark, "id bigint, row string", [(1, None), (1, "b"), *expected, *expected[2:]]
    )
    assert collect_sorted_rows(deduplicate_by_id(df, "id")) == expected


@pytest.mark.parametrize("bound", [29, 30])
def test_broadcasts_table_only_within_size_threshold(
    spark, many_partitions, monkeypatch, bound
):
    monkeypatch.setattr("starmart.llm.rows._BROADCAST_BYTES", bound)
    ids_df = materialize_for_join(
        spark.range(3), ScratchSpace(spark, "test"), row_bytes=10
    )
    unmatched_df = spark.range(5).join(ids_df, "id", "left_anti")
    assert collect_sorted_rows(unmatched_df) == [(3,), (4,)]
    assert ("Broadcast" in get_executed_plan(unmatched_df)) == (bound == 30)


def test_prefix_sum_continues_across_range_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "(id * 7) % 500 as place", "(id * 7) % 500 % 9 as amount"
    )
    result_df = add_prefix_sum(
        df, ["place"], "amount", "start", ScratchSpace(spark, "test")
    )
    expected_sums = accumulate((position % 9 for position in range(499)), initial=0)
    assert collect_sorted_rows(result_df, "place", "start") == list(
        enumerate(expected_sums)
    )


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(-10, 20), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = find_connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges),
        ScratchSpace(spark, "test"),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        item for item in component_ids.items() if item[0] != item[1]
    )


def test_tiles_are_bounded_and_cover_each_pair_with_a_non_host_once(spark):
    group_sizes = {"mixed": (60, 90), "small": (4, 0), "only hosts": (0, 30)}
    members = [
        (group, node, 1 / 16, node >= num_non_hosts)
        for group, (num_non_hosts, num_hosts) in group_sizes.items()
        for node in range(num_non_hosts + num_hosts)
    ]
    members_df = create_dataframe(
        spark, "group string, node bigint, load double, host boolean", members
    )
    tiles_df = assign_tiles(members_df, ScratchSpace(spark, "test"))
    tile_members = collect_list(struct("slice", "node"))
    pair_counts = Counter()
    for group, low_slice, high_slice, rows in (
        tiles_df.groupBy(*TILE_COLUMNS).agg(tile_members).collect()
    ):
        assert len(rows) < 60
        sides = [
            [node for node_slice, node in rows if node_slice == slice_id]
            for slice_id in (low_slice, high_slice)
        ]
        pairs = (
            combinations(sides[0], 2) if low_slice == high_slice else product(*sides)
        )
        pair_counts.update((group, *sorted(pair)) for pair in pairs)
    assert pair_counts == {
        (group, left, right): 1
        for group, (num_non_hosts, num_hosts) in group_sizes.items()
        for left, right in combinations(range(num_non_hosts + num_hosts), 2)
        if left < num_non_hosts
    }
