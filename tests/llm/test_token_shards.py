import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from starmart.llm import jobs
from starmart.llm.corpus import load_document_encoder
from starmart.llm.token_shards import TokenShards, write_token_shards
from starmart.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document_token_ids,
    packed,
    generate_text,
)
from tests.support import (
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("size", [1, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 200_000])
def test_wavelet_matrix_access_rank_and_select_match_numpy(size, alphabet):
    rng = np.random.default_rng(size)
    values = rng.choice(rng.integers(alphabet, size=20), size)
    matrix = WaveletMatrix.build(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {*values.tolist(), -1, 0, alphabet, 1 << 40}:
        ranks = matrix.rank(np.full(size + 1, value), np.arange(size + 1))
        assert ranks.tolist() == [0, *np.cumsum(values == value)]
        positions = matrix.select(value, np.arange(ranks[-1]))
        assert positions.tolist() == np.flatnonzero(values == value).tolist()


def test_sharded_sample_matches_reference_token_ids(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, "documents")
    )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = document_token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert (
        collect_sorted_rows(jobs.write_and_list_tokens(spark, sample_dir)) == expected
    )


def test_reads_counts_and_searches_edge_case_rows_across_shards(
    spark, tmp_path, many_partitions
):
    rows = [
        (None, "no id"),
        (-5, generate_text(1, 20_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
    ]
    rows += [(n, generate_text(n, 40)) for n in range(30, 130)]
    df = create_dataframe(spark, f"{DOCUMENTS_SCHEMA}, start int, file int", rows[::-1])
    write_token_shards(df, str(tmp_path), load_document_encoder(), shard_tokens=500)
    shards = TokenShards(spark, str(tmp_path))
    assert shards.index.count() == len(list(tmp_path.glob("*.wavelet"))) > 16

    ids_per_doc = [document_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    documents = [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]
    expected = [
        (doc_id, start, len(ids), packed(ids)) for doc_id, start, ids in documents
    ]
    assert collect_sorted_rows(shards.documents()) == sort_rows(expected)

    stream = sum(ids_per_doc, [])
    positions = [0, 499, 500, len(stream) - 1]
    tokens_df = shards.tokens_at([-1, *positions, len(stream)])
    assert collect_sorted_rows(tokens_df) == [
        (position, stream[position]) for position in positions
    ]
    assert collect_sorted_rows(shards.count([*set(stream), 99_999])) == sorted(
        Counter(stream).items()
    )
    ((most_common_token, _),) = Counter(stream).most_common(1)
    assert collect_sorted_rows(shards.occurrences(most_common_token)) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in documents
        for offset, token in enumerate(ids)
        if token == most_common_token
    ]


def test_rejects_non_empty_output_dir_and_detects_corrupt_shard(spark, tmp_path):
    df = create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, generate_text(1, 500))])
    shards = write_token_shards(df, str(tmp_path), load_document_encoder())
    with pytest.raises(FileExistsError):
        write_token_shards(df, str(tmp_path), load_document_encoder())
    # Deliberately corrupt the shard by flipping one bit.
    (path,) = tmp_path.glob("*.wavelet")
    content = bytearray(path.read_bytes())
    content[len(content) // 2] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException):
        shards.documents().collect()


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        create_dataframe(spark, DOCUMENTS_SCHEMA, []),
        str(tmp_path),
        load_document_encoder(),
    )
    assert shards.documents().collect() == shards.count([1]).collect() == []
