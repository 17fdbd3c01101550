import random
import zlib
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.corpus import load_document_encoder
from starmart.llm.curve import hilbert_index
from starmart.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document_token_ids,
    packed,
    generate_text,
    unpack_token_ids,
)
from tests.support import (
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)


def sort_and_check_contiguous(chunks_df, sequence_length: int) -> list:
    """Return the sorted chunks, asserting that they fill the sequences without gaps or overlaps."""
    sorted_chunks = sorted(chunks_df.collect(), key=lambda c: (c.sequence_id, c.offset))
    position = 0
    for chunk in sorted_chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length
    return sorted_chunks


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sample_matches_reference_token_ids(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: document_token_ids(row["text"])
        for row in read_raw_rows(sample_dir, "documents")
    }
    chunks = sort_and_check_contiguous(jobs.pack_sequences(spark, sample_dir), 2048)
    assert chunks == sorted(
        chunks, key=lambda chunk: (chunk.curve_key, chunk.doc_id, chunk.start)
    )
    for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id):
        expected_ids, start = ids_by_doc.pop(doc_id), 0
        for chunk in doc_chunks:
            assert (chunk.start, chunk.doc_tokens) == (start, len(expected_ids))
            start += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                packed(expected_ids[chunk.start : start])
            )
        assert start == len(expected_ids)
    assert not ids_by_doc


def test_edge_case_rows_round_trip_through_packing(spark, many_partitions):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, generate_text(1, 20_000)), (None, "a")]
    rows += [(60, "b c"), (60, "b c"), (60, "d")]
    df = create_dataframe(
        spark, f"{DOCUMENTS_SCHEMA}, ids int, row int, position int", rows
    )
    chunks_df = pack_documents(df, load_document_encoder(), 100)
    documents = []
    for chunk in sort_and_check_contiguous(chunks_df, 100):
        if not chunk.start:
            documents.append((chunk.doc_id, []))
        documents[-1][1].extend(unpack_token_ids(chunk.ids))
    assert sort_rows(documents) == sort_rows(
        (doc_id, document_token_ids(text)) for doc_id, text in rows
    )

    stream = [token for _, ids in documents for token in ids]
    sequences = collect_sorted_rows(assemble_sequences(chunks_df, 100, pad_id=7))
    assert unpack_token_ids(b"".join(ids for *_, ids in sequences)) == stream + [7] * (
        -len(stream) % 100
    )
    assert sum(sum(lengths) for _, _, lengths, _ in sequences) == len(stream)


def test_packing_clusters_documents_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(3)
    topics = [
        "rain cloud storm wind snow frost thunder fog sun hail",
        "goal match team coach league score player ball win cup",
        "soup bread salt onion butter oven flour sugar pan rice",
        "court judge law trial jury appeal crime lawyer case fine",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 4].split(), k=60))) for n in range(200)]
    df = create_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    chunks = sort_and_check_contiguous(
        pack_documents(df, load_document_encoder()), 2048
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(chunks)) < 20
    assert (
        sort_and_check_contiguous(
            pack_documents(df.repartition(3), load_document_encoder()), 2048
        )
        == chunks
    )


def test_empty_input_produces_no_sequences(spark):
    chunks_df = pack_documents(
        create_dataframe(spark, DOCUMENTS_SCHEMA, []), load_document_encoder()
    )
    assert assemble_sequences(chunks_df).collect() == []
