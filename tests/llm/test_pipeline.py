from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.support import document_token_ids, generate_text, unpack_token_ids
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
    kept string, score int, document int, `a.b` int"""
FOOTER = "Read more on this site every day."


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return (doc_id, text, None, "site", len(text or ""), "extra", 1, 2, 3)


def write_corpus(spark, folder, documents: list[tuple], labels: list[tuple]) -> str:
    create_dataframe(spark, SCHEMA, documents).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_dataframe(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_filters_expected_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    clean = [(n, generate_text(n, 80)) for n in range(60)]
    clean += [(70, generate_text(70, 30_000)), (None, generate_text(71, 80))]
    # The all-caps texts are synthetic spam generated for this test.
    spam = [
        (n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"{clean[2][1]} added")]
    low_content = [
        (300, None),
        (301, ""),
        (302, "again " * 50),
        (303, f"{FOOTER}\n{generate_text(303, 5)}"),
    ]
    rows = (
        [(n, f"{text}\n{FOOTER}") for n, text in clean + duplicates]
        + spam
        + low_content
    )
    labels = (
        [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 120)] + [(50, None)]
    )
    folder = write_corpus(
        spark, tmp_path, [make_document(*row) for row in rows], labels
    )

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, corpus_dir):
            stage_inputs.append(collect_sorted_rows(docs))
            return stage(session, docs, corpus_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks_df = corpus_pipeline.run(spark, folder)

    expected_inputs = [rows, clean + duplicates + spam, clean + duplicates, clean]
    assert stage_inputs == [
        sort_rows(make_document(*row) for row in stage_rows)
        for stage_rows in expected_inputs
    ]
    ids_by_doc = defaultdict(list)
    for doc_id, _, packed_ids in collect_sorted_rows(
        chunks_df, "doc_id", "start", "ids"
    ):
        ids_by_doc[doc_id] += unpack_token_ids(packed_ids)
    assert ids_by_doc == {doc_id: document_token_ids(text) for doc_id, text in clean}


@pytest.mark.parametrize("texts", [[], [generate_text(1, 20)]])
def test_unlabeled_corpus_keeps_all_documents(spark, tmp_path, texts):
    folder = write_corpus(
        spark, tmp_path, [make_document(1, text) for text in texts], []
    )
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert [unpack_token_ids(chunk.ids) for chunk in chunks] == [
        document_token_ids(text) for text in texts
    ]
