"""End-to-end tests for the corpus pipeline. All documents, including the email address, are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "The footer that is on all of the pages."


@pytest.fixture
def stage_outputs(spark, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        return [
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.STAGES
        ]

    return run_pipeline


def test_each_stage_processes_previous_stage_output(spark, stage_outputs):
    texts = {i: f"{generate_text(120, i)}\n{FOOTER}" for i in range(20)}
    texts[20] = generate_text(120, 3).replace("\n", " ") + " The end."
    texts[21] = generate_text(120, 21) + " Write to kim@example.org for it."
    texts |= dict(enumerate([" | ".join(generate_words(50, 22)), *EDGE_CASE_TEXTS], 22))
    input_rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*input_rows, input_rows[5]]),
        "n_lines",
        "n_dropped",
        "kept",
        "spans",
    )

    filtered_df, cleaned_df, deduplicated_df, masked_df, packed_df = stage_outputs(docs)
    assert all(
        output.dtypes == docs.dtypes
        for output in (filtered_df, cleaned_df, deduplicated_df, masked_df)
    )
    assert rows(filtered_df, "doc_id") == sorted([(i,) for i in [*range(22), 5]])
    assert rows(cleaned_df.filter(cleaned_df.text.contains(FOOTER)), "doc_id") == [
        (19,)
    ]
    assert (
        rows(deduplicated_df, "doc_id")
        == rows(packed_df, "doc_id")
        == [(i,) for i in [*range(20), 21]]
    )
    expected_text = texts[21].replace("kim@example.org", "[EMAIL]")
    assert rows(masked_df.filter("doc_id = 21"), "text", "n_chars", "n_lines") == [
        (expected_text, len(expected_text), "extra")
    ]


def test_empty_corpus_produces_empty_outputs(spark, stage_outputs):
    assert [
        output.count() for output in stage_outputs(frame(spark, DOCUMENT_SCHEMA, []))
    ] == [0] * 5
