"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import corpus_pipeline
from tests.llm.corpora import with_conflicting_columns
from tests.support import read_input_rows, values
from tradeloom.execution import materialize
from tradeloom.llm.tables import read_table
from tradeloom.llm.token_store import TokenStore


def run_stages(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir))
    return results


def test_each_stage_filters_expected_rows(spark, small):
    sample_df = read_table(spark, small, "documents")
    words = " ".join(
        row["text"]
        for row in read_input_rows(small, "documents")
        if row["lang"] == "en"
    ).split()[::-1]
    benchmark_text = max(
        (row["text"] for row in read_input_rows(small, "benchmark")), key=len
    )
    text_a, text_b, long_text = (
        " ".join(part) for part in (words[:300], words[300:600], words[600:])
    )
    texts = [
        text_a,
        None,
        "",
        "12 34",
        text_a,
        f"{text_a} the",
        f"{text_b} {benchmark_text}",
        f"{long_text} {benchmark_text}",
    ]
    rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(texts), (0, text_a), (None, text_b)]
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, sample_df.schema).coalesce(2)
    )

    results = run_stages(spark, docs, small)
    assert all(result.columns == docs.columns for result in list(results.values())[:-1])
    assert values(results["language_id"], "doc_id") == [0, 4, 5, 6, 7]
    assert values(results["near_duplicates"], "doc_id") == [0, 6, 7]
    assert values(results["decontamination"], "doc_id", "n_chars") == [
        (0, len(text_a)),
        (7, len(long_text) + 1),
    ]
    mixed_ids = values(results["source_mixing"], "doc_id")
    assert (
        set(mixed_ids) == {0, 7}
        and values(results["token_store"], "doc_id") == mixed_ids
    )


def test_empty_input_produces_empty_output(spark, small):
    results = run_stages(spark, read_table(spark, small, "documents").limit(0), small)
    assert [result.count() for result in results.values()] == [0] * 5


def test_run_writes_contiguous_token_store(spark, small, output):
    spans = values(corpus_pipeline.run(spark, small, str(output)), "start", "n_tokens")
    assert [start for start, _ in spans] == [
        0,
        *(start + n_tokens for start, n_tokens in spans[:-1]),
    ]
    assert sum(values(TokenStore(spark, str(output)).index(), "n_ids")) == sum(
        spans[-1]
    )
