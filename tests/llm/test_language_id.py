"""Tests for language identification and each signal it uses. The URLs and sentences are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, count, expr, lit

from tests.llm.corpora import documents, frame, with_conflicting_columns
from tests.support import values
from tradeloom.llm.jobs import corpus_languages
from tradeloom.llm.language_id import (
    fit_text_model,
    identify_languages,
    is_accepted,
    filter_languages,
)
from tradeloom.llm.tables import read_table
from tradeloom.llm.web_pages import (
    declared_language,
    host_of,
    site_of,
    suffix_of,
    visible_text,
)

ENGLISH = "the weather was fine that day and they walked through the town"
GERMAN = "das wetter war schön und sie gingen zusammen durch die stadt zu"
AMBIGUOUS_TEXT = "taxi"
EXAMPLES_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        ("en", f"{AMBIGUOUS_TEXT} {ENGLISH} {AMBIGUOUS_TEXT}"),
        ("de", f"{AMBIGUOUS_TEXT} {GERMAN} {AMBIGUOUS_TEXT}"),
    ]
    examples += [(None, "nothing"), ("en", None)]
    return fit_text_model(
        frame(spark, [(n, *row) for n, row in enumerate(examples)], EXAMPLES_SCHEMA)
    )


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    context = [(GERMAN, "a.one.example", "de"), (ENGLISH, "a.two.example", "en")] * 30
    cases = {
        (AMBIGUOUS_TEXT, "a.one.example", None): "de",
        (AMBIGUOUS_TEXT, "a.two.example", "xx"): "en",
        (AMBIGUOUS_TEXT, "new.one.example", None): "de",
        (AMBIGUOUS_TEXT, "new.two.example", None): "en",
        (AMBIGUOUS_TEXT, "example.at", None): "de",
        (AMBIGUOUS_TEXT, "example.co.uk", None): "en",
        (AMBIGUOUS_TEXT, None, "de"): "de",
        (AMBIGUOUS_TEXT, None, "en"): "en",
        (ENGLISH, "a.one.example", "de"): "en",
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate([*cases, *context])]
    pages_df = frame(
        spark, rows, "doc_id long, text string, host string, declared string"
    )
    result_df = identify_languages(
        pages_df, model, host=col("host"), declared=col("declared")
    )
    assert [
        language
        for _, language in values(result_df, "doc_id", "language")[: len(cases)]
    ] == list(cases.values())


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34!"),
        (4, "これは日本語の文章です"),
        (5, "1 " * 200_000 + GERMAN),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, ENGLISH), (6, ENGLISH), (None, GERMAN)])
    )
    predictions = values(identify_languages(docs, model), "doc_id", "language")
    assert [language for _, language in predictions] == [
        "de",
        "und",
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
    ]
    filtered_df = filter_languages(docs, model, is_accepted(wanted=["en"]))
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [6]


def test_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_text_model(frame(spark, [], EXAMPLES_SCHEMA))
    assert values(
        identify_languages(documents(spark, [ENGLISH]), empty_model), "language"
    ) == ["und"]


def test_html_and_url_parsing(spark):
    def evaluate(func, *inputs):
        return list(
            spark.range(1)
            .select(*(func(lit(value).cast("string")) for value in inputs))
            .first()
        )

    page = '<p>a<script>x="</p>"</script><!-- <b> -->b&amp;c<NAV>menu</NAV> 1 < 2<style>open'
    assert evaluate(visible_text, page)[0].split() == ["a", "b", "c", "1", "<", "2"]
    snippets = [
        "<HTML dir=ltr LANG='de-AT'>",
        '<meta content="fr" http-equiv="Content-Language">',
        "<p lang=en>",
        None,
    ]
    assert evaluate(declared_language, *snippets) == ["de", "fr", None, None]
    assert evaluate(
        host_of, "https://me@WWW.Example.org.:80/a?b", "no address", None
    ) == ["www.example.org", "", None]
    assert evaluate(site_of, "a.b.example.org", "www.example.co.uk", "src1") == [
        "example.org",
        "example.co.uk",
        "src1",
    ]
    assert evaluate(suffix_of, "www.example.co.uk", "192.0.2.1") == ["uk", ""]


def test_held_out_accuracy(spark, samples):
    docs = read_table(spark, str(samples / "sf0.01"), "documents")
    result_df = identify_languages(
        docs.filter("doc_id % 2 = 1"),
        fit_text_model(docs.filter("doc_id % 2 = 0")),
        ["lang"],
    )
    assert (
        result_df.agg(
            avg((is_accepted() & expr("lang = language")).cast("int"))
        ).first()[0]
        >= 0.97
    )


def test_job_covers_documents_and_pages(spark, small):
    counts = (
        corpus_languages(spark, small).agg(count("doc_id"), count("page_id")).first()
    )
    assert list(counts) == [
        read_table(spark, small, name).count() for name in ("documents", "pages")
    ]
