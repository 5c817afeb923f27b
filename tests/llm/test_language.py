import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.language import identify_documents, identify_pages, keep_languages
from tickloom.llm.trigrams import fit_trigrams
from tickloom.runtime import create_local_dataframe

# Both samples have the same letter count, so the shared word scores equally in both languages.
ENGLISH = "the weather would shine"
GERMAN = "ein kleiner zug kommt zu"
EITHER = "hotel"


def make_labelled_df(spark, rows):
    schema = "doc_id long, text string, lang string, source string"
    return with_conflicting_columns(create_local_dataframe(spark, schema, rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{ENGLISH} {EITHER}", "en", None),
        (2, f"{GERMAN} {EITHER}", "de", None),
    ]
    return fit_trigrams(
        make_labelled_df(spark, [*rows, (3, None, "en", None), (4, "qqq", None, None)])
    )


def test_held_out_accuracy(spark, market):
    docs = queries.read_corpus_table(spark, market, "documents")
    is_train = pmod(F.hash("text"), lit(2)) == 0
    predictions = identify_documents(
        docs.filter(~is_train), fit_trigrams(docs.filter(is_train), 40)
    )
    joined = predictions.selectExpr("doc_key.doc_id", "lang AS found", "accepted").join(
        docs, "doc_id"
    )
    assert joined.selectExpr("avg(int(accepted AND found = lang))").first()[0] > 0.98


def test_metadata_decides_language_only_for_ambiguous_text(spark, model):
    context_pages = [
        ("http://w.berlin.com/", GERMAN),
        ("http://w.london.com/", ENGLISH),
    ] * 30
    context_pages += [
        ("http://expat.berlin.com/", ENGLISH),
        ("http://expat.london.com/", GERMAN),
    ] * 15
    cases = [
        (
            "http://new.org/",
            f'<html lang="de-AT"><script>{ENGLISH}</script>{EITHER}',
            "de",
            True,
        ),
        ("http://new.org/", f"<HTML LANG=en><!-- {GERMAN} -->{EITHER}", "en", True),
        ("http://user@new.DE:80/", EITHER, "de", True),
        ("http://new.co.uk/", EITHER, "en", True),
        ("http://w.berlin.com/", EITHER, "de", True),
        ("http://expat.berlin.com/", EITHER, "en", True),
        ("http://new.berlin.com/", EITHER, "de", False),
        ("http://new.london.com/", EITHER, "en", False),
        (
            "http://w.berlin.com/",
            f'<html lang="de">{f"{ENGLISH} " * 30_000}',
            "en",
            True,
        ),
        ("http://w.berlin.com/", "погода сегодня очень хорошая", "und", False),
        ("http://w.berlin.com/", None, "de", False),
        ("http://w.london.com/", "<p>12 34</p>", "en", False),
        (None, f'<html lang="zz">{GERMAN}', "de", True),
    ]
    rows = [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
    rows += [(None, *page) for page in context_pages]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, "page_id long, url string, html string", rows)
    )
    predictions = identify_pages(pages, model)
    assert predictions.count() == len(rows)
    assert_rows_equal(
        predictions.filter("page_id IS NOT NULL").select("page_id", "lang", "accepted"),
        [(n, lang, accepted) for n, (*_, lang, accepted) in enumerate(cases)],
    )


def test_keeps_only_requested_languages(spark, model):
    expected_rows = [
        (1, ENGLISH, "de", "s"),
        (1, ENGLISH, "de", "s"),
        (None, ENGLISH, None, None),
    ]
    rejected_rows = [
        (1, GERMAN, "en", "s"),
        (2, None, "en", "s"),
        (None, "", "en", ""),
        (4, "1", "en", ""),
    ]
    assert_tables_equal(
        keep_languages(
            make_labelled_df(spark, expected_rows + rejected_rows), model, ["en"]
        ),
        make_labelled_df(spark, expected_rows),
    )


def test_empty_tables(spark, model):
    empty_df = make_labelled_df(spark, [])
    assert keep_languages(empty_df, model).isEmpty()
    predictions = identify_documents(
        make_labelled_df(spark, [(1, ENGLISH, "en", "s")]), fit_trigrams(empty_df)
    )
    assert_rows_equal(predictions.select("lang", "accepted"), [("und", False)])
