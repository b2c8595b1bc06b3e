import re

import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.language import identify_languages, identify_page_languages
from casemart.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel
from casemart.llm.tables import read_table
from casemart.runtime import create_local_df
from tests.llm.support import read_input_rows
from tests.support import get_data_dir, collect_sorted_rows

# Synthetic texts. Both languages have the same trigram count, so the shared word favors neither.
GERMAN = "der hund bellt taxi"
FRENCH = "les chat court taxi"
EITHER = "taxi"
PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        ("de", f"{GERMAN} " * 50),
        ("fr", f"{FRENCH} " * 50),
        (None, "no label"),
        ("es", None),
    ]
    return LanguageModel.fit(
        create_local_df(spark, examples, "lang string, text string")
    )


def test_each_signal_can_determine_language(spark, as_if_large, model):
    context_pages = [(None, "http://one.site.com/", GERMAN)] * 30 + [
        (None, "http://two.site.com/", FRENCH)
    ] * 12
    context_pages += [(None, f"http://host{n}.zz/", FRENCH) for n in range(30)]
    cases = {
        "its host": ("http://two.site.com:8080/x", EITHER, "fr", True),
        "its domain": ("http://new.site.com/", EITHER, "de", True),
        "a learned suffix": ("http://new.zz/", EITHER, "fr", True),
        "a country's suffix": ("http://new.de/", EITHER, "de", True),
        "its markup": ("http://new.net/", f'<html LANG="de-AT">{EITHER}', "de", True),
        "a meta tag": (
            None,
            f'<meta content="de" http-equiv="Content-Language">{EITHER}',
            "de",
            True,
        ),
        "a long text": (
            "http://one.site.com/",
            f'<html lang="de">{FRENCH * 20_000}',
            "fr",
            True,
        ),
        "no script": (
            "http://new.org/",
            f"<script>{GERMAN * 9}</script><!-- {GERMAN} -->{FRENCH}",
            "fr",
            True,
        ),
        "no known language": (
            "http://new.info/",
            "ξένη γλώσσα " * 9,
            UNKNOWN_LANGUAGE,
            False,
        ),
        "no letter": ("http://one.site.com/", "<p>12 + 34</p>", "de", False),
        "no html": ("http://one.site.com/", None, "de", False),
    }
    pages_df = create_local_df(
        spark,
        context_pages + [(n, *case[:2]) for n, case in enumerate(cases.values())],
        PAGE_SCHEMA,
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["language", "votes", "domain"], F.lit("own"))
    )
    predictions_df = identify_page_languages(pages_df, model)
    assert sorted(predictions_df.columns) == sorted(
        [*pages_df.columns, "confidence", "accepted"]
    )

    rows = predictions_df.collect()
    assert len(rows) == len(context_pages) + len(cases) and all(
        0 < row.confidence <= 1 for row in rows
    )
    actual = {
        [*cases][row.page_id]: (row.language, row.accepted)
        for row in rows
        if row.page_id is not None
    }
    assert actual == {name: case[2:] for name, case in cases.items()}


def test_boilerplate_lang_attribute_is_downweighted(spark, model):
    texts = [GERMAN] * 40 + [FRENCH] * 80 + [EITHER]
    pages_df = create_local_df(
        spark,
        [(n, None, f'<html lang="de">{text}') for n, text in enumerate(texts)],
        PAGE_SCHEMA,
    )
    assert (
        identify_page_languages(pages_df, model)
        .filter("page_id = 120")
        .first()
        .language
        == "fr"
    )


def test_filter_on_accepted_evaluates_scoring_udf_once(spark, model):
    documents_df = read_table(spark, get_data_dir("sf0.001"), "documents")
    accepted_df = identify_languages(
        documents_df, model, F.col("text"), F.col("source")
    ).filter("accepted")
    plan = accepted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "NestedLoop" not in plan


def test_empty_tables(spark, model):
    assert (
        identify_page_languages(
            create_local_df(spark, [], PAGE_SCHEMA), model
        ).collect()
        == []
    )
    untrained_model = LanguageModel.fit(
        create_local_df(spark, [], "lang string, text string")
    )
    predictions_df = identify_page_languages(
        create_local_df(spark, [(1, None, GERMAN)], PAGE_SCHEMA), untrained_model
    )
    assert collect_sorted_rows(predictions_df, "language", "accepted") == [
        (UNKNOWN_LANGUAGE, False)
    ]


def test_identifies_language_of_held_out_documents(spark):
    documents_df = read_table(spark, get_data_dir("sf0.01"), "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    model = LanguageModel.fit(
        documents_df.filter(~is_held_out), examples_per_language=40
    )
    rows = identify_languages(
        documents_df.filter(is_held_out), model, F.col("text"), F.col("source")
    ).collect()
    assert sum(row.accepted and row.language == row.lang for row in rows) >= 0.98 * len(
        rows
    )


def test_query_covers_all_rows_and_mostly_matches_html_lang(spark):
    predictions = queries.identify_languages(spark, get_data_dir("sf0.01")).collect()
    declared_languages = {
        page_id: re.findall(r'<html lang="(\w+)', html)
        for page_id, html in read_input_rows("pages", "page_id", "html")
    }
    assert len(predictions) == len(declared_languages) + len(
        read_input_rows("documents", "doc_id")
    )
    matches = [
        row.language in declared_languages[row.page_id]
        for row in predictions
        if declared_languages.get(row.page_id)
    ]
    assert sum(matches) >= 0.9 * len(matches) > 0
