import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitmill.llm.language import (
    TextModel,
    content_text,
    declared_language,
    identify_languages,
)
from remitmill.llm.queries import page_languages, read_corpus
from tests.llm.support import TABLES, with_conflicting_columns
from tests.support import evaluate_column_function, make_df, collect_sorted_rows

ENGLISH_TEXT = (
    "the weather is nice and the children are playing with their friends in the garden "
)
GERMAN_TEXT = (
    "das wetter ist schön und die kinder spielen mit ihren freunden im großen garten "
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT * 5, "en"),
        (2, GERMAN_TEXT * 5, "de"),
        (3, None, "fr"),
        (4, "words", None),
        (None, "words", "it"),
    ]
    return TextModel.train(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def page(text, lang_tag=None):
    return f'<html{f" lang={lang_tag}" if lang_tag else ""}><body><p>{text}</p></body></html>'


def predict_page_languages(spark, model, pages):
    """Return ``(text_lang, lang, confidence)`` for each ``(url, html)`` page, in input order."""
    df = make_df(
        spark,
        TABLES["pages"],
        [(page_id, *fields) for page_id, fields in enumerate(pages)],
    )
    result = identify_languages(
        with_conflicting_columns(df, "host", "lang", "tag", "suffix"), model
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            result, "page_id", "text_lang", "lang", "confidence"
        )
    ]


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        '<HTML class="x" LANG="de-AT"><script>var a = "</p>";</script><nav>Menu</nav>1 < 2 &amp; more<!-- note',
        "<html xml:lang='fr'><style>p{}</style>mot",
        '<html data-lang="xx"><meta content="ES" http-equiv="Content-Language"><p lang="en">uno',
        '<html lang="english">' + "<" * 100_000,
        None,
    ]
    assert evaluate_column_function(spark, declared_language, pages) == [
        "de",
        "fr",
        "es",
        None,
        None,
    ]
    assert [
        text.split()
        for text in evaluate_column_function(spark, content_text, pages[:3])
    ] == [
        ["1", "<", "2", "more"],
        ["mot"],
        ["uno"],
    ]


def test_custom_self_closing_and_unclosed_elements_do_not_drop_text(spark):
    pages = {
        "<nav-bar>m</nav-bar><p>text": "m text",
        "<svg><style/><style a='b' /></svg><script-box>text": "text",
        "<aside>note<p>text<footer>end</FOOTER >": "note text",
        "<nav>outer<nav id=a><a>inner</a></nav>text<!-->more": "outer text more",
        "<aside>" * 100_000 + "text": "text",
        "<nav>" + "<b>menu</b>" * 100_000 + "</nav>text": "text",
    }
    assert [
        " ".join(text.split())
        for text in evaluate_column_function(spark, content_text, pages)
    ] == list(pages.values())


def reference_posteriors(pages):
    """Yield leave-one-out posteriors over German and English for each ``(host, tag, log_likelihoods)`` page."""
    likelihoods = [np.exp(log_likelihoods) for *_, log_likelihoods in pages]
    text_probs = np.array(
        [
            scores / scores.sum() if scores.min() < 1 else 0 * scores
            for scores in likelihoods
        ]
    )
    keys = [
        (host.split(".")[-1], host.split(".", 1)[1], host, tag)
        for host, tag, _ in pages
    ]
    for i, (suffix, *_, tag) in enumerate(keys):
        others = [j for j in range(len(pages)) if j != i]
        *level_counts, tag_counts = (
            sum(text_probs[j] for j in others if keys[j][k] == keys[i][k])
            for k in range(4)
        )
        corpus_counts = text_probs[others].sum(axis=0)
        prior = 0.3 * (corpus_counts + 1) / (corpus_counts + 1).sum() + 0.7 * np.array(
            [suffix == "de", suffix == "uk"]
        )
        for counts in level_counts:
            prior = counts + 10 * prior / prior.sum()
        tag_likelihood = (
            (tag_counts + 10 * np.where([tag == "de", tag == "en"], 0.9, 0.05))
            / (corpus_counts + 10)
            if tag
            else 1
        )
        joint = likelihoods[i] * prior * tag_likelihood
        yield joint / joint.sum()


def test_short_page_posteriors_match_reference(spark, model):
    rng = random.Random(2)
    hosts = [
        f"{name}.{site}.{suffix}"
        for name in "ab"
        for site in ("kiosk", "mall")
        for suffix in ("com", "de", "uk")
    ]
    words = [*(ENGLISH_TEXT + GERMAN_TEXT).split(), *"dent", "in", "", "1"]
    samples = [
        (rng.choice(hosts), rng.choice([None, "de", "en"]), rng.choice(words))
        for _ in range(150)
    ]
    log_likelihoods = evaluate_column_function(
        spark, model.log_likelihoods, [word for *_, word in samples]
    )
    expected = reference_posteriors(
        [
            (host, tag, scores)
            for (host, tag, _), scores in zip(samples, log_likelihoods, strict=True)
        ]
    )
    predictions = predict_page_languages(
        spark,
        model,
        [(f"http://{host}/", page(word, tag)) for host, tag, word in samples],
    )
    assert [row[1:] for row in predictions] == [
        (model.languages[p.argmax()], pytest.approx(p.max())) for p in expected
    ]
    assert any(text_lang not in (None, lang) for text_lang, lang, _ in predictions)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    background = [("http://a.kiosk.com/", page(GERMAN_TEXT, "de"))] * 40 + [
        ("http://news.org/", page(ENGLISH_TEXT, "en"))
    ] * 80
    background += [("http://intl.kiosk.com/", page(ENGLISH_TEXT, "en"))] * 15 + [
        ("http://mall.com/", page(ENGLISH_TEXT))
    ] * 60
    cases = {
        ("http://a.kiosk.com/", page(ENGLISH_TEXT * 5_000, "de")): ("en", "en"),
        ("http://unseen.net/", page("", "de")): (None, "de"),
        ("http://a.kiosk.com/", page("123")): (None, "de"),
        ("http://intl.kiosk.com/", None): (None, "en"),
        ("http://unseen.kiosk.com/", ""): (None, "de"),
        ("http://unseen.de/", page("", "xx")): (None, "de"),
        (None, None): (None, "en"),
        (None, page(GERMAN_TEXT)): ("de", "de"),
    }
    predictions = predict_page_languages(spark, model, [*cases, *background])
    assert [row[:2] for row in predictions[: len(cases)]] == list(cases.values())


def test_tag_shared_by_all_pages_is_uninformative(spark, model):
    background = [(None, page(GERMAN_TEXT, "en"))] * 300 + [
        (None, page(ENGLISH_TEXT, "en"))
    ] * 100
    _, lang, confidence = predict_page_languages(
        spark, model, [(None, page("", "en")), *background]
    )[0]
    assert (lang, confidence) == ("de", pytest.approx(0.75, abs=0.01))


def test_prior_uses_hierarchical_smoothing(spark, model):
    pages = [
        ("http://a.b.com", None),
        *[("http://a.b.com", page(GERMAN_TEXT * 9))] * 2,
        ("http://c.b.com", page(ENGLISH_TEXT * 9)),
    ]
    corpus_prior = (2 + 1) / (3 + 2)
    suffix_prior = (2 + 10 * corpus_prior) / 13
    domain_prior = (2 + 10 * suffix_prior) / 13
    assert predict_page_languages(spark, model, pages)[0] == (
        None,
        "de",
        pytest.approx((2 + 10 * domain_prior) / 12),
    )


def test_ties_resolve_to_first_language_and_duplicate_rows_are_preserved(spark, model):
    pages = make_df(spark, TABLES["pages"], [(None, None, None)] * 2)
    assert model.languages == ("de", "en")
    assert (
        collect_sorted_rows(identify_languages(pages, model))
        == [(None, None, None, None, "de", 0.5)] * 2
    )


def test_empty_model_returns_nulls(spark):
    empty_model = TextModel.train(make_df(spark, TABLES["documents"], []))
    assert predict_page_languages(
        spark, empty_model, [("http://a.de", page(GERMAN_TEXT, "de"))]
    ) == [(None, None, None)]


def test_text_model_classifies_held_out_documents(spark, sample_tables):
    docs = read_corpus(spark, sample_tables, "documents")
    text_model = TextModel.train(docs.filter("doc_id % 2 = 0"))
    held_out = (
        docs.filter("doc_id % 2 = 1")
        .select("lang", text_model.log_likelihoods("text"))
        .collect()
    )
    assert (
        np.mean(
            [
                text_model.languages[np.argmax(scores)] == lang
                for lang, scores in held_out
            ]
        )
        > 0.95
    )


def test_job_predictions_match_held_out_url_path_labels(spark, sample_tables):
    pages = read_corpus(spark, sample_tables, "pages")
    is_correct = (
        F.col("url").contains(F.concat(F.lit("/"), "lang", F.lit("/"))).cast("int")
    )
    metrics = (
        page_languages(spark, sample_tables)
        .join(pages, "page_id")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    assert metrics[0] == pages.count() and metrics[1] > 0.95
