from random import Random

import numpy as np
import pytest

from duebook.llm import jobs
from duebook.llm.language import (
    UNDETERMINED,
    extract_declared_language,
    filter_languages,
    identify_languages,
    train_language_model,
)
from tests.building import make_df, rows
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Two synthetic languages with real language codes, and a word that is equally frequent in both.
SYLLABLES = {"de": "sch ung keit ber ach ö", "fr": "eau ment ier oux é que"}
AMBIGUOUS_WORD = "taxi"
PAGES_SCHEMA = "doc_id BIGINT, url STRING, html STRING"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (
            f"{generate_text(1, 4000, syllables)[:20_000]}{f' {AMBIGUOUS_WORD}' * 300}",
            lang,
        )
        for lang, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        make_df(
            spark,
            "text STRING, lang STRING",
            [*training_rows, (None, "xx"), ("no label", None)],
        )
    )


def test_html_lang_tld_and_host_resolve_ambiguous_text(spark, model):
    german, french = (
        generate_text(2, 30, syllables) for syllables in SYLLABLES.values()
    )
    cases = [(german, "http://www.zeitung.test/", '<html lang="de">', "de")] * 30
    cases += [(french, "http://www.journal.test/", '<html lang="fr">', "fr")] * 30
    for language, domain in (("de", "zeitung.test"), ("fr", "journal.test")):
        cases += [
            (AMBIGUOUS_WORD, f"http://www.{domain}/short", None, language),
            (AMBIGUOUS_WORD, f"http://new.{domain}/", None, language),
            (AMBIGUOUS_WORD, f"http://unknown.{language}/", None, language),
            (
                AMBIGUOUS_WORD,
                f"http://unknown-{language}.test/",
                f'<html lang="{language}">',
                language,
            ),
        ]
    cases.append((french, "http://www.zeitung.test/guest", '<html lang="de">', "fr"))
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, url, html) for n, (_, url, html, _) in enumerate(cases)]
        + [(0, None, None)],
    )
    result_df = identify_languages(
        make_documents_df(spark, [case[0] for case in cases]), model, pages
    )
    assert rows(result_df, "doc_id", "language", "confidence > 0.6") == [
        (n, c[3], True) for n, c in enumerate(cases)
    ]


def test_posterior_matches_per_document_reference_implementation(spark, model):
    rng = Random(1)
    texts = [
        rng.choice(
            [AMBIGUOUS_WORD, f"{AMBIGUOUS_WORD} e", "ber", "ment", "achung", "que"]
        )
        for _ in range(60)
    ]
    hosts = [
        (rng.choice(["de", "fr", "test"]), rng.choice("xy"), rng.choice("ab"))
        for _ in texts
    ]
    declared_langs = [rng.choice([0, 1, None]) for _ in texts]
    text_probs = np.exp([model.log_likelihoods(text.encode()) for text in texts])
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    agreement = [
        doc_probs[declared]
        for doc_probs, declared in zip(text_probs, declared_langs)
        if declared is not None
    ]
    markup_accuracy = (sum(agreement) + 2) / (len(agreement) + 3)

    def compute_soft_counts(prefix: tuple) -> np.ndarray:
        if len(prefix) == 3:
            return text_probs[[host == prefix for host in hosts]].sum(axis=0)
        children = map(
            compute_soft_counts,
            {
                host[: len(prefix) + 1]
                for host in hosts
                if host[: len(prefix)] == prefix
            },
        )
        return sum(child * 11 / (10 + child.sum()) for child in children)

    def compute_posterior(
        doc_probs: np.ndarray, host: tuple, declared: int | None
    ) -> np.ndarray:
        prior = np.full(3, 1 / 3)
        for depth in range(3):
            prior = compute_soft_counts(host[:depth]) + 10 * prior
            prior *= [
                20 if depth == 0 and lang == host[0] else 1 for lang in model.languages
            ]
            prior /= prior.sum()
        markup_likelihood = (
            1
            if declared is None
            else np.where(
                np.arange(3) == declared, markup_accuracy, (1 - markup_accuracy) / 2
            )
        )
        joint = (
            doc_probs
            * (compute_soft_counts(host) - doc_probs + 10 * prior)
            * markup_likelihood
        )
        return joint / joint.sum()

    tags = {0: '<html lang="de">', 1: '<html lang="fr">', None: None}
    pages = [
        (n, f"http://{'.'.join(hosts[n][::-1])}/", tags[declared_langs[n]])
        for n in range(len(texts))
    ]
    result_df = identify_languages(
        make_documents_df(spark, texts), model, make_df(spark, PAGES_SCHEMA, pages)
    )
    expected = enumerate(map(compute_posterior, text_probs, hosts, declared_langs))
    assert rows(result_df, "doc_id", "language", "confidence") == [
        (n, model.languages[posterior.argmax()], pytest.approx(posterior.max()))
        for n, posterior in expected
    ]


def test_breaks_ties_by_lowest_language_code_and_supports_non_bmp_letters(spark):
    gothic = "𐌰𐌱𐌲 𐌳𐌴𐌵"
    training_df = make_df(
        spark,
        "text STRING, lang STRING",
        [("twin words", "yy"), ("twin words", "xx"), (gothic, "got")],
    )
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, "twin words", None, "a", None), (1, gothic, None, "b", None)],
    )
    assert rows(
        identify_languages(docs, train_language_model(training_df)),
        "doc_id",
        "language",
    ) == [(0, "xx"), (1, "got")]


def test_rejects_texts_in_unknown_languages(spark, model):
    german = generate_text(3, 100_000, SYLLABLES["de"])
    french = generate_text(3, 9, SYLLABLES["fr"]).upper()
    texts = [
        german,
        None,
        "",
        "12 + 3 😀",
        "совсем другой язык и алфавит",
        french,
        french,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[None, 1, 2, 3, 4, 5, 5])
    )
    predictions = [
        row[1:]
        for row in rows(identify_languages(docs, model), "doc_id", "language", "kept")
    ]
    assert predictions == [
        ("de", True),
        *[(UNDETERMINED, False)] * 4,
        ("fr", True),
        ("fr", True),
    ]

    filtered_df = filter_languages(docs, model, accept=["fr"])
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (5,),
        (5,),
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert identify_languages(empty_df, model).isEmpty()
    result_df = identify_languages(
        make_documents_df(spark, ["some text"]), train_language_model(empty_df)
    )
    assert rows(result_df, "language", "kept") == [(UNDETERMINED, False)]
    with pytest.raises(ValueError, match="knows no language"):
        filter_languages(
            make_documents_df(spark, ["some text"]), train_language_model(empty_df)
        )


def test_extracts_declared_language_from_html_element(spark):
    expected = {
        "<HTML class=a LANG='de-AT'>": "de",
        "<html\nxml:lang=fr>": "fr",
        '<html data-lang="es"><p lang="en">': None,
        '<html lang="english">': None,
        None: None,
    }
    pages = make_df(spark, "html STRING", [(html,) for html in expected])
    assert dict(rows(pages, "html", extract_declared_language("html"))) == expected


def test_identifies_held_out_sample_documents_accurately(spark, sample_dir, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample("documents")}
    predictions = jobs.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.kept and row.language == labels[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(is_correct) > 0.98
