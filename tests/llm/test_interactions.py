import pytest

from duebook.llm import jobs
from duebook.llm.interactions import MAX_FILTERS, audit_filter_orders, evaluate_filters
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force.audit_filters(sample("documents"), sample("labels"))
    assert rows(jobs.filter_interactions(spark, sample_dir)) == expected


def test_edge_cases_and_threshold_boundaries_match_brute_force(spark, tmp_path):
    distinct_words = [f"w{i}" for i in range(200)]
    texts = [
        None,
        "",
        " \v",
        "É" * 97 + "ABC",
        "é" * 96 + "ABC",
        "a|b",
        "A A A a#",
        generate_text(1, 100_000),
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct_words,
            distinct_words[1:],
            distinct_words[:100] * 2,
            distinct_words[:100] * 2 + ["w0"],
        )
    ]
    languages = ["en", None, "", "de", "EN"]
    docs = [
        {"doc_id": n, "text": text, "lang": languages[n % 5]}
        for n, text in enumerate(texts * 2)
    ]
    docs += [
        docs[8],
        docs[20],
        docs[8] | {"doc_id": None},
        docs[9] | {"doc_id": -1, "lang": "alone"},
    ]
    label_rows = [
        (0, 1, 1),
        (8, 1, 0),
        (8, 0, 1),
        (20, 1, None),
        (9, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    labels = [dict(zip(("doc_id", "quality", "toxic"), row)) for row in label_rows]
    conflicting_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, docs)
    ).selectExpr("*", "0 AS a", "0 AS words", "0 AS part")
    conflicting_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id BIGINT, quality INT, toxic INT", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert rows(
        jobs.filter_interactions(spark, str(tmp_path))
    ) == brute_force.audit_filters(docs, labels)


def test_supports_custom_filters_and_loss_weights(spark):
    docs = make_documents_df(spark, ["x", "x y", "a", "a b", "x"]).selectExpr(
        "*", "length(text) AS size"
    )
    failure_conditions = {
        "short": "size(words) < 2",
        "has x": "nullif(text, 'a') LIKE 'x%'",
    }
    evaluated_df = evaluate_filters(docs, failure_conditions, keep=["size"])
    assert [
        row[1:]
        for row in rows(
            audit_filter_orders(
                evaluated_df, [*failure_conditions], losses={"n": "size"}, separator=">"
            )
        )
    ] == [
        ("has x>short", 1, 2, 3, 0, 1, 5, 4, "has x"),
        ("has x>short", 2, 1, 1, 2, 1, 1, 4, "short"),
        ("short>has x", 1, 2, 3, 0, 1, 3, 4, "short"),
        ("short>has x", 2, 1, 1, 2, 1, 3, 4, "has x"),
    ]


def test_empty_input_returns_no_rows_and_too_many_filters_raise(spark):
    evaluated_df = evaluate_filters(make_documents_df(spark, []), {}, "copy")
    assert audit_filter_orders(evaluated_df, ["copy"]).isEmpty()
    with pytest.raises(ValueError, match="different filters"):
        audit_filter_orders(evaluated_df, [f"f{i}" for i in range(MAX_FILTERS + 1)])
