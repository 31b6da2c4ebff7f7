import random

import pytest

from duebook.llm import jobs
from duebook.llm.quality import Threshold, apply_quality_rules
from tests.building import get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.building import make_documents_df, generate_text, add_conflicting_columns

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "1",
        "A",
        "😀",
        " ",
        "\x01",
        "#",
        "<|",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\t",
    ]
    texts = [
        None,
        "",
        "\n \n \n",
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\nx\nx \n",
        generate_text(1, 150_000, "a b c"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    result_df = apply_quality_rules(
        add_conflicting_columns(make_documents_df(spark, texts))
    )
    assert [row[1:] for row in rows(result_df, "doc_id", *COUNT_COLUMNS)] == list(
        map(brute_force.base_counts, texts)
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    lines = [
        f"The {generate_text(n, 4)} of {generate_text(n + 100, 5)}." for n in range(12)
    ]
    valid_text = "\n".join(lines)
    expected = {
        valid_text: [],
        lines[0]: ["n_words"],
        f"{valid_text} {'x' * 2000}": ["mean_word_length"],
        valid_text.replace(" of", "## of"): ["symbol_ratio"],
        valid_text.upper(): ["capital_ratio"],
        generate_text(1, 100): ["stop_word_ratio"],
        " ".join(lines * 2): ["repeat_word_ratio"],
        valid_text.replace("\n", "\nMenu\n"): ["dup_line_ratio"],
        valid_text.replace("The", "• The"): ["bullet_line_ratio"],
        valid_text.replace(".", "..."): ["ellipsis_line_ratio"],
        None: ["n_words", "mean_word_length", "stop_word_ratio"],
    }
    result_df = apply_quality_rules(make_documents_df(spark, expected))
    assert {row.text: row.failed_rules for row in result_df.collect()} == expected
    assert rows(result_df.filter("kept"), "text") == [(valid_text,)]


def test_accepts_custom_thresholds_and_rejects_unknown_metrics(spark):
    docs_df = make_documents_df(
        spark, ["one two", "one two", "one two three"], ids=[None, None, 1]
    )
    result_df = apply_quality_rules(
        docs_df, [Threshold("n_words", highest=2)], stop_words=()
    )
    assert rows(result_df, "kept") == [(False,), (True,), (True,)]
    assert apply_quality_rules(docs_df.limit(0), []).isEmpty()
    with pytest.raises(ValueError, match="n_wrods"):
        apply_quality_rules(docs_df, [Threshold("n_wrods", lowest=1)])


def test_quality_job_matches_sample_labels_in_single_pass(spark, sample_dir, sample):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    plan = get_physical_plan(verdicts_df)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )

    verdicts_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    for doc in sample("documents"):
        row = verdicts_by_id[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.base_counts(
            doc["text"]
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (verdicts_by_id[label["doc_id"]], label["quality"])
        for label in sample("labels")
    ]
    label_matches = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(label_matches) / len(label_matches) > 0.97
