import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from duebook.llm import jobs
from duebook.llm.repeats import (
    BLOCK_BYTES,
    find_repeats,
    find_repeats_by_length,
    remove_repeats,
)
from duebook.llm.suffixes import (
    HashedSuffixes,
    SuffixArray,
    iter_anchored_chunks,
    compute_repeat_extents,
)
from tests.building import rows
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def make_edge_case_corpus(window: int) -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(1, 300)
    base_text = generate_text(2, 500)
    exact_text, short_text = (
        generate_text(seed, window, "a b c d e f g")[:length]
        for seed, length in ((3, window), (4, window - 1))
    )
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
    ]
    texts += [
        "z" * window,
        "y" * (window + 1),
        "ab" * 3000,
        f"{generate_text(5, 50)}{'ab' * window}{generate_text(6, 50)}",
    ]
    texts += [
        f"{generate_text(7, 90)} | {generate_text(8, 20)} | {generate_text(7, 90)}",
        generate_text(9, 45_000) + passage,
    ]
    texts += [base_text] * 25 + [
        replace_random_words(base_text, seed, 6) for seed in range(20)
    ]
    for seed in range(100, 180):
        start = rng.randrange(300)
        texts.append(
            f"{generate_text(seed, 30)}{passage[start : start + rng.randint(window // 2, 2 * window)]}{seed}"
        )
    return texts


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(400, BLOCK_BYTES), (400, 2400), (50, 400)]
)
def test_repeated_spans_match_brute_force(spark, window, block_bytes):
    texts = make_edge_case_corpus(window)
    repeats_df = find_repeats(
        add_conflicting_columns(make_documents_df(spark, texts)), window, block_bytes
    )
    assert [
        spans for _, spans in rows(repeats_df, "doc_id", "spans")
    ] == brute_force.find_repeated_spans(texts, window)


def test_repeated_spans_match_brute_force_for_multiple_lengths(spark):
    texts = make_edge_case_corpus(120)
    lengths = {"wide": 121, "narrow": 60, "exact": 120}
    actual = rows(
        find_repeats_by_length(
            add_conflicting_columns(make_documents_df(spark, texts)), lengths
        ),
        "doc_id",
        *lengths,
    )
    assert [row[1:] for row in actual] == list(
        zip(*(brute_force.find_repeated_spans(texts, n) for n in lengths.values()))
    )


def test_overlapping_short_repeats_do_not_form_long_repeat_with_null_or_duplicate_ids(
    spark,
):
    texts = [
        "0123456789",
        "012345",
        "456789",
        "the same row twice",
        "the same row twice",
        None,
    ]
    repeats_df = find_repeats_by_length(
        make_documents_df(spark, texts, ids=[None, 1, 1, 2, 2, 3]),
        {"narrow": 6, "wide": 10},
    )
    assert rows(repeats_df, "doc_id", "narrow", "wide") == [
        (None, [(0, 10)], []),
        *[(1, [(0, 6)], [])] * 2,
        *[(2, [(0, 18)], [(0, 18)])] * 2,
        (3, [], []),
    ]


def test_remove_repeats_respects_utf8_boundaries_with_null_or_duplicate_ids(spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ĩ" share their last byte.
    texts = [
        "aé0123456789éb",
        "cĩ0123456789èd",
        "the same row twice",
        "the same row twice",
        "left alone",
        None,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[None, 1, 2, 2, 1, 3])
    )
    deduplicated_df = remove_repeats(docs_df, min_bytes=10)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "ab"),
        (1, "cd"),
        (1, "left alone"),
        (2, ""),
        (2, ""),
        (3, None),
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_repeats(make_documents_df(spark, [])).isEmpty()
    assert find_repeats_by_length(
        make_documents_df(spark, []), {"narrow": 6, "wide": 10}
    ).isEmpty()


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, stop in reversed(spans):
        data = data[:start] + data[stop:]
    return data


def test_repeated_passages_job_reports_removed_bytes_and_remaining_text(
    spark, sample, tmp_path
):
    short_passage = " ".join(f"no{number:03d}" for number in range(51))
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        None,
        *(doc["text"] for doc in sample("documents")),
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    spans_per_window = (
        brute_force.find_repeated_spans(texts, window) for window in (400, 250)
    )
    for doc_id, (text, long_spans, strict_spans) in enumerate(
        zip(texts, *spans_per_window)
    ):
        data = (text or "").encode()
        long_remainder = remove_spans(data, long_spans)
        strict_remainder = remove_spans(data, strict_spans)
        long_result = (
            len(data) - len(long_remainder),
            len(long_spans),
            sha256(long_remainder).hexdigest(),
        )
        strict_result = (
            len(data) - len(strict_remainder),
            bool(strict_spans),
            strict_remainder.decode(errors="replace"),
        )
        expected.append((doc_id, len(data), *long_result, *strict_result))
    actual = rows(jobs.repeated_passages(spark, str(tmp_path)))
    assert actual == expected
    assert [(row[2], *row[5:]) for row in actual[:2]] == [
        (0, 305, True, "<>"),
        (0, 305, True, "[]"),
    ]


@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=6), st.integers(1, 9)
)
@examples(deadline=None, max_examples=300)
def test_suffix_array_finds_every_repeated_window(texts, window):
    texts = [*texts, "c" * window]
    chunks = [
        (doc_id, *chunk)
        for doc_id, text in enumerate(texts)
        for chunk in iter_anchored_chunks(text.encode(), window)
    ]
    data = np.frombuffer(
        "".join(
            texts[doc_id][start:stop] for doc_id, start, _, stop in chunks
        ).encode(),
        np.uint8,
    )
    doc_ids, starts, anchors, stops = np.array(chunks).T
    chunk_offsets = np.r_[0, np.cumsum(stops - starts)]
    bounds = np.array([0, len(chunks)])
    left_extents, right_extents = compute_repeat_extents(
        data, chunk_offsets, anchors - starts, bounds, window
    )
    covered = {
        (doc_id, pos)
        for doc_id, start, stop in zip(
            doc_ids, anchors - left_extents, anchors + right_extents
        )
        for pos in range(start, stop)
    }
    expected = enumerate(brute_force.find_repeated_spans(texts, window))
    assert covered == {
        (doc_id, pos)
        for doc_id, spans in expected
        for span in spans
        for pos in range(*span)
    }


def test_suffix_array_detects_and_recovers_from_hash_collisions():
    symbols = np.pad(
        np.random.default_rng(1).integers(1, 4, (40, 15), np.int16), ((0, 0), (0, 1))
    )
    bounds = np.array([0, 40])
    expected = sorted(symbols.tolist())
    modulus = 401
    hash_sort_results = [
        symbols[HashedSuffixes(symbols, base, modulus).mergesort(bounds)].tolist()
        for base in range(2, 42)
    ]
    assert hash_sort_results.count(expected) < 35
    for prime in (modulus, 409, 419, 421, 431, 433, 439, 443):
        assert (
            symbols[SuffixArray.build(symbols, bounds, prime).order].tolist()
            == expected
        )
