"""Document quality rules: configurable thresholds compiled into one shuffle-free projection of built-in functions.

The rule types follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training
Gopher" (2021), appendix A.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.text import is_in, literal
from duebook.llm.columns import (
    WORD_PATTERN,
    with_struct_fields,
    let,
    named_struct,
    split_words,
)

# The most frequent function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    à au ce dans de des du en est et il la le les pas pour que qui sur un une
    a al con de del el en es la las lo los no para por que se su un una y
    """.split())

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for a count or ratio. None means unbounded."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


THRESHOLDS = (
    Threshold("n_words", lowest=50),
    Threshold("mean_word_length", lowest=3, highest=12),
    Threshold("symbol_ratio", highest=0.1),
    Threshold("capital_ratio", highest=0.3),
    Threshold("stop_word_ratio", lowest=0.06),
    Threshold("repeat_word_ratio", highest=0.5),
    Threshold("dup_line_ratio", highest=0.3),
    Threshold("bullet_line_ratio", highest=0.9),
    Threshold("ellipsis_line_ratio", highest=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add count columns for `text`, `failed_rules` (the measures out of bounds) and `kept` (true if none failed).

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_capitals`, `n_stop_words`, `n_repeat_words` (words in a trigram that occurs more than once),
    `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines` and
    `n_ellipsis_lines`. Null text is treated as empty, so its counts and ratios are 0. Each row is evaluated
    independently on its full text, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    count_exprs = _count_exprs(stop_words)
    measure_exprs = {name: f"counts.{name}" for name in count_exprs}
    measure_exprs |= {
        name: f"counts.{numerator} / greatest(counts.{denominator}, 1)"
        for name, (numerator, denominator) in RATIOS.items()
    }
    if unknown := [
        rule.measure for rule in thresholds if rule.measure not in measure_exprs
    ]:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {list(measure_exprs)}"
        )

    failure_exprs = [
        f"IF({_violation_expr(rule, measure_exprs[rule.measure])}, {literal(rule.measure)}, NULL)"
        for rule in thresholds
    ]
    result_expr = let(
        named_struct(
            **{name: measure_exprs[name] for name in count_exprs},
            failed_rules="failed",
            kept="size(failed) = 0",
        ),
        body="coalesce(text, '')",
        tokens=split_words("body"),
        lines=rf"filter(split(body, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        counts=named_struct(
            **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
        ),
        failed=f"array_compact(array({', '.join(['string(NULL)', *failure_exprs])}))",
    )
    return with_struct_fields(docs, F.expr(result_expr))


def _violation_expr(rule: Threshold, measure_expr: str) -> str:
    bounds = [
        (op, bound)
        for op, bound in (("<", rule.lowest), (">", rule.highest))
        if bound is not None
    ]
    return (
        " OR ".join(f"{measure_expr} {op} {bound!r}D" for op, bound in bounds)
        or "false"
    )


def _count_exprs(stop_words: Collection[str]) -> dict[str, str]:
    """Return the SQL expression for each count. The caller must bind `body`, `tokens` and `lines`."""
    is_stop_word = (
        is_in("lower(trim(TRAILING '.,;:!?' FROM token))", sorted(stop_words))
        if stop_words
        else "false"
    )
    return {
        "n_words": "size(tokens)",
        "word_chars": "length(concat_ws('', tokens))",
        "n_symbols": f"regexp_count(body, {literal('[#*$%&|<>]')})",
        "n_capitals": f"regexp_count(body, {literal(r'\p{Lu}')})",
        "n_stop_words": f"size(filter(tokens, token -> {is_stop_word}))",
        "n_repeat_words": f"IF(size(tokens) < 3, 0, {_count_repeated_trigram_words()})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> {is_in('left(ltrim(line), 1)', '-*•‣◦▪')}))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def _count_repeated_trigram_words() -> str:
    """Return a SQL expression that counts the words covered by repeated trigrams.

    Each trigram is encoded as its three words followed by its position, so sorting makes duplicates adjacent.
    """
    encoded_trigram = (
        "concat_ws(' ', tokens[i], tokens[i + 1], tokens[i + 2], string(i))"
    )
    is_duplicate = "grams[k] = get(grams, k + 1) OR grams[k] = get(grams, k - 1)"
    return let(
        "size(array_distinct(flatten(transform(starts, i -> array(i, i + 1, i + 2)))))",
        windows=f"sort_array(transform(sequence(0, size(tokens) - 3), i -> {encoded_trigram}))",
        grams="transform(windows, w -> substring_index(w, ' ', 3))",
        starts=f"transform(filter(windows, (w, k) -> {is_duplicate}), w -> int(substring_index(w, ' ', -1)))",
    )
