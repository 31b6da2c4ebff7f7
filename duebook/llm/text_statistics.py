"""Text statistics used to score document quality, computed from the full text inside a task."""

import math
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

from duebook.llm.quality import STOP_WORDS
from duebook.llm.tasks import as_text

# A character's kind is looked up by the character itself, then its Unicode category, then its major category.
_KIND_BY_CHARACTER = {
    **dict.fromkeys(" \t\n\v\f\r", "space"),
    **dict.fromkeys(".?", "stop"),
    "!": "exclamation",
    **dict.fromkeys("#*$%&|<>", "symbol"),
    "Lu": "capital",
}
_KIND_BY_UNICODE_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
    "Z": "space",
    "C": "control",
}
_CHARACTER_KINDS = tuple(
    dict.fromkeys([*_KIND_BY_CHARACTER.values(), *_KIND_BY_UNICODE_CATEGORY.values()])
)

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)

STATISTIC_NAMES = (
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "character_entropy",
    "compressed_share",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "distinct_word_share",
    "top_word_share",
    "stop_word_share",
    "distinct_pair_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def statistics(text: bytes) -> list[float]:
    """Compute text statistics in `STATISTIC_NAMES` order. All are finite; ratios with a zero denominator are 0."""
    char_counts = Counter(as_text(text))
    kind_counts = Counter()
    for char, count in char_counts.items():
        category = unicodedata.category(char)
        kind_counts[
            _KIND_BY_CHARACTER.get(char)
            or _KIND_BY_CHARACTER.get(category)
            or _KIND_BY_UNICODE_CATEGORY[category[0]]
        ] += count
    words = text.lower().split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    n_chars, n_words, n_lines = (
        max(size, 1) for size in (char_counts.total(), len(words), len(lines))
    )
    return [
        *(kind_counts[kind] / n_chars for kind in _CHARACTER_KINDS),
        sum(count * math.log2(n_chars / count) for count in char_counts.values())
        / n_chars,
        len(zlib.compress(text, 1)) / len(text) if text else 0,
        len(words),
        sum(map(len, words)) / n_words,
        max(map(len, word_counts), default=0),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(word_counts.get, _STOP_WORDS.intersection(word_counts))) / n_words,
        len(set(pairwise(words))) / max(len(words) - 1, 1),
        len(lines),
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / n_lines,
    ]
