"""Dense feature extraction for toxicity classification, run on executors one full text at a time."""

import math
import re
import string
from bisect import bisect
from collections import Counter
from collections.abc import Mapping

# Common insults in English (first three lines), German, French and Spanish.
INSULTS = frozenset("""
    asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass freak fuck fucking idiot
    idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag shit stupid trash vermin
    worthless
    abschaum arschloch depp drecksau dummkopf mistkerl schwachkopf trottel versager vollidiot
    abruti connard connasse crétin débile imbécile minable ordure salaud salope
    cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
    """.split())

# Second-person words in English, German, French and Spanish, one language per line.
SECOND_PERSON_PRONOUNS = frozenset("""
    u ur you your youre yours yourself yourselves
    dein deine dich dir du euch euer
    tes toi ton tu votre vous
    eres tú tus usted ustedes vosotros
    """.split())

STEM_LENGTH = 5

FEATURES = (
    "insults",
    "insult_density",
    "word_evidence",
    "word_peak",
    "word_density",
    "stem_evidence",
    "stem_peak",
    "stem_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”‘’…"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d_])\1\1+")
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][\d@$!*#]+[^\W\d_]|^(?:[^\W\d_][\W_]){3}")
_PUNCTUATION = string.punctuation.encode()


def normalize_words(text: str) -> tuple[list[str], int]:
    """Return the lowercased, deobfuscated words (`1d10t`, `i.d.i.o.t`, `idiooot`) and the obfuscation count."""
    normalized_text, n_obfuscated = _REPEATED_LETTER_PATTERN.subn(r"\1", text.lower())
    words = []
    for token in normalized_text.split():
        if token.isalpha() or (token := token.strip(_STRIP_CHARS)).isalpha():
            words.append(token)
            continue
        n_obfuscated += bool(_OBFUSCATION_PATTERN.search(token))
        deobfuscated = _NON_LETTER_PATTERN.sub("", token.translate(_LEETSPEAK_TABLE))
        words += (
            [deobfuscated]
            if deobfuscated in INSULTS
            else filter(None, _NON_LETTER_PATTERN.split(token))
        )
    return words, n_obfuscated


def count_terms(words: list[str]) -> tuple[Counter, Counter]:
    """Count words and stems. A stem is the first `STEM_LENGTH` characters of a longer word, followed by a hyphen."""
    return Counter(words), Counter(
        [word[:STEM_LENGTH] + "-" for word in words if len(word) > STEM_LENGTH]
    )


def features(text: str, lexicon: Mapping[str, float]) -> list[float]:
    """Compute the feature vector in `FEATURES` order. `lexicon` maps words and stems to learned weights in [0, 1]."""
    words, n_obfuscated = normalize_words(text)
    word_counts, stem_counts = count_terms(words)
    n_words = max(len(words), 1)
    n_chars = max(len(text), 1)

    insults = INSULTS.intersection(word_counts)
    n_insults = sum(word_counts[word] for word in insults)
    values = [n_insults, n_insults / n_words]
    for counts in (word_counts, stem_counts):
        hits = [
            (lexicon[term], count) for term, count in counts.items() if term in lexicon
        ]
        weights = [weight for weight, _ in hits]
        values += [
            sum(weights),
            max(weights, default=0),
            sum(weight * count for weight, count in hits) / n_words,
        ]

    n_pronouns = sum(
        word_counts[word] for word in SECOND_PERSON_PRONOUNS.intersection(word_counts)
    )
    toxic_words = insults.union(filter(lexicon.__contains__, word_counts))
    text_bytes = text.encode()
    values += [
        n_pronouns / n_words,
        (
            1 / max(_min_word_distance(words, toxic_words, SECOND_PERSON_PRONOUNS), 1)
            if n_pronouns and toxic_words
            else 0
        ),
        sum(map(str.isupper, text.split())) / n_words,
        (len(text_bytes) - len(text_bytes.translate(None, _PUNCTUATION))) / n_chars,
        text.count("!") / n_words,
        n_obfuscated / n_words,
        math.log(n_words),
    ]
    return [float(value) for value in values]


def _min_word_distance(
    words: list[str], source_words: frozenset[str], target_words: frozenset[str]
) -> int:
    target_indices = [i for i, word in enumerate(words) if word in target_words]
    insertion_points = (
        (i, bisect(target_indices, i))
        for i, word in enumerate(words)
        if word in source_words
    )
    return min(
        abs(i - j)
        for i, pos in insertion_points
        for j in target_indices[max(pos - 1, 0) : pos + 1]
    )
