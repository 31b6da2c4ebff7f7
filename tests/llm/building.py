"""Builders for small test corpora. All texts, addresses and chat turns in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "added",
    "KEPT",
    "size",
    "score",
    "features",
    "node",
    "spans",
    "host",
    "tokens",
    "a.b",
    "i",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke li mo nu pa re si to vu é ß"
) -> str:
    """Generate random words, varied enough that texts with different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words, each with "x", "y" or "z"."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice("xyz")
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs from 0 unless `ids` is given."""
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in id_text_pairs],
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
