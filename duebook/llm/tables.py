"""Readers for the tables in a corpus directory, each stored as `<table>.parquet`.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic: binary labels for a subset of the documents
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.addresses import extract_path
from duebook.operators.frames import with_columns
from duebook.sources.extract import get_table_path

# Hold out a third of the documents from training so they can be used to evaluate model accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
# The quality classifier uses its own 20% holdout split.
IS_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without transforming it."""
    return spark.read.parquet(get_table_path(input_dir, table_name))


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the pages table and add `doc_id`, parsed from the number that ends the URL path (null if absent)."""
    doc_id_expr = f"regexp_extract({extract_path('url')}, '/([0-9]+)(/|[.]html?)?$', 1)"
    pages = read_corpus(spark, input_dir, "pages").select("page_id", "url", "html")
    return with_columns(pages, doc_id=f"try_cast({doc_id_expr} AS BIGINT)")
