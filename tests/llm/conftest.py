import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample corpus table as a list of dicts, sorted by its first column."""

    def read_table(name: str) -> list[dict]:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return read_table
