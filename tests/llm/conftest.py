import duckdb
import pytest

from cuverie.llm.queries import equivalent_sql
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="session")
def sample(folders):
    """Yield the sample corpus directory and a DuckDB connection with a view for each table."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(f"{folders['larger']}/{table}.parquet").create_view(
                table
            )
        yield folders["larger"], connection


@pytest.fixture(scope="session")
def assert_matches_sql(spark, sample):
    def compare(query):
        data_dir, connection = sample
        actual_df = query(spark, data_dir)
        expected = connection.sql(equivalent_sql()[query.__name__])
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())
        return actual_df.schema.simpleString()

    return compare
