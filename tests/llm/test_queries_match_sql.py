import duckdb
import pytest

from flawmap.llm import queries
from tests.support.results import assert_same_rows, dicts


@pytest.mark.parametrize(
    "name", ["shingle_components", "boilerplate_lines", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_folder}/{table}.parquet')"
            )
        expected = conn.execute(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, sample_folder)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(dicts(result_df), expected.fetchall())
