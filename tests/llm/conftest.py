import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from larder.sources.tables import create_small_table
from tests.llm.plain import DOCUMENTS_SCHEMA

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """id version rank label words computed redacted document leaf bucket count vector _copy
    component score seals tile weight doc.id licenses secrets token_ids epoch n_tokens""".split()


@pytest.fixture
def frame(spark):
    """Provide a factory for multi-partition DataFrames that include conflicting column names."""

    def make_df(rows, schema=DOCUMENTS_SCHEMA):
        df = create_small_table(spark, rows, schema).repartition(3)
        return df.withColumns(
            {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
        )

    return make_df


@pytest.fixture(scope="session")
def corpus(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
