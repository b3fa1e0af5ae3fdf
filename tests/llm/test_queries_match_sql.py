"""Test the corpus queries against reference SQL, on the columns that SQL can express."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

from starmart.llm import queries
from tests.comparing import assert_results_equal
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, table

SQL_FILES = sorted(Path(queries.__file__).with_name("sql").glob("*.sql"))

# Synthetic edge cases, appended to the sample data with IDs that it does not use.
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "CC-BY cc_by MIT\nLicense",
    "a b c a b c d\n\na b c d\na b c d",
]
URLS = [
    *(None, "", "net/", "x://", "x://NET"),
    *("x://a.Example.net/en/?q", "x://dotnet/", "x://org/fr/#"),
]
VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, 2.0],
    [2.0, 4.1],
] * 2
EDGE_CASE_ROWS = {
    "documents": (DOCUMENTS_SCHEMA, [(text, None, None) for text in TEXTS]),
    "labels": ("doc_id long", []),
    "pages": ("page_id long, url string", [(url,) for url in URLS]),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [(v, 1) for v in VECTORS],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in EDGE_CASE_ROWS.items():
        edge_cases_df = table(
            spark, [(-1 - i, *row) for i, row in enumerate(rows)], schema
        )
        sample_df = queries.read_table(spark, str(data_dir / "sf0.01"), name)
        sample_df.unionByName(edge_cases_df, allowMissingColumns=True).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, folder, statement):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.read_parquet(f"{folder}/{name}.parquet/*.parquet").create_view(
                name
            )
        expected = connection.sql(statement.read_text()).to_arrow_table()
    actual_df = getattr(queries, statement.stem)(spark, str(folder))
    assert_results_equal(actual_df.select(*expected.column_names), expected)
