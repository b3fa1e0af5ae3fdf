"""Test reading source tables from files and from the catalog."""

from __future__ import annotations

import pytest

from starmart.sources.schemas import SchemaError
from starmart.sources.staging import stage_sources
from starmart.sources.tables import Sources
from tests.comparing import collect_sorted_rows

CSV_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@pytest.mark.parametrize("table", ["book", "source_change", "order_history"])
@pytest.mark.parametrize(
    ("kind", "options"), [("csv", CSV_EXPORT_OPTIONS), ("json", {}), ("orc", {})]
)
def test_other_file_formats_return_same_rows(
    spark, awkward_dir, tmp_path, kind, options, table
):
    source_df = Sources.from_files(spark, awkward_dir)[table]
    source_df.write.format(kind).options(**options).save(f"{tmp_path}/{table}.{kind}")
    assert collect_sorted_rows(
        Sources.from_files(spark, str(tmp_path), kind)[table]
    ) == collect_sorted_rows(source_df)


def test_catalog_read_resolves_columns_by_name_and_ignores_extra_columns(spark):
    authors_df = spark.sql("SELECT 1 AS note, 'Ann' AS AUTHOR_NAME, 9L AS author_id")
    authors_df.createGlobalTempView("author")
    assert collect_sorted_rows(
        Sources.from_catalog(spark, "global_temp")["author"]
    ) == [(9, "Ann")]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["author_id"], "author.author_name is missing"),
        (
            ["int(author_id)", "author_name"],
            "author.author_id is int, but is declared as bigint",
        ),
    ],
)
def test_staging_reports_invalid_column_and_writes_nothing(
    spark, shop, tmp_path, columns, message
):
    sources = Sources.from_files(spark, shop())
    invalid_sources = sources.replacing(author=sources["author"].selectExpr(*columns))
    with pytest.raises(SchemaError, match=message):
        stage_sources(invalid_sources, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_staging_deduplicates_source_tables(spark, awkward_dir, tmp_path):
    sources = Sources.from_files(spark, awkward_dir)
    stage_sources(sources, str(tmp_path))
    staged_sources = Sources.from_files(spark, str(tmp_path))
    assert collect_sorted_rows(staged_sources["source_change"]) == collect_sorted_rows(
        sources["source_change"].distinct()
    )
