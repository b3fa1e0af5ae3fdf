"""Tests that writes are atomic, enforce constraints, and rewrite only the affected data."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starmart.model.period import Period
from starmart.model.spec import Field, TableSpec, foreign_key_to, text
from starmart.model.tables import DIM_DATE
from starmart.plans.calendars import build_date_dimension
from starmart.plans.refreshes import count_changes
from starmart.storage import published
from starmart.storage.admission import ConstraintError, KeyRange
from starmart.storage.folder import Folder
from starmart.storage.ledger import Ledger
from starmart.storage.published import VersionedTable
from starmart.storage.scratch import Workspace, materialize, get_checkpoint_dir
from starmart.storage.warehouse import KEYS_PER_BLOCK, Warehouse
from tests.comparing import collect_sorted_rows
from tests.plans import get_physical_plan, sum_scan_metric
from tests.shops import make_dataframe

SHOPS = TableSpec("shops", (Field("key"), Field("id"), text("name", 3)), grain=("id",))
VISITS = TableSpec(
    "visits",
    fields=(
        Field("key"),
        Field("id"),
        Field("shop", required=False),
        Field("day", "int"),
    ),
    grain=("id",),
    foreign_keys=(foreign_key_to("shop", SHOPS),),
    dated_by="day",
)
STORED_VISITS = [(1, 10, 1, 20240105), (2, 20, None, 20240205)]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path), [SHOPS, VISITS])
    warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, [(1, 70, "a")]))
    warehouse.write(VISITS, make_dataframe(spark, VISITS.ddl, STORED_VISITS))
    return warehouse


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_failed_write_preserves_previous_version(spark, tmp_path, write):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), marks={"last": 2})
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_df, marks={"last": 9})
    assert (collect_sorted_rows(table.read()), table.version().marks) == (
        [(0,), (1,)],
        {"last": 2},
    )


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 5 AS id"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5,)],
    )


def test_read_rejects_schema_mismatch(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").create()
    with pytest.raises(ValueError, match="is stored as"):
        VersionedTable(spark, str(tmp_path), "id string").read()


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names("*"), folder.read_text("1.json")) == (["1.json"], "first")


@pytest.mark.parametrize(
    ("table", "rows", "constraint"),
    [
        (SHOPS, [(2, 71, None), (3, 72, "ok")], "null_value"),
        (SHOPS, [(2, 71, "long")], "too_long"),
        (SHOPS, [(2, 71, "a"), (2, 72, "b")], "primary_key"),
        (VISITS, [(3, 30, 1, 20240105), (4, 30, 1, 20240105)], "grain"),
        (VISITS, [(3, 10, 1, 20250105)], "grain"),
        (VISITS, [(3, 30, 70, 20240105)], "foreign_key shop"),
        (VISITS, [(3, 30, 0, 20240105)], "foreign_key shop"),
    ],
)
def test_write_rejects_batch_with_constraint_violation(
    spark, warehouse, table, rows, constraint
):
    version_before = warehouse.storage(table).version()
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.write(table, make_dataframe(spark, table.ddl, rows))
    assert list(exc_info.value.findings) == [constraint]
    assert warehouse.storage(table).version() == version_before


def test_write_rejects_foreign_key_in_parent_key_gap(spark, warehouse):
    warehouse.write(
        SHOPS, make_dataframe(spark, SHOPS.ddl, [(1, 70, "b"), (3, 72, "c")])
    )
    assert warehouse.key_range(SHOPS) == KeyRange(size=2, lowest=1, highest=3)
    visit_df = make_dataframe(spark, VISITS.ddl, [(3, 30, 2, 20240105)])
    with pytest.raises(ConstraintError, match="foreign_key shop"):
        warehouse.write(VISITS, visit_df)
    warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, [(2, 71, "b")]))
    assert warehouse.key_range(SHOPS).is_dense
    warehouse.write(VISITS, visit_df)


def test_small_batch_is_validated_against_large_table_grain(spark, warehouse):
    warehouse.write(
        SHOPS, spark.range(2, 50).selectExpr("id AS key", "id", "'a' AS name")
    )
    with pytest.raises(ConstraintError, match="grain .2 rows, such as 30"):
        warehouse.write(
            SHOPS, make_dataframe(spark, SHOPS.ddl, [(2, 2, "b"), (50, 30, "b")])
        )


def test_reader_sees_commits_from_another_writer(spark, warehouse):
    Warehouse(spark, warehouse.location).write(
        SHOPS, make_dataframe(spark, SHOPS.ddl, [(2, 71, "b")])
    )
    assert collect_sorted_rows(warehouse.read(SHOPS), "id") == [(70,), (71,)]


def test_superseded_folders_contain_only_replaced_rows(spark, warehouse):
    notes_table = warehouse.side_table("streams/job/notes", "id bigint")
    notes_table.append(spark.range(1))
    assert warehouse.superseded_folders() == []

    def get_active_dirs():
        files = [*warehouse.read(VISITS).inputFiles(), *notes_table.read().inputFiles()]
        return {Path(urlparse(file).path).parent for file in files}

    dirs_before = get_active_dirs()
    warehouse.write(VISITS, make_dataframe(spark, VISITS.ddl, [(2, 20, 1, 20240205)]))
    notes_table.replace(spark.range(2))
    superseded_dirs = {
        Path(urlparse(folder).path) for folder in warehouse.superseded_folders()
    }
    assert (
        superseded_dirs == dirs_before - get_active_dirs() and len(superseded_dirs) == 2
    )


def test_empty_batch_does_not_commit_new_version(spark, warehouse):
    version_before = warehouse.storage(VISITS).version()
    warehouse.save(VISITS, make_dataframe(spark, VISITS.ddl, []))
    assert warehouse.storage(VISITS).version() == version_before


def test_fact_update_rewrites_only_affected_month_partition(spark, warehouse):
    files_before = set(warehouse.read(VISITS).inputFiles())
    changes = [(2, 20, 1, 20240205), (None, 30, 1, 20240106)]
    warehouse.save(VISITS, make_dataframe(spark, VISITS.ddl, changes))
    (unchanged_file,) = files_before & set(warehouse.read(VISITS).inputFiles())
    assert "month_key=202401" in unchanged_file
    assert collect_sorted_rows(warehouse.read(VISITS), "key", "shop") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_dimension_update_rewrites_only_affected_key_block(spark, warehouse):
    warehouse.write(
        SHOPS, make_dataframe(spark, SHOPS.ddl, [(KEYS_PER_BLOCK, 71, "b")])
    )
    files_before = set(warehouse.read(SHOPS).inputFiles())
    warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, [(1, 70, "c")]))
    assert len(files_before & set(warehouse.read(SHOPS).inputFiles())) == 1
    assert collect_sorted_rows(warehouse.read(SHOPS), "name") == [("b",), ("c",)]
    assert warehouse.last_key(SHOPS) == KEYS_PER_BLOCK


def test_update_can_move_row_between_month_partitions(spark, warehouse):
    warehouse.write(
        VISITS, make_dataframe(spark, VISITS.ddl, [(2, 20, None, 20240131)])
    )
    assert collect_sorted_rows(warehouse.read(VISITS), "key", "day") == [
        (1, 20240105),
        (2, 20240131),
    ]


def test_period_filter_prunes_month_partitions(warehouse):
    february_df = warehouse.read(VISITS, Period(date(2024, 2, 1), date(2024, 2, 29)))
    assert collect_sorted_rows(february_df) == STORED_VISITS[1:]
    assert (
        "202402"
        in get_physical_plan(february_df, "formatted")
        .split("PartitionFilters")[1]
        .split("\n")[0]
    )


def test_recluster_writes_files_with_disjoint_key_ranges(spread, tmp_path):
    warehouse = Warehouse.create(spread, str(tmp_path), [SHOPS])
    for start in (0, 1):
        batch_df = spread.range(start, 200, 2).selectExpr(
            "bigint(NULL) AS key", "id", "'a' AS name"
        )
        warehouse.save(SHOPS, batch_df)
    rows_before = collect_sorted_rows(warehouse.read(SHOPS))
    warehouse.recluster(SHOPS)
    reclustered_df = warehouse.read(SHOPS)
    file_ranges_df = reclustered_df.groupBy(input_file_name()).agg(
        F.min("id"), F.max("id")
    )
    bounds = [
        bound
        for pair in collect_sorted_rows(file_ranges_df, "min(id)", "max(id)")
        for bound in pair
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)
    assert (collect_sorted_rows(reclustered_df), warehouse.last_key(SHOPS)) == (
        rows_before,
        200,
    )


def test_catalog_views_reflect_every_write(spark, warehouse):
    warehouse.register_database("visits_mart")
    query = "SELECT name, day FROM visits_mart.visits JOIN visits_mart.shops s ON shop = s.key"
    assert collect_sorted_rows(spark.sql(query)) == [("a", 20240105)]
    Warehouse(spark, warehouse.location).write(
        SHOPS, make_dataframe(spark, SHOPS.ddl, [(1, 70, "b")])
    )
    assert collect_sorted_rows(spark.sql(query)) == [("b", 20240105)]
    with pytest.raises(ValueError, match="has the database visits_mart"):
        warehouse.register_database("second_mart")
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse.create(spark, tables=[]).register_database("visits_mart")
    spark.sql("DROP DATABASE visits_mart CASCADE")
    assert collect_sorted_rows(warehouse.read(VISITS)) == STORED_VISITS


def test_superseded_folders_are_not_referenced_by_catalog(
    spark, warehouse, monkeypatch
):
    view = f"{warehouse.register_database()}.shops"
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_update_view", lambda self, table: None)
        interrupted_writer = Warehouse(spark, warehouse.location)
        interrupted_writer.write(
            SHOPS, make_dataframe(spark, SHOPS.ddl, [(1, 70, "b")])
        )
    (superseded_dir,) = (
        urlparse(folder).path for folder in warehouse.superseded_folders()
    )
    assert not any(superseded_dir in file for file in spark.table(view).inputFiles())


def test_small_updates_are_written_as_deltas_and_compacted_later(spark, warehouse):
    warehouse.write(
        SHOPS, spark.range(2, 200).selectExpr("id AS key", "id + 99 id", "'a' name")
    )
    view = f"{warehouse.register_database()}.shops"
    storage = warehouse.storage(SHOPS)
    expected = collect_sorted_rows(warehouse.read(SHOPS))
    base_version, write_counts = storage.version(), []
    for key, name in [(5, "b"), (6, "c"), (5, "d"), (7, "e"), (5, "f")]:
        expected[key - 1], version_before = (key, key + 99, name), storage.version()
        warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, [expected[key - 1]]))
        write_counts.append(storage.difference(version_before)[2].count())
    assert (
        write_counts == [1, 2, 2, 3, 1]
        and len(storage.version().folders) == len(base_version.folders) + 2
    )
    assert (
        collect_sorted_rows(warehouse.read(SHOPS))
        == collect_sorted_rows(spark.table(view))
        == expected
    )
    assert count_changes(warehouse, SHOPS, base_version).collect() == [(0, 3, 196)]

    expected[100:] = [(key, shop_id, "g") for key, shop_id, _ in expected[100:]]
    warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, expected[100:]))
    assert collect_sorted_rows(storage.read(), *SHOPS.columns) == expected
    expected[0] = (1, 70, "h")
    warehouse.write(SHOPS, make_dataframe(spark, SHOPS.ddl, expected[:1]))
    warehouse.recluster(SHOPS)
    assert (
        collect_sorted_rows(storage.read(), *SHOPS.columns)
        == collect_sorted_rows(spark.table(view))
        == expected
    )


def test_late_arriving_row_does_not_widen_lookup_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse.create(session, str(tmp_path), [SHOPS])
    keys_df = session.range(1, 3001, numPartitions=30)
    shops_df = keys_df.selectExpr("id AS key", "id * 99999 AS id", "'a' AS name")
    warehouse.write(SHOPS, shops_df)
    ledger = Ledger(warehouse, "job", "id bigint", ["id"])
    ledger.add(shops_df.select("id").coalesce(1))
    batch_df = make_dataframe(session, "id bigint", [(99999,), (3000 * 99999,)])
    assert (
        sum_scan_metric(
            warehouse.read_near(SHOPS, batch_df, {"id": "id"}), "numOutputRows"
        )
        == 200
    )
    assert (
        sum_scan_metric(ledger.about(batch_df), "numFiles")
        == 2
        < 30
        < len(ledger.read().inputFiles())
    )


def test_ledger_compaction_limits_folders_and_preserves_entries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MOST_LOADS", 3)
    ledger = Ledger(Warehouse(spark, str(tmp_path)), "job", "id bigint", ["id"])
    entry_ids = []
    for row_id in range(8):
        entry_ids.append(ledger.add(spark.range(row_id, row_id + 1)))
        assert len({Path(file).parent for file in ledger.read().inputFiles()}) <= 3
    assert collect_sorted_rows(ledger.read()) == list(enumerate(entry_ids))
    assert collect_sorted_rows(ledger.since(entry_ids[2]), "id") == [
        (row_id,) for row_id in range(3, 8)
    ]
    assert collect_sorted_rows(
        ledger.unseen(spark.range(6, 9).union(spark.range(8, 9)))
    ) == [(8,)]


def test_write_rejects_invalid_date_key(spark, tmp_path):
    fields = Field("key"), Field("day", "int")
    days_spec = TableSpec(
        "days", fields, grain=("day",), foreign_keys=(foreign_key_to("day", DIM_DATE),)
    )
    warehouse = Warehouse.create(spark, str(tmp_path), [DIM_DATE, days_spec])
    warehouse.write(
        DIM_DATE,
        build_date_dimension(spark, Period(date(2023, 1, 1), date(2024, 12, 31))),
    )
    warehouse.write(days_spec, make_dataframe(spark, days_spec.ddl, [(1, 20240229)]))
    for date_key in (20230229, 20231301, 20240100):
        with pytest.raises(ConstraintError, match="foreign_key day"):
            warehouse.write(
                days_spec, make_dataframe(spark, days_spec.ddl, [(2, date_key)])
            )


def test_opening_missing_warehouse_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))


def test_scratch_workspace_deletes_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with Workspace(spark) as workspace:
        (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    path = Path(urlparse(file).path)
    assert (
        path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        and not path.exists()
    )
    assert external_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
