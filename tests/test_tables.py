from operator import add
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import length, raise_error

from footfall.folders import materialize, get_shared_folder
from footfall.sinks.tables import BatchTable, UpsertTable, write_table
from tests.support import get_file_mtimes, make_df, collect_sorted_rows

SCHEMA = "page string, hits bigint"


def counts(spark, **hits):
    return make_df(spark, list(hits.items()), SCHEMA)


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_table(counts(spark, a=1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_batch_write_is_idempotent_and_readable_as_parquet(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    assert table.write(
        0, counts(spark, a=1), note={"next": 5}, attachment=counts(spark, z=9)
    )
    assert not table.write(0, counts(spark, a=2), note={"next": 6})
    assert table.write(10, counts(spark, b=3))

    assert table.batch_ids() == [0, 10]
    assert (table.note(0), table.note(10)) == ({"next": 5}, {})
    assert collect_sorted_rows(table.attachment(0, SCHEMA)) == [("z", 9)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        ("a", 1, 0),
        ("b", 3, 10),
    ]


def test_failed_batch_write_leaves_no_partial_output(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(1).select(raise_error("lost").cast("long"))
    with pytest.raises(PySparkException):
        table.write(0, counts(spark, a=1), attachment=failing_df)
    assert table.batch_ids() == []
    assert not get_file_mtimes(tmp_path)
    assert table.read().isEmpty()
    assert table.write(0, counts(spark, a=2))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_upserts_and_deletions_survive_compaction(spark, tmp_path, compact_every):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["page"], compact_every)
    batches = [
        ({"a": 1, "b": 2}, "b"),
        ({"a": None, "c": 3}, ""),
        ({"c": 1}, "bc"),
        ({}, ""),
    ]
    expected = {}
    for batch_id, (upserts, deletes) in enumerate(batches):
        delete_keys = make_df(spark, [(page,) for page in deletes], "page string")
        table.upsert(batch_id, counts(spark, **upserts), delete=delete_keys)
        expected = {
            page: n for page, n in expected.items() if page not in deletes
        } | upserts
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_compaction_deletes_only_files_from_current_run(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), SCHEMA, ["page"]).upsert(0, counts(spark, a=1))
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["page"], compact_every=1)
    for batch_id in (1, 2, 3):
        table.upsert(batch_id, table.combined(counts(spark, a=1, b=1), {"hits": add}))
    assert (table.changes.batch_ids(), table.snapshots.batch_ids()) == ([3], [2, 3])
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 3)]
    (superseded_dir,) = tmp_path.glob("*/_superseded/*")
    assert collect_sorted_rows(
        spark.read.parquet(str(superseded_dir)), "page", "hits"
    ) == [("a", 1)]


def test_small_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["page"], 1, part=length("page"))
    table.upsert(0, spark.range(50_000).selectExpr("string(id) AS page", "1L AS hits"))
    merged_df = table.combined(counts(spark, **{"7": 2}), {"hits": add})
    assert {file.split("/")[-2] for file in merged_df.inputFiles()} == {"part=1"}
    table.upsert(1, merged_df)
    table.upsert(2, counts(spark, **{"8": 5}))
    assert [table.snapshots.read_batches(batch_id).count() for batch_id in (1, 2)] == [
        10,
        1,
    ]
    assert collect_sorted_rows(table.read().filter("hits > 1")) == [("7", 3), ("8", 5)]
    assert table.read().count() == 50_000


def test_compaction_limits_batch_directories_across_restarts(spark, tmp_path):
    for batch_id in range(13):
        table = BatchTable(spark, str(tmp_path), SCHEMA)
        table.write_folding(batch_id, counts(spark, a=batch_id), every=3)
    assert table.batch_ids() == [8, 11, 12]
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(13)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
