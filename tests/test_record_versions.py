"""The versioned result table: merges, readers of earlier versions, erasures and lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, normalized
from postwash.operators.record_versions import VersionedRecords, publish
from postwash.plans import records
from postwash.schemas import SENTIMENT_RECORD
from postwash.session import run_folder
from postwash.sources.tables import complete_folders

TIME = dt.datetime(2026, 3, 1, 12)


def rows(spark, ids, source="reddit"):
    return spark.createDataFrame([(i, source, f"text {i}", None if i % 3 else i / 10, TIME) for i in ids],
                                 SENTIMENT_RECORD).coalesce(1)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (records.compact_records_job, records.RECORDS_PER_DAILY_VERSION_SQL),
    (records.purge_deleted_posts_job, records.RECORDS_OF_LIVING_POSTS_SQL),
], ids=["compact", "purge"])
def test_jobs_match_their_statements(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_versions_survive_a_merge(spark):
    table = VersionedRecords(spark, run_folder(spark, "versions"))
    assert table.read().count() == 0
    table.insert(rows(spark, range(0, 10)), "a")
    table.insert(rows(spark, range(5, 20), "twitter"), "b")
    table.insert(rows(spark, range(0, 20)), "nothing new")
    table.insert(rows(spark, [30], None).union(rows(spark, [31], "")), "c")
    whole, begun = normalized(table.read().collect()), table.read("b")
    table.merge()
    assert ids(begun) == list(range(20))  # a reader that began before the merge
    assert table.drop_replaced() == []
    again = VersionedRecords(spark, table.root)
    assert normalized(again.read().collect()) == whole
    assert [ids(again.read(v)) for v in ("a", "b", "nothing new")] == [list(range(n)) for n in (10, 20, 20)]
    assert [tuple(row) for row in again.versions().collect()] == [
        ("a", 10, 10, 4), ("b", 10, 20, 7), ("nothing new", 0, 20, 7), ("c", 2, 22, 8)]
    assert ids(again.lookup("")) == [31] and ids(again.lookup(id=30)) == [30] and ids(again.lookup("twitter", 3)) == []
    with pytest.raises(ValueError, match="already"):
        again.append(rows(spark, [99]), "a")


def test_a_lookup_reads_one_source_and_pushes_the_id(spark):
    table = VersionedRecords(spark, run_folder(spark, "lookup"))
    table.append(rows(spark, range(50)).union(rows(spark, range(50, 100), "twitter")), "a")
    table.merge()
    found = table.lookup("twitter", 70)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "source_folder" in plan.split("PartitionFilters: [")[1].split("]")[0] and "EqualTo(id,70)" in plan
    assert ids(found) == [70]


def test_an_interrupted_merge_loses_nothing(spark, monkeypatch):
    table = VersionedRecords(spark, run_folder(spark, "interrupted"))
    table.append(rows(spark, range(10)), "a")

    def stop(*_args, **_more):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(InterruptedError):
            table.merge()
    again = VersionedRecords(spark, table.root)
    assert ids(again.read()) == list(range(10))
    assert len(again.drop_replaced()) == 1  # what the merge left behind is another run's to delete
    again.merge()
    assert ids(VersionedRecords(spark, table.root).read()) == list(range(10))


def test_an_insert_during_a_merge_is_kept(spark, monkeypatch):
    table, other = (VersionedRecords(spark, root) for root in [run_folder(spark, "beside")] * 2)
    table.append(rows(spark, range(10)), "a")
    write = table._write

    def write_while_another_inserts(merged):
        other.append(rows(spark, range(10, 15)), "b")
        return write(merged)

    monkeypatch.setattr(table, "_write", write_while_another_inserts)
    table.merge()
    assert ids(table.read()) == list(range(15)) and ids(table.read("a")) == list(range(10))


def test_erased_text_is_gone_from_files_and_versions(spark):
    table = VersionedRecords(spark, run_folder(spark, "erase"))
    table.append(rows(spark, range(10)), "a")
    table.append(rows(spark, range(10, 20)), "b")
    table.merge()
    table.append(rows(spark, range(20, 30)), "c")
    doomed = spark.createDataFrame([(3,), (3,), (12,), (77,)], "id long")
    assert ids(table.erase(doomed)) == [3, 12]
    assert ids(table.read()) == [i for i in range(30) if i not in (3, 12)]
    assert ids(table.read("a")) == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    left = complete_folders(spark, f"{table.root}/records")
    assert len(left) == 2
    assert {3, 12}.isdisjoint(ids(spark.read.parquet(f"{table.root}/records", recursiveFileLookup=True)))
    assert ids(table.erase(doomed)) == [] and complete_folders(spark, f"{table.root}/records") == left


def test_a_published_file_is_never_replaced(spark):
    path = f"{run_folder(spark, 'publish')}/1.json"
    publish(spark, path, "first")
    with pytest.raises(FileExistsError):
        publish(spark, path, "second")
    assert [row.value for row in spark.read.text(path).collect()] == ["first"]
