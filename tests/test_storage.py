"""Tests for versioned tables and scratch storage."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxlake.storage import catalog, versioned
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import CHECKPOINT_SETTING, materialize
from rxlake.storage.versioned import TableSpec
from tests.support import rows

SPEC = TableSpec("counts", ("name",), "name string, amount int")


@pytest.fixture
def table(lake):
    return lake.table(SPEC)


def make_amounts_df(spark, **amounts):
    return spark.sql(
        "VALUES " + ", ".join(f"('{n}', {v})" for n, v in amounts.items())
    ).toDF("name", "amount")


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("name", "string"), ("amount", "int")]
    assert table.read().count() == 0


def test_upserts_insert_update_and_delete(spark, table):
    table.upsert(make_amounts_df(spark, a=1, b=2, gone=0), delete=F.expr("amount = 0"))
    table.upsert(make_amounts_df(spark, a=0, b=3, c=4), delete=F.expr("amount = 0"))
    assert sorted(rows(table.read())) == [("b", 3), ("c", 4)]
    table.upsert(make_amounts_df(spark, a=5))
    assert sorted(rows(table.read())) == [("a", 5), ("b", 3), ("c", 4)]
    assert sorted(rows(table.read(as_of=0))) == [("a", 1), ("b", 2)]


def test_matching_returns_latest_rows_for_requested_keys(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "100% odd name")).table(SPEC)
    table.replace(make_amounts_df(spark, a=1, b=1, c=1))
    table.upsert(make_amounts_df(spark, a=2, b=0), delete=F.expr("amount = 0"))
    table.upsert(make_amounts_df(spark, d=3))
    assert rows(
        table.matching(make_amounts_df(spark, a=9, b=9, missing=9), ["name"])
    ) == [("a", 2)]
    assert rows(table.matching(make_amounts_df(spark, b=9), ["name"], as_of=0)) == [
        ("b", 1)
    ]
    assert rows(table.matching(make_amounts_df(spark, missing=9), ["name"])) == []
    assert (rows(table.written_between(0, 1)), rows(table.written_between(1, 2))) == (
        [("a", 2)],
        [("d", 3)],
    )


def test_published_table_reflects_subsequent_writes(spark, lake, table):
    catalog.create_database(spark, lake.root, "followed")
    table.expose("followed.counts")
    assert rows(spark.newSession().table("followed.counts")) == []
    table.replace(make_amounts_df(spark, a=1, b=1, c=1))
    table.upsert(make_amounts_df(spark, a=2, b=0), delete=F.expr("amount = 0"))
    assert sorted(rows(spark.newSession().table("followed.counts"))) == [
        ("a", 2),
        ("c", 1),
    ]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(make_amounts_df(spark, a=1))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS name", "IF(id < 99, 1, raise_error('stop')) AS amount"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(table.read()) == [("a", 1)]
    table.upsert(make_amounts_df(spark, b=2))
    assert sorted(rows(table.read())) == [("a", 1), ("b", 2)]


def test_versioned_upsert_is_idempotent_and_rejects_older_versions(spark, table):
    table.upsert(make_amounts_df(spark, a=1), version=5)
    table.upsert(make_amounts_df(spark, a=2), version=5)
    assert rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="already at version 5"):
        table.upsert(make_amounts_df(spark, a=3), version=4)


def test_tiered_compaction_merges_change_sets(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_AT", 2)
    rng, expected = random.Random(0), {}
    for _ in range(10):
        changes = {name: rng.randrange(3) for name in rng.sample("abcdef", 3)}
        table.upsert(make_amounts_df(spark, **changes), delete=F.expr("amount = 0"))
        expected = {
            name: amount for name, amount in (expected | changes).items() if amount
        }
        assert sorted(rows(table.read())) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_preserves_rows_and_makes_old_folders_obsolete(spark, table):
    for i in range(3):
        table.upsert(make_amounts_df(spark, shared=i, **{f"own{i}": i}))
    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.upsert(make_amounts_df(spark, shared=3))
    assert dict(rows(table.read())) == {"shared": 3, "own0": 0, "own1": 1, "own2": 2}

    obsolete_folders = table.obsolete_folders()
    referenced_files = table.read().inputFiles() + table.read(as_of=2).inputFiles()
    assert len(obsolete_folders) == 3
    assert not any(
        folder in file for folder in obsolete_folders for file in referenced_files
    )


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get(CHECKPOINT_SETTING, "rxlake-") in file
        for file in materialized_df.inputFiles()
    )
