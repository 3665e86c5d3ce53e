"""Tests for store read consistency under interrupted, concurrent and repeated runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lendlake.plans import upkeep
from lendlake.quality.queries import check_domains
from lendlake.scratch import materialize, scratch_scope, get_shared_root
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.parquet import compare_tables, open_store, write_snapshot
from tests.support import collect_tuples


def count_differing_rows(original, copy):
    return {
        name: count
        for name, _, _, count in collect_tuples(compare_tables(original, copy))
        if count
    }


def test_latest_version_is_resolved_and_stale_writer_fails(spark, tmp_path):
    snapshot = Snapshot.latest(spark, str(tmp_path))
    for version in range(1, 12):
        stale_snapshot = snapshot
        snapshot = snapshot.publish({}, step=version)
        assert Snapshot.latest(spark, str(tmp_path)).marks == {"step": version}
    min((tmp_path / "_versions").glob("*.json")).unlink()
    assert Snapshot.latest(spark, str(tmp_path)).version == 11
    with pytest.raises(FileExistsError):
        stale_snapshot.publish({"numbers": Write(spark.range(1))})
    assert "numbers" not in Snapshot.latest(spark, str(tmp_path))


def test_compaction_preserves_rows_and_leaves_merged_folders_unreferenced(
    spark, tmp_path
):
    snapshot = Snapshot.latest(spark, str(tmp_path))
    for i, label in enumerate("aaab"):
        df = spark.range(i, i + 1)
        snapshot = snapshot.publish(
            {"plain": Write(df), "filed": Write(df, section=F.lit(label))}
        )
    assert upkeep.find_unused_folders(snapshot) == []

    compacted = upkeep.compact(snapshot, most_folders=2)
    assert (compacted.labels("plain"), compacted.labels("filed")) == ([""], ["b", "a"])
    assert all(
        sorted(collect_tuples(compacted.read(name))) == [(0,), (1,), (2,), (3,)]
        for name in ("plain", "filed")
    )
    merged_folders = snapshot.folders("plain") + [
        str(Path(folder).parent) for folder in snapshot.folders("filed")[:3]
    ]
    assert sorted(upkeep.find_unused_folders(compacted)) == sorted(merged_folders)


def test_open_store_raises_when_store_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no tables"):
        open_store(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=sc))
