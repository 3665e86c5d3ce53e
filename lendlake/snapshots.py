"""Atomic commits across multiple Parquet datasets.

A store is a directory of versioned manifests, each listing the Parquet directories that make up its
datasets. A run writes new directories and then creates the next manifest, so output from an
interrupted run is never visible to readers. Files are never overwritten or deleted, and unchanged
data is never copied: changed rows are written to a separate directory and merged on read.
A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.files import SharedPath
from lendlake.operators.frames import empty_dataframe, top_per_group, union_all
from lendlake.operators.lookups import exclude_logged_keys
from lendlake.session import run_concurrently

# Partition label for change records, and the tombstone column that marks a key as deleted.
CHANGES = "_changes"
REMOVED = "_removed"

_SECTION = "section"
_ORDER = "_order"


@dataclass(frozen=True)
class Write:
    """An append, overwrite or upsert to apply to a dataset.

    `section` is the partition expression, such as a date. With `only`, an overwrite drops
    just the partitions whose label matches that predicate.

    With a `key`, the rows are change records: each is upserted by key, or deletes the stored row if
    its optional `REMOVED` column is true.
    """

    rows: DataFrame
    replaces: bool = False
    section: Column | None = None
    only: Callable[[str], bool] | None = None
    key: str | None = None

    @property
    def changes(self) -> DataFrame:
        return (
            self.rows
            if REMOVED in self.rows.columns
            else self.rows.withColumn(REMOVED, F.lit(False))
        )

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the contents of an unpartitioned dataset after applying this write."""
        if self.key is None:
            return self.rows if self.replaces else existing_df.unionByName(self.rows)
        unchanged_df = existing_df.join(self.rows, self.key, "left_anti").select(
            existing_df.columns
        )
        return unchanged_df.unionByName(
            self.changes.filter(~F.col(REMOVED)).select(existing_df.columns)
        )

    def followed_by(self, next_write: Self) -> Self:
        """Combine this write and `next_write` into one equivalent write, for an unpartitioned dataset."""
        if self.replaces or next_write.replaces:
            return Write(next_write.applied_to(self.rows), replaces=True)
        if not (key := self.key or next_write.key):
            return Write(self.rows.unionByName(next_write.rows))
        previous_df = (
            self.changes.join(next_write.rows, key, "left_anti")
            if next_write.key
            else self.changes
        )
        return Write(previous_df.unionByName(next_write.changes), key=key)

    def keeps(self, label: str) -> bool:
        return not self.replaces or (self.only is not None and not self.only(label))


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. `marks` holds small metadata values committed atomically with the data."""

    spark: SparkSession
    root: str
    version: int = 0
    datasets: Mapping[str, dict] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest committed snapshot, or an empty version 0 if nothing has been published."""
        return cls.at(spark, root, _latest_version(spark, root))

    @classmethod
    def at(cls, spark: SparkSession, root: str, version: int) -> Self:
        manifest = (
            json.loads(_manifest_path(spark, root, version).read_text())
            if version
            else {}
        )
        return cls(spark, root, version, **manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def labels(self, name: str) -> list[str]:
        """Return the partition label of each directory in a dataset, or an empty string if it has none."""
        return [label for label, _ in self.datasets[name]["folders"]]

    def folders(
        self, name: str, only: Callable[[str], bool] | None = None
    ) -> list[str]:
        """Return a dataset's Parquet directories, optionally limited to partitions whose label matches `only`."""
        paths = [
            path
            for label, path in self.datasets[name]["folders"]
            if only is None or only(label)
        ]
        # Paths inside the store are relative so that it can be relocated. Linked data uses absolute URIs.
        return [
            path if urlparse(path).scheme else f"{self.root}/{path}" for path in paths
        ]

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        only: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read a dataset. If it does not exist and `schema` is given, return an empty DataFrame."""
        if name not in self and schema is None:
            raise KeyError(f"the store at {self.root} has no dataset {name!r}")
        schema = schema or StructType.fromJson(self.datasets[name]["schema"])
        if name not in self:
            return empty_dataframe(self.spark, schema)
        change_paths = self.folders(name, CHANGES.__eq__)
        base_paths = [
            path for path in self.folders(name, only) if path not in change_paths
        ]
        base_df = (
            self.spark.read.schema(schema).parquet(*base_paths)
            if base_paths
            else empty_dataframe(self.spark, schema)
        )
        if not change_paths:
            return base_df
        key = self.datasets[name]["key"]
        change_schema = (
            StructType([*base_df.schema]).add(REMOVED, "boolean").add(_ORDER, "integer")
        )
        changes_df = self.spark.read.schema(change_schema).parquet(*change_paths)
        if len(change_paths) > 1:
            changes_df = top_per_group(changes_df, [key], [F.desc(_ORDER)], 1, "_rank")
        return Write(changes_df, key=key).applied_to(base_df)

    def unseen(self, df: DataFrame, key: str, *names: str) -> DataFrame:
        """Return the rows whose key is not yet in any of the named datasets."""
        key_dfs = [self.read(name).select(key) for name in names if name in self]
        return exclude_logged_keys(df, union_all(key_dfs), key) if key_dfs else df

    def linking(self, name: str, path: str, schema: StructType) -> Self:
        """Return a snapshot that registers existing Parquet data as a dataset, without copying it."""
        dataset = {
            "schema": schema.jsonValue(),
            "folders": [["", SharedPath(self.spark, path).absolute()]],
        }
        return replace(self, datasets={**self.datasets, name: dataset})

    def branching_from(self, source: Self) -> Self:
        """Return a snapshot that adds a shallow clone of another store's datasets and `marks`."""
        base = replace(source, root=SharedPath(self.spark, source.root).absolute())
        datasets = {
            name: {
                **dataset,
                "folders": list(zip(base.labels(name), base.folders(name))),
            }
            for name, dataset in base.datasets.items()
        }
        return replace(
            self,
            datasets={**self.datasets, **datasets},
            marks={**self.marks, **source.marks},
        )

    def cleared(self) -> Self:
        """Return a snapshot with no datasets or metadata, so that the next version starts empty."""
        return replace(self, datasets={}, marks={})

    def stage(self, writes: Mapping[str, Write], **marks: Any) -> Self:
        """Write data without committing it. Only the returned snapshot can read it until it is published."""
        staged_datasets = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), writes
        )
        return replace(
            self,
            datasets={**self.datasets, **staged_datasets},
            marks={**self.marks, **marks},
        )

    def publish(self, writes: Mapping[str, Write], **marks: Any) -> Self:
        """Atomically commit `writes`, `marks` and any staged or linked data as the next version.

        Raises FileExistsError if another run has already published on top of this snapshot.
        """
        staged = replace(self.stage(writes, **marks), version=self.version + 1)
        manifest_json = json.dumps({"datasets": staged.datasets, "marks": staged.marks})
        _manifest_path(self.spark, self.root, staged.version).create_text(manifest_json)
        return staged

    def _write(self, name: str, write: Write) -> dict:
        relative_path = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        output_dir = f"{self.root}/{relative_path}"
        existing_dataset = self.datasets.get(name, {"folders": []})
        if write.key:
            write.changes.withColumn(
                _ORDER, F.lit(len(existing_dataset["folders"]))
            ).write.parquet(output_dir)
            added = [[CHANGES, relative_path]]
        elif write.section is None:
            write.rows.write.parquet(output_dir)
            added = [["", relative_path]]
        else:
            write.rows.withColumn(_SECTION, write.section).write.partitionBy(
                _SECTION
            ).parquet(output_dir)
            partition_dirs = [
                child
                for child in SharedPath(self.spark, output_dir).children()
                if child.startswith(_SECTION)
            ]
            added = [
                [dirname.partition("=")[2], f"{relative_path}/{dirname}"]
                for dirname in partition_dirs
            ]
        retained = [
            [label, location]
            for label, location in existing_dataset["folders"]
            if write.keeps(label)
        ]
        schema = write.rows.drop(REMOVED).schema.toNullable()
        return {
            "schema": schema.jsonValue(),
            "folders": retained + added,
            "key": write.key or existing_dataset.get("key"),
        }


def _manifest_path(spark: SparkSession, root: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{root}/_versions/{version:010d}.json")


def _latest_version(spark: SparkSession, root: str) -> int:
    names = SharedPath(spark, f"{root}/_versions").children()
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )
