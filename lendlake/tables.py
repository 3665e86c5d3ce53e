"""Immutable container for the six tables that every job takes as input."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.loans import is_open
from lendlake.operators.frames import empty_dataframe, union_all
from lendlake.schema import BORROWINGS, TABLES, get_table
from lendlake.session import enable_skew_join_optimization
from lendlake.snapshots import REMOVED, Snapshot, Write

# Only open loans are ever updated. Storing them separately means that no job rewrites the loan history,
# and that reports on open loans never scan it.
OPEN_LOANS = "open_loans"
CLOSED_LOANS = "closed_loans"

# Maps each physical dataset in a store to its table definition.
PARTS = {
    **{name: table for name, table in TABLES.items() if table is not BORROWINGS},
    OPEN_LOANS: BORROWINGS,
    CLOSED_LOANS: BORROWINGS,
}


def _split_into_parts(name: str, df: DataFrame) -> dict[str, DataFrame]:
    if name != BORROWINGS.name:
        return {name: df}
    return {
        OPEN_LOANS: df.filter(is_open()),
        CLOSED_LOANS: df.filter(~is_open().eqNullSafe(True)),
    }


@dataclass(frozen=True)
class Tables:
    """A view of the tables read from `source`, with the unpublished `pending` writes applied."""

    spark: SparkSession
    source: Callable[[str], DataFrame]
    recorded_ids: Mapping[str, int] = field(default_factory=dict)
    pending: Mapping[str, Write] = field(default_factory=dict)

    def __post_init__(self) -> None:
        enable_skew_join_optimization(self.spark)

    @classmethod
    def reading(
        cls, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> Self:
        """Create an instance that lazily loads each table by name on first access."""

        @cache
        def load_dataset(name: str) -> DataFrame:
            if name in (OPEN_LOANS, CLOSED_LOANS):
                return _split_into_parts(
                    BORROWINGS.name, load_dataset(BORROWINGS.name)
                )[name]
            return read_table(name)

        return cls(spark, load_dataset)

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> Self:
        """Create an instance from DataFrames, cast to the declared schemas. Omitted tables are empty."""
        typed_dfs = {
            name: df.select(
                *[
                    F.col(column.name).cast(column.type)
                    for column in get_table(name).all_fields
                ]
            )
            for name, df in dataframes.items()
        }
        return cls.reading(
            spark,
            lambda name: (
                typed_dfs[name]
                if name in typed_dfs
                else empty_dataframe(spark, get_table(name).struct)
            ),
        )

    @classmethod
    def in_snapshot(cls, snapshot: Snapshot) -> Self:
        """Create an instance that reads its tables from a store snapshot."""

        @cache
        def load_dataset(name: str) -> DataFrame:
            # A single linked loans file can back both parts, so filter each part to its own rows.
            if name != BORROWINGS.name:
                return _split_into_parts(PARTS[name].name, snapshot.read(name))[name]
            if snapshot.folders(CLOSED_LOANS) == snapshot.folders(OPEN_LOANS):
                return snapshot.read(CLOSED_LOANS)
            return load_dataset(CLOSED_LOANS).unionByName(load_dataset(OPEN_LOANS))

        return cls(snapshot.spark, load_dataset, snapshot.marks.get("last_ids", {}))

    def __getitem__(self, name: str) -> DataFrame:
        if name == BORROWINGS.name and self.pending.keys() & {OPEN_LOANS, CLOSED_LOANS}:
            return self[CLOSED_LOANS].unionByName(self[OPEN_LOANS])
        if name not in self.pending:
            return self.source(name)
        write = self.pending[name]
        return write.rows if write.replaces else write.applied_to(self.source(name))

    authors = property(lambda self: self["authors"])
    categories = property(lambda self: self["categories"])
    books = property(lambda self: self["books"])
    members = property(lambda self: self["members"])
    borrowings = property(lambda self: self["borrowings"])
    fines = property(lambda self: self["fines"])
    open_loans = property(lambda self: self[OPEN_LOANS])

    def last_ids(self, names: Iterable[str] = TABLES) -> dict[str, int]:
        """Return each table's last issued id: the recorded value if any, otherwise the maximum stored id, or 0."""
        ids_by_table = {name: self.recorded_ids.get(name) for name in names}
        unrecorded_id_dfs = [
            self[name].select(
                F.lit(name).alias("table"), F.col(TABLES[name].id).alias("id")
            )
            for name, last_id in ids_by_table.items()
            if last_id is None
        ]
        if unrecorded_id_dfs:
            ids_by_table.update(
                union_all(unrecorded_id_dfs).groupBy("table").max("id").collect()
            )
        return {name: last_id or 0 for name, last_id in ids_by_table.items()}

    def recording(self, last_ids: Mapping[str, int]) -> Self:
        """Return a copy with `last_ids` recorded, so that ids are not reused even if their rows are deleted."""
        return replace(self, recorded_ids={**self.recorded_ids, **last_ids})

    def replacing(self, name: str, df: DataFrame) -> Self:
        """Return a copy with one table, or one part of the loans table, overwritten by `df`."""
        writes = {
            part: Write(part_df.select(PARTS[part].columns), replaces=True)
            for part, part_df in _split_into_parts(name, df).items()
        }
        return replace(self, pending={**self.pending, **writes})

    def appending(self, name: str, df: DataFrame) -> Self:
        """Return a copy with `df` appended to one table, or to one part of the loans table."""
        parts = _split_into_parts(name, df).items()
        return self._after(
            {
                part: Write(part_df.select(PARTS[part].columns))
                for part, part_df in parts
            }
        )

    def changing(
        self, part: str, df: DataFrame, delete_condition: Column | bool = False
    ) -> Self:
        """Return a copy with `df` merged into `part` by id, deleting the rows where `delete_condition` is true."""
        changes_df = df.select(
            *PARTS[part].columns, F.lit(delete_condition).alias(REMOVED)
        )
        return self._after({part: Write(changes_df, key=PARTS[part].id)})

    def _after(self, writes: Mapping[str, Write]) -> Self:
        pending = dict(self.pending)
        for part, write in writes.items():
            pending[part] = (
                pending[part].followed_by(write) if part in pending else write
            )
        return replace(self, pending=pending)

    def stage(
        self, base: Snapshot, extra_writes: Mapping[str, Write] | None = None
    ) -> Snapshot:
        """Stage the pending writes, `extra_writes` and the issued ids on top of `base`, without publishing."""
        return base.stage(
            {**self.pending, **(extra_writes or {})}, last_ids=dict(self.recorded_ids)
        )

    def publish(
        self,
        base: Snapshot,
        extra_writes: Mapping[str, Write] | None = None,
        **marks: object
    ) -> Snapshot:
        """Publish the pending writes, `extra_writes` and the issued ids as one snapshot on top of `base`."""
        return self.stage(base, extra_writes).publish({}, **marks)


class Change(NamedTuple):
    """A job's result: the updated tables and the outcome of each input request or row."""

    tables: Tables
    outcomes: DataFrame
