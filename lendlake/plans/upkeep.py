"""Maintenance that keeps reads fast on a long-lived store. Run only when there are no concurrent writers."""

from collections import Counter

from pyspark.sql import functions as F

from lendlake.files import SharedPath
from lendlake.snapshots import CHANGES, Snapshot, Write

MAX_FOLDERS = 50


def compact(base: Snapshot, most_folders: int = MAX_FOLDERS) -> Snapshot:
    """Merge changed rows into their datasets and compact any dataset or partition exceeding `most_folders` folders."""
    staged = base
    for name in base.datasets:
        if CHANGES in base.labels(name):
            staged = staged.stage({name: Write(base.read(name), replaces=True)})
            continue
        for label, folder_count in Counter(base.labels(name)).items():
            if folder_count > most_folders:
                df = base.read(name, only=label.__eq__)
                partition_col = F.lit(label) if label else None
                staged = staged.stage(
                    {
                        name: Write(
                            df, replaces=True, section=partition_col, only=label.__eq__
                        )
                    }
                )
    return base if staged is base else staged.publish({})


def find_unused_folders(snapshot: Snapshot) -> list[str]:
    """Return data folders that this snapshot does not reference, left by old versions and aborted runs."""

    def list_child_paths(folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in SharedPath(snapshot.spark, folder).children()
        ]

    referenced = {
        folder for name in snapshot.datasets for folder in snapshot.folders(name)
    }
    in_use = referenced | {folder.rpartition("/")[0] for folder in referenced}
    all_folders = [
        folder
        for name in snapshot.datasets
        for folder in list_child_paths(f"{snapshot.root}/{name}")
    ]
    return [folder for folder in all_folders if folder not in in_use]
