"""Spark jobs for lending data: a catalogue, its members, their loans and their fines."""

import sys

from pyspark import cloudpickle

from lendlake.session import build_session
from lendlake.sources.parquet import open_tables
from lendlake.tables import Change, Tables

__all__ = ["Change", "Tables", "build_session", "open_tables"]

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
