"""Named streaming queries, each run until it has processed all available feed data in `data_dir`.

Each returns the resulting contents of its `store`. Without a `store`, output is temporary and lasts until
the application exits. Progress is checkpointed in the store, so later calls process only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.changes.effects import EDITED_BOOK_COLUMNS
from lendlake.changes.outcomes import OUTCOME_LOG, OUTCOMES
from lendlake.scratch import scratch_path
from lendlake.snapshots import Snapshot
from lendlake.sources.parquet import open_store, open_tables, parquet_path
from lendlake.sources.requests import CIRCULATION_KINDS, RETURN, is_kind
from lendlake.streaming import balances, charts, sessions
from lendlake.tables import Tables
