"""Run a named corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lendlake.llm import queries
from lendlake.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lendlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument("out", help="a new folder for the result")
    parser.add_argument(
        "--tokenizer-dir",
        help="the folder of the vocabulary files, in place of TOKENIZER_DIR",
    )
    parser.add_argument(
        "--findings-file", help="reviewed findings for the secret scan, as JSON lines"
    )
    arguments = parser.parse_args(argv)
    query = QUERIES[arguments.query]
    options = {
        name: value
        for name in ("tokenizer_dir", "findings_file")
        if (value := getattr(arguments, name))
    }
    for name in options.keys() - inspect.signature(query).parameters:
        parser.error(f"{arguments.query} takes no --{name.replace('_', '-')}")
    spark = SparkSession.getActiveSession() or build_session()
    query(spark, arguments.data_dir, **options).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
