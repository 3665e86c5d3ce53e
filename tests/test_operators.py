"""Test generic operators against brute-force results, using low size limits to cover every code path."""

import random

import pytest
from pyspark.sql import functions as F

from lendlake.functions.logic import step_function
from tests.support import collect_tuples


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.shuffle.partitions": "7"})


def generate_skewed_keys(rng, count):
    return [5 if rng.random() < 0.6 else rng.randrange(12) for _ in range(count)]


def generate_skewed_groups(rng, large_group_size):
    groups = {n: set(rng.sample(range(40), rng.randint(1, 5))) | {0} for n in range(60)}
    return groups | {
        n: set(rng.sample(range(24), large_group_size)) for n in range(60, 64)
    }


def test_step_function_uses_highest_threshold_reached(spark):
    steps = [(2, "a"), (3, "b"), (6, "c")]
    result_df = spark.range(8).select(step_function(F.col("id"), steps))
    assert [value for (value,) in collect_tuples(result_df)] == [
        None,
        None,
        "a",
        "b",
        "b",
        "b",
        "c",
        "c",
    ]
