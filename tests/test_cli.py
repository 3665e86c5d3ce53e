"""End-to-end CLI tests, from loading table files into a store to exporting them."""

import json
import logging

import pytest
from lendlake.cli import main
from lendlake.registry import QUERIES


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
