"""Tests for retraining when the output path already contains models."""

import pytest

from barloom.models.linear import Ridge
from barloom.sources.generations import table_fingerprint
from barloom.sources.storage import read_latest

RIDGE = {"ridge": Ridge()}


def stop(*args):
    raise InterruptedError


def test_fingerprint_depends_on_content_not_row_order(spark):
    def compute_fingerprint(*rows):
        return table_fingerprint(spark.createDataFrame(rows, "a string, b string"))

    row_a, row_b = ("x", None), (None, "x")
    assert compute_fingerprint(row_a, row_b) == compute_fingerprint(row_b, row_a)
    assert (
        len(
            {
                compute_fingerprint(),
                compute_fingerprint(row_a),
                compute_fingerprint(row_b),
                compute_fingerprint(row_a, row_a, row_a),
            }
        )
        == 4
    )
