"""Streams read a table the same way whether it is one file or a folder of part files."""

import os

import pytest
from tidepool.sinks.files import read_csv, write_csv


def test_csv_keeps_blanks(spark, work):
    rows = [(" a.com", 1), ("a.com ", 2), ('quo"te\\', 3)]
    write_csv(spark.createDataFrame(rows, "domain string, n int"), work)
    assert sorted(map(tuple, read_csv(spark, work, "domain string, n int").collect())) == sorted(rows)
