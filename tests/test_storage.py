"""Catalog tables and file sinks: replace, drop, staged publish with a failed load, exact delivery files."""

from __future__ import annotations

import os
import tempfile

import pytest

from areamail.sources import files
from areamail.sources.text import csv_ragged_load
from tests.conftest import rows_of


def test_named_files_are_exact_and_rerun_replaces_the_folder(spark):
    root = tempfile.mkdtemp(prefix="files-")
    target = f"{root}/deliveries/20251001"
    # Made-up vendor rows with blanks, tabs and a quote inside values.
    rows = [("a.csv", "007", " x\ty "), ("a.csv", "", "q\"z"), ("b.csv", "1", None)]
    df = spark.createDataFrame(rows, "file_name string, code string, text string")
    for attempt in range(2):
        staging = files.Staging(spark, f"{root}/deliveries")
        staging.write_per_name(df if attempt == 0 else df.where("file_name = 'a.csv'"), "file_name", "\t")
        staging.publish(target)
        staging.close()
    assert sorted(n for n in os.listdir(target) if not n.startswith(".")) == ["a.csv"]
    with open(f"{target}/a.csv") as fh:
        content = fh.read()
    assert content.splitlines()[0] == "code\ttext"
    assert '007\t" x\ty "' in content
    counts = rows_of(files.read_back(spark, target, "\t"))
    assert counts == [("a.csv", 2)]
    assert os.listdir(f"{root}/deliveries/_superseded")


def test_ragged_rows_are_padded_and_cut(spark):
    folder = tempfile.mkdtemp(prefix="ragged-")
    with open(f"{folder}/lookup.csv", "w") as fh:
        fh.write("a,b,c\n1,2\n1,2,3,4\n x , y ,z\n")
    out = rows_of(csv_ragged_load(spark, f"{folder}/lookup.csv", ["a", "b", "c"]))
    assert out == [("1", "2", ""), ("1", "2", "3"), ("x", "y", "z")]
