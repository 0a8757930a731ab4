"""Searches with the index of raw text give the same rows, and open fewer files."""

from __future__ import annotations

import os

import pytest

from tests.oracle import normalized
from tunestack.session import work_path
from tunestack.sources import raw_lines, tables, text_index


@pytest.mark.parametrize("text", ["Cancellation Confirmation", "\\/", "é", "no such text at all", '"level":"paid"'])
def test_same_rows_as_a_full_search(spark, small, text):
    lines = tables.log_lines(spark, small)
    got = text_index.search_indexed(text_index.build_index(lines), lines, text).toPandas()
    assert normalized(got) == normalized(raw_lines.search_lines(lines, text).toPandas())


def test_only_candidate_files_are_opened(spark):
    root = work_path(spark, "raw text")
    for name, lines in {"a": ["one two", "🙂x🙂y"], "b": ["two one", "ab"], "c": ["ne twon"]}.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(os.path.join(root, name))
    index = text_index.index_files(spark, root)
    found = text_index.search_indexed_files(index, root, "one t")
    assert len(found.inputFiles()) == 1 and [r["lines"] for r in found.collect()] == [1]
    assert text_index.search_indexed_files(index, root, "🙂x🙂").count() == 1
    assert text_index.search_indexed_files(index, root, "ab").count() == 1  # too short for the index
    assert text_index.search_indexed_files(index, root, "absent").count() == 0
