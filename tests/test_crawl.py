"""Fields of landed records. The lines that a test lists itself are made up, broken ones included."""

from __future__ import annotations

import pytest

from chatlens.plans.batch import crawl_landing_job
from chatlens.sources.crawl import crawl
from chatlens.sources.crawl_sql import CRAWL_LANDING_SQL
from tests.compare import assert_same_rows, duck, rows_of
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_reference(spark, dataset):
    found = crawl_landing_job(spark, data_dir(dataset))
    columns, reference = duck(data_dir(dataset), CRAWL_LANDING_SQL)
    assert found.columns == columns
    assert_same_rows(rows_of(found), reference)


def test_odd_lines(spark, tmp_path):
    deep = '{"a":' * 100_000 + "1" + "}" * 100_000
    lines = ['{"a":{"b":1,"c":[{"d":2}]},"a.b":"x","A":null}', '{"a":{"b":2},"a":true}', '{"\\ud800":1e999,"n":' + "9" * 5000 + "}",
             "", " \t", "[1]", '{"a":NaN}', '{"a":1} x', "no json", deep]
    rows = [("in/_late/chat_2.jsonl", i, line) for i, line in enumerate(lines)]
    rows += [("in/chat_1.jsonl", 0, '{"A":null}'), ("in/viewers_1.jsonl", 0, "{}"), ("in/other.jsonl", 0, "left out")]
    found = crawl(spark.createDataFrame(rows, "path string, line_no long, line string"), f"{tmp_path}/bad")
    late = "in/_late/chat_2.jsonl"
    assert sorted(map(tuple, found.collect())) == sorted([
        ("chat", "a", "object", 1, late), ("chat", "a.b", "number", 1, late), ("chat", "a.b", "string", 1, late),
        ("chat", "a.c", "array", 1, late), ("chat", "A", "null", 2, late), ("chat", "a", "boolean", 1, late),
        ("chat", "?", "number", 1, late), ("chat", "n", "number", 1, late)])
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == [5, 6, 7, 8, 9]
