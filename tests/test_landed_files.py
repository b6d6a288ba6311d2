"""Raw files of changing shape, and the conversion of newly landed days."""

from __future__ import annotations

import os

from reelscope.config import new_work_dir
from reelscope.sources.crawl import crawl_csv
from tests.conftest import data_dir


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_crawl_keeps_fractions_leading_zeros_and_missing_columns(spark):
    folder = new_work_dir(spark, "crawl").removeprefix("file:")
    _write(folder, "a.csv", 'id,n,code,big,note\n1,2,007,3000000000,"x, ""y""\nz"\n2,,12,1,\n')
    _write(folder, "b.csv", "note,n,id,added\n,2.5,3,12345678901234567890\n")
    table = crawl_csv(spark, folder, "crawled_files")
    assert dict(table.dtypes) == {"id": "int", "n": "double", "code": "string", "big": "bigint", "note": "string", "added": "string"}
    rows = {r["id"]: r.asDict() for r in spark.table("crawled_files").collect()}
    assert rows[1] == {"id": 1, "n": 2.0, "code": "007", "big": 3000000000, "note": 'x, "y"\nz', "added": None}
    assert rows[2]["note"] is None and rows[2]["n"] is None
    assert rows[3] == {"id": 3, "n": 2.5, "code": None, "big": None, "note": None, "added": "12345678901234567890"}
