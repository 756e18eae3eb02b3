import hashlib

import pyarrow.fs
import pytest

from ledgerlens.llm import warc

PAGES = [(1, "http://a.example/1", "x" * 300), (2, None, "x" * 300), (9, "http://a.example/\r\nHost: b", "y" * 99), (4, "u", "y" * 99),
         (5, "u", None), (6, "u", ""), (7, "u", "é" * 70 + "\r\n\r\nWARC/1.1\r\n"), (3, "u", "é" * 70 + "\r\n\r\nWARC/1.1\r\n"), (8, "u", "x" * 300),
         (None, "u", "no id")]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_round_trip(spark, pages, tmp_path):
    manifest = warc.write_archive(pages, str(tmp_path / "archive"))
    assert manifest.selectExpr("sum(records)").first()[0] == 9
    rows = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    refers = {2: 1, 8: 1, 7: 3}
    for page_id, _, html in PAGES[:-1]:
        row, payload = rows[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.refers_to == refers.get(page_id)
        assert row.payload == (None if page_id in refers else html or "")
    assert rows[9].url == "http://a.example/%0D%0AHost:%20b"


def test_files_are_rolled_and_the_same_each_time(spark, pages, tmp_path, monkeypatch):
    names = ("file", "records", "bytes", "sha256")
    first, second = (warc.write_archive(pages.repartition(n), str(tmp_path / str(n))).select(*names).collect() for n in (1, 7))
    assert sorted(first) == sorted(second)
    with_roll = warc._RollingFile(str(tmp_path / "1"), 77)
    monkeypatch.setattr(warc, "FILE_BYTES", 10)
    done = [with_roll.write(b"0123456789"), with_roll.write(b"01"), with_roll.close()]
    assert [d and d["file"] for d in done] == ["pages-000077-00000.warc.gz", None, "pages-000077-00001.warc.gz"]
    files = pyarrow.fs.LocalFileSystem().get_file_info(pyarrow.fs.FileSelector(str(tmp_path / "1")))
    assert not [f for f in files if f.base_name.endswith("unfinished")]


def test_no_pages(spark, pages, tmp_path):
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
