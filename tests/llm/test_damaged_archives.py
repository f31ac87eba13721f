"""Written archives lose only the records that are damaged."""

import gzip

import pytest

from feedmart.llm import warc


@pytest.mark.parametrize("part", [0, 0.25])
def test_one_damaged_byte_costs_one_record(spark, tmp_path, part):
    # Pages made up for the test, one byte of the archive is corrupted on purpose.
    pages = [(i, f"http://a/{i}", f"<p>{i * 7919}</p>" * 50) for i in range(200)]
    path = tmp_path / "w"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(path))
    archive, = path.glob("part-*")
    data = bytearray(archive.read_bytes())
    at = int(part * len(data))
    data[max(at, data.find(warc.GZIP_MAGIC, at) + 30) if at else 0] ^= 0xFF
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(data)
    found = warc.read_archives(spark, str(tmp_path / "damaged")).collect()
    assert len({r.record_id for r in found if r.record_id}) >= 199 and any(r.error for r in found)


@pytest.mark.parametrize("size", [5, 2**24])
def test_members_lack_a_zero_byte(size):
    assert gzip.decompress(warc.open_member(b"x" * size) + b"\0") == b"x" * size + b"\r\n\r\n"
