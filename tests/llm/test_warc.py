import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import warc

SAME, OTHER = "same page " * 20, "é" * 50


def pages():
    """Made-up pages: copies, short copies, nulls, records within a page, line breaks of all kinds, repeated rows."""
    texts = [SAME, None, "", "short", "short", SAME, OTHER, OTHER, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3,
             "a\nb\rc\r\n\r\n", "\r\n", "long " * 300_000, SAME, "end\n", "\u0000 漢字 😀"]
    rows = [(i, f"http://example.com/{i}", t) for i, t in enumerate(texts, 20)]
    return [*rows, rows[-1], (5, "http://example.com/a b\r\nX: y", SAME), (6, None, "no address"), (None, None, SAME), (5, "x", SAME)]


def expected(rows):
    out = []
    for i, _, text in rows:
        payload = (text or "").encode()
        first = min(j for j, _, t in rows if j is not None and t == text) if len(payload) >= 100 else i
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), *(("response", None) if i == first else ("revisit", first))))
    return sorted(map(str, out))


def written(spark, folder, rows, parts=3):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(df.withColumn("digest", F.lit(1)).withColumn("id", F.lit(2)).repartition(parts), f"{folder}/plain")
    return warc.normalise(spark, f"{folder}/plain", str(folder))


def test_records_are_read_back(spark, tmp_path):
    index = written(spark, tmp_path, pages())
    records = warc.read_records(index.repartition(4), str(tmp_path))
    found = [(r.page, r.payload_bytes, r.payload_digest.removeprefix("sha256:"), r.record_type, r.other)
             for r in records.select("*", warc.page_number("record_id").alias("page"), warc.page_number("refers_to").alias("other")).collect()]
    assert sorted(map(str, found)) == expected(pages())
    by_id = {i: t for i, _, t in pages()}
    for r in records.where("record_type = 'response'").select("*", warc.page_number("record_id").alias("page")).collect():
        assert r.payload == (by_id[r.page] or "").encode()


def test_every_record_is_a_member_at_its_offset(spark, tmp_path):
    index = written(spark, tmp_path, pages(), parts=2).orderBy("archive", "offset").collect()
    plain = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.glob("plain/*.gz"))
    archives = {p.name: p.read_bytes() for p in (tmp_path / "archives").iterdir()}
    members = [gzip.decompress(archives[r.archive][r.offset:r.offset + r.length]) for r in index]
    assert sorted(map(len, archives.values())) == sorted(
        sum(r.length for r in index if r.archive == name) for name in archives)
    assert len(b"".join(members)) == len(plain) and all(m in plain for m in members)
    assert all(re.match(rb"WARC/1.1\r\nWARC-Type: re", m) and m.endswith(b"\r\n\r\n") for m in members)
    # The new archives can be normalised as well.
    again = warc.normalise(spark, f"{tmp_path}/archives", f"{tmp_path}/again")
    assert again.count() == len(pages())


def test_several_archives_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    index = written(spark, tmp_path, pages(), parts=1)
    assert index.select("archive").distinct().count() > 3
    assert warc.read_records(index, str(tmp_path)).count() == len(pages())


def test_nothing_and_damage(spark, tmp_path):
    assert written(spark, tmp_path / "none", []).count() == 0
    (tmp_path / "cut").mkdir()
    for name, content in (("cut", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"), ("text", b"Some other text\r\n\r\n")):
        (tmp_path / "cut" / f"{name}.warc.gz").write_bytes(gzip.compress(content))
        with pytest.raises(Exception, match="record"):
            warc.normalise(spark, f"{tmp_path}/cut/{name}.warc.gz", f"{tmp_path}/{name}")


def test_all_pages(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html").collect()]
        assert sorted(str(tuple(r)) for r in warc.archived_pages(spark, f"{data_root}/{folder}").collect()) == expected(rows)
