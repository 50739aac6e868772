import gzip
import hashlib
import io

from rosterlink.llm import warc

LONG = "long page é " * 20
# Made up: a payload that looks like the start of another record.
TRICKY = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc" + "y" * 100
PAGES = [(5, "http://a/5", LONG), (3, "http://a/3\r\nX: y", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short"),
         (4, "u", None), (6, "u", ""), (7, "u", TRICKY), (8, "u", "z" * 300_000), (3, "again", LONG), (None, "n", LONG)]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/w", "page_id")
    archived = warc.read_archives(spark, f"{scratch}/w")
    for row in archived.collect():
        if row.record_type == "response":
            assert row.stated_digest == f"sha256:{row.payload_digest}"
    got = warc.resolve_revisits(archived).collect()
    assert len(got) == len(PAGES)
    for row in got:
        texts = {(h or "").encode() for i, _, h in PAGES if str(i) == str(row.key)}
        assert (row.payload_bytes, row.payload_digest) in {(len(t), hashlib.sha256(t).hexdigest()) for t in texts}
    copies = [r for r in got if r.payload_bytes == len(LONG.encode())]
    assert [r.key for r in copies if r.record_type == "response"] == ["3"]
    assert {r.refers_to for r in copies if r.record_type == "revisit"} == {"3"}
    assert all(r.record_type == "response" and r.refers_to is None for r in got if r not in copies)


def test_records_in_members_of_their_own():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    archive = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record) * 2))
    assert [p for _, p in warc.records(archive)] == [b"hello", b"hello"]


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w", "page_id")
    assert warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/w")).count() == 0
