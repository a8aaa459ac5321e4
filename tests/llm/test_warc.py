"""Archives round-trip, revisits refer to the first equal page, and the index finds URLs."""

import glob

from cartwheel.llm import warc


def test_round_trip_and_search(spark):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(5, "https://www.example.com:80/a?b#c", long), (3, "http://example.com/x", long), (9, None, long), (1, "http://b.example.org", "short"),
             (2, "http://b.example.org", "short"), (4, "http://e.example.org/ \n", None), (6, "u", ""), (None, "v", long), (7, "w", "\n"), (7, "w", "\n")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    index = warc.write_index(spark, warc.write_archives(frame))
    records = warc.read_records(warc.find_captures(index)).collect()
    assert len(records) == len(pages)
    by_id = {r.page_id: r for r in records}
    assert {i for i, r in by_id.items() if r.record_type == "revisit"} == {"5", "9", None}
    assert all(by_id[i].refers_to_id == by_id["3"].record_id for i in ("5", "9", None))
    for page_id, _, html in pages:
        record = by_id[None if page_id is None else str(page_id)]
        if record.record_type == "response":
            assert bytes(record.payload).decode() == (html or "")
    found = warc.read_records(warc.find_captures(index, ["https://b.example.org/", "http://none.example.com"])).collect()
    assert {r.page_id for r in found} == {"1", "2"}
    assert warc.url_key("https://me@Blog.Example.com/Path?q#f") == "com,example,blog)/Path?q"


def test_empty_table(spark):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.find_captures(warc.write_index(spark, warc.write_archives(frame))).count() == 0


def test_pages_are_written_in_shares_that_keep_equal_payloads_together(spark):
    frame = spark.createDataFrame([(i, "u", str(i % 40) * 100) for i in range(80)], "page_id long, url string, html string")
    folder = warc.write_archives(frame)
    # A part file is named after its number and the write that made it.
    writes = {path.split("/part-")[1][6:42] for path in glob.glob(folder.removeprefix("file:") + "/part-*")}
    assert len(writes) == warc.SHARES > 1
    records = warc.read_records(warc.find_captures(warc.write_index(spark, folder))).collect()
    assert {int(r.page_id) for r in records if r.record_type == "response"} == set(range(40))
    assert len(records) == 80
