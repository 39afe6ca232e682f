import base64
import hashlib
import io

import pyarrow as pa
import zstandard

from circlestat.llm.warc_bundles import (
    BundleReader, BundleWriter, archive_round_trip, read_archives, write_archives,
)
from circlestat.session import fresh_work_dir


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string")


ROWS = [(3, "http://a/\r\nX: y", "<p>é\r\n\r\n</p>", ""), (1, None, "<p>é\r\n\r\n</p>", ""),
        (2, "http://b", "other", ""), (4, "http://c", None, ""), (5, "http://d", "", ""),
        (1, None, "<p>é\r\n\r\n</p>", ""), (None, "", "other", ""), (7, "", "long " * 900_000, "")]


def test_round_trip(spark):
    got = sorted(map(tuple, archive_round_trip(pages(spark, ROWS)).collect()), key=str)

    def of(i, text, kind, to):
        raw = (text or "").encode()
        return i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), kind, to

    assert got == sorted([
        of(3, ROWS[0][2], "revisit", 1), of(1, ROWS[0][2], "response", None),
        of(1, ROWS[0][2], "response", None), of(2, "other", "response", None),
        of(None, "other", "revisit", 2), of(4, "", "response", None), of(5, "", "revisit", 4),
        of(7, ROWS[7][2], "response", None)], key=str)
    assert archive_round_trip(pages(spark, [])).collect() == []


def test_small_payloads_stay_whole_and_payloads_are_exact(spark):
    folder = fresh_work_dir(spark, "archives-test")
    index = write_archives(pages(spark, ROWS), folder, min_bytes=6)
    got = read_archives(index, folder).collect()
    kept = {(r.record_id, bytes(r.payload).decode()) for r in got if r.record_type == "response"}
    assert kept == {(i, t or "") for i, _, t, _ in ROWS if i != 3}


def test_bundle_is_plain_zstandard_with_a_seek_table():
    out = io.BytesIO()
    close, out.close = out.close, lambda: None
    writer = BundleWriter(out, frame_bytes=100)
    records = [bytes([i]) * (i * 7) for i in range(1, 40)]
    places = [writer.add(r) for r in records]
    writer.close()
    raw = out.getvalue()
    reader = BundleReader(pa.BufferReader(raw))
    assert [reader.frame(f)[at:at + n] for f, at, n in places] == records
    plain = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
    assert plain == b"".join(records)
    close()
