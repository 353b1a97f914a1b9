import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from rowferry.llm.jobs import archived_pages
from rowferry.llm.warc.pages import (
    archive_pages,
    build_page_index,
    read_warc,
    register_warc,
)
from rowferry.llm.warc.records import WarcError, serialize_record, read_records
from rowferry.llm.warc.source import COLUMNS, WarcReader
from tests.llm.corpus import LONG_TEXT, min_id
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id long, url string, html string, sha1 string, original int"


def make_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


# Synthetic crawl records that mimic the output of a third-party tool.
CRAWL_RECORDS = [
    make_warc_record("warcinfo", b"software: none"),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n",
        "warc-target-uri: http://a.example/",
        "Content-Type: application/http;\r\n msgtype=response",
        "WARC-IP-Address: 192.0.2.1",
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 404 No\r\n\r\n",
        "WARC-Target-URI: http://b.example/",
        "Content-Type: application/http",
    ),
    make_warc_record("resource", make_warc_record("response", b"nested")),
]


def read_partitions(path, schema=COLUMNS, filters=(), **options):
    """Return one list of rows for each planned input partition."""
    reader = WarcReader({"path": str(path), **options}, StructType.fromDDL(schema))
    assert not reader.pushFilters(list(filters))
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


def expected_index(pages, min_bytes=0):
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = min_id(
            other_id
            for other_id, other_html in pages
            if (other_html or "") == (html or "")
        )
        is_revisit = len(payload) >= min_bytes and page_id != original_id
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": original_id if is_revisit else None,
        }


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, scattered, min_bytes):
    texts = [
        None,
        "",
        "é😀\x00",
        "é😀\x00",
        LONG_TEXT,
        LONG_TEXT,
        "\r\n\r\nWARC/1.1\r\n",
        "abc",
        "abc",
    ]
    pages = [
        *zip(range(5, -9, -1), texts, strict=False),
        (2, "é😀\x00"),
        (3, "é😀\x00"),
        (None, "abc"),
        (None, "own"),
    ]
    urls = {5: None, 4: "http://a.example/x y\r\nInjected: 1"}
    rows = [
        (page_id, urls.get(page_id, "http://a.example/é"), html, "extra", 0)
        for page_id, html in pages
    ]
    archive_pages(create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_bytes)
    index_df = build_page_index(spark, str(tmp_path))
    assert_same_rows(
        collect_records(index_df.drop("url")), expected_index(pages, min_bytes)
    )
    expected_urls = {
        "about:blank",
        "http://a.example/x%20y%0D%0AInjected:%201",
        "http://a.example/é",
    }
    assert {row.url for row in index_df.select("url").collect()} == expected_urls
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("part-*")
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert build_page_index(spark, str(tmp_path / "none")).count() == 0


def test_job_indexes_every_page(spark):
    pages = [
        (page["page_id"], page["html"])
        for page in run_duckdb_query(get_sample_dir(), "FROM pages")
    ]
    assert_same_rows(
        collect_records(archived_pages(spark, get_sample_dir()).drop("url")),
        expected_index(pages),
    )


@pytest.mark.parametrize(
    "content",
    [
        b"".join(CRAWL_RECORDS),
        b"".join(map(gzip.compress, CRAWL_RECORDS)),
        gzip.compress(b"".join(CRAWL_RECORDS)),
    ],
    ids=["plain", "member per record", "one member"],
)
def test_reads_third_party_archives_and_detects_truncation(spark, tmp_path, content):
    (tmp_path / "crawl").write_bytes(content)
    (rows,) = read_partitions(
        tmp_path,
        "record_type string, ip_address string, payload binary, http_status int",
    )
    assert [tuple(row.values()) for row in rows] == [
        ("warcinfo", None, b"software: none", None),
        ("response", "192.0.2.1", b"abcde", 200),
        ("response", None, b"", 404),
        ("resource", None, make_warc_record("response", b"nested"), None),
    ]
    (tmp_path / "crawl").write_bytes(content[:-25])
    with pytest.raises(WarcError, match="crawl: .* cut off"):
        read_partitions(tmp_path, "record_type string")


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the end of the first payload.
    corrupt_record = bytearray(
        serialize_record([("WARC-Type", "resource")], LONG_TEXT.encode(), 6)
    )
    corrupt_record[-2000:] = bytes(2000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + serialize_record([("WARC-Type", "response")], b"wanted", 6)
    )
    assert (
        read_partitions(tmp_path, filters=[ds.EqualTo(("record_type",), "response")])[
            0
        ][0]["payload"]
        == b"wanted"
    )
    assert len(read_partitions(tmp_path, "record_type string")[0]) == 2
    with pytest.raises(WarcError):
        read_partitions(tmp_path)


def test_zero_size_gzip_member_raises_instead_of_looping():
    # Deliberately zero the size field of the second gzip member.
    member = serialize_record([("WARC-Type", "resource")], b"block", 6)
    content = member + member[:16] + bytes(4) + member[20:]
    records = read_records(io.BytesIO(content), 0, len(content))
    assert [next(records).offset, next(records).offset] == [0, len(member)]
    with pytest.raises(WarcError, match="impossible size"):
        next(records)


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"1\r\na\r\n0\r\nExpires: never\r\n\r\n", b"a"),
        (b"0\nresults were found", b"0\nresults were found"),
        (b"a\nlist of short lines\n0\n", b"a\nlist of short lines\n0\n"),
    ],
)
def test_preserves_body_that_only_looks_chunked(body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    content = make_warc_record("response", block, "Content-Type: application/http")
    assert [
        record.payload for record in read_records(io.BytesIO(content), 0, len(content))
    ] == [payload]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    unfiltered_df = read_warc(spark, str(tmp_path)).select(
        "offset", "record_type", "target_uri", "http_status"
    )
    for condition in [
        "record_type IN ('response', 'resource') AND NOT target_uri <=> 'http://a.example/'",
        "target_uri NOT LIKE '%b.example%' AND http_status < 300",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), where=condition).select(
            unfiltered_df.columns
        )
        assert (
            collect_sorted_tuples(pushdown_df)
            == collect_sorted_tuples(unfiltered_df.where(condition))
            != []
        )
        assert "Filter (" not in get_executed_plan(pushdown_df)
    assert unfiltered_df.count() == len(CRAWL_RECORDS)


def test_splits_large_files_and_packs_small_files(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(100_000) for seed in range(70)]
    records_df = create_df(
        spark,
        [({"WARC-Type": "resource"}, block) for block in blocks],
        "headers map<string, string>, block binary",
    )
    register_warc(spark)
    records_df.coalesce(1).write.format("warc").mode("append").option(
        "file_bytes", 4_000_000
    ).save(str(tmp_path))
    assert (
        len(list(tmp_path.glob("part-*"))) == 2 and len(read_partitions(tmp_path)) == 1
    )
    partitions = read_partitions(tmp_path, split_bytes=700_000)
    assert sum(map(bool, partitions)) > 5 and sorted(
        row["payload"] for partition in partitions for row in partition
    ) == sorted(blocks)
