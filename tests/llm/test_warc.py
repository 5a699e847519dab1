"""Archives written and read back. The pages, and the damage done to files, are made up for the tests."""

import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict

import pytest

from blotter.llm.warc import (
    find_archives,
    sort_chunks_by_record,
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from blotter.llm.warc_format import (
    HEADER_FIELDS,
    CorruptArchiveError,
    read_chunks,
    write_record,
)
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns

RECORD = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "page_id bigint, url string, html string"),
        "digest",
        "data",
        "date",
    )


def hash_html(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


def test_payloads_come_back_in_chunks_with_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "é" * 5_000,
        "z" * 9_999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    rows = [
        (n, "http://a.example/\r\nWARC-Type: x" if n else None, html)
        for n, html in enumerate(texts)
    ]
    files = write_archives(
        build_page_chunks(pages(spark, rows), chunk_bytes=9_999),
        str(tmp_path),
        file_bytes=500,
    )
    payloads, urls = defaultdict(bytes), set()
    for chunk in read_archives(files, chunk_bytes=50_000).collect():
        payloads[chunk.page_id] += chunk.data
        urls.add(chunk.url)
        assert (
            len(chunk.data) <= 50_000
            and chunk.running_digest
            == hashlib.sha256(payloads[chunk.page_id]).hexdigest()
        )
    assert payloads == {
        number: (html or "").encode() for number, html in enumerate(texts)
    }
    assert urls == {"about:blank", "http://a.example/%0D%0AWARC-Type: x"}
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.warc.gz")
    )


def test_repeated_payloads_of_100_bytes_are_revisits(spark, tmp_path, either_plans):
    large, small = "é" * 50, "s" * 99
    originals = {
        (5, large): None,
        (None, large): 5,
        (1, small): None,
        (2, small): None,
        (3, None): None,
    }
    originals |= {(number, large): 5 for number in range(6, 60)}
    listed = [*originals, (5, large), (6, large)]
    chunks = build_page_chunks(
        pages(spark, [(number, "http://a.example", html) for number, html in listed])
    )
    index = build_record_index(read_archives(write_archives(chunks, str(tmp_path))))
    assert_rows_equal(
        index.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                number,
                len((html or "").encode()),
                hash_html(html),
                "revisit" if first else "response",
                first,
            )
            for number, html in listed
            for first in [originals[number, html]]
        ],
    )


def test_shuffled_chunks_of_other_archives_can_be_repacked(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(RECORD * 2)
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(RECORD))
    chunks = read_archives(
        find_archives(spark, f"{tmp_path}/*.warc*"), chunk_bytes=2
    ).repartition(5)
    files = write_archives(sort_chunks_by_record(chunks), str(tmp_path / "repacked"))
    assert_rows_equal(
        read_archives(files).selectExpr("record_id", "string(data)"),
        [("<urn:x>", "hello")] * 3,
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(tmp_path))
    with pytest.raises(Exception, match="missing or out of order"):
        write_archives(
            sort_chunks_by_record(chunks).filter("chunk_no != 1"),
            str(tmp_path / "gaps"),
        )


def test_a_huge_record_passes_through_little_memory(tmp_path):
    record = {
        **dict.fromkeys([*HEADER_FIELDS, "http_head"]),
        "payload_bytes": 1_000 << 16,
        "data": bytes(1 << 16),
    }
    rows = (
        {**record, "chunk_no": number, "is_last": number == 999}
        for number in range(1_000)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        write_record(stream, next(rows), rows, 1)
    with open(tmp_path / "huge.warc.gz", "rb") as stream:
        size = sum(len(chunk["data"]) for chunk in read_chunks(stream, 1 << 16))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 1_000 << 16 and peak < 4 << 20


@pytest.mark.parametrize(
    "damaged",
    [
        RECORD[:-7],
        RECORD[:30],
        RECORD.replace(b": 5", b": 4"),
        RECORD + b"garbage",
        RECORD.replace(
            b"Content-", b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nContent-"
        ),
    ],
)
def test_damage_is_noticed(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 100))


def test_a_cut_off_file_is_named(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(RECORD)[:-12])
    with pytest.raises(Exception, match=r"cut\.warc\.gz is damaged"):
        read_archives(find_archives(spark, str(tmp_path))).collect()


def test_an_empty_table(spark, tmp_path):
    assert (
        build_record_index(
            read_archives(
                write_archives(build_page_chunks(pages(spark, [])), str(tmp_path))
            )
        ).collect()
        == []
    )
