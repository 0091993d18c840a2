"""Tests for WARC I/O against a sequential reference parser. All pages, fake records and corruption are synthetic."""

import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.llm import queries, queries_sql, warc
from curbline.session import session_settings
from tests.llm.support import (
    collect_multiset,
    write_data_folder,
    get_executed_plan,
    generate_prose,
    shuffle_reads,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, stopping_before_rename_to


def record(block, claimed=None, version="1.0", name="Content-Length"):
    header = f"WARC/{version}\r\nWARC-Type: resource\r\n{name}: {len(block) if claimed is None else claimed}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def parse_records_sequentially(archive):
    """Yield (offset, header fields, block) for each record, advancing by Content-Length from the first byte."""
    offset = 0
    while offset < len(archive):
        start = archive.index(b"\r\n\r\n", offset) + 4
        version, *lines = archive[offset : start - 4].decode().split("\r\n")
        fields = {
            name.lower(): value
            for name, value in (line.split(": ", 1) for line in lines)
        }
        end = start + int(fields["content-length"])
        assert (
            version in ("WARC/1.0", "WARC/1.1")
            and archive[end : end + 4] == b"\r\n\r\n"
        )
        yield offset, fields, archive[start:end]
        offset = end + 4


def make_adversarial_archive(seed, n_records=40):
    """Build an archive whose blocks embed archives, copies of real records, or fakes ending at a real boundary."""
    rng = random.Random(seed)
    plain_record = record(b"plain")
    block_factories = (
        lambda: b"plain",
        lambda: b"",
        lambda: rng.randbytes(rng.randrange(900)),
        lambda: plain_record * rng.randrange(1, 30),
        lambda: b"\n" + record(record(plain_record * 2) + plain_record),
        lambda: b"x\r\n\r\n" + record(b"forged")[:-4],
        lambda: b"\nWARC/1.\nWARC/1.0\r\n\r\n\r\n\nWARC/\nWARC/1."
        * rng.randrange(1, 4),
        lambda: b"\n" + record(b"", claimed=rng.choice([10**30, 7, -1, 300])),
    )
    header_variants = (("1.0", "Content-Length"), ("1.1", "content-LENGTH"))
    return b"".join(
        record(rng.choice(block_factories)(), None, *rng.choice(header_variants))
        for _ in range(n_records)
    )


def make_pages_df(spark, rows, html_type=pa.string()):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": html_type}
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    return with_clashing_columns(spark, columns).withColumns(
        dict.fromkeys(["digest", "payload", "first"], F.lit(1))
    )


EDGE_CASE_PAGES = [
    (1, "http://example.com/a b\r\nContent-Length: 1", None),
    (2, None, ""),
    (3, "", "é" * 49 + "x"),
    (4, "http://example.com/WARC/1.1", "é" * 49 + "x"),
    (6, "http://example.com/6", "é" * 50),
    (5, "http://example.com/5", "é" * 50),
    (None, None, "é" * 50),
    (7, "http://example.com/7", generate_prose(7)),
    (7, "http://example.com/7", generate_prose(7)),
    (7, "http://example.com/7", generate_prose(7)),
    (7, "http://example.com/7", generate_prose(8)),
    (8, "http://example.com/8", generate_prose(7)),
    (None, "http://example.com/nameless", generate_prose(9)),
    (None, "http://example.com/nameless", generate_prose(9)),
    (-9, "http://example.com/quote", record(b"inner").decode() * 3),
    (2**62, "http://example.com/long", generate_prose(10, 300_000)),
]


@pytest.mark.parametrize("split_bytes", [211, 1500, 2**27])
def test_reads_only_top_level_records_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    archives = {
        f"{seed}.warc": make_adversarial_archive(seed + split_bytes, 25 * seed)
        for seed in range(3)
    }
    for name, archive in archives.items():
        (tmp_path / name).write_bytes(archive)
    expected = [
        (name, offset, block)
        for name in archives
        for offset, _, block in parse_records_sequentially(archives[name])
    ]
    name = F.substring_index("file", "/", -1)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        boundaries_df = warc.find_record_boundaries(spark, str(tmp_path))
        assert collect_multiset(
            warc.read(spark, str(tmp_path)), name, "payload"
        ) == Counter(row[::2] for row in expected)
    assert collect_multiset(
        boundaries_df.filter("verdict = 'record'"), name, "offset"
    ) == Counter(row[:2] for row in expected)
    n_candidates = sum(
        archive.count(b"\nWARC/1.") + bool(archive) for archive in archives.values()
    )
    assert collect_multiset(boundaries_df, "verdict") == {
        ("record",): len(expected),
        ("quoted",): n_candidates - len(expected),
    }


def test_input_split_can_start_at_any_byte_of_separator(spark, tmp_path):
    blocks = [bytes([65 + i]) * 43 for i in range(14)]
    (tmp_path / "even.warc").write_bytes(b"".join(map(record, blocks)))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(record(blocks[0])) + 1)}
    ):
        assert collect_multiset(warc.read(spark, str(tmp_path)), "payload") == {
            (block,): 1 for block in blocks
        }


def test_corrupt_record_raises_by_default_and_stop_mode_skips_rest_of_file(
    spark, tmp_path
):
    valid_record = record(b"good")
    corrupt_archives = {
        "cut_in_block": valid_record + record(valid_record * 3)[:-20],
        "cut_in_header": valid_record + valid_record[:20],
        "wrong_length": valid_record + record(b"short", claimed=3) + valid_record,
        "no_length": valid_record + record(b"", name="Length") + valid_record,
        "no_archive": b"junk\r\nContent-Length: 0\r\n\r\n\r\n\r\n" + valid_record,
    }
    for name, archive in corrupt_archives.items():
        (tmp_path / name).write_bytes(archive)
    with pytest.raises(
        warc.CorruptArchiveError,
        match=f"wrong_length has no whole record at byte {len(valid_record)}",
    ):
        warc.read(spark, str(tmp_path / "wrong_length"))
    recovered_df = warc.read(spark, str(tmp_path), on_damage="stop")
    expected = {(name, b"good"): 1 for name in corrupt_archives if name != "no_archive"}
    assert (
        collect_multiset(recovered_df, F.substring_index("file", "/", -1), "payload")
        == expected
    )


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_skip_mode_resumes_after_corruption_and_ignores_embedded_records(
    spark, tmp_path, split_bytes
):
    corrupt_segments = [
        b"no archive\n",
        record(b"too short", claimed=3),
        record(b"too long", claimed=10**6),
        record(b"", name="Length") + record(b"cut\nWARC/1.0\noff")[:-7],
        record(b"the end")[:-9],
    ]
    archive, expected = corrupt_segments[0], []
    for seed, corrupt_segment in enumerate(corrupt_segments[1:]):
        valid_segment = make_adversarial_archive(seed, 6)
        expected += [
            (len(archive) + offset, block)
            for offset, _, block in parse_records_sequentially(valid_segment)
        ]
        archive += valid_segment + corrupt_segment
    (tmp_path / "patched.warc").write_bytes(archive)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        boundaries_df = warc.find_record_boundaries(spark, str(tmp_path), resume=True)
        assert collect_multiset(
            warc.read(spark, str(tmp_path), on_damage="skip"), "payload"
        ) == Counter(row[1:] for row in expected)
    assert collect_multiset(
        boundaries_df.filter("verdict = 'record'"), "offset"
    ) == Counter(row[:1] for row in expected)
    assert boundaries_df.filter("verdict = 'damaged'").count() == 7


def test_valid_record_nested_in_corrupt_record_is_recovered(spark, tmp_path):
    (tmp_path / "nested.warc").write_bytes(
        record(record(b"inner"))[:-4] + record(b"next")
    )
    assert collect_multiset(
        warc.read(spark, str(tmp_path), on_damage="skip"), "payload"
    ) == {(b"inner",): 1, (b"next",): 1}
    with pytest.raises(ValueError, match="raise, stop, skip"):
        warc.read(spark, str(tmp_path), on_damage="ignore")


def test_reads_per_record_gzip_and_folded_headers(spark, tmp_path):
    folded_record = b"WARC/1.0\r\nWARC-Type:Resource\r\nWARC-Record-ID: one\r\n\ttwo\r\nContent-Length:  1 \r\n\r\nx\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [record(record(b"\xff")), folded_record]))
    )
    expected = {
        ("resource", None, record(b"\xff")): 1,
        ("resource", "one two", b"x"): 1,
    }
    assert (
        collect_multiset(
            warc.read(spark, str(tmp_path)), "record_type", "record_id", "payload"
        )
        == expected
    )


def test_payload_with_embedded_records_and_oversized_header_is_one_record(
    spark, tmp_path
):
    block = (
        record(b"again") * 3000
        + b"WARC/1.0\r\nContent-Length: 1"
        + b"\r\n 1" * 50_000
        + b"\r\n\r\n"
    )
    (tmp_path / "hostile.warc").write_bytes(record(block) + record(b"again"))
    assert collect_multiset(warc.read(spark, str(tmp_path)), "payload") == {
        (block,): 1,
        (b"again",): 1,
    }


def test_written_archives_conform_to_warc_spec(spark, tmp_path):
    captured_at = datetime(2020, 2, 29, 23, 59, 58, tzinfo=timezone.utc)
    warc.write(
        make_pages_df(spark, EDGE_CASE_PAGES),
        str(tmp_path / "out"),
        captured_at=captured_at,
    )
    records = [
        parsed[1:]
        for path in (tmp_path / "out").glob("part-*")
        for parsed in parse_records_sequentially(path.read_bytes())
    ]
    bodies = {
        fields["warc-record-id"]: block.split(b"\r\n\r\n", 1)[1]
        for fields, block in records
    }
    assert len(bodies) == len(EDGE_CASE_PAGES)
    page_counts = Counter()
    for fields, _ in records:
        is_revisit = "warc-refers-to" in fields
        payload = bodies[fields.get("warc-refers-to", fields["warc-record-id"])]
        assert (
            fields["warc-date"] == "2020-02-29T23:59:58Z"
            and " " not in fields["warc-target-uri"]
        )
        assert (
            fields["warc-payload-digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        assert (
            is_revisit
            == (fields["warc-type"] == "revisit")
            == ("warc-profile" in fields)
        )
        assert not (is_revisit and bodies[fields["warc-record-id"]])
        page_counts[fields.get("page-id", "None"), payload] += 1
    assert page_counts == Counter(
        (str(page_id), (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_binary_payloads_round_trip(spark, tmp_path, compression):
    rows = [
        (seed, f"http://example.com/{seed}", make_adversarial_archive(seed, 4))
        for seed in range(12)
    ]
    warc.write(
        make_pages_df(spark, rows, pa.binary()),
        str(tmp_path / "out"),
        compression=compression,
    )
    assert collect_multiset(
        warc.read(spark, str(tmp_path / "out")), "page_id", "url", "payload"
    ) == Counter(rows)


def iter_gzip_members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(compressed)
        assert decompressor.eof
        compressed = decompressor.unused_data


def test_writes_one_gzip_member_per_record_even_above_16_mib(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, (10, "http://example.com/huge", "x" * 2**24)]
    warc.write(make_pages_df(spark, rows), str(tmp_path / "out"), compression="gzip")
    archives = (tmp_path / "out").glob("part-*.warc.gz")
    members = [
        member for path in archives for member in iter_gzip_members(path.read_bytes())
    ]
    assert Counter(
        len(list(parse_records_sequentially(member))) for member in members
    ) == {1: len(rows), 0: 1}
    assert warc.read(spark, str(tmp_path / "out")).count() == len(rows)


def test_archive_directory_is_written_atomically(spark, tmp_path):
    output_dir = tmp_path / "crawl [1]"
    pages_df = make_pages_df(spark, EDGE_CASE_PAGES[:4])
    with stopping_before_rename_to(output_dir):
        warc.write(pages_df, str(output_dir))
    assert not list(tmp_path.iterdir())
    warc.write(pages_df, str(output_dir))
    assert {path.suffix for path in output_dir.glob("part-*")} == {".warc"}
    with pytest.raises(FileExistsError):
        warc.write(pages_df, str(output_dir))
    with pytest.raises(ValueError, match="none, gzip"):
        warc.write(pages_df, str(tmp_path / "other"), compression="snappy")


@pytest.mark.parametrize(
    "rows, compression", [(EDGE_CASE_PAGES, "none"), ([], "gzip")], ids=["odd", "empty"]
)
def test_resolve_revisits_restores_every_page(spark, tmp_path, rows, compression):
    warc.write(
        make_pages_df(spark, rows), str(tmp_path / "out"), compression=compression
    )
    resolved_df = warc.resolve_revisits(
        warc.read(spark, str(tmp_path / "out")).withColumn("share", F.lit("extra"))
    )
    expected = Counter(
        (page_id, 200, "text/html", (html or "").encode(), "extra")
        for page_id, _, html in rows
    )
    assert (
        collect_multiset(
            resolved_df, "page_id", "http_status", "media_type", "payload", "share"
        )
        == expected
    )


def test_third_party_revisits_resolve_by_digest_or_have_null_payload(spark, tmp_path):
    def make_capture(page_id, record_type, field, body=""):
        block = f"HTTP/1.0 404 Not Found\r\ncontent-type: Text/Plain ; charset=ascii\r\n\r\n{body}"
        fields = f"WARC-Type: {record_type}\r\nPage-ID: {page_id}\r\n{field}\r\nContent-Type: application/http"
        return f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    digest = "WARC-Payload-Digest: sha1:ABC"
    revisits = enumerate(
        [digest, "WARC-Refers-To: <urn:elsewhere>", "WARC-Profile: unknown"], 2
    )
    captures = [make_capture(1, "response", digest, "gone")] * 2 + [
        make_capture(i, "revisit", field) for i, field in revisits
    ]
    (tmp_path / "other.warc").write_bytes(b"".join([*captures, record(b"no page")]))
    resolved_df = warc.resolve_revisits(warc.read(spark, str(tmp_path)))
    assert collect_multiset(resolved_df, "page_id", "payload") == {
        (1, b"gone"): 2,
        (2, b"gone"): 1,
        (3, None): 1,
        (4, None): 1,
    }
    assert collect_multiset(resolved_df, "http_status", "media_type") == {
        (404, "text/plain"): 5
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql(spark, tmp_path, rows):
    data_dir = write_data_folder(tmp_path, pages=make_pages_df(spark, rows))
    assert assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries_sql.ARCHIVED_PAGES
    ) == len(rows)


def test_archived_pages_matches_sql_on_sample_data(spark, sample_dir):
    assert assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sample_dir,
        queries_sql.ARCHIVED_PAGES,
    )


def test_plain_records_are_read_without_a_shuffle(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(record(b"one") + record(b"two"))
    assert "Exchange" not in get_executed_plan(warc.read(spark, str(tmp_path)))


def test_skewed_revisits_are_split_across_tasks_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_BROADCAST_ROWS", 0)
    html = F.when(F.col("id") % 2 == 0, generate_prose(0)).otherwise(
        F.col("id").cast("string")
    )
    # A task reads every candidate record in its input split, so keep each archive well below the duplicate group size.
    ids_df = spark.range(6000, numPartitions=24)
    pages_df = ids_df.select(
        F.col("id").alias("page_id"), F.lit(None).alias("url"), html.alias("html")
    )
    with shuffle_reads(spark, tmp_path) as reads:
        warc.write(pages_df, str(tmp_path / "out"))
        records_df = warc.read(spark, str(tmp_path / "out"))
        inventory_counts = collect_multiset(
            warc.build_inventory(records_df), "record_type", "refers_to"
        )
        payload_counts = collect_multiset(
            warc.resolve_revisits(records_df, copies_per_share=100), "payload"
        )
    assert (
        inventory_counts == {("response", None): 3001, ("revisit", 0): 2999}
        and max(reads) < 2999
    )
    assert payload_counts[(generate_prose(0).encode(),)] == 3000
