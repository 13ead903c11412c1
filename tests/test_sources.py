"""Tests for reading archives and uploads. All corrupt files here are synthetic."""

from __future__ import annotations

import io
import random
import re
import zipfile

import pytest

from shelfledger.operators.rows import create_report_df
from shelfledger.sources import archives, queries, unzip, uploads
from shelfledger.sources.csv_text import PUBLISHER_CSV
from shelfledger.sources.inputs import MissingColumnsError, RawSnapshot
from tests.builders import (
    PRICE_HEADER,
    make_fetch_row,
    create_input_df,
    snapshot,
    build_snapshot_zip,
    write_tables,
    build_zip,
)
from tests.plain_csv import read_archive, read_upload
from tests.support import assert_same_rows, column, get_query_plan, run_sql

_CSV_FRAGMENTS = [
    *'a é\\\t\r"',
    "NA",
    "NULL",
    '""',
    '"x,\r\ny"',
    *",,,,,,",
    "\n",
    "\r\n",
]


def _generate_random_csv(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(_CSV_FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.fixture(scope="module")
def noisy_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    return write_tables(
        tmp_path_factory.mktemp("noisy"),
        source_archives=[
            make_fetch_row(
                archive_id,
                build_snapshot_zip(
                    _generate_random_csv(rng, 30), _generate_random_csv(rng, 20)
                ),
            )
            for archive_id in range(400)
        ],
        staged_files=[
            (file_id, "upload.csv", _generate_random_csv(rng, 200))
            for file_id in range(400)
        ],
    )


@pytest.fixture(params=["medium_dir", "noisy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_archive_parsing_matches_reference_parser(spark, data_dir):
    _, contents = run_sql(data_dir, "SELECT archive_id, content FROM source_archives")
    reference = {archive_id: read_archive(content) for archive_id, content in contents}
    assert_same_rows(
        queries.validate_archives(spark, data_dir).select("archive_id", "status"),
        [(archive_id, parsed[0]) for archive_id, parsed in reference.items()],
    )
    for member_index, query in enumerate(
        (queries.read_product_csv, queries.read_price_csv), 1
    ):
        rows = [
            (archive_id, *row)
            for archive_id, parsed in reference.items()
            for row in parsed[member_index]
        ]
        assert len(rows) > 100
        assert_same_rows(query(spark, data_dir), rows)


def test_upload_parsing_matches_reference_parser(spark, data_dir, target):
    _, contents = run_sql(data_dir, "SELECT file_id, content FROM staged_files")
    reference = {file_id: read_upload(content) for file_id, content in contents}
    assert_same_rows(
        queries.load_staged_csv(spark, data_dir, target.root),
        [(file_id, *row) for file_id, (rows, _) in reference.items() for row in rows],
    )
    assert_same_rows(
        target.read(uploads.REJECTED_TABLE).groupBy("file_id").count(),
        [
            (file_id, rejected_count)
            for file_id, (_, rejected_count) in reference.items()
            if rejected_count
        ],
    )


def test_validate_reports_status_for_each_archive_error(spark):
    uncompressed_zip = build_zip(
        {"product.csv": "id\n1\n", "raw.csv": "other\nmarker\n"}, zipfile.ZIP_STORED
    )
    cases = [
        ("no_content", None),
        ("corrupt", b""),
        ("corrupt", uncompressed_zip[:-30]),
        ("corrupt", uncompressed_zip.replace(b"marker", b"marke\xff")),
        ("no_member", build_zip({"product.csv": "id\n", "raw.txt": ""})),
        ("bad_csv", build_zip({"product.csv": b"id\n\xe9\n", "raw.csv": "other\n"})),
        ("bad_csv", build_zip({"product.csv": "\n\n", "raw.csv": "other\n"})),
        ("bad_csv", build_snapshot_zip(prices='1,"never closed\n')),
        ("bad_csv", build_snapshot_zip(prices="1,2,3,4,5,6,7\n")),
        ("ok", build_zip({"Raw/PRODUCTS.CSV": "id", "product.csv": b"\xff"})),
    ]
    rows = [
        make_fetch_row(archive_id, content)
        for archive_id, (_, content) in enumerate(cases)
    ]
    results = (
        archives.validate(create_input_df(spark, "source_archives", rows))
        .orderBy("archive_id")
        .collect()
    )
    assert [row.status for row in results] == [status for status, _ in cases]
    assert "product.csv, raw.txt" in results[4].detail
    assert results[-1][1:5] == ("Raw/PRODUCTS.CSV", "Raw/PRODUCTS.CSV", "ok", None)


def test_columns_are_mapped_by_header_name(spark):
    text = (
        '\N{BYTE ORDER MARK}Units, ID , extra,"vendor",id\r\n'
        'NA, 1,x, " a ""b""",9\r\n'
        "\r\n"
        '"two\nlines" ,2'
    )
    rows = [
        make_fetch_row(1, build_zip({"product.csv": text, "raw.csv": PRICE_HEADER}))
    ]
    products_df = archives.read_loadable(
        create_input_df(spark, "source_archives", rows), "product"
    )
    assert_same_rows(
        products_df.select("id", "vendor", "units", "sku"),
        [("1", ' a "b"', None, None), ("2", None, "two\nlines ", None)],
    )


@pytest.mark.parametrize("block_chars", [1, 50])
def test_archive_member_is_split_only_at_record_boundaries(spark, block_chars):
    notes = [f'line\r\n{i}, "quoted"' + "x" * i for i in range(80)]
    text = "".join('1,,,,,"{}"\r\n'.format(note.replace('"', '""')) for note in notes)
    archives_df = create_input_df(
        spark, "source_archives", [make_fetch_row(1, build_snapshot_zip(prices=text))]
    )
    blocks_df = archives.unpack_archives(archives_df, block_chars)
    assert blocks_df.count() > 40
    prices_df = archives.read_member(
        blocks_df, "price", archives_df.select("archive_id")
    )
    assert column(prices_df, "other") == sorted(notes)


def test_large_upload_is_split_without_losing_records(spark):
    lines = [f'{i},,,,,"a\nb"' for i in range(2500)]
    large_record = '0,,,,,"' + 'say ""hi"", ' * 50_000 + '"'
    text = "\n".join(["header", *lines, large_record])
    records_df = uploads.split_records(
        create_input_df(spark, "staged_files", [(1, "big.csv", text)])
    )
    assert_same_rows(records_df.drop("file_id"), enumerate([*lines, large_record], 1))


def test_header_drift_compares_with_last_loadable_file(spark):
    def build_zip_with_header(header):
        return build_zip({"product.csv": "id\n", "raw.csv": header})

    rows = [
        make_fetch_row(4, build_zip_with_header(PRICE_HEADER), day=1),
        make_fetch_row(3, None, day=2),
        make_fetch_row(
            2, build_zip_with_header(PRICE_HEADER.upper().replace(",", " , ")), day=3
        ),
        make_fetch_row(
            1, build_zip_with_header(PRICE_HEADER.replace("other", "z,a,z")), day=4
        ),
        make_fetch_row(0, build_zip_with_header("nowtime," + PRICE_HEADER), source=2),
    ]
    archives_df = create_input_df(spark, "source_archives", rows)
    drift_df = archives.detect_header_drift(
        archives_df, archives.validate(archives_df)
    ).filter("member = 'price'")
    assert_same_rows(
        drift_df.select("archive_id", "missing_columns", "extra_columns", "changed"),
        [(4, [], [], False), (2, [], [], False), (1, ["OTHER"], ["A", "Z"], True)]
        + [(0, [], [], False)],
    )


def test_listed_archives_are_read_by_path_and_etag_changes_on_overwrite(
    spark, tmp_path
):
    path = tmp_path / "north shore" / "Snapshot 100%.ZIP"
    path.parent.mkdir()
    path.write_bytes(build_snapshot_zip(products="1,shop\n"))
    archives_df = archives.list_archives(spark, str(tmp_path))
    original = archives_df.first()
    assert column(archives.read_loadable(archives_df, "product"), "vendor") == ["shop"]

    path.write_bytes(build_snapshot_zip(products="1,another shop\n"))
    updated = archives.list_archives(spark, str(tmp_path)).first()
    assert updated.source_id == original.source_id
    assert updated.etag != original.etag


def test_archive_paths_are_repartitioned_and_failures_are_isolated(spark, tmp_path):
    corrupt_zip = bytearray(
        build_zip({"product.csv": "id\n" * 99, "raw.csv": "x\n"}, zipfile.ZIP_BZIP2)
    )
    corrupt_zip[60] ^= 0xFF
    contents = {
        0: corrupt_zip,
        1: b"",
        **dict.fromkeys(range(3, 40), build_snapshot_zip()),
    }
    for archive_id, content in contents.items():
        (tmp_path / f"{archive_id}.zip").write_bytes(content)
    rows = [
        (archive_id, f"file://{tmp_path}/{archive_id}.zip") for archive_id in range(40)
    ]
    archives_df = create_report_df(
        spark, rows, "archive_id long, path string"
    ).coalesce(1)
    assert_same_rows(
        archives.validate(archives_df).select("archive_id", "status"),
        enumerate(["corrupt", "corrupt", "no_content"] + ["ok"] * 37),
    )
    assert re.search(
        r"MapInArrow \(\d+\)\s+\+- Exchange",
        get_query_plan(archives.unpack_archives(archives_df)),
    )


def test_record_over_256_mib_stays_in_one_block():
    record = "x" * (2**28 + 2**20) + "\n"
    pattern = PUBLISHER_CSV.record_pattern
    blocks = unzip._split_into_blocks(io.StringIO(record), pattern, 2**28 + 1)
    assert max(map(len, blocks)) == len(record)


def test_error_lists_missing_raw_columns(spark):
    products_df, prices_df = snapshot(spark)
    with pytest.raises(
        MissingColumnsError, match="price table has no column nowtime, other"
    ):
        RawSnapshot(products_df, prices_df.drop("nowtime", "other")).checked()
