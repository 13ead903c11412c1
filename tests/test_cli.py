"""End-to-end CLI tests, from ingesting a downloaded archive to querying the mart."""

from __future__ import annotations

import pytest

from shelfledger import cli
from tests.builders import listing, price, build_snapshot_zip, write_tables
from tests.support import column


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_ingest_build_check_and_query_end_to_end(spark, run, tmp_path):
    downloads, warehouse, output_dir = (
        tmp_path / name for name in ("downloads", "house", "result")
    )
    downloads.mkdir()
    (downloads / "latest.zip").write_bytes(
        build_snapshot_zip("1,Shop\n", "1,2024-05-01,$2.50\n")
    )
    retailers_path = f"{write_tables(tmp_path / 'tables')}/known_retailers.parquet"

    assert run("ingest", warehouse, downloads) == 0
    assert run("build", warehouse) == 0
    assert run("check", warehouse, retailers_path) == 0
    assert (
        run("sql", warehouse, "SELECT * FROM mart_price_trends", "--output", output_dir)
        == 0
    )
    assert column(spark.read.parquet(str(output_dir)), "median_price") == [2.5]

    assert run("build", warehouse, "--models", "dim_date", "--as-of", "2024-04-30") == 0
    assert run("check", warehouse, retailers_path) == 1


def test_loads_archive_incrementally_and_lists_superseded_product_dir(
    run, tmp_path, capsys
):
    archive = tmp_path / "snapshot.zip"
    warehouse = tmp_path / "house"
    for prices in ("1,2024-05-01,2.50\n", "1,2024-05-01,2.50\n1,2024-05-02,2.60\n"):
        archive.write_bytes(build_snapshot_zip("1,Shop\n", prices))
        assert run("load", warehouse, archive, "--incremental") == 0
    assert run("sql", warehouse, "SELECT 'rows: ' || count(*) FROM raw_price") == 0
    assert "rows: 2" in capsys.readouterr().out
    assert run("unused", warehouse) == 0
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert "/raw_product/" in superseded_dir

    archive.write_bytes(b"no zip file")
    assert run("load", warehouse, archive) == 2


def test_load_requires_source_id_to_share_target_with_ingest(run, tmp_path, capsys):
    downloads = tmp_path / "downloads"
    warehouse = tmp_path / "house"
    downloads.mkdir()
    (downloads / "latest.zip").write_bytes(
        build_snapshot_zip("1,Shop\n", "1,2024-05-01,2.50\n")
    )
    data_dir = write_tables(
        tmp_path / "tables",
        raw_product=[listing("2")],
        raw_price=[price("2", "2024-05-01")],
    )
    assert run("ingest", warehouse, downloads) == 0
    assert run("load", warehouse, data_dir, "--incremental") == 2
    assert run("load", warehouse, data_dir, "--source-id", 7) == 0
    assert run("sql", warehouse, "SELECT 'rows: ' || count(*) FROM raw_price") == 0
    assert "rows: 2" in capsys.readouterr().out


def test_query_writes_tables_to_specified_target(run, awkward_dir, target):
    assert run("query", "daily_prices", awkward_dir, "--target", target.root) == 0
    assert target.latest().tables == ["daily_prices"]
    with pytest.raises(SystemExit, match="stores no tables"):
        run("query", "barcode_audit", awkward_dir, "--target", target.root)


def test_load_fails_on_rejected_snapshot(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        raw_product=[listing("1")],
        raw_price=[price("2", "2024-05-01")],
    )
    assert run("load", tmp_path / "house", data_dir) == 1


def test_build_before_load_reports_missing_table(run, tmp_path, caplog):
    assert run("build", tmp_path) == 2
    assert "has no table raw_product" in caplog.text


def test_named_query_prints_results(run, awkward_dir, capsys):
    assert run("query", "barcode_audit", awkward_dir) == 0
    assert "bad_check_digit" in capsys.readouterr().out
