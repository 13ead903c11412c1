"""Test data builders. All retailers, products and prices are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.inputs import PRICE_COLUMNS, PRODUCT_COLUMNS, RawSnapshot

PRODUCT_HEADER = ",".join(PRODUCT_COLUMNS) + "\n"
PRICE_HEADER = ",".join(PRICE_COLUMNS) + "\n"

_PRODUCT_FIELDS = [(name, pa.string()) for name in PRODUCT_COLUMNS]
_PRICE_FIELDS = [(name, pa.string()) for name in PRICE_COLUMNS]
_SCHEMAS = {
    "raw_product": _PRODUCT_FIELDS,
    "raw_price": _PRICE_FIELDS,
    "prior_product": _PRODUCT_FIELDS,
    "prior_price": _PRICE_FIELDS,
    "product_snapshots": [("snapshot_date", pa.date32()), *_PRODUCT_FIELDS],
    "price_feed": [("delivered_on", pa.date32()), *_PRICE_FIELDS],
    "source_archives": [
        ("archive_id", pa.int64()),
        ("source_id", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("etag", pa.string()),
        ("last_modified", pa.string()),
        ("content", pa.binary()),
    ],
    "staged_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("content", pa.string()),
    ],
    "known_retailers": [("vendor", pa.string()), ("display_name", pa.string())],
}


def listing(
    daily_id, vendor="shop", name=None, *, brand=None, units=None, sku=None, upc=None
):
    return daily_id, vendor, name, brand, units, sku, upc, None


def price(
    daily_id, scraped_at, current_price="1.00", old=None, *, per_unit=None, note=None
):
    return daily_id, scraped_at, current_price, old, per_unit, note


def make_fetch_row(
    archive_id, content, *, source=1, day=1, etag=None, last_modified=None
):
    return archive_id, source, datetime(2024, 3, day), etag, last_modified, content


def build_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_snapshot_zip(products: str = "", prices: str = "") -> bytes:
    """Build a valid snapshot ZIP archive from the given CSV records and the standard headers."""
    return build_zip(
        {"product.csv": PRODUCT_HEADER + products, "raw.csv": PRICE_HEADER + prices}
    )


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    arrow_table = _to_arrow_table(table, rows)
    ddl_fields = [
        f"{field.name} {_to_spark_type(field.type)}" for field in arrow_table.schema
    ]
    return spark.createDataFrame(arrow_table, ", ".join(ddl_fields))


def snapshot(
    spark: SparkSession, products: Iterable = (), prices: Iterable = ()
) -> RawSnapshot:
    return RawSnapshot(
        create_input_df(spark, "raw_product", products),
        create_input_df(spark, "raw_price", prices),
    )


def retailers(spark: SparkSession, *names: str) -> DataFrame:
    return create_input_df(
        spark, "known_retailers", [(name, name.title()) for name in names]
    )


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in _SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def _to_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(_SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def _to_spark_type(arrow_type: pa.DataType) -> str:
    spark_types = {
        pa.int64(): "bigint",
        pa.date32(): "date",
        pa.timestamp("us"): "timestamp_ntz",
    }
    return spark_types.get(arrow_type, str(arrow_type))
