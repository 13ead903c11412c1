"""Downloaded snapshots: zip archives that contain a product CSV and a price CSV.

An archive table has one row per fetch: ``archive_id``, ``source_id``, ``fetched_at``, ``etag``,
``last_modified``, and either the bytes in ``content`` or the file's URI in ``path``.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lag,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.operators.lookup import join_lookup
from shelfledger.sources import unzip
from shelfledger.sources.csv_text import LINE_END, PUBLISHER_CSV
from shelfledger.sources.inputs import PRICE_COLUMNS, PRODUCT_COLUMNS, RawSnapshot
from shelfledger.sources.scratch import materialize

cloudpickle.register_pickle_by_value(unzip)


class BadArchiveError(ValueError):
    """Raised when a job's single input archive cannot be loaded."""


class ArchiveMember(NamedTuple):
    """An expected archive member, matched to the first CSV whose name contains ``keyword``."""

    keyword: str
    columns: tuple[str, ...]


MEMBERS = {
    "product": ArchiveMember("product", PRODUCT_COLUMNS),
    "price": ArchiveMember("raw", PRICE_COLUMNS),
}
OK = "ok"
BLOCK_CHARS = 32 * 1024

_BLOCK_SCHEMA = """
    archive_id bigint, member string, block bigint, header string, text string,
    product_member string, price_member string, status string, detail string
"""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build the archive table for the zip files under ``folder`` without reading their content.

    Each subfolder is a source. A file's ETag is a hash of its path, modification time and size,
    so a file that has been replaced counts as a new fetch.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    version_key = concat_ws("|", "path", unix_micros("modificationTime"), "length")
    return files.select(
        xxhash64(version_key).alias("archive_id"),
        xxhash64(regexp_replace("path", r"/[^/]*\z", "")).alias("source_id"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        sha2(version_key, 256).alias("etag"),
        col("modificationTime").cast("string").alias("last_modified"),
        col("_metadata.file_path").alias("path"),
    )


def unpack_archives(archives: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Extract both members of each archive as blocks of complete CSV records with their header.

    Archives are repartitioned for decompression, then their blocks are repartitioned for parsing.
    One extra row per archive, with a null ``member``, reports the extraction status.
    """
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    decompress = partial(
        unzip.unpack_batches,
        keywords={name: member.keyword for name, member in MEMBERS.items()},
        record_pattern=PUBLISHER_CSV.record_pattern,
        block_chars=block_chars,
        schema=to_arrow_schema(schema),
    )
    source_columns = [name for name in ("content", "path") if name in archives.columns]
    # Set the partition count explicitly: rows with only a path are tiny, so AQE would coalesce them.
    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    repartitioned = archives.select("archive_id", *source_columns).repartition(
        num_partitions, "archive_id"
    )
    return _split(
        repartitioned.mapInArrow(decompress, schema).repartition("archive_id", "block")
    )


def stage_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Unpack archives once into a scratch table for ``inspect_archives`` and ``read_member``."""
    return materialize(unpack_archives(archives), folder)


def validate(archives: DataFrame) -> DataFrame:
    """Unpack the archives and run ``inspect_archives`` in a single query."""
    return inspect_archives(unpack_archives(archives))


def inspect_archives(blocks: DataFrame) -> DataFrame:
    """Summarize each archive: ``status``, ``detail``, and each member's name, header and row count.

    The status is the first that applies of 'no_content', 'corrupt', 'no_member', 'bad_csv' and
    'ok'; or 'too_large' if a single record exceeds Spark's maximum value size.
    """
    status_columns = ("product_member", "price_member", "status", "detail")
    member_stats = blocks.groupBy(
        "archive_id", "member", "header", *status_columns
    ).agg(F.sum("rows").alias("rows"), count_if("too_wide").alias("too_wide"))

    def get_member_value(name: str, column: str) -> Column:
        return F.max(when(col("member") == name, col(column)))

    has_extra_fields = (F.max("status") == OK) & (F.sum("too_wide") > 0)
    return member_stats.groupBy("archive_id").agg(
        *(F.max(f"{name}_member").alias(f"{name}_member") for name in MEMBERS),
        when(has_extra_fields, "bad_csv").otherwise(F.max("status")).alias("status"),
        when(has_extra_fields, "a record has more fields than its header")
        .otherwise(F.max("detail"))
        .alias("detail"),
        *(get_member_value(name, "header").alias(f"{name}_header") for name in MEMBERS),
        *(get_member_value(name, "rows").alias(f"{name}_rows") for name in MEMBERS),
    )


def read_member(
    blocks: DataFrame, member_name: str, selected_archives: DataFrame
) -> DataFrame:
    """Parse one member's records into string columns for the ``selected_archives``.

    Column positions come from each file's own header. A column missing from the header or from
    a short record is null. The columns of ``selected_archives`` come first.
    """
    columns = MEMBERS[member_name].columns
    member_blocks = blocks.where(col("member") == member_name)
    selected_blocks = join_lookup(
        member_blocks, selected_archives, "archive_id", spread_by=["block"]
    )
    with_positions = selected_blocks.withColumn(
        "names", parse_header(col("header"))
    ).withColumns(
        {
            column: array_position("names", column.upper()).cast("int") - 1
            for column in columns
        }
    )
    records = with_positions.withColumn("record", explode("records"))
    parsed = PUBLISHER_CSV.with_columns(
        records, {column: col(column) for column in columns}
    )
    return parsed.select(*selected_archives.columns, *columns)


def read_loadable(archives: DataFrame, member_name: str) -> DataFrame:
    """Read one member's records, with ``archive_id``, from every archive whose status is 'ok'."""
    blocks = stage_archives(archives)
    loadable_ids = materialize(
        inspect_archives(blocks).where(col("status") == OK).select("archive_id")
    )
    return read_member(blocks, member_name, loadable_ids)


def archived_snapshot(
    spark: SparkSession, path: str, folder: str | None = None
) -> RawSnapshot:
    """Read the product and price files from one zip file, staged in the scratch ``folder``."""
    archive = list_archives(spark, path)
    blocks = stage_archives(archive, folder)
    status_rows = inspect_archives(blocks).select("status", "detail").take(2)
    if len(status_rows) != 1:
        raise BadArchiveError(f"{path} is not a single zip file with content")
    if status_rows[0].status != OK:
        raise BadArchiveError(
            f"{path}: {status_rows[0].status}, {status_rows[0].detail}"
        )
    members = (
        read_member(blocks, name, archive.select("archive_id")) for name in MEMBERS
    )
    return RawSnapshot(*members).checked()


def parse_header(header: Column) -> Column:
    """Parse a header record into trimmed, uppercase column names."""
    return transform(
        PUBLISHER_CSV.texts(header),
        lambda name: upper(regexp_replace(name, r"(?U)\A\s+|\s+\z", "")),
    )


def detect_header_drift(archives: DataFrame, inspected: DataFrame) -> DataFrame:
    """Compare each loadable file's header with the expected columns and the previous header."""
    members = array(
        *(
            struct(
                lit(name).alias("member"),
                parse_header(col(f"{name}_header")).alias("header"),
                lit([column.upper() for column in member.columns]).alias("expected"),
            )
            for name, member in MEMBERS.items()
        )
    )
    fetches = archives.select("archive_id", "source_id", "fetched_at")
    fetch_window = Window.partitionBy("source_id", "member").orderBy(
        "fetched_at", "archive_id"
    )
    previous_header = lag("header").over(fetch_window)
    return (
        inspected.where(col("status") == OK)
        .select("archive_id", inline(members))
        .join(fetches, "archive_id")
        .select(
            "archive_id",
            "member",
            "source_id",
            "header",
            sort_array(array_except("expected", "header")).alias("missing_columns"),
            sort_array(array_except("header", "expected")).alias("extra_columns"),
            nvl(col("header") != previous_header, lit(False)).alias("changed"),
        )
    )


def _split(blocks: DataFrame) -> DataFrame:
    """Split each block's text into non-blank ``records``, count them and check for extra fields."""
    record_pattern = (
        rf"\G(?:[ \t]*+{LINE_END})*+({PUBLISHER_CSV.record_pattern}){LINE_END}"
    )
    with_records = blocks.withColumns(
        {
            "records": regexp_extract_all("text", lit(record_pattern), 1),
            "width": PUBLISHER_CSV.width(col("header")),
        }
    )
    max_field_count = array_max(transform("records", PUBLISHER_CSV.width))
    with_stats = with_records.withColumns(
        {"rows": size("records"), "too_wide": max_field_count > col("width")}
    )
    return with_stats.drop("text", "width")
