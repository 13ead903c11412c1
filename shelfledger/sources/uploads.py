"""Load price files uploaded to a staging folder, using the declared CSV format.

An upload table has one row per file: ``file_id``, ``file_name`` and its text in ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all, substr, when

from shelfledger.sources.csv_text import LINE_END, UPLOAD_CSV
from shelfledger.sources.inputs import PRICE_COLUMNS
from shelfledger.sources.scratch import materialize, staging_folder
from shelfledger.sources.target import Draft

ACCEPTED_TABLE = "uploaded_prices"
REJECTED_TABLE = "rejected_records"

_BOM = "\N{BYTE ORDER MARK}"
_RECORDS_PER_BLOCK = 1000


def split_records(uploads: DataFrame) -> DataFrame:
    """Split files into rows of ``file_id``, ``record_number`` and ``record``, skipping headers.

    An unclosed quote turns the rest of its file into one record. Files are split into blocks and
    repartitioned before fields are parsed, so a large upload is not processed by a single task.
    """
    record_pattern = UPLOAD_CSV.record_pattern
    block_pattern = (
        rf"(?s)\G(?:{record_pattern}{LINE_END}|.+){{1,{_RECORDS_PER_BLOCK}}}+"
    )
    line_pattern = rf"(?s)\G({record_pattern}(?={LINE_END})|.+)(?:{LINE_END})?"
    content = col("content")
    text = when(content.startswith(_BOM), substr(content, lit(2))).otherwise(content)
    record_number = col("block").cast("long") * _RECORDS_PER_BLOCK + col("position")
    return (
        uploads.select(
            "file_id",
            posexplode(regexp_extract_all(text, lit(block_pattern), 0)).alias(
                "block", "text"
            ),
        )
        .repartition("file_id", "block")
        .select(
            "file_id",
            "block",
            posexplode(regexp_extract_all("text", lit(line_pattern), 1)).alias(
                "position", "record"
            ),
        )
        .select("file_id", record_number.alias("record_number"), "record")
        .filter(col("record_number") > 0)
    )


def load_uploads(draft: Draft, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append well-formed records to the raw price table and quarantine malformed ones.

    Returns the accepted and rejected rows written by this call.
    """
    positions = {name: lit(position) for position, name in enumerate(PRICE_COLUMNS)}
    record = col("record")
    malformed_record = when(
        ~UPLOAD_CSV.is_well_formed(record, len(PRICE_COLUMNS)), record
    )
    with_fields = UPLOAD_CSV.with_columns(split_records(uploads), positions)
    with staging_folder(uploads.sparkSession) as staging_path:
        parsed = materialize(
            with_fields.withColumn("record", malformed_record), staging_path
        )
        accepted = parsed.filter(record.isNull()).select("file_id", *PRICE_COLUMNS)
        rejected = parsed.filter(record.isNotNull()).drop(*PRICE_COLUMNS)
        return draft.append(ACCEPTED_TABLE, accepted), draft.append(
            REJECTED_TABLE, rejected
        )
