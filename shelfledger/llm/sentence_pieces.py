"""SentencePiece encoding and decoding of DataFrame columns.

Each task streams its rows through ``merge_rounds`` a few megabytes at a time, so there is no
shuffle and memory use scales with the longest text rather than the partition size. The model is
loaded once on the driver, and its lookup tables are serialized with the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shelfledger.llm.merge_rounds import decode, encode
from shelfledger.llm.piece_model import PieceModel
from shelfledger.llm.ragged import iter_batch_slices

# Measured in text bytes or token ids. Larger batches have more repeated words, which are encoded once.
_VALUES_PER_BATCH = 1024 * 1024

_TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
_DECODED_FIELD = StructField("decoded", StringType())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``token_ids`` column with the SentencePiece encoding of the full ``text``.

    No BOS or EOS ids are added, and no sampling is applied. Ties between equally ranked pairs are
    merged leftmost first. Null or empty text yields an empty array.
    """
    return _with_computed_columns(
        docs, "text", [_TOKEN_IDS_FIELD], lambda texts: [encode(model, texts)]
    )


def decode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the SentencePiece decoding of ``token_ids``.

    A null or empty array yields an empty string. An out-of-vocabulary id fails the job, because
    it means the ids were produced by a different model.
    """
    return _with_computed_columns(
        docs, "token_ids", [_DECODED_FIELD], lambda ids: [decode(model, ids)]
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply ``encode_texts`` then ``decode_texts`` in one pass, to audit what encoding preserves."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encode(model, texts)
        return [ids, decode(model, ids)]

    return _with_computed_columns(
        docs, "text", [_TOKEN_IDS_FIELD, _DECODED_FIELD], encode_and_decode
    )


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Return the number of tokens in a text, or 0 for null. The token ids never leave the task."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = [
            encode(model, texts[chunk]).value_lengths()
            for chunk in _batch_slices(texts)
        ]
        return pa.concat_arrays(lengths).cast(pa.int64())

    return count(text)


def _with_computed_columns(
    docs: DataFrame,
    source_col: str,
    new_fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Append the columns that ``compute`` derives from ``source_col``, streaming chunk by chunk."""
    new_names = [field.name for field in new_fields]
    base_df = docs.drop(*new_names)
    source_index = base_df.columns.index(source_col)
    # Use positional column names, because mapInArrow cannot resolve names that contain a dot.
    positional_df = base_df.toDF(*map(str, range(len(base_df.columns))))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _batch_slices(batch[source_index]):
                columns = batch[chunk].columns
                columns += compute(columns[source_index])
                yield pa.record_batch(columns, names=batch.schema.names + new_names)

    schema = StructType(positional_df.schema.fields + new_fields)
    return positional_df.mapInArrow(append_columns, schema).toDF(
        *base_df.columns, *new_names
    )


def _batch_slices(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return iter_batch_slices(
        length_fn(values).fill_null(0).to_numpy(), _VALUES_PER_BATCH
    )
