"""Parse CSV text stored in a column using Spark's regular expression functions.

Spark's CSV reader is unsuitable for these sources. It applies one header to all files, reads a
file with quoted line breaks in a single task, and silently repairs malformed quoting.

The patterns never backtrack, so they run in linear time and constant stack space, and they behave
the same in Java and Python. Runs of characters use atomic groups rather than possessive
quantifiers, because Java has a much faster loop for the former.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from shelfledger.functions.text import null_if_any, without

LINE_END = r"\r?\n"
_QUOTED_TEXT_PATTERN = r'(?:(?>[^"]+)|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:(?>[^,\r\n]+)|\r(?!\n))*+"

# Tokens that represent null in the publisher's files: the pandas default NA values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with comma delimiters and LF or CRLF line endings.

    A field that starts with a double quote may contain commas, line breaks and doubled quotes.
    Elsewhere a quote is a literal character. Backslashes are always literal.
    """

    null_words: tuple[str, ...]
    skip_leading_spaces: bool

    @property
    def record_pattern(self) -> str:
        """Regex for one record, excluding its line ending. Never matches past an unclosed quote."""
        field_pattern = self._lead + self._field
        return rf'(?:(?>[^"\r\n]*)(?={LINE_END})|{field_pattern}(?:,{field_pattern})*+)'

    def texts(self, record: Column) -> Column:
        """Split a record into an array of unquoted field values."""
        return transform(
            self._fields(record), lambda field: _unquote(self._unpadded(field))
        )

    def width(self, record: Column) -> Column:
        """Count the fields in a record."""
        comma_count = octet_length(record) - octet_length(without(record, ","))
        return when(record.contains('"'), size(self._fields(record))).otherwise(
            comma_count + 1
        )

    def with_columns(
        self, records: DataFrame, positions: Mapping[str, Column]
    ) -> DataFrame:
        """Add string columns from the fields of ``record`` at the given zero-based positions.

        Null tokens and out-of-range positions produce null.
        """
        with_fields = records.withColumn("fields", self._fields(col("record")))
        fields = {
            name: self._unpadded(get("fields", index))
            for name, index in positions.items()
        }
        return (
            with_fields.withColumns(fields)
            .withColumns({name: _unquote(col(name)) for name in positions})
            .withColumns(
                {name: null_if_any(col(name), self.null_words) for name in positions}
            )
            .drop("fields")
        )

    def is_well_formed(self, record: Column, num_fields: int) -> Column:
        """Check that a record has exactly ``num_fields`` fields, each fully quoted or unquoted."""
        field_pattern = (
            rf'{self._lead}(?:"{_QUOTED_TEXT_PATTERN}"|(?!"){_UNQUOTED_TEXT_PATTERN})'
        )
        return record.rlike(
            rf"\A{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}\z"
        )

    def _fields(self, record: Column) -> Column:
        pattern = lit(rf"\G{self._lead}({self._field}),")
        return when(
            record.contains('"'),
            regexp_extract_all(concat(record, lit(",")), pattern, 1),
        ).otherwise(split(record, ","))

    def _unpadded(self, field: Column) -> Column:
        return ltrim(field) if self.skip_leading_spaces else field

    @property
    def _lead(self) -> str:
        return " *+" if self.skip_leading_spaces else ""

    @property
    def _field(self) -> str:
        return rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'


def _unquote(field: Column) -> Column:
    """Unquote a field and unescape doubled quotes. Text after the closing quote is appended."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


PUBLISHER_CSV = CsvFormat(null_words=NULL_TOKENS, skip_leading_spaces=True)
UPLOAD_CSV = CsvFormat(null_words=("", "NULL"), skip_leading_spaces=False)
