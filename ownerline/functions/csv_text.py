"""Parse CSV file contents stored in a string column.

Spark's CSV reader applies one header to all files, does not number records, and cannot validate a file as a whole.
Company files need per-file headers, record numbers and file-level validation. The regexes use possessive quantifiers,
so they run in linear time and do not overflow the stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# A quote is special only at the start of a field. An unclosed quote consumes the rest of the file.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?+|"|\r(?!\n))++'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'


def split_csv_records(content: Column) -> Column:
    """Split file contents into records, header first, dropping empty lines and any leading byte order mark."""
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote_cell(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """Parse a record into field values. Most records have no quotes and only need a split on commas."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_cell)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Whether the record ends inside a quoted cell."""
    return record.rlike(rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z')


def format_csv_line(fields: Column) -> Column:
    """Format a string array as a newline-terminated CSV record, quoting fields only where needed."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat(array_join(transform(fields, quote_if_needed), ",", ""), lit("\n"))
