"""Split CSV lines whose schema varies from row to row.

``from_csv`` requires a single schema for the whole column and silently repairs stray quotes. These
expressions need no schema and detect malformed lines. All regex quantifiers in the field patterns
are possessive, so matching takes linear time and constant stack space on lines of any length.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    nvl,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
STRICT_FIELD_PATTERN = rf'"{QUOTED_TEXT_PATTERN}"|[^",]*+'
LENIENT_FIELD_PATTERN = rf'"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+'

_WORD_PATTERN = "[A-Za-z0-9][a-z0-9]*"
_ACRONYM_PATTERN = "[A-Z]{2,}[0-9]*(?![a-z])"


def split_line(line: Column, lenient: bool = False) -> Column:
    """Split on commas outside double quotes, preserving the quotes; see :func:`unquote`.

    Returns null if a quote is unclosed or does not enclose a whole field. If ``lenient``, a field
    that does not start with a quote may contain quotes, e.g. ``22" wheelchair``.
    """
    field_pattern = LENIENT_FIELD_PATTERN if lenient else STRICT_FIELD_PATTERN
    is_well_formed = line.rlike(rf"\A(?>{field_pattern})(?:,(?>{field_pattern}))*+\z")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field_pattern}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, raw_fields)


def count_fields(line: Column, lenient: bool = False) -> Column:
    """Count the fields that :func:`split_line` returns, or 0 for a malformed line."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    field_count = coalesce(array_size(split_line(line, lenient)), lit(0))
    return when(~line.contains('"'), comma_count + 1).otherwise(field_count)


def unquote(piece: Column) -> Column:
    """Unquote a raw field from :func:`split_line`. Empty fields, quoted or not, become null."""
    unescaped = replace(piece.substr(lit(2), length(piece) - 2), lit('""'), lit('"'))
    return when(
        ~piece.isin("", '""'), when(piece.startswith('"'), unescaped).otherwise(piece)
    )


def split_values(line: Column, lenient: bool = False) -> Column:
    """Split like :func:`split_line` and unquote each field. Empty fields may be empty or null."""
    unquoted = transform(split_line(line, lenient), unquote)
    return when(~line.contains('"'), split(line, ",")).otherwise(unquoted)


def normalize_column_name(raw_name: Column, keep_acronyms: bool = False) -> Column:
    """Convert a header name to snake_case: ``Flight Number`` becomes ``flight_number``.

    Every capital starts a word, so ``PNR`` becomes ``p_n_r``, or ``pnr`` with ``keep_acronyms``.
    """
    word_pattern = (
        f"{_ACRONYM_PATTERN}|{_WORD_PATTERN}" if keep_acronyms else _WORD_PATTERN
    )
    words = regexp_extract_all(raw_name, lit(word_pattern), 0)
    return translate(
        array_join(words, "_"), string.ascii_uppercase, string.ascii_lowercase
    )


def with_header_names(
    files_df: DataFrame,
    header_col: str,
    keep_acronyms: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Add the arrays ``raw_names`` and ``column_names``; both are empty for a malformed header.

    Columns in a header that normalize to the same name are suffixed ``_0``, ``_1``, ...
    """
    raw_fields = coalesce(
        split_line(col(header_col), lenient), array().cast("array<string>")
    )
    suffixed_names = expr("""transform(_names, (name, i) -> if(
            size(filter(_names, other -> other = name)) = 1,
            name,
            concat(name, '_', size(filter(slice(_names, 1, i), other -> other = name)))
        ))""")
    return (
        files_df.withColumn(
            "raw_names",
            transform(raw_fields, lambda field: nvl(unquote(field), lit(""))),
        )
        .withColumn(
            "_names",
            transform(
                "raw_names", lambda name: normalize_column_name(name, keep_acronyms)
            ),
        )
        .withColumn("column_names", suffixed_names)
        .drop("_names")
    )


def deduplicate_column_names(names: Column) -> Column:
    """Replace empty or duplicate column names with ``column__<n>``.

    Suffixing can introduce new collisions, as in the header ``a,a,a_0``. Normalized names never
    contain a double underscore, so the placeholders cannot collide with them.
    """

    def to_unique_name(name: Column, index: Column) -> Column:
        is_first = array_position(names, name) == index + 1
        placeholder = format_string("column__%d", index + 1)
        return when(is_first & (name != ""), name).otherwise(placeholder)

    return transform(names, to_unique_name)
