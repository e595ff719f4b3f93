"""Reassemble CSV records whose quoted fields contain line breaks, reading blocks in parallel.

Spark's ``multiLine`` option reads each file in a single task. Instead, each line is modelled as a
state transition: a pair of booleans giving whether a quoted field is open after the line, for each
possible state before it. Transitions are composed within each block, then across a file's blocks.

A quote opens a quoted field only at the start of the field. If it is never closed, or is closed
mid-field, only its own line is malformed, and the following lines are treated as separate records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    max_by,
    sort_array,
    struct,
)

from gatewatch.functions.csv_text import LENIENT_FIELD_PATTERN, QUOTED_TEXT_PATTERN
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.ordering import with_running_sums
from gatewatch.operators.scratch import checkpoint
from gatewatch.sources.tables import FILE_POSITION_COLUMNS

_OPENS_QUOTE_PATTERN = rf'(?:(?>{LENIENT_FIELD_PATTERN}),)*+"{QUOTED_TEXT_PATTERN}\z'
_CONTINUES_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}(?:\z|",{_OPENS_QUOTE_PATTERN})'
_CLOSES_QUOTE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}"(?:,(?>{LENIENT_FIELD_PATTERN}))*+\r?\z'
)

_FILE, _BLOCK, _ROW = FILE_POSITION_COLUMNS


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a record starting on this line continues onto the next line."""
    return line.contains('"') & line.rlike(rf"\A{_OPENS_QUOTE_PATTERN}")


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines in ``value`` into records, each with the file position of its first line."""
    flagged_df = _with_continuation_flags(lines_df)
    is_fragment = col("opens") | col("continues")
    record_starts = {"record": expr("int(NOT continues)")}
    numbered_df = with_running_sums(
        flagged_df.filter(is_fragment), record_starts, [_BLOCK, _ROW], by=[_FILE]
    )
    fragments_df = checkpoint(numbered_df)

    # Identify unterminated records first, so their lines are never collected into one array.
    record_key = [_FILE, "record"]
    status_df = fragments_df.groupBy(*record_key).agg(
        expr("bool_or(continues AND closes) AS ends")
    )
    fragments_df = join_group_summary(
        fragments_df, status_df.filter("NOT ends"), record_key, spread_by=[_ROW]
    )
    sorted_lines = sort_array(collect_list(struct(_BLOCK, _ROW, "value")))
    merged_df = (
        fragments_df.filter("ends IS NULL")
        .groupBy(*record_key)
        .agg(
            sorted_lines[0][_BLOCK].alias(_BLOCK),
            sorted_lines[0][_ROW].alias(_ROW),
            array_join(sorted_lines["value"], "\n").alias("value"),
        )
    )
    single_line_df, unterminated_df, merged_df = (
        df.select(*lines_df.columns)
        for df in (
            flagged_df.filter(~is_fragment),
            fragments_df.filter("NOT ends"),
            merged_df,
        )
    )
    return single_line_df.union(unterminated_df).union(merged_df)


def _with_continuation_flags(lines_df: DataFrame) -> DataFrame:
    """Add flags for whether each line ``opens``, ``closes`` or ``continues`` a multiline record."""
    line = col("value")
    block_window = Window.partitionBy(_FILE, _BLOCK).orderBy(_ROW)
    quote_flags = {
        "opens": has_unclosed_quote(line),
        "stays": line.rlike(_CONTINUES_QUOTE_PATTERN),
        "closes": line.rlike(_CLOSES_QUOTE_PATTERN),
    }
    # A line that neither continues nor closes the open field is parsed as the start of a record.
    transition = {
        "if_shut": col("opens"),
        "if_open": expr("stays OR opens AND NOT closes"),
    }
    lines_df = checkpoint(
        _compose_state_transitions(
            lines_df.withColumns(quote_flags).withColumns(transition), block_window
        )
    )

    end_states = (max_by(name, _ROW).alias(name) for name in transition)
    blocks_df = lines_df.groupBy(_FILE, _BLOCK).agg(*end_states)
    blocks_df = _compose_state_transitions(
        blocks_df, Window.partitionBy(_FILE).orderBy(_BLOCK)
    )
    start_states_df = blocks_df.select(
        _FILE, _BLOCK, col("before_if_shut").alias("starts_open")
    )
    return join_group_summary(
        lines_df, start_states_df, [_FILE, _BLOCK], spread_by=[_ROW]
    ).withColumn(
        "continues",
        expr("if(starts_open, before_if_open, before_if_shut) AND (stays OR closes)"),
    )


def _compose_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose the ``if_shut`` and ``if_open`` transitions cumulatively over ``window``.

    Both columns then include the current row; their ``before_*`` counterparts exclude it.
    A transition preserves, toggles or sets the state, so the result is the last value set (or the
    initial state, if none was set), inverted once for each later toggle.
    """
    flipped = count_if(expr("if_shut AND NOT if_open")).over(window) % 2 == 1
    last_set = last(
        expr("if(if_shut = if_open, if_open != flipped, NULL)"), ignorenulls=True
    )
    initial_states = {"if_shut": False, "if_open": True}
    return (
        transitions_df.withColumn("flipped", flipped)
        .withColumn("last_set", last_set.over(window))
        .withColumns(
            {
                name: expr(f"nvl(last_set, {state}) != flipped")
                for name, state in initial_states.items()
            }
        )
        .withColumns(
            {
                f"before_{name}": lag(name, 1, state).over(window)
                for name, state in initial_states.items()
            }
        )
    )
