"""Split CSV text into records without parsing a whole file in a single task.

Whether a line break terminates a record depends on every preceding quote. Each line therefore
computes its end state (inside or outside a quoted field) for both possible start states. Composing
these transitions over the lines of a block, then over the blocks of a file, resolves the actual
start state of each block.

A quote opens a quoted field only if it is the field's first character. Inside a quoted field, a
doubled quote is an escape and a single quote closes the field. Any other quote is literal. Outside
quoted fields, LF, CRLF or CR terminates a record. Blank records are skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.sql import columns, literal, to_aliased_columns
from sillon.operators.joins import lookup_join
from sillon.operators.ordering import with_running_totals
from sillon.runtime import materialize, precompute

LINES_PER_BLOCK = 4096

# Composite sort key that restores the file order of scanned rows.
FILE_POSITION_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_block_start AS file_split",
    "monotonically_increasing_id() AS file_place",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = literal(
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_BLANK_PATTERN = literal(r"\A[ \t\r\n]*+\z")
_BYTE_ORDER_MARK = literal("\ufeff")


class SplitCsvFiles(NamedTuple):
    """The records and per-file status produced by splitting CSV files.

    ``records`` contains ``file``, a zero-based ``record_no``, a ``line_id`` that increases across
    all files, the ``csv_line`` without its terminator, and an ``unclosed`` flag for records whose
    unterminated quote extends to the end of the file.

    ``files`` contains ``is_utf8`` and ``has_records`` for each non-empty ``file``. Only valid UTF-8
    files produce records.
    """

    records: DataFrame
    files: DataFrame


def split_csv_contents(contents: DataFrame) -> SplitCsvFiles:
    """Split the binary ``content`` of each row, keyed by ``file``, into CSV records."""
    text_sql = f"if(startswith(string(content), {_BYTE_ORDER_MARK}), substring(content, 4), content)"
    texts = contents.selectExpr(
        "file", "length(content) AS file_size", f"string({text_sql}) AS text"
    )
    lines = texts.selectExpr(
        "file", "file_size", f"posexplode({_split_lines_sql('text')}) AS (place, line)"
    )
    return _assemble_records(
        lines.withColumns(columns(part=f"place DIV {LINES_PER_BLOCK}"))
    )


def split_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> SplitCsvFiles:
    """Split CSV files of any size into records, keyed by file URI. Spark's line reader strips the BOM."""
    raw_df = spark.read.text(paths, lineSep="\n").selectExpr(
        *FILE_POSITION_COLUMNS, "_metadata.file_size", "value"
    )
    lines = raw_df.selectExpr(
        "*", f"posexplode({_split_lines_sql('concat(value, chr(10))')}) AS (n, line)"
    )
    position_cols = to_aliased_columns(
        file="file_path", part="file_split", place="struct(file_place, n)"
    )
    return _assemble_records(lines.select(*position_cols, "file_size", "line"))


def _split_lines_sql(text: str) -> str:
    """Build SQL that splits text into lines, keeping their terminators.

    Invalid UTF-8 is left unsplit because regex matching would silently replace the malformed bytes.
    """
    return f"if(is_valid_utf8({text}), regexp_extract_all({text}, {literal(_LINE_PATTERN)}, 0), array({text}))"


def _assemble_records(lines: DataFrame) -> SplitCsvFiles:
    lines = materialize(_add_block_quote_states(lines))
    blocks = precompute(_blocks(lines))
    valid_blocks = precompute(
        blocks.filter("is_utf8").select(
            "block", "entry", "records_before", "ids_before", "overrun"
        )
    )
    numbered_lines = (
        lookup_join(lines, valid_blocks, "block")
        .filter("starts[entry] = 1 OR NOT blank")
        .selectExpr(
            "block.file",
            "records_before + opened[entry] - 1 AS record_no",
            "ids_before + opened[entry] AS line_id",
            "overrun",
            "struct(block.part, place, line, ends[starts[entry]] = 1 AS unclosed) AS piece",
        )
    )
    eol_length = r"if(unclosed, int(overrun), if(endswith(text, '\r\n'), 2, int(right(text, 1) IN ('\r', '\n'))))"
    records = (
        numbered_lines.groupBy("file", "record_no", "line_id", "overrun")
        .agg(*to_aliased_columns(pieces="sort_array(collect_list(piece))"))
        .withColumns(
            columns(
                text="array_join(pieces.line, '')",
                unclosed="element_at(pieces, -1).unclosed",
            )
        )
        .selectExpr(
            "file",
            "record_no",
            "line_id",
            f"left(text, length(text) - {eol_length}) AS csv_line",
            "unclosed",
        )
    )
    return SplitCsvFiles(
        records,
        blocks.groupBy("block.file", "is_utf8").agg(
            *to_aliased_columns(has_records="sum(n_records) > 0")
        ),
    )


def _add_block_quote_states(lines: DataFrame) -> DataFrame:
    """Add ``starts`` and the running record count ``opened`` for both possible block start states."""
    end_states_sql = f"""array(int(line RLIKE {_ENDS_IN_QUOTES_PATTERN}), int(concat('"', line) RLIKE {_ENDS_IN_QUOTES_PATTERN}))"""
    annotated_lines = lines.selectExpr(
        "struct(file, part) AS block",
        "file_size",
        "place",
        "line",
        f"line RLIKE {_BLANK_PATTERN} AS blank",
        f"""if(contains(line, '"'), {end_states_sql}, array(0, 1)) AS ends""",
    )
    running_window = "OVER (PARTITION BY block ORDER BY place ROWS UNBOUNDED PRECEDING)"
    count_if_unquoted, count_if_quoted = (
        f"count_if(starts[{entry_state}] = 0 AND NOT blank) {running_window}"
        for entry_state in (0, 1)
    )
    return _add_start_states(annotated_lines, "block", "place").withColumns(
        columns(opened=f"array({count_if_unquoted}, {count_if_quoted})")
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Resolve each block's actual ``entry`` state and its per-file and global record offsets."""
    summaries = lines.groupBy("block", "file_size").agg(
        *to_aliased_columns(
            ends="max_by(array(ends[starts[0]], ends[starts[1]]), place)",
            opened="max_by(opened, place)",
            n_bytes="sum(octet_length(line))",
            valid="bool_and(is_valid_utf8(line))",
        )
    )
    resolved_blocks = _add_start_states(
        summaries, "block.file", "block.part"
    ).selectExpr(
        "block",
        "starts[0] AS entry",
        "opened[starts[0]] AS n_records",
        "bool_and(valid) OVER (PARTITION BY block.file) AS is_utf8",
        # One extra byte (allowing for a stripped 3-byte BOM) means a newline was appended to the last line.
        "sum(n_bytes) OVER (PARTITION BY block.file) - file_size IN (1, -2) AS overrun",
    )
    file_totals = precompute(
        with_running_totals(
            resolved_blocks, ["block.file"], [], "block.part", {"records": "n_records"}
        )
    )
    buckets = [] if file_totals.isLocal() else ["shiftright(xxhash64(block.file), 50)"]
    global_totals = with_running_totals(
        file_totals, [], buckets, "xxhash64(block.file), block", {"ids": "n_records"}
    )
    return global_totals.withColumns(
        columns(records_before="records - n_records", ids_before="ids - n_records")
    )


def _add_start_states(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Derive each row's ``starts`` from the preceding rows' ``ends``: 1 inside a quoted field, else 0.

    ``ends`` is indexed by the row's own start state, ``starts`` by that of its window partition.
    Each row preserves, toggles or resets the state, so the result depends only on the last reset
    and the number of toggles since.
    """
    preceding_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    start_states_sql = (
        "transform(array(0, 1), entry -> int((coalesce(set_to, entry) + flips) % 2))"
    )
    return (
        df.withColumns(columns(flips=f"count_if(ends[0] > ends[1]) {preceding_window}"))
        .withColumns(
            columns(
                set_to=f"last(if(ends[0] = ends[1], ends[0] + flips, NULL), true) {preceding_window}"
            )
        )
        .selectExpr(*df.columns, f"{start_states_sql} AS starts")
    )
