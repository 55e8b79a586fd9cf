"""Read CSV files of the source tables, each of which has a header.

Files are read as *records*: rows of ``file_name`` (``<source table>/<batch>``), ``record_no`` (0 is
the header) and the unparsed ``record_text``, whose quoted fields may span any number of lines.

A quote opens a quoted field only at the start of the field, so a stray quote corrupts only its own
record. Whether a line ends inside quotes depends on whether it starts inside them: each line
*sets*, *toggles* or *preserves* the quote state, and so does any sequence of lines. Each file split
(block) is therefore processed independently for both initial states, and only one summary row per
block has to be combined at the file level.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strongroom.operators.skew import join_dimension
from strongroom.storage import files
from strongroom.storage.scratch import new_scratch_path, materialize, tidy

RECORDS_DDL = "file_name string, record_no bigint, record_text string"

_BLOCK_KEYS = ["uri", "block"]
_LINE_WINDOW = "PARTITION BY uri, block ORDER BY line_id"
_BLOCK_WINDOW = "PARTITION BY uri ORDER BY block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
_URI_SCHEME_PATTERN = "^[^/]*/+"


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV records that were already landed as a Parquet table."""
    return spark.read.schema(RECORDS_DDL).parquet(f"{data_dir}/csv_records.parquet")


def _with_quote_states(transitions: DataFrame, window: str) -> DataFrame:
    """Add each row's starting quote state by composing the preceding transitions in ``window``.

    ``if_out`` and ``if_in`` indicate whether a row ends inside quotes when it starts outside or
    inside them. The added ``starts_if_out`` and ``starts_if_in`` indicate whether it starts inside
    quotes when the window's first row starts outside or inside them.
    """
    toggle_count = "count_if(if_out AND NOT if_in)"
    return (
        transitions.selectExpr(
            "*",
            f"{toggle_count} OVER ({window} {_PRECEDING_ROWS_FRAME}) % 2 = 1 AS flipped",
        )
        .selectExpr("*", "IF(if_out = if_in, if_out != flipped, NULL) AS decides")
        .selectExpr(
            "*",
            f"last(decides, true) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS decided",
        )
        .selectExpr(
            *transitions.columns,
            "nvl(decided, false) != flipped AS starts_if_out",
            "nvl(decided, true) != flipped AS starts_if_in",
        )
    )


def _index_lines(text: DataFrame) -> DataFrame:
    """Add each line's position in its block (``place``) and running counts of record starts."""
    transitions = text.selectExpr(
        "*",
        f"""contains(line, '"') AND line RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS if_out""",
        f"""NOT contains(line, '"') OR concat('"', line) RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS if_in""",
    )
    return _with_quote_states(transitions, _LINE_WINDOW).selectExpr(
        "*",
        f"row_number() OVER ({_LINE_WINDOW}) AS place",
        *(
            f"count_if(NOT starts_{state}) OVER ({_LINE_WINDOW}) AS begun_{state}"
            for state in ("if_out", "if_in")
        ),
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its line and record offsets in the file.

    ``unclosed`` is the number of the file's record with an unterminated quote, or -1 if none.
    """
    end_state_template = "max_by(IF(starts_{0}, if_in, if_out), place) AS {0}"
    transitions = lines.groupBy(*_BLOCK_KEYS).agg(
        expr("count(*) AS size"),
        *(expr(end_state_template.format(state)) for state in ("if_out", "if_in")),
        *(
            F.max(f"begun_{state}").alias(f"begun_{state}")
            for state in ("if_out", "if_in")
        ),
    )
    file_ends_in_quotes = (
        "max_by(IF(starts_if_out, if_in, if_out), block) OVER (PARTITION BY uri)"
    )
    return (
        _with_quote_states(transitions, _BLOCK_WINDOW)
        .selectExpr("*", "IF(starts_if_out, begun_if_in, begun_if_out) AS records")
        .selectExpr(
            *_BLOCK_KEYS,
            "starts_if_out AS in_quotes",
            f"sum(size) OVER ({_BLOCK_WINDOW}) - size AS lines_before",
            f"sum(records) OVER ({_BLOCK_WINDOW}) - records AS records_before",
            f"IF({file_ends_in_quotes}, sum(records) OVER (PARTITION BY uri) - 1, -1) AS unclosed",
        )
    )


@tidy
def _assemble_records(text: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Assemble text lines into CSV records, with 1-based ``first_line`` and ``last_line``.

    ``names`` maps each file's URI to its name. A record with an unterminated quote keeps only its
    first line as text, because the rest of the file can be arbitrarily large. An empty file yields
    an empty header record.
    """
    name_columns = {
        "uri": [re.sub(_URI_SCHEME_PATTERN, "", uri) for uri in names],
        "file_name": [*names.values()],
    }
    names_df = text.sparkSession.createDataFrame(
        pa.table(name_columns), "uri string, file_name string"
    )
    raw_lines = text.selectExpr(
        f"regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', '') AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )
    lines = materialize(_index_lines(raw_lines))
    retained_line_sql = (
        "IF(record_no = unclosed AND continues, NULL, struct(line_no, line))"
    )
    record_text_sql = (
        rf"array_join(sort_array(collect_list({retained_line_sql})).line, '\n')"
    )
    records = (
        lines.join(_summarize_blocks(lines), _BLOCK_KEYS)
        .selectExpr(
            "*",
            "IF(in_quotes, starts_if_in, starts_if_out) AS continues",
            "lines_before + place AS line_no",
            "records_before + IF(in_quotes, begun_if_in, begun_if_out) - 1 AS record_no",
        )
        .groupBy("uri", "record_no")
        .agg(
            expr(rf"regexp_replace({record_text_sql}, r'\r\z', '') AS record_text"),
            expr("min(line_no) AS first_line"),
            expr("max(line_no) AS last_line"),
        )
    )
    non_empty_files = lines.select("uri").distinct()
    empty_headers = names_df.join(non_empty_files, "uri", "left_anti").selectExpr(
        "file_name", "0L", "''", "1L", "1L"
    )
    named_records = join_dimension(records, names_df, "uri", "inner", counted_in=lines)
    return named_records.select("file_name", *records.columns[1:]).union(empty_headers)


def read_csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the CSV records under a directory, naming each file by its relative path.

    As usual in Spark, files whose names start with ``_`` or ``.`` are skipped as not yet ready.
    """
    root_uri = files.to_qualified_uri(spark, directory)
    text = spark.read.text(
        files.escape_glob(directory), lineSep="\n", recursiveFileLookup=True
    )
    prefix_len = len(re.sub(_URI_SCHEME_PATTERN, "", root_uri)) + 1
    names = {
        uri: unquote(re.sub(_URI_SCHEME_PATTERN, "", uri)[prefix_len:])
        for uri in text.inputFiles()
    }
    return _assemble_records(text, names)


def read_named_csv_files(
    spark: SparkSession, path_table_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read CSV records from ``(path, table)`` pairs, naming each file ``<table>/<path>``."""
    names: dict[str, str] = {}
    for path, table in dict.fromkeys(path_table_pairs):
        read_path = path
        # Spark skips hidden files and reads a repeated path only once, so read a copy instead.
        if path.rpartition("/")[2].startswith(("_", ".")) or path in names:
            read_path = (
                f"{new_scratch_path(spark, 'csv')}/copy{path.rpartition('/')[2]}"
            )
            files.copy(spark, path, read_path)
        names[read_path] = f"{table}/{path}"
    text = spark.read.text(
        [files.escape_glob(read_path) for read_path in names], lineSep="\n"
    )
    return _assemble_records(
        text,
        {
            files.to_qualified_uri(spark, read_path): name
            for read_path, name in names.items()
        },
    )
