"""Read CSV files as string columns, resolving columns from each file's own header.

Spark's CSV reader maps all files to one schema by position, so files on disk are read in groups
that share a header. It cannot read file contents stored in a column, so those are parsed here
with regular expressions that run in the JVM.
"""

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from snapledger.contract import TRANSACTIONS
from snapledger.sources.tables import STAGING_FILES

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_START = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD_ON_LINE = rf"{_QUOTED_START}(?:[^,\r\n]++|\r(?!\n))*+"
_PLAIN_LINE = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_PLAIN_LINE}|{_FIELD_ON_LINE}(?:,{_FIELD_ON_LINE})*+)"
_FIELD_AFTER_COMMA = rf",({_QUOTED_START}[^,]*+)"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'


def scan_csv(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode `content` into one row per CSV record, with `record_no` and a column per name.

    Values are not trimmed or cast. Fields missing from the header or from a short record are null.
    For duplicate header names, the last occurrence is used. Empty lines are skipped.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines_df = files.select(
        *passthrough_cols, regexp_extract_all("content", lit(_RECORD)).alias("_lines")
    )
    header_df = lines_df.withColumn("_header", _split_fields(get("_lines", 0)))
    positions_df = header_df.withColumn(
        "_places", _last_header_positions(col("_header"), names)
    )
    records_df = positions_df.select(
        *passthrough_cols,
        "_places",
        posexplode(F.slice("_lines", 2, array_size("_lines"))).alias("_pos", "_line"),
    )
    fields_df = records_df.withColumn("_fields", _split_fields(col("_line")))
    return fields_df.select(
        *passthrough_cols,
        (col("_pos") + 1).alias("record_no"),
        *(
            get("_fields", get("_places", i)).alias(name)
            for i, name in enumerate(names)
        ),
    )


def read_csv_folder(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read CSV files of any size using the parsing rules of `scan_csv`, adding `file_path`.

    Files are streamed, never loaded whole. Only paths and headers are collected to the driver.
    """
    lines_df = spark.read.text(folder).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    row_id = monotonically_increasing_id().alias("place")
    indexed_df = lines_df.select("_metadata.file_path", "value", row_id)
    headers_df = indexed_df.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    groups = headers_df.groupBy("header").agg(collect_list("file_path")).collect()
    dfs = [
        _read_files(spark, next(csv.reader([line])), paths, names)
        for line, paths in groups
    ]
    return reduce(DataFrame.union, dfs or [_read_files(spark, names, [], names)])


def staged_records(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    """Parse all staged files into string records, keyed by `file_id` and `record_no`."""
    files = STAGING_FILES.read_spread(spark, data_dir, by="file_id")
    return scan_csv(
        files.select(*passthrough_cols, "file_id", "content"), TRANSACTIONS.names
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged records as strings, regardless of column order, quoting or line endings."""
    return staged_records(spark, data_dir)


def _read_files(
    spark: SparkSession,
    header: Sequence[str],
    uris: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Read CSV files that share a header.

    Spark does not distinguish missing fields from empty ones, so ragged rows are reparsed.
    """
    columns = [f"_{i}" for i in range(len(header))]
    schema = ", ".join(f"{column} string" for column in (*columns, "_corrupt_record"))
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
    records_df = spark.read.csv(paths, schema, header=True, multiLine=True, escape='"')
    parsed = array([coalesce(column, lit("")) for column in columns])
    reparsed = _split_fields(
        regexp_replace("_corrupt_record", r"\A[\r\n]+|[\r\n]+\z", "")
    )
    fields_df = records_df.select(
        "_metadata.file_path", coalesce(reparsed, parsed).alias("_fields")
    )
    positions = {name: i for i, name in enumerate(header)}
    output_cols = (
        get("_fields", positions.get(name, -1)).alias(name) for name in names
    )
    return fields_df.select("file_path", *output_cols)


def _split_fields(line: Column) -> Column:
    raw = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def _last_header_positions(header: Column, names: Sequence[str]) -> Column:
    def find_last_index(name: Column) -> Column:
        reverse_pos = array_position(reverse(header), name)
        return when(reverse_pos > 0, array_size(header) - reverse_pos).cast("int")

    return transform(lit(list(names)), find_last_index)
