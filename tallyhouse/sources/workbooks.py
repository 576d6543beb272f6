"""XLSX workbooks as a Spark source and sink.

A workbook is a non-splittable compressed archive, so each is processed by one task and parallelism
depends on the file count. Python only decodes and encodes cells; all cleansing happens in Spark.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from tallyhouse.functions.cleansing import is_not_blank
from tallyhouse.functions.measures import to_utc_ntz
from tallyhouse.plans.parallelism import spread
from tallyhouse.plans.staging import staged
from tallyhouse.schema import TIME
from tallyhouse.sources.task_files import whole_file
from tallyhouse.sources.xlsx_reader import (
    DATE_CELL,
    MAX_ROWS,
    NO_VALUE,
    NUMBER_CELL,
    TEXT_CELL,
    Row,
    count_records,
    try_read_rows,
)
from tallyhouse.sources.xlsx_writer import write_workbook

# Every workbook is a zip archive, which starts with the magic bytes "PK".
HAS_ZIP_SIGNATURE = "coalesce(startswith(content, X'504B'), false)"
# Small enough to open comfortably and to keep a sheet under the 2 GiB limit of a non-ZIP64 entry.
ROWS_PER_WORKBOOK = 100_000

_ROWS_PER_BATCH = 4_096
_STRING_LIST_TYPE = pa.list_(pa.string())


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read a folder's files into the landed response schema, using each path as the `file_id`.

    Subfolders such as `feed=deposits` become partition columns. Filtering on those or on
    `fetched_at` (the modification time in UTC) prunes files without opening them.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.drop("length").selectExpr(
        "path AS file_id",
        f"{to_utc_ntz('_metadata.file_modification_time')} AS fetched_at",
        "200 AS status_code",
        "CAST(NULL AS string) AS content_type",
        "* EXCEPT (path, modificationTime)",
    )


def read_sheet_rows(
    files_df: DataFrame,
    with_header: bool = True,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Decode the data rows of the first sheet in each `content`, keeping the file's other columns.

    Adds `readable`, `row_no` (zero-based), `cells` (numbers in plain notation, dates as ISO strings),
    `kinds` (one type code per cell, see `cell_kind`) and `header`. A workbook that is even partly
    unreadable, or has no data rows, yields one row with a null `row_no`, so every file is reported.
    If `columns` is set, only the first column matching each header is kept and short rows are padded.
    """
    schema = StructType([field for field in files_df.schema if field.name != "content"])
    schema.add("readable", BooleanType()).add("row_no", LongType())
    schema.add("cells", ArrayType(StringType())).add("kinds", StringType())
    schema.add("header", ArrayType(StringType()))
    field_names = schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_columns = batch.drop_columns("content").columns
            for rows in batched(
                _decode_workbooks(batch["content"], with_header, columns),
                _ROWS_PER_BATCH,
            ):
                file_indices, *values = zip(*rows)
                types = (
                    pa.bool_(),
                    pa.int64(),
                    _STRING_LIST_TYPE,
                    pa.string(),
                    _STRING_LIST_TYPE,
                )
                repeated_columns = [
                    column.take(pa.array(file_indices)) for column in file_columns
                ]
                yield pa.record_batch(
                    [*repeated_columns, *map(pa.array, values, types)], field_names
                )

    return files_df.mapInArrow(decode, schema)


def _decode_workbooks(
    contents: pa.Array, with_header: bool, columns: Collection[str] | None
) -> Iterator[tuple]:
    for file_index, content in enumerate(contents):
        rows = try_read_rows(content.as_py())
        row_iter = iter(rows or ())
        header, _ = next(row_iter, (None, None))
        if columns is not None and header is not None:
            indices = [header.index(name) for name in columns if name in header]
            header, row_iter = [header[index] for index in indices], _select_columns(
                row_iter, indices, len(header)
            )
        row_no = None
        for row_no, (cells, kinds) in enumerate(row_iter):
            yield file_index, True, row_no, cells, kinds, (
                header if with_header else None
            )
        if row_no is None:
            yield file_index, rows is not None, None, None, None, None


def _select_columns(
    rows: Iterable[Row], indices: list[int], width: int
) -> Iterator[Row]:
    for cells, kinds in rows:
        if len(cells) < width:
            cells, kinds = cells + [None] * (width - len(cells)), kinds.ljust(
                width, NO_VALUE
            )
        yield [cells[index] for index in indices], "".join(
            [kinds[index] for index in indices]
        )


def cell_kind(index: str | int) -> str:
    """Return a SQL expression for the cell type code at zero-based `index` in a `read_sheet_rows` row."""
    return f"substring(kinds, {index} + 1, 1)"


def ingest_workbooks(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode each workbook once and return the non-blank cells and the unreadable files."""
    rows = staged(
        read_sheet_rows(spread(files_df.select("file_id", "content"), "file_id"))
    )
    return _extract_typed_cells(rows), rows.filter("NOT readable").select("file_id")


def _extract_typed_cells(rows: DataFrame) -> DataFrame:
    cells_df = rows.selectExpr(
        "file_id", "row_no", "kinds", "header", "posexplode(cells) AS (column_no, cell)"
    )
    kind_expr = cell_kind("column_no")
    return cells_df.filter(is_not_blank("cell")).selectExpr(
        "file_id",
        "row_no",
        "column_no",
        "nullif(get(header, column_no), '') AS header",
        f"IF({kind_expr} = '{TEXT_CELL}', cell, NULL) AS text_value",
        f"CAST(IF({kind_expr} = '{NUMBER_CELL}', cell, NULL) AS double) AS number_value",
        f"CAST(IF({kind_expr} = '{DATE_CELL}', cell, NULL) AS {TIME}) AS time_value",
    )


def record_count(content: Column) -> Column:
    """Count a workbook's rows, excluding the header. Returns null for null or unreadable content."""

    def count(contents: pa.Array) -> pa.Array:
        counts = [
            count_records(item.as_py()) if item.is_valid else None for item in contents
        ]
        return pa.array(counts, pa.int64())

    return arrow_udf(count, LongType())(content)


def write_workbooks(
    rows: DataFrame, folder: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Return one (`workbook`, `row_count`) row per file; evaluating it writes `rows` to `folder`.

    Each partition writes its own workbooks, whose names sort in row order. A retried task reuses
    the same file names, so the input must have a deterministic order, such as a global sort.
    """
    if not 0 < rows_per_workbook < MAX_ROWS:
        raise ValueError(f"a sheet holds a header and from 1 to {MAX_ROWS - 1} rows")
    header = rows.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, chunks in groupby(
            _parts(batches, rows_per_workbook), lambda chunk: chunk[0]
        ):
            name = workbook_name(partition_id, file_index)
            with whole_file(f"{folder}/{name}") as stream:
                row_count = write_workbook(
                    stream, header, (batch for _, batch in chunks)
                )
            yield pa.record_batch({"workbook": [name], "row_count": [row_count]})

    return rows.mapInArrow(encode, "workbook string, row_count bigint")


def workbook_name(partition_id: int, file_index: int) -> str:
    return f"part-{partition_id:07d}-{file_index:05d}.xlsx"


def _parts(
    batches: Iterable[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the batches every `rows_per_file` rows and yield (file index, chunk) pairs."""
    row_offset = 0
    for batch in batches:
        while batch.num_rows:
            chunk = batch.slice(0, rows_per_file - row_offset % rows_per_file)
            yield row_offset // rows_per_file, chunk
            row_offset += chunk.num_rows
            batch = batch.slice(chunk.num_rows)
