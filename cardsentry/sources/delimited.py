"""Reading delimited text files, such as the daily transaction files.

Files are UTF-8 with a header line and ``;`` between fields.  Every field is
read as text and bound by its header name, not by position; typing happens in
staging, where bad values can be quarantined instead of failing the read.

Each file is read once, by one task, with its own header: Spark's CSV reader
binds all files by the first one's columns.  Rows leave the task in blocks, so
its memory follows the largest file, not the rows in it.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result",
    "terminal",
)
#: Bytes of a file that are parsed at once; no row may be longer.
BLOCK_BYTES = 16 << 20
_VISIBLE = re.compile(rb"\S")


def _file_rows(name: str, content: bytes, columns: tuple[str, ...], sep: str) -> Iterator[pa.RecordBatch]:
    """The rows of one file in blocks; an empty file has none."""
    if not _VISIBLE.search(content):
        return
    end = content.find(b"\n") if b"\n" in content else len(content)
    line = content[:end].decode("utf-8-sig").rstrip("\r")
    header = [field.strip() for field in next(csv.reader([line], delimiter=sep), [])]
    places = [header.index(c) if c in header else None for c in columns]
    if all(place is None for place in places):
        raise ValueError(f"{name}: the first line names none of the columns {', '.join(columns)}")
    if not _VISIBLE.search(content, end):
        return
    wanted = [f"missing {c}" if place is None else str(place) for c, place in zip(columns, places, strict=True)]
    try:
        blocks = arrow_csv.open_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                column_names=[str(i) for i in range(len(header))], skip_rows=1, block_size=BLOCK_BYTES
            ),
            arrow_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                include_columns=wanted, include_missing_columns=True,
                column_types={c: pa.string() for c in wanted},
                null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False,
            ),
        )
        for block in blocks:
            # Files that were joined into one repeat their header line between the rows.
            same = [
                pc.fill_null(pc.equal(block.column(i), columns[i]), False)
                for i, place in enumerate(places) if place is not None
            ]
            rows = block.filter(pc.invert(reduce(pc.and_, same)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.repeat(pa.scalar(name), len(rows))], names=[*columns, "file_name"]
            )
    except pa.ArrowInvalid as broken:
        raise ValueError(f"{name}: {broken}") from broken


def parse_delimited(
    files: DataFrame, columns: tuple[str, ...] = TRANSACTION_COLUMNS, sep: str = ";"
) -> DataFrame:
    """Rows of text files given as ``file_name`` and ``content``, the file's bytes.

    Returns string columns ``columns`` plus ``file_name``.  A column missing from a
    file's header reads as NULL; other columns are ignored.  An empty field reads as
    NULL, a quoted empty field as ``""``.  A byte order mark, either line end, quoted
    separators and line ends, and doubled quotes are understood.  A file without a
    header, or with a row of another length than its header, fails the read with an
    error that names the file, so no row is lost unseen.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                yield from _file_rows(name.as_py(), content.as_py() or b"", columns, sep)

    # Ship the parser with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join(f"`{c}` string" for c in (*columns, "file_name"))
    return files.select("file_name", "content").mapInArrow(parse, schema)


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    columns: tuple[str, ...] = TRANSACTION_COLUMNS,
    sep: str = ";",
) -> DataFrame:
    """The rows of all text files under ``paths``, as :func:`parse_delimited` gives them."""
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return parse_delimited(spark.read.format("binaryFile").load(paths).select(name, "content"), columns, sep)
