"""CSV extracts for BI tools.

Files are UTF-8 with a header line and RFC 4180 quoting (a quote inside a value
is doubled), so text with commas, quotes, line breaks or non-ASCII characters
reads back unchanged (read with ``multiLine``). Money is written as plain
decimals; doubles are written as fixed-point decimals, never in exponent form.
White space around a value is kept. A null is written as an empty field and an empty
string as a quoted one, so both read back as they were.

A file is always written to a new path, never over an existing one; jobs that
refresh extracts write each refresh into a new run folder (``procura.sources.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.sources.paths import remove_own_output

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An unquoted empty field is null. The marker only keeps a quoted one from being null as well.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}


def _plain_numbers(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.col(f.name).cast(T.DecimalType(38, 6)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write `df` as CSV at the new path `path`; returns the rows written.

    The rows are counted while they are written (an observed metric), so the
    result is computed once. An empty result leaves no file and returns 0. By
    default the path is a folder of part files, each with the header, written
    in parallel; with `single_file` the rows go through one task into one part
    file, which only suits small results. Fails if `path` already exists.
    """
    written = Observation("csv_export")
    out = _plain_numbers(df).observe(written, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    rows = int(written.get["rows"])
    if rows == 0:
        remove_own_output(df.sparkSession, path)  # the folder this call just created
    return rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
