"""JSON, CSV and text file I/O. Each writer's output round-trips through the matching reader."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct, to_json, translate
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from reelkin.functions.sizes import total_bytes
from reelkin.settings import CSV_FILE_BYTES

Schema = StructType | str

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Row sizes are measured in chunks to detect runs of large rows without overweighting a single outlier.
_ROWS_PER_CHUNK = 1024


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_jsonl(
    spark: SparkSession, path: str, schema: Schema | None = None, mode: str = "FAILFAST"
) -> DataFrame:
    """Read JSON Lines, inferring the schema if none is given. By default a malformed record fails the job."""
    return spark.read.json(path, schema=schema, mode=mode)


def read_json_array(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read files that each contain one JSON array of records. They are not splittable, so prefer many files."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def read_multiline_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV with a header, multiline fields and doubled quotes. ``renames`` maps headers to column names.

    An explicit schema is matched by name, so columns may appear in any order and extra columns are ignored. The job
    fails if a schema column is missing from the header, headers differ between files, or a record is malformed.

    An empty field is read as null and ``""`` as an empty string. Spark distinguishes the two only if ``nullValue`` is
    non-empty, so it is set to a random sentinel that will not occur in the data.

    Multiline CSV is not splittable, so prefer many files, as written by :func:`write_csv`.
    """
    renames = dict(renames or {})
    options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    options |= _CSV_OPTIONS
    if schema is None:
        return spark.read.csv(path, inferSchema=True, **options).withColumnsRenamed(
            renames
        )
    dtypes = {field.name: field.dataType for field in to_struct_type(schema)}
    header = (
        list(dtypes)
        if spark.read.text(path).isEmpty()
        else spark.read.csv(path, **options).columns
    )
    columns = [renames.get(name, name) for name in header]
    if missing_columns := [name for name in dtypes if name not in columns]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_columns)}")
    file_schema = StructType(
        [
            StructField(name, dtypes.get(renames.get(name, name), StringType()))
            for name in header
        ]
    )
    return spark.read.csv(path, file_schema, **options).toDF(*columns).select(*dtypes)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as a seed list, from tuples or dicts. Spark knows its size when planning joins."""
    struct_type = to_struct_type(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory, with a header in each file.

    Multiline CSV is not splittable, so row sizes are measured first and each file is capped at roughly
    ``spark.reelkin.csvFileBytes``, regardless of how ``df`` is partitioned.
    """
    rows_per_file = _estimate_rows_per_file(df, CSV_FILE_BYTES.get(df.sparkSession))
    df.write.options(
        **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path, mode="overwrite")


def _estimate_rows_per_file(df: DataFrame, max_bytes: int) -> int:
    """Estimate how many consecutive rows fit in ``max_bytes``, based on the chunk with the largest rows."""
    chunks = df.groupBy(
        expr(f"monotonically_increasing_id() DIV {_ROWS_PER_CHUNK} AS run")
    )
    chunk_sizes = chunks.agg(
        count("*").alias("n_rows"), total_bytes(df.schema).alias("size")
    )
    rows_per_file_expr = f"min(if(size > {max_bytes}, n_rows, {_ROWS_PER_CHUNK}) * {max_bytes}L DIV size)"
    return chunk_sizes.selectExpr(rows_per_file_expr).first()[0] or 1


def write_text_column(df: DataFrame, column: str, path: str) -> None:
    """Overwrite a text directory with a column's non-null values, one per line. Embedded line breaks become spaces."""
    lines = df.where(col(column).isNotNull()).select(
        translate(col(column).cast("string"), "\r\n", "  ")
    )
    lines.write.mode("overwrite").text(path)


def write_jsonl(
    df: DataFrame, path: str, single_file: bool = False, compression: str | None = None
) -> None:
    """Overwrite a JSON Lines directory. ``single_file`` writes from one task, so use it only for small results."""
    writer = (df.repartition(1) if single_file else df).write.options(
        **_TIMESTAMP_OPTIONS
    )
    writer.json(path, mode="overwrite", compression=compression)


def overwrite_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> None:
    """Overwrite a table in place, in any format the session has a connector for."""
    df.write.format(file_format).options(**options).mode("overwrite").save(path)


def write_json_array(df: DataFrame, path: str, num_files: int) -> None:
    """Overwrite a directory with ``num_files`` files that each contain one JSON array of records.

    Each task streams its records between opening and closing bracket lines, so no array is built in memory.
    """
    if num_files < 1:
        raise ValueError("files must be at least 1")
    record_json = to_json(
        struct("*"), {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )
    records = df.select(record_json.alias("line")).selectExpr(
        f"int(pmod(xxhash64(line, spark_partition_id()), {num_files})) AS file",
        "1 AS section",
        "line",
    )
    brackets = df.sparkSession.range(num_files, numPartitions=1).selectExpr(
        "int(id) AS file", "stack(2, 0, '[', 2, ']') AS (section, line)"
    )
    lines = (
        records.unionByName(brackets)
        .repartitionById(num_files, "file")
        .sortWithinPartitions("section")
    )
    # The lower 33 bits of the generated ID are the row index within the partition.
    numbered = lines.withColumn(
        "line_no", expr("monotonically_increasing_id() - shiftleft(bigint(file), 33)")
    )
    numbered.selectExpr(
        "if(section = 1 AND line_no > 1, concat(',', line), line)"
    ).write.mode("overwrite").text(path)
