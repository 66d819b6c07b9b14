"""Loading landed CSV files into the two raw feeds' typed layouts.

Both sources deliver headered CSV: comma separated, ``"`` quoted, a doubled quote inside quotes
is one quote, quoted fields may hold commas and newlines.  They differ in how fields bind and
what an empty field means:

* **nullable source (a)**: fields bind by position to the nullable schema; an unquoted empty
  field is NULL while a quoted ``""`` is ''; decimals round half away from zero to the
  column's scale (``1.005`` -> ``1.01``).
* **defaulted source (b)**: each file's header may list the 50 columns in any order and fields
  bind by header name; every empty field is '' in text and 0 in numbers; numbers keep all
  written decimals.

Files are read by Spark's CSV reader as 50 positional text fields, with a never-occurring
``nullValue`` so that unquoted-empty (NULL) and quoted-empty ('') stay apart.  A batch of (a) is
parsed once, and the reader leaves the headers out.  For (b), and in a stream, each file's first
record is its header: it is found per file with a map-side-combined ``min`` over the record
position, stored, and removed (header-only files add nothing).  For (b) each output column takes the
field at its name's position in the header, all as built-in expressions.  A field that does not fit
its type fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.schema import DEFAULTED_SCHEMA, NULLABLE_SCHEMA, RAW_NAMES
from snowpaw.session import checkpoint_root, gather_listings

# A nullValue that no landed file contains, so only an unquoted empty field reads as NULL.
NEVER_NULL = "\u0000\u0001null\u0001\u0000"
FIELDS = [f"_c{i}" for i in range(len(RAW_NAMES))]
POSITIONAL_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FIELDS])

CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": NEVER_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "recursiveFileLookup": "true",
}

FILE = "source_file"
_POS = "__record_pos"
_FIRST = "__first_pos"
_HEADER = "__header"


def positional_records(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Every CSV record of the files (or folders) as 50 text fields, with file and position."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        empty = T.StructType(
            POSITIONAL_SCHEMA.fields
            + [T.StructField(FILE, T.StringType()), T.StructField(_POS, T.LongType())]
        )
        return spark.createDataFrame([], empty)
    return with_positions(_reader(spark).csv(paths))


def _reader(spark: SparkSession) -> DataFrameReader:
    gather_listings(spark)
    return spark.read.schema(POSITIONAL_SCHEMA).options(**CSV_OPTIONS)


def with_positions(records: DataFrame, *extra: str) -> DataFrame:
    """Tag records of a file scan with their file and a position increasing within each file.

    A file scan reads each (unsplit, multi-line) file front to back inside one task, so the
    generated id grows with the record's place in its file.
    """
    path = F.col(FILE) if FILE in records.columns else F.col("_metadata.file_path")
    return records.select(*FIELDS, *extra, path.alias(FILE), F.monotonically_increasing_id().alias(_POS))


def _stored(per_file: DataFrame) -> DataFrame:
    """The small per-file table, kept so that measuring and joining it parse nothing again."""
    checkpoint_root(per_file.sparkSession)
    return per_file.checkpoint()


def _without_headers(records: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Data records only: each file's first record (its header) removed."""
    firsts = _stored(records.groupBy(FILE).agg(F.min(_POS).alias(_FIRST)))
    return lookup_join(records, firsts, [FILE], policy).where(F.col(_POS) != F.col(_FIRST))


def _checked_cast(text: Column, dtype: T.DataType, name: str) -> Column:
    """Cast text to ``dtype``; a non-NULL text that does not fit fails the job."""
    casted = text.try_cast(dtype)
    return F.when(text.isNull() | casted.isNotNull(), casted).otherwise(
        F.raise_error(
            F.concat(F.lit(f"field {name} does not fit {dtype.simpleString()}: '"), text, F.lit("'"))
        ).cast(dtype)
    )


def bind_nullable(records: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Records of nullable-source files as rows of the nullable schema (bound by position)."""
    data = _without_headers(records, policy)
    return data.select(*_nullable_columns(), F.col(FILE))


def _nullable_columns() -> list[Column]:
    cols = []
    for f, field in zip(FIELDS, NULLABLE_SCHEMA.fields):
        text = F.col(f)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        else:
            # Decimal casts round half away from zero to the column's scale.
            cols.append(_checked_cast(text, field.dataType, field.name).alias(field.name))
    return cols


def bind_defaulted(records: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Records of defaulted-source files as rows of the defaulted schema (bound by name).

    The position of every column name is looked up once per file, in the small per-file
    header table; each record then picks its fields by those positions.
    """
    headers = records.groupBy(FILE).agg(
        F.min(_POS).alias(_FIRST),
        F.min_by(F.array(*FIELDS), F.col(_POS)).alias(_HEADER),
    )
    positions = _stored(headers.select(
        FILE,
        _FIRST,
        *[
            F.array_position(F.col(_HEADER), F.lit(f.name)).cast("int").alias(f"__at_{f.name}")
            for f in DEFAULTED_SCHEMA.fields
        ],
    ))
    data = lookup_join(records, positions, [FILE], policy).where(F.col(_POS) != F.col(_FIRST))
    packed = data.select(
        F.col(FILE),
        F.array(*FIELDS).alias("__fields"),
        *[f"__at_{f.name}" for f in DEFAULTED_SCHEMA.fields],
    )
    cols = []
    for field in DEFAULTED_SCHEMA.fields:
        at = F.col(f"__at_{field.name}")
        text = F.when(at > 0, F.element_at(F.col("__fields"), F.greatest(at, F.lit(1)))).otherwise(
            F.raise_error(F.concat(F.lit(f"header lacks column {field.name} in "), F.col(FILE)))
        )
        if isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(text, F.lit("")).alias(field.name))
        else:
            blank = text.isNull() | (text == F.lit(""))
            value = F.when(blank, F.lit(0).cast(field.dataType)).otherwise(
                _checked_cast(text, field.dataType, field.name)
            )
            cols.append(value.alias(field.name))
    return packed.select(*cols, F.col(FILE))


def records_per_file(records: DataFrame) -> DataFrame:
    """Data records per file (the header excluded); a header-only file counts 0."""
    return records.groupBy(FILE).agg((F.count(F.lit(1)) - F.lit(1)).cast("bigint").alias("row_count"))


def read_nullable_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Nullable-source CSV files as typed rows of the nullable schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], NULLABLE_SCHEMA)
    return _reader(spark).option("header", "true").csv(paths).select(*_nullable_columns())


def read_defaulted_csv(
    spark: SparkSession, paths: Sequence[str] | str, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Defaulted-source CSV files as typed rows of the defaulted schema."""
    return bind_defaulted(positional_records(spark, paths), policy).drop(FILE)
