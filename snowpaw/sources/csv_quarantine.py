"""Landed CSV files of mixed quality: records that fit their schema, and the others with the reason.

Files are parsed once, into text fields that are stored; headers, typed rows and faults all come from
there.  Rules for quotes, missing values and the binding of columns are those of
:mod:`snowpaw.sources.csv_landing`, but one faulty record does not fail its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.schema import DEFAULTED_SCHEMA, NULLABLE_SCHEMA
from snowpaw.session import gather_listings, scratch_path
from snowpaw.sources.csv_landing import CSV_OPTIONS, FIELDS, FILE, POSITIONAL_SCHEMA, with_positions

TEXTS = "fields"
RAW = "raw_text"
RECORD = "record"
FAULT = "fault"
STORED = f"{TEXTS} array<string>, {RAW} string, {FILE} string, {RECORD} bigint"

# Number fields in plain notation: no exponent, no blanks, no thousands separator.
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?$"


def parse_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every record of the files: its fields as text, its file, a number that grows within the file, and,
    where it has another number of fields than the schema, its raw text."""
    schema = T.StructType([*POSITIONAL_SCHEMA.fields, T.StructField(RAW, T.StringType())])
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW}
    if not paths:
        return spark.createDataFrame([], STORED)
    gather_listings(spark)
    records = spark.read.schema(schema).options(**options).csv(list(paths)).withColumn(FILE, F.col("_metadata.file_path"))
    path = scratch_path(spark, "csv-records")
    with_positions(records, RAW).select(F.array(*FIELDS).alias(TEXTS), RAW, FILE, F.col("__record_pos").alias(RECORD)).write.parquet(path)
    return spark.read.parquet(path)


def _number(text: Column, field: T.StructField) -> tuple[Column, Column]:
    """The value of a number field, and whether its text fits."""
    value = text.try_cast(field.dataType)
    fits = text.rlike(WHOLE if isinstance(field.dataType, T.IntegerType) else DECIMAL) & value.isNotNull()
    if isinstance(field.dataType, T.DoubleType):
        fits = fits & (F.abs(value) < float("inf"))
    return F.when(fits, value), fits


def checked_rows(records: DataFrame, by_name: bool, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Data records as typed rows with file, ``record`` (its number in the file), raw text and ``fault``.

    ``by_name`` says that columns bind by each file's header and that missing values are '' and 0, as the
    defaulted source has them; else they bind by position and an unquoted empty field is NULL.  A fault
    names the first column whose text does not fit, or the wrong number of fields; fitting rows have none.
    """
    first = [F.min(RECORD).alias("__first")]
    if by_name:
        first.append(F.min_by(TEXTS, RECORD).alias("__header"))
    path = scratch_path(records.sparkSession, "csv-headers")
    records.groupBy(FILE).agg(*first).write.parquet(path)
    headers = records.sparkSession.read.parquet(path)
    schema = DEFAULTED_SCHEMA if by_name else NULLABLE_SCHEMA
    if by_name:
        at = F.transform(F.array(*[F.lit(n) for n in schema.names]), lambda n: F.array_position("__header", n).cast("int"))
        lacking = F.raise_error(F.concat(F.lit("header lacks a column in "), F.col(FILE))).cast("array<int>")
        headers = headers.withColumn("__at", at).withColumn("__at", F.when(F.exists("__at", lambda n: n == 0), lacking).otherwise(F.col("__at")))
    data = lookup_join(records, headers, [FILE], policy).where(f"{RECORD} > __first")
    texts = F.transform("__at", lambda n: F.coalesce(F.get(TEXTS, n - 1), F.lit(""))) if by_name else F.col(TEXTS)
    data = data.withColumn("__texts", texts)

    columns, faults = [], [F.when(F.col(RAW).isNotNull(), F.lit(f"not {len(FIELDS)} fields"))]
    for i, field in enumerate(schema.fields):
        text = F.col("__texts")[i]
        if isinstance(field.dataType, T.StringType):
            columns.append(text.alias(field.name))
            continue
        value, fits = _number(text, field)
        if by_name:
            value, fits = F.when(text == "", F.lit(0).cast(field.dataType)).otherwise(value), fits | (text == "")
        columns.append(value.alias(field.name))
        fault = F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: '"), text, F.lit("'"))
        faults.append(F.when(~fits, fault))  # NULL text fits
    return data.select(*columns, FILE, (F.col(RECORD) - F.col("__first")).alias(RECORD), TEXTS, RAW, F.coalesce(*faults).alias(FAULT))
