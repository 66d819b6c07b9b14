"""Where sale records disagree about the same customer, seller, product, store or supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowpaw.plans.dimensions import KEYED_DIMENSIONS, DimensionSpec


def differing_values(conformed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per member, merged column and value: ``member`` (its natural key as JSON), column_name, value, rows.

    ``value`` is a number or a text.  Missing values (NULL, '' and 0) have a NULL value.  Equal records are
    counted first, so a member with a third of all rows is spread over all tasks.
    """
    sources = list(spec.attributes.values())
    records = conformed.groupBy(*[F.col(c).alias(f"__{n}") for n, c in spec.natural.items()], *sources).agg(
        F.count(F.lit(1)).alias("rows"))
    member = F.to_json(F.struct(*[F.col(f"__{n}").alias(n) for n in spec.natural]), {"ignoreNullFields": "false"})
    text = {f.name for f in conformed.schema.fields if isinstance(f.dataType, T.StringType)}
    values = [
        F.struct(F.lit(c).alias("column_name"), F.struct(
            (F.lit(None) if c in text else F.nullif(F.col(c), F.lit(0))).cast("double").alias("number"),
            (F.nullif(F.col(c), F.lit("")) if c in text else F.lit(None)).cast("string").alias("text")).alias("value"))
        for c in sources
    ]
    held = F.col("value.number").isNotNull() | F.col("value.text").isNotNull()
    return records.select(member.alias("member"), "rows", F.inline(F.array(*values))).groupBy(
        "member", "column_name", F.when(held, F.col("value")).alias("value")).agg(F.sum("rows").alias("rows"))


def all_differing_values(conformed: DataFrame) -> DataFrame:
    """:func:`differing_values` of all merged dimensions, with ``table_name``."""
    parts = [differing_values(conformed, s).select(F.lit(s.name).alias("table_name"), "*") for s in KEYED_DIMENSIONS if s.merged]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conflicting_members(values: DataFrame) -> DataFrame:
    """The values of all members that hold at least two in a column."""
    known = values.where("value is not null")
    torn = known.groupBy("table_name", "member", "column_name").count().where("count > 1").drop("count")
    return known.join(torn, ["table_name", "member", "column_name"])


def attribute_conflicts(values: DataFrame) -> DataFrame:
    """Per merged column: its dimension's members, those whose rows differ, and the rows whose value is not
    their member's greatest.  Missing values differ from nothing."""
    known = F.col("value").isNotNull()
    members = values.groupBy("table_name", "member", "column_name").agg(
        F.count("value").alias("held"), F.sum(F.when(known, F.col("rows"))).alias("rows"),
        F.max(F.when(known, F.struct("value", "rows"))).alias("greatest"))
    return members.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("member_count"), F.count_if(F.col("held") > 1).alias("conflict_count"),
        F.coalesce(F.sum(F.col("rows") - F.col("greatest.rows")), F.lit(0)).alias("overruled_rows"))
