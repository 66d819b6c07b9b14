"""Keeping a standing warehouse up to date with new sales, without building it anew.

An update costs as much as the new rows and the dimensions, not as much as all sales so far.  For
this, the store keeps more than the warehouse shows:

* ``members_<dimension>``: every natural key ever met, with its merged attributes and its surrogate key.
  A customer or product whose merged pet or category does not exist is no dimension row
  (``listed`` is false), but keeps its key in case that changes;
* ``waiting_sales``: sales that resolve, but to a customer or product that is not listed;
* ``sums_<keys>``: sums of the fact by surrogate key, from which the marts are made.

New rows can list a member or take it off the list.  Its sales then move between the fact and the
waiting ones by their keys.  A first load is an update of an empty store, and numbers its members as
a full build does.

Everything that an update changes is published together, along with the list of deliveries taken.  An
update that fails changes nothing, and handing the same deliveries over again changes nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.functions.dates import sale_date_or_null
from snowpaw.functions.money import as_double, exact_sum
from snowpaw.operators.conform import conform_nullable, union_sources
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.operators.merge import ROW_COUNT, merge_by_max
from snowpaw.operators.numbering import asc, dense_number, row_ids
from snowpaw.plans import dimensions as D
from snowpaw.plans.facts import FACT_COLUMNS, LOOKUPS, unnumbered_fact
from snowpaw.plans.marts import FROM_SUMS, MART_DIMENSIONS, MART_KEYS, MART_NAMES
from snowpaw.plans.warehouse import build_together
from snowpaw.schema import RAW_NAMES
from snowpaw.session import checkpoint_root, scratch_path
from snowpaw.sources.versions import Change, VersionedStore

RAW_A = "raw_sales_a"
DELIVERIES = "deliveries"
WAITING = "waiting_sales"
DISTINCT = tuple(spec for spec in D.KEYED_DIMENSIONS if not spec.merged)
MERGED = tuple(spec for spec in D.KEYED_DIMENSIONS if spec.merged)


def members_table(spec: D.DimensionSpec) -> str:
    return spec.name.replace("dim_", "members_")


def sums_table(keys: Sequence[str]) -> str:
    return "_".join(["sums", *[k.removesuffix("_key") for k in keys]])


def _last(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def _absent(rows: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose values in ``columns`` no stored row has; NULL equals NULL."""
    known = stored.select(*[F.col(c).alias(f"__{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return rows.join(known, same, "left_anti")


def _add_days(change: Change, rows: DataFrame) -> DataFrame:
    days = D.build_dim_date(rows)
    if change.exists("dim_date"):
        days = _absent(days, change.read("dim_date"), ["date_key"])
    return change.append("dim_date", days)


def _add_tuples(change: Change, spec: D.DimensionSpec, rows: DataFrame) -> DataFrame:
    found, last = D.members(rows, spec), 0
    if change.exists(spec.name):
        stored = change.read(spec.name)
        found, last = _absent(found, stored, list(spec.natural)), _last(stored, spec.key)
    numbered = dense_number(found, [asc(c) for c in spec.order], spec.key)
    return change.append(spec.name, numbered.select((F.col(spec.key) + last).cast("int").alias(spec.key), *spec.output))


def _merge_members(change: Change, spec: D.DimensionSpec, rows: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Take new records into the members' maxima, then number new members and list the dimension."""
    merged = merge_by_max(rows, spec.natural, spec.attributes).withColumn(spec.key, F.lit(None).cast("int"))
    table, last = members_table(spec), 0
    if change.exists(table):
        stored = change.read(table)
        last = _last(stored, spec.key)
        merged = stored.select(*merged.columns).unionByName(merged).groupBy(*spec.natural).agg(
            *[F.max(c).alias(c) for c in (*spec.attributes, spec.key)], F.sum(ROW_COUNT).alias(ROW_COUNT))
    listed = F.lit(True)
    if spec.parent:
        parent = change.read(spec.parent.table).select(spec.parent.key, *spec.parent.columns)
        merged = lookup_join(merged, parent, list(spec.parent.columns), policy, how="left", derived=True)
        listed = F.col(spec.parent.key).isNotNull()
    checkpoint_root(merged.sparkSession)
    merged = merged.withColumn("listed", listed).checkpoint()
    # Listed members first: a first load then numbers them without gaps.
    fresh = dense_number(
        merged.where(F.col(spec.key).isNull()).drop(spec.key), [F.desc("listed"), *[asc(c) for c in spec.order]], spec.key)
    fresh = fresh.withColumn(spec.key, (F.col(spec.key) + last).cast("int"))
    members = change.replace(table, merged.where(F.col(spec.key).isNotNull()).unionByName(fresh))
    return change.replace(spec.name, members.where("listed").select(spec.key, *spec.output))


def _marked(sales: DataFrame, members: dict[str, DataFrame], policy: JoinPolicy) -> DataFrame:
    """Sales with ``marked``: whether any of the given members is theirs."""
    for key, some in members.items():
        sales = lookup_join(sales, some.select(key, F.lit(True).alias(f"__{key}")), [key], policy, how="left")
    marks = [f"__{key}" for key in members]
    return sales.withColumn("marked", F.coalesce(*marks, F.lit(False))).drop(*marks)


def _sums(sales: DataFrame, keys: Sequence[str], sign: int) -> DataFrame:
    """Sums by key.  Amounts and quantities that are not NULL are counted too: taking rows away must
    not leave 0 where no value is left."""
    return sales.groupBy(*keys).agg(
        (exact_sum(F.col("total_price")) * sign).cast("decimal(38,6)").alias("revenue"), (F.sum("quantity") * sign).alias("units"),
        (F.count(F.lit(1)) * sign).alias("rows"), (F.count("total_price") * sign).alias("priced"),
        (F.count("quantity") * sign).alias("counted"))


def _update_sums(change: Change, keys: Sequence[str], added: DataFrame, removed: DataFrame | None) -> DataFrame:
    sums = _sums(added, keys, 1)
    if removed is not None:
        sums = sums.unionByName(_sums(removed, keys, -1))
    table = sums_table(keys)
    if change.exists(table):
        sums = change.read(table).unionByName(sums)
    total = sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "rows", "priced", "counted")])
    return change.replace(table, total.where("rows > 0").select(
        *keys, F.expr("if(priced > 0, revenue, null)").alias("revenue"), F.expr("if(counted > 0, units, null)").alias("units"),
        "rows", "priced", "counted"))


def take_sales(
    change: Change, rows: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, marts: bool = True, extra: tuple[str, ...] = (),
) -> DataFrame:
    """Take conformed sale rows into the warehouse; return those of them and of the waiting sales that are
    in the fact now, with ``extra`` columns (NULL for the latter).  An unparseable sale_date fails."""
    before = {s.key: change.read(members_table(s)).where("listed") for s in MERGED if s.parent and change.exists(members_table(s))}
    build_together({"dim_date": lambda: _add_days(change, rows)} | {s.name: lambda s=s: _add_tuples(change, s, rows) for s in DISTINCT})
    build_together({s.name: lambda s=s: _merge_members(change, s, rows, policy) for s in MERGED})

    members = {spec.name: change.read(members_table(spec)) for _, spec in LOOKUPS}
    found = unnumbered_fact(rows, members | {"dim_date": change.read("dim_date")}, policy, extra=extra)
    if change.exists(WAITING):
        found = found.unionByName(change.read(WAITING), allowMissingColumns=True)
    unlisted = {s.key: members[s.name].where("not listed") for s in MERGED if s.parent}
    found = _marked(found.checkpoint(), unlisted, policy).checkpoint()

    # Sales of members that were listed until now leave the fact; mostly there are none.
    removed, last = None, 0
    if change.exists("fact_sales"):
        fact = change.read("fact_sales")
        last = _last(fact, "sale_key")
        gone = {key: old.select(key).join(unlisted[key].select(key), key).checkpoint() for key, old in before.items()}
        gone = {key: some for key, some in gone.items() if not some.isEmpty()}
        if gone:
            fact = _marked(fact, gone, policy)
            removed = fact.where("marked").drop("sale_key", "marked").checkpoint()
            change.replace("fact_sales", fact.where("not marked").drop("marked"))
    waiting = found.where("marked").drop("marked", *extra)
    change.replace(WAITING, waiting if removed is None else waiting.unionByName(removed))
    added = row_ids(found.where("not marked").drop("marked"), "sale_key", "bigint").withColumn("sale_key", F.col("sale_key") + last)
    change.append("fact_sales", added.select(*FACT_COLUMNS))

    if marts:
        sums = {keys: lambda keys=keys: _update_sums(change, keys, added, removed) for keys in set(MART_KEYS.values())}
        sums = build_together(sums)
        dims = {name: change.read(name) for name in {d for names in MART_DIMENSIONS.values() for d in names}}
        build_together({n: lambda n=n: change.replace(n, FROM_SUMS[n](sums[MART_KEYS[n]], dims, policy)) for n in MART_NAMES})
    return added


def start_warehouse(
    store: VersionedStore, feed_a: DataFrame, feed_b: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, marts: bool = True,
) -> None:
    """Load both feeds into an empty store: the nine snowflake tables and, if asked for, the six marts."""
    with store.change() as change:
        if change.exists("fact_sales"):
            raise ValueError(f"{store.root} holds a warehouse already")
        take_sales(change, union_sources(feed_a, feed_b), policy, marts)


def judge_deliveries(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, accepted, row_count): whether all sale dates of a delivery are real or NULL."""
    fits = F.col("sale_date").isNull() | sale_date_or_null(F.col("sale_date")).isNotNull()
    return deliveries.groupBy("delivery_id").agg(F.min(fits).alias("accepted"), F.count(F.lit(1)).alias("row_count"))


def apply_deliveries(store: VersionedStore, deliveries: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Bring a standing warehouse up to date with deliveries of the nullable source.

    Rows that share a ``delivery_id`` are one delivery.  It is refused as a whole if any of its sale dates
    is neither NULL nor a real month/day/year date; a refused delivery reaches no table but the list.
    Deliveries on the list are left out, so handing some over again does no harm.  Marts are updated if
    the store has them.

    Returns the list of all deliveries so far: delivery_id, accepted, row_count, and, as of when it was
    taken, how many of its rows the fact holds and their revenue.
    """
    spark = store.spark
    if store.exists(DELIVERIES):
        deliveries = deliveries.join(store.read(DELIVERIES).select("delivery_id"), "delivery_id", "left_anti")
    path = scratch_path(spark, "delivery-verdicts")
    judge_deliveries(deliveries).write.parquet(path)
    verdicts = spark.read.parquet(path)  # files tell Spark its size, and so how to join it
    if verdicts.isEmpty():
        return store.read(DELIVERIES)
    path = scratch_path(spark, "accepted-deliveries")
    deliveries.join(verdicts.where("accepted").select("delivery_id"), "delivery_id").select(
        "delivery_id", *RAW_NAMES).write.parquet(path)
    accepted = spark.read.parquet(path)
    with store.change() as change:
        change.append(RAW_A, accepted.drop("delivery_id"))
        added = take_sales(
            change, conform_nullable(accepted, ["delivery_id"]), policy, change.exists(MART_NAMES[0]), ("delivery_id",))
        held = added.where("delivery_id is not null").groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("fact_rows"), as_double(exact_sum(F.col("total_price"))).alias("revenue"))
        change.append(DELIVERIES, verdicts.join(held, "delivery_id", "left").select(
            "delivery_id", "accepted", "row_count", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), "revenue"))
    return store.read(DELIVERIES)
