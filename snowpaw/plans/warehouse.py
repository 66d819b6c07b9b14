"""Whole-warehouse jobs: build the snowflake, build the marts, refresh both.

Each layer is written once and read back, so later steps start from stored tables instead of
re-deriving the snowflake from the raw feeds.  A job that replaces stored tables builds all of
them aside first, so a failing build leaves every old table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from snowpaw.operators.conform import union_sources
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy
from snowpaw.plans import dimensions as D
from snowpaw.plans.facts import LOOKUPS, build_fact_sales
from snowpaw.plans.marts import BUILDERS, MART_DIMENSIONS, MART_NAMES
from snowpaw.session import drop_scratch, scratch_path
from snowpaw.sources.tables import TableStore
from snowpaw.sources.versions import VersionedStore

SNOWFLAKE_NAMES = (
    "dim_category",
    "dim_customer",
    "dim_date",
    "dim_pet",
    "dim_product",
    "dim_seller",
    "dim_store",
    "dim_supplier",
    "fact_sales",
)
WAREHOUSE_NAMES = tuple(sorted(SNOWFLAKE_NAMES + MART_NAMES))
SPECS = {spec.name: spec for spec in D.KEYED_DIMENSIONS}


# Tables built at the same time; each is its own Spark job chain on the shared cluster.
PARALLEL_BUILDS = 6


def build_together(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table builds concurrently; the first failure is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PARALLEL_BUILDS, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}


def snowflake_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in SNOWFLAKE_NAMES}


def inputs_of(name: str) -> tuple[str, ...]:
    """The warehouse tables that a table is built from, next to the raw feeds."""
    if name in MART_DIMENSIONS:
        return ("fact_sales", *MART_DIMENSIONS[name])
    if name == "fact_sales":
        return ("dim_date", *[spec.name for _, spec in LOOKUPS])
    parent = SPECS[name].parent if name in SPECS else None
    return (parent.table,) if parent else ()


def layers(names: Iterable[str], stored: Iterable[str] = ()) -> list[list[str]]:
    """The named tables and all that they need beyond the stored ones, in layers whose tables can
    be built side by side."""
    stored, level = set(stored), {}

    def visit(name: str) -> int:
        if name in stored:
            return 0
        if name not in level:
            level[name] = 1 + max([visit(i) for i in inputs_of(name)], default=0)
        return level[name]

    for name in names:
        visit(name)
    return [sorted(n for n in level if level[n] == at) for at in sorted(set(level.values()))]


def build_tables(
    store: TableStore,
    conformed: DataFrame,
    names: Iterable[str],
    policy: JoinPolicy = DEFAULT_POLICY,
    stored: Iterable[str] = (),
    key_type: str = "int",
) -> None:
    """Build and store the named tables and the tables that they need, but for those in ``stored``.

    ``key_type`` is that of the fact's sale_key: "bigint" for more than 2,147,483,647 rows.
    """
    counts: dict[str, DataFrame] = {}

    def build(name: str) -> DataFrame:
        tables = {n: store.read(n) for n in inputs_of(name)}
        if name in BUILDERS:
            return BUILDERS[name](tables["fact_sales"], tables, policy)
        if name == "fact_sales":
            return build_fact_sales(conformed, tables, policy, key_type, counts)
        if name == "dim_date":
            return D.build_dim_date(conformed)
        spec = SPECS[name]
        numbered = D.numbered_members(
            conformed, spec, tables[spec.parent.table] if spec.parent else None, policy
        )
        if spec.merged:
            counts[name] = D.natural_counts(numbered, spec)
        return numbered.select(spec.key, *spec.output)

    for layer in layers(names, stored):
        build_together({n: lambda n=n: store.replace(n, build(n)) for n in layer})


def _replace_together(store: TableStore, names: Iterable[str], build: Callable[[TableStore], None]) -> None:
    """Run ``build`` so that it changes stored tables only after all of them are finished.

    A versioned store then shows all of them at once; in another, they are copied over one by one.
    """
    if isinstance(store, VersionedStore):
        with store.change() as change:
            build(change)
        return
    if not any(store.exists(n) for n in names):
        build(store)
        return
    path = scratch_path(store.spark, "staged-tables")
    staged = TableStore(store.spark, path)
    try:
        build(staged)
        build_together({n: lambda n=n: store.replace(n, staged.read(n)) for n in names})
    finally:
        drop_scratch(store.spark, path)


def build_snowflake(
    store: TableStore,
    feed_a: DataFrame,
    feed_b: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    key_type: str = "int",
) -> DataFrame:
    """Build and store the eight dimensions, then the fact; return the nine table sizes.

    An unparseable sale_date fails the build.
    """
    conformed = union_sources(feed_a, feed_b)
    _replace_together(
        store, SNOWFLAKE_NAMES, lambda target: build_tables(target, conformed, SNOWFLAKE_NAMES, policy, key_type=key_type)
    )
    return store.sizes(SNOWFLAKE_NAMES)


def build_report_marts(
    store: TableStore,
    policy: JoinPolicy = DEFAULT_POLICY,
    snowflake: TableStore | None = None,
) -> DataFrame:
    """Build and store the six marts from the stored snowflake; return their sizes.

    The snowflake is read from ``snowflake`` when given, else from ``store`` itself.
    """
    tables = snowflake_tables(snowflake or store)

    def build(target: TableStore) -> None:
        build_together({
            n: lambda n=n: target.replace(n, BUILDERS[n](tables["fact_sales"], tables, policy))
            for n in MART_NAMES
        })

    _replace_together(store, MART_NAMES, build)
    return store.sizes(MART_NAMES)


def refresh_warehouse(
    store: TableStore,
    feed_a: DataFrame,
    feed_b: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    key_type: str = "int",
) -> DataFrame:
    """Rebuild all fifteen tables in dependency order; return every table's size by name.

    If building any table fails, stored ones stay as they were before.
    """
    conformed = union_sources(feed_a, feed_b)
    _replace_together(
        store, WAREHOUSE_NAMES, lambda target: build_tables(target, conformed, WAREHOUSE_NAMES, policy, key_type=key_type)
    )
    return store.sizes(WAREHOUSE_NAMES)
