"""Named queries over a folder of source tables, each a function of (spark, source_dir).

``source_dir`` holds ``sales_feed_a.parquet``, ``sales_feed_b.parquet`` and
``csv_drops.parquet``.  Queries that read warehouse tables build those tables, and what they
need, once per Spark application and input (under the shared checkpoint folder) and answer from the
stored tables, as a reporting team would.  Jobs that *are* builds
(``build_snowflake``, ``refresh_warehouse``, ...) always rebuild.
"""

from __future__ import annotations

import threading

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowpaw.operators import conform
from snowpaw.operators.numbering import dense_number
from snowpaw.operators.numbering import row_ids as number_rows
from snowpaw.plans import analysis, conflicts, facts, forecast, integrity, sales_rows, subtotals, updates
from snowpaw.plans import warehouse as W
from snowpaw.plans.marts import MART_NAMES, MART_REVENUE
from snowpaw.plans.profile import source_profile
from snowpaw.schema import NULLABLE_SCHEMA
from snowpaw.session import scratch_path
from snowpaw.sources.feeds import FEED_A, FEED_B, read_deliveries, read_feeds, table_path
from snowpaw.sources.tables import TableStore
from snowpaw.sources.versions import VersionedStore

_LOCK = threading.Lock()
_BUILT: dict[tuple, tuple[TableStore, set[str]]] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Identify the input files by path, length and modification time (metadata only)."""
    files = spark.read.format("binaryFile").load(
        [table_path(source_dir, FEED_A), table_path(source_dir, FEED_B)]
    )
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return source_dir, *files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first()


def warehouse(spark: SparkSession, source_dir: str, *names: str) -> TableStore:
    """A store that holds the named warehouse tables (all fifteen if none is named).

    Tables are built from the feeds in ``source_dir`` when first asked for, with those that they
    need.
    """
    key = (spark.sparkContext.applicationId, _fingerprint(spark, source_dir))
    names = names or W.WAREHOUSE_NAMES
    with _LOCK:
        if key not in _BUILT:
            _BUILT[key] = TableStore(spark, scratch_path(spark, "warehouse")), set()
        store, stored = _BUILT[key]
        missing = [n for layer in W.layers(names, stored) for n in layer]
        if missing:
            W.build_tables(store, conformed_rows(spark, source_dir), names, stored=stored)
            stored.update(missing)
    return store


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One warehouse table built from the feeds in ``source_dir``."""
    return warehouse(spark, source_dir, name).read(name)


def conformed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    feed_a, feed_b = read_feeds(spark, source_dir)
    return conform.union_sources(feed_a, feed_b)


def _table(name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return table(spark, source_dir, name)

    query.__name__ = name
    query.__doc__ = f"The stored {name} table of the warehouse built from the feeds."
    return query


dim_date = _table("dim_date")
dim_pet = _table("dim_pet")
dim_category = _table("dim_category")
dim_customer = _table("dim_customer")
dim_seller = _table("dim_seller")
dim_product = _table("dim_product")
dim_store = _table("dim_store")
dim_supplier = _table("dim_supplier")
fact_sales = _table("fact_sales")
report_sales_by_product = _table("report_sales_by_product")
report_sales_by_customer = _table("report_sales_by_customer")
report_sales_by_time = _table("report_sales_by_time")
report_sales_by_store = _table("report_sales_by_store")
report_sales_by_supplier = _table("report_sales_by_supplier")
report_product_quality = _table("report_product_quality")


# --- analysis over the marts -------------------------------------------------------------


def top_products(spark, source_dir):
    """The ten products with the most revenue, in rank order."""
    return analysis.top_products(table(spark, source_dir, "report_sales_by_product"))


def revenue_by_category(spark, source_dir):
    """Revenue and units per product category, largest revenue first."""
    return analysis.revenue_by_category(table(spark, source_dir, "report_sales_by_product"))


def top_customers(spark, source_dir):
    """The ten customers with the most revenue, in rank order."""
    return analysis.top_customers(table(spark, source_dir, "report_sales_by_customer"))


def customers_by_country(spark, source_dir):
    """The fifteen customer countries with the most revenue, with customer counts."""
    return analysis.customers_by_country(table(spark, source_dir, "report_sales_by_customer"))


def monthly_trend(spark, source_dir):
    """The monthly time mart in calendar order."""
    return analysis.monthly_trend(table(spark, source_dir, "report_sales_by_time"))


def annual_revenue(spark, source_dir):
    """Revenue and sale count per year, oldest first."""
    return analysis.annual_revenue(table(spark, source_dir, "report_sales_by_time"))


def top_stores(spark, source_dir):
    """The five stores with the most revenue, in rank order."""
    return analysis.top_stores(table(spark, source_dir, "report_sales_by_store"))


def stores_by_country(spark, source_dir):
    """Store revenue and store count per country, largest revenue first."""
    return analysis.stores_by_country(table(spark, source_dir, "report_sales_by_store"))


def top_suppliers(spark, source_dir):
    """The five supplier-category rows with the most revenue, in rank order."""
    return analysis.top_suppliers(table(spark, source_dir, "report_sales_by_supplier"))


def suppliers_by_country(spark, source_dir):
    """Supplier-category rows and revenue per supplier country, largest revenue first."""
    return analysis.suppliers_by_country(table(spark, source_dir, "report_sales_by_supplier"))


def best_rated_products(spark, source_dir):
    """The ten highest-rated products with units and revenue."""
    return analysis.best_rated_products(table(spark, source_dir, "report_product_quality"))


def worst_rated_products(spark, source_dir):
    """The ten lowest-rated products with units sold."""
    return analysis.worst_rated_products(table(spark, source_dir, "report_product_quality"))


def sales_by_rating_band(spark, source_dir):
    """Product count, revenue and mean units per rating band."""
    return analysis.sales_by_rating_band(table(spark, source_dir, "report_product_quality"))


def customer_pet_preview(spark, source_dir):
    """Ten sample customers with their pet's type and breed."""
    store = warehouse(spark, source_dir, "dim_customer", "dim_pet")
    return analysis.customer_pet_preview(store.read("dim_customer"), store.read("dim_pet"))


def product_category_preview(spark, source_dir):
    """Ten sample products with their category pair."""
    store = warehouse(spark, source_dir, "dim_product", "dim_category")
    return analysis.product_category_preview(store.read("dim_product"), store.read("dim_category"))


def fact_row_count(spark, source_dir):
    """Labelled row count of the sales fact."""
    return analysis.labelled_count(table(spark, source_dir, "fact_sales"), "fact_sales")


def source_row_count(spark, source_dir):
    """Labelled row count of the defaulted raw feed."""
    _, feed_b = read_feeds(spark, source_dir)
    return analysis.labelled_count(feed_b, FEED_B)


def warehouse_table_sizes(spark, source_dir):
    """Row count of each of the fifteen warehouse tables, by name."""
    return warehouse(spark, source_dir).sizes(W.WAREHOUSE_NAMES)


def full_names(spark, source_dir):
    """Display name of every customer of the customer dimension."""
    return sales_rows.full_names(table(spark, source_dir, "dim_customer"))


def band_values(spark, source_dir):
    """Rating band of every product of the product dimension."""
    return analysis.band_values(table(spark, source_dir, "dim_product"))


# --- checks ------------------------------------------------------------------------------


def _lookup_tables(spark, source_dir) -> dict[str, DataFrame]:
    """The dimensions that sale rows are looked up in."""
    names = W.inputs_of("fact_sales")
    store = warehouse(spark, source_dir, *names)
    return {name: store.read(name) for name in names}


def fact_row_losses(spark, source_dir):
    """Raw sale rows the fact drops, counted by the first lookup they fail."""
    dims = _lookup_tables(spark, source_dir)
    return facts.fact_row_losses(conformed_rows(spark, source_dir), dims)


def dimension_integrity(spark, source_dir):
    """Dense-key and orphan-reference checks for every keyed dimension."""
    store = warehouse(spark, source_dir, *W.SNOWFLAKE_NAMES)
    return integrity.dimension_integrity(W.snowflake_tables(store))


def mart_reconciliation(spark, source_dir):
    """Each mart's summed revenue beside the fact's."""
    store = warehouse(spark, source_dir)
    marts = {name: store.read(name) for name in MART_NAMES}
    return sales_rows.mart_reconciliation(store.read("fact_sales"), marts, MART_REVENUE)


# --- whole-warehouse jobs ----------------------------------------------------------------


def build_snowflake(spark, source_dir):
    """Build the eight dimensions and the fact into a new location; their sizes."""
    store = TableStore(spark, scratch_path(spark, "snowflake"))
    feed_a, feed_b = read_feeds(spark, source_dir)
    return W.build_snowflake(store, feed_a, feed_b)


def build_report_marts(spark, source_dir):
    """Rebuild the six marts into a new location from the stored snowflake built from the feeds."""
    built = warehouse(spark, source_dir, *W.SNOWFLAKE_NAMES)
    return W.build_report_marts(TableStore(spark, scratch_path(spark, "marts")), snowflake=built)


def refresh_warehouse(spark, source_dir):
    """Rebuild all fifteen tables into a new location; their sizes."""
    store = TableStore(spark, scratch_path(spark, "refresh"))
    feed_a, feed_b = read_feeds(spark, source_dir)
    return W.refresh_warehouse(store, feed_a, feed_b)


def apply_deliveries(spark, source_dir):
    """Load both feeds into a new warehouse, bring it up to date with all later deliveries, and list these
    with what the fact holds of each."""
    store = VersionedStore(spark, scratch_path(spark, "deliveries"))
    updates.start_warehouse(store, *read_feeds(spark, source_dir), marts=False)
    return updates.apply_deliveries(store, read_deliveries(spark, source_dir))


def update_marts(spark, source_dir, batches=4):
    """The supplier mart as stored before and after each batch of deliveries.

    Every batch is handed over twice, as a job does that could not tell whether it had succeeded.
    """
    store = VersionedStore(spark, scratch_path(spark, "live-marts"))
    with store.change() as change:
        change.adopt(updates.RAW_A, table_path(source_dir, FEED_A), NULLABLE_SCHEMA)
    updates.start_warehouse(store, store.read(updates.RAW_A), read_feeds(spark, source_dir)[1])
    deliveries = read_deliveries(spark, source_dir)
    accepted = dense_number(updates.judge_deliveries(deliveries).where("accepted"), [F.asc("delivery_id")], "nth", "long")
    size = F.greatest(F.lit(accepted.count()), F.lit(1))
    in_batches = accepted.select("delivery_id", F.ceil(batches * F.col("nth") / size).cast("int").alias("batch"))

    def mart(batch: int) -> DataFrame:
        rows = store.read("report_sales_by_supplier")
        return rows.select(F.lit(batch).alias("batch"), *rows.columns)

    out = mart(0)
    for batch in range(1, batches + 1):
        rows = deliveries.join(in_batches.where(F.col("batch") == batch).select("delivery_id"), "delivery_id")
        updates.apply_deliveries(store, rows)
        updates.apply_deliveries(store, rows)
        out = out.unionByName(mart(batch))
    return out


def versioned_refresh(spark, source_dir):
    """Refresh one warehouse with three inputs, the second with unchecked sale dates, and list the tables
    that a reader finds after each."""
    store = VersionedStore(spark, scratch_path(spark, "versions"))
    feed_a, feed_b = read_feeds(spark, source_dir)
    deliveries = read_deliveries(spark, source_dir)
    accepted = updates.judge_deliveries(deliveries).where("accepted").select("delivery_id")
    inputs = [feed_a, feed_a.unionByName(deliveries.drop("delivery_id")),
              feed_a.unionByName(deliveries.join(accepted, "delivery_id").drop("delivery_id"))]
    out = []
    for refresh, feed in enumerate(inputs, 1):
        succeeded = True
        try:
            W.refresh_warehouse(store, feed, feed_b)
        except PySparkException:
            if refresh == 1:
                raise
            succeeded = False
        out.append(store.sizes(W.WAREHOUSE_NAMES).select(
            F.lit(refresh).alias("refresh"), F.lit(succeeded).alias("succeeded"), "name", "total_rows"))
    return out[0].unionByName(out[1]).unionByName(out[2])


# --- stored tables ------------------------------------------------------------------------


def raw_append(spark, source_dir):
    """Create a namespace and raw table in a new location, then append the nullable feed twice,
    as a repeated load does."""
    feed_a, _ = read_feeds(spark, source_dir)
    label = scratch_path(spark, "raw-append")
    store = TableStore(spark, label, database="raw_" + label.rsplit("-", 1)[-1])
    store.append("sales_feed_a", feed_a)
    return store.append("sales_feed_a", feed_a)


def table_replace(spark, source_dir):
    """Store the store dimension under a name, then the store mart under the same name; the
    name then holds exactly the mart."""
    built = warehouse(spark, source_dir, "dim_store", "report_sales_by_store")
    label = scratch_path(spark, "replace")
    store = TableStore(spark, label, database="replace_" + label.rsplit("-", 1)[-1])
    store.replace("report_sales_by_store", built.read("dim_store"))
    return store.replace("report_sales_by_store", built.read("report_sales_by_store"))


def catalog_tables(spark, source_dir, database="dwh"):
    """Register the raw feeds in the catalog's default database and the warehouse in ``dwh``, then
    list one database's tables with their row counts."""
    built = warehouse(spark, source_dir)
    root = scratch_path(spark, "catalog")
    raw = TableStore(spark, root, database="default")
    for name in (FEED_A, FEED_B):
        raw.register(name, table_path(source_dir, name))
    stored = TableStore(spark, root, database="dwh")
    for name in W.WAREHOUSE_NAMES:
        stored.register(name, built.path(name))
    return TableStore(spark, root, database=database).catalog_sizes()


# --- how customers behave ------------------------------------------------------------------


def sales_cube(spark, source_dir):
    """Sales with all subtotals by year, store country, product category and pet type."""
    store = warehouse(spark, source_dir, *W.SNOWFLAKE_NAMES)
    return subtotals.sales_cube(store.read("fact_sales"), W.snowflake_tables(store))


def active_customers(spark, source_dir):
    """Different customers per store country over one, three and twelve months and ever, from a stored monthly
    summary."""
    built = warehouse(spark, source_dir, "fact_sales", "dim_date", "dim_store")
    dims = {name: built.read(name) for name in ("dim_date", "dim_store")}
    store = TableStore(spark, scratch_path(spark, "monthly-customers"))
    return subtotals.active_customers(
        store.replace("monthly_customers", subtotals.monthly_customers(built.read("fact_sales"), dims)))


def attribute_conflicts(spark, source_dir):
    """Columns in which sale records disagree about one member; the members and their values are stored."""
    store = TableStore(spark, scratch_path(spark, "conflicts"))
    values = store.replace("member_values", conflicts.all_differing_values(conformed_rows(spark, source_dir)))
    store.replace("conflicting_members", conflicts.conflicting_members(values))
    return conflicts.attribute_conflicts(values)


def demand_forecast(spark, source_dir):
    """Each product's monthly units: the last six months with what was forecast for them, and the next three."""
    store = warehouse(spark, source_dir, "fact_sales", "dim_product", "dim_date")
    return forecast.demand_forecast(*[store.read(name) for name in ("fact_sales", "dim_product", "dim_date")])


# --- operators over conformed rows -------------------------------------------------------


def union_sources(spark, source_dir):
    """Conformed rows of both feeds, repeats kept."""
    return conformed_rows(spark, source_dir)


def union_distinct(spark, source_dir):
    """Conformed rows of both feeds with repeated rows removed."""
    return conform.union_distinct(conformed_rows(spark, source_dir))


def fill_defaults(spark, source_dir):
    """The nullable feed with its NULL defaults applied."""
    feed_a, _ = read_feeds(spark, source_dir)
    return conform.fill_defaults(feed_a)


def cast_types(spark, source_dir):
    """The nullable feed's money columns as double and sale_date as a date."""
    feed_a, _ = read_feeds(spark, source_dir)
    return conform.cast_types(feed_a)


def project_entity(spark, source_dir):
    """Every sale row projected onto the store entity's columns."""
    return sales_rows.project_store(conformed_rows(spark, source_dir))


def parse_sale_dates(spark, source_dir):
    """Every distinct sale_date text with the date it names."""
    return sales_rows.parse_sale_dates(conformed_rows(spark, source_dir))


def merge_by_max(spark, source_dir):
    """One row per product natural key, each attribute its own maximum."""
    return sales_rows.merged_products(conformed_rows(spark, source_dir))


def surrogate_keys(spark, source_dir):
    """Dense numbers for every distinct customer natural key."""
    return sales_rows.surrogate_keys(conformed_rows(spark, source_dir))


def row_ids(spark, source_dir):
    """Every conformed row with a dense id."""
    return number_rows(conformed_rows(spark, source_dir), "row_id", "bigint")


def group_sum_count(spark, source_dir):
    """Revenue, units and rows per store country over raw rows."""
    return sales_rows.group_sum_count(conformed_rows(spark, source_dir))


def group_average_check(spark, source_dir):
    """Average check per seller country over raw rows."""
    return sales_rows.group_average_check(conformed_rows(spark, source_dir))


def group_avg(spark, source_dir):
    """Mean listed price per pet category over raw rows."""
    return sales_rows.group_avg(conformed_rows(spark, source_dir))


def group_count_distinct(spark, source_dir):
    """Distinct products, rows and revenue per supplier country over raw rows."""
    return sales_rows.group_count_distinct(conformed_rows(spark, source_dir))


def rank_by_measure(spark, source_dir):
    """Store countries ranked by raw revenue."""
    return sales_rows.rank_by_measure(conformed_rows(spark, source_dir))


def rank_by_two_measures(spark, source_dir):
    """Products ranked by highest rating, then raw revenue."""
    return sales_rows.rank_by_two_measures(conformed_rows(spark, source_dir))


def running_total(spark, source_dir):
    """Monthly raw revenue with a year-to-date running total."""
    return sales_rows.running_total(conformed_rows(spark, source_dir))


def join_subdimension(spark, source_dir):
    """Merged customers with the key of their merged pet."""
    store = warehouse(spark, source_dir, "dim_pet")
    return sales_rows.join_subdimension(conformed_rows(spark, source_dir), store.read("dim_pet"))


def join_key_lookup(spark, source_dir):
    """Sale rows with their five dimension keys resolved."""
    dims = _lookup_tables(spark, source_dir)
    return facts.join_key_lookup(conformed_rows(spark, source_dir), dims)


def join_parsed_date(spark, source_dir):
    """Sale rows with the calendar key of their parsed sale date."""
    store = warehouse(spark, source_dir, "dim_date")
    rows = conformed_rows(spark, source_dir)
    return facts.join_parsed_date(rows, store.read("dim_date")).select(
        "date_key", "sale_quantity", "sale_total_price"
    )


def join_star(spark, source_dir):
    """Fact rows widened with their store's attributes."""
    store = warehouse(spark, source_dir, "fact_sales", "dim_store")
    return sales_rows.join_star(store.read("fact_sales"), store.read("dim_store"))


def join_snowflake(spark, source_dir):
    """Fact rows widened with their product and its category."""
    store = warehouse(spark, source_dir, "fact_sales", "dim_product", "dim_category")
    return sales_rows.join_snowflake(
        store.read("fact_sales"), store.read("dim_product"), store.read("dim_category")
    )


def raw_source_profile(spark, source_dir):
    """NULL, empty-text and zero counts of every column of both raw feeds."""
    feed_a, feed_b = read_feeds(spark, source_dir)
    return source_profile({"sales_feed_a": feed_a, "sales_feed_b": feed_b})
