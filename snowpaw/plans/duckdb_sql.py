"""Independent DuckDB statements of what the warehouse queries return.

Each constant is a complete DuckDB query over views named after the source tables
(``sales_feed_a``, ``sales_feed_b``).  They restate the rules directly in SQL (window
``row_number`` on one node, ``strptime`` for dates, exact decimal sums) so that tests can compare the
distributed Spark plans with a plain single-node formulation.  Queries whose result is open by
design (``fact_sales``' sale_key, ``row_ids``, previews) have no statement here.
"""

from __future__ import annotations

from snowpaw.plans.dimensions import KEYED_DIMENSIONS
from snowpaw.schema import CONFORMED_NAMES, DECIMAL_NAMES, KEEP_NULL_TEXT, RAW_NAMES, TEXT_NAMES


def _conformed_a() -> str:
    cols = []
    for n in CONFORMED_NAMES:
        if n in DECIMAL_NAMES:
            cols.append(f"CAST({n} AS DOUBLE) AS {n}")
        elif n in TEXT_NAMES and n not in KEEP_NULL_TEXT:
            cols.append(f"COALESCE({n}, '') AS {n}")
        elif n == "product_reviews":
            cols.append(f"COALESCE({n}, 0) AS {n}")
        else:
            cols.append(n)
    return "SELECT " + ", ".join(cols) + " FROM sales_feed_a"


def _conformed_b() -> str:
    return "SELECT " + ", ".join(CONFORMED_NAMES) + " FROM sales_feed_b"


# The 45 conformed columns of both feeds, stacked.
CONFORMED_ROWS = f"{_conformed_a()}\nUNION ALL\n{_conformed_b()}"

_PARSE = "CAST(strptime(sale_date, '%m/%d/%Y') AS DATE)"

DIM_DATE = f"""
SELECT DISTINCT
  CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(isodow(d) AS INTEGER) AS day_of_week
FROM (SELECT {_PARSE} AS d FROM conformed)
"""

DIM_PET = """
SELECT CAST(row_number() OVER (ORDER BY pet_type, pet_breed, pet_name) AS INTEGER) AS pet_key,
       pet_type, pet_name, pet_breed
FROM (SELECT DISTINCT customer_pet_type AS pet_type, customer_pet_name AS pet_name,
                      customer_pet_breed AS pet_breed FROM conformed)
"""

DIM_CATEGORY = """
SELECT CAST(row_number() OVER (ORDER BY category_name, pet_category) AS INTEGER) AS category_key,
       category_name, pet_category
FROM (SELECT DISTINCT product_category AS category_name, pet_category FROM conformed)
"""

MERGED_CUSTOMERS = """
SELECT customer_first_name AS first_name, customer_last_name AS last_name,
       customer_email AS email, max(customer_age) AS age, max(customer_country) AS country,
       max(customer_postal_code) AS postal_code, max(customer_pet_type) AS pet_type,
       max(customer_pet_name) AS pet_name, max(customer_pet_breed) AS pet_breed
FROM conformed GROUP BY 1, 2, 3
"""

DIM_CUSTOMER = """
SELECT CAST(row_number() OVER (ORDER BY m.email NULLS LAST, m.first_name NULLS LAST,
                                        m.last_name NULLS LAST) AS INTEGER) AS customer_key,
       m.first_name, m.last_name, CAST(m.age AS INTEGER) AS age, m.email, m.country,
       m.postal_code, p.pet_key
FROM merged_customers m JOIN dim_pet p
  ON m.pet_type = p.pet_type AND m.pet_name = p.pet_name AND m.pet_breed = p.pet_breed
"""

DIM_SELLER = """
SELECT CAST(row_number() OVER (ORDER BY email NULLS LAST, first_name NULLS LAST,
                                        last_name NULLS LAST) AS INTEGER) AS seller_key,
       first_name, last_name, email, country, postal_code
FROM (SELECT seller_first_name AS first_name, seller_last_name AS last_name,
             seller_email AS email, max(seller_country) AS country,
             max(seller_postal_code) AS postal_code
      FROM conformed GROUP BY 1, 2, 3)
"""

MERGED_PRODUCTS = """
SELECT product_name, product_brand, max(product_category) AS product_category,
       max(pet_category) AS pet_category, max(product_price) AS product_price,
       max(product_weight) AS product_weight, max(product_color) AS product_color,
       max(product_size) AS product_size, max(product_material) AS product_material,
       max(product_description) AS product_description, max(product_rating) AS product_rating,
       CAST(max(product_reviews) AS INTEGER) AS product_reviews,
       max(product_release_date) AS product_release_date,
       max(product_expiry_date) AS product_expiry_date
FROM conformed GROUP BY 1, 2
"""

DIM_PRODUCT = """
SELECT CAST(row_number() OVER (ORDER BY m.product_name, m.product_brand) AS INTEGER) AS product_key,
       m.product_name AS name, m.product_brand AS brand, m.product_price AS price,
       m.product_weight AS weight, m.product_color AS color, m.product_size AS size,
       m.product_material AS material, m.product_description AS description,
       m.product_rating AS rating, m.product_reviews AS reviews,
       m.product_release_date AS release_date, m.product_expiry_date AS expiry_date,
       c.category_key
FROM merged_products m JOIN dim_category c
  ON m.product_category = c.category_name AND m.pet_category = c.pet_category
"""

DIM_STORE = """
SELECT CAST(row_number() OVER (ORDER BY name, city, country) AS INTEGER) AS store_key,
       name, location, city, state, country, phone, email
FROM (SELECT store_name AS name, store_city AS city, store_country AS country,
             max(store_location) AS location, max(store_state) AS state,
             max(store_phone) AS phone, max(store_email) AS email
      FROM conformed GROUP BY 1, 2, 3)
"""

DIM_SUPPLIER = """
SELECT CAST(row_number() OVER (ORDER BY name, email) AS INTEGER) AS supplier_key,
       name, contact, email, phone, address, city, country
FROM (SELECT supplier_name AS name, supplier_email AS email,
             max(supplier_contact) AS contact, max(supplier_phone) AS phone,
             max(supplier_address) AS address, max(supplier_city) AS city,
             max(supplier_country) AS country
      FROM conformed GROUP BY 1, 2)
"""

# The fact without sale_key, whose order is left open.
FACT_ROWS = f"""
SELECT cu.customer_key, se.seller_key, pr.product_key, st.store_key, su.supplier_key,
       dd.date_key, r.sale_quantity AS quantity, r.sale_total_price AS total_price
FROM conformed r
JOIN dim_customer cu ON r.customer_first_name = cu.first_name
  AND r.customer_last_name = cu.last_name AND r.customer_email = cu.email
JOIN dim_seller se ON r.seller_first_name = se.first_name
  AND r.seller_last_name = se.last_name AND r.seller_email = se.email
JOIN dim_product pr ON r.product_name = pr.name AND r.product_brand = pr.brand
JOIN dim_store st ON r.store_name = st.name AND r.store_city = st.city
  AND r.store_country = st.country
JOIN dim_supplier su ON r.supplier_name = su.name AND r.supplier_email = su.email
JOIN dim_date dd ON {_PARSE.replace('sale_date', 'r.sale_date')} = dd.full_date
"""

REPORT_SALES_BY_PRODUCT = """
SELECT p.name AS product_name, c.category_name AS product_category, c.pet_category,
       p.brand AS product_brand, sum(CAST(f.total_price AS DECIMAL(38,6))) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold, p.rating AS avg_rating,
       CAST(p.reviews AS INTEGER) AS total_reviews,
       CAST(row_number() OVER (ORDER BY sum(CAST(f.total_price AS DECIMAL(38,6))) DESC NULLS LAST, p.name, c.category_name,
            c.pet_category, p.brand, p.rating NULLS LAST, p.reviews NULLS LAST) AS INTEGER) AS revenue_rank
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_category c ON p.category_key = c.category_key
GROUP BY p.name, c.category_name, c.pet_category, p.brand, p.rating, p.reviews
"""

REPORT_SALES_BY_CUSTOMER = """
SELECT cu.first_name || ' ' || cu.last_name AS customer_name, cu.email AS customer_email,
       cu.country AS customer_country, p.pet_type, sum(CAST(f.total_price AS DECIMAL(38,6))) AS total_purchases,
       CAST(count(*) AS BIGINT) AS order_count, sum(CAST(f.total_price AS DECIMAL(38,6))) / count(*) AS avg_check,
       CAST(row_number() OVER (ORDER BY sum(CAST(f.total_price AS DECIMAL(38,6))) DESC NULLS LAST,
            cu.first_name NULLS LAST, cu.last_name NULLS LAST, cu.email NULLS LAST,
            cu.country NULLS LAST, p.pet_type NULLS LAST) AS INTEGER) AS purchase_rank
FROM fact_rows f JOIN dim_customer cu ON f.customer_key = cu.customer_key
JOIN dim_pet p ON cu.pet_key = p.pet_key
GROUP BY cu.first_name, cu.last_name, cu.email, cu.country, p.pet_type
"""

REPORT_SALES_BY_TIME = """
SELECT year, month, quarter, monthly_revenue, order_count, avg_order_size,
       sum(monthly_revenue) OVER (PARTITION BY year ORDER BY month
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue_ytd
FROM (SELECT d.year, d.month, d.quarter, sum(CAST(f.total_price AS DECIMAL(38,6))) AS monthly_revenue,
             CAST(count(*) AS BIGINT) AS order_count,
             sum(CAST(f.total_price AS DECIMAL(38,6))) / count(*) AS avg_order_size
      FROM fact_rows f JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY d.year, d.month, d.quarter)
"""

REPORT_SALES_BY_STORE = """
SELECT s.name AS store_name, s.city AS store_city, s.state AS store_state,
       s.country AS store_country, sum(CAST(f.total_price AS DECIMAL(38,6))) AS total_revenue,
       CAST(count(*) AS BIGINT) AS order_count, sum(CAST(f.total_price AS DECIMAL(38,6))) / count(*) AS avg_check,
       CAST(row_number() OVER (ORDER BY sum(CAST(f.total_price AS DECIMAL(38,6))) DESC NULLS LAST, s.name, s.city,
            s.state, s.country) AS INTEGER) AS revenue_rank
FROM fact_rows f JOIN dim_store s ON f.store_key = s.store_key
GROUP BY s.name, s.city, s.state, s.country
"""

REPORT_SALES_BY_SUPPLIER = """
SELECT su.name AS supplier_name, su.country AS supplier_country,
       c.category_name AS main_category, sum(CAST(f.total_price AS DECIMAL(38,6))) AS total_revenue,
       avg(p.price) AS avg_product_price,
       CAST(count(DISTINCT p.product_key) AS BIGINT) AS product_count,
       CAST(row_number() OVER (ORDER BY sum(CAST(f.total_price AS DECIMAL(38,6))) DESC NULLS LAST, su.name, su.country,
            c.category_name) AS INTEGER) AS revenue_rank
FROM fact_rows f JOIN dim_supplier su ON f.supplier_key = su.supplier_key
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_category c ON p.category_key = c.category_key
GROUP BY su.name, su.country, c.category_name
"""

REPORT_PRODUCT_QUALITY = """
SELECT p.name AS product_name, c.category_name AS product_category, p.brand AS product_brand,
       p.rating AS product_rating, CAST(p.reviews AS INTEGER) AS product_reviews,
       CAST(sum(f.quantity) AS BIGINT) AS total_sales_volume,
       sum(CAST(f.total_price AS DECIMAL(38,6))) AS total_revenue,
       CAST(row_number() OVER (ORDER BY p.rating DESC NULLS LAST,
            sum(CAST(f.total_price AS DECIMAL(38,6))) DESC NULLS LAST, p.name, c.category_name, p.brand,
            p.reviews NULLS LAST) AS INTEGER) AS quality_rank
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_category c ON p.category_key = c.category_key
GROUP BY p.name, c.category_name, p.brand, p.rating, p.reviews
"""

# Building blocks, in dependency order, shared as WITH clauses by every statement below.
_BLOCKS = (
    ("conformed", CONFORMED_ROWS),
    ("dim_date", DIM_DATE),
    ("dim_pet", DIM_PET),
    ("dim_category", DIM_CATEGORY),
    ("merged_customers", MERGED_CUSTOMERS),
    ("dim_customer", DIM_CUSTOMER),
    ("dim_seller", DIM_SELLER),
    ("merged_products", MERGED_PRODUCTS),
    ("dim_product", DIM_PRODUCT),
    ("dim_store", DIM_STORE),
    ("dim_supplier", DIM_SUPPLIER),
    ("fact_rows", FACT_ROWS),
    ("report_sales_by_product", REPORT_SALES_BY_PRODUCT),
    ("report_sales_by_customer", REPORT_SALES_BY_CUSTOMER),
    ("report_sales_by_time", REPORT_SALES_BY_TIME),
    ("report_sales_by_store", REPORT_SALES_BY_STORE),
    ("report_sales_by_supplier", REPORT_SALES_BY_SUPPLIER),
    ("report_product_quality", REPORT_PRODUCT_QUALITY),
)


WAREHOUSE_TABLES = ("fact_sales", *[name for name, _ in _BLOCKS if name.startswith(("dim_", "report_"))])


def with_blocks(body: str) -> str:
    """A complete statement: every building block as a WITH clause, then ``body``."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _BLOCKS)
    return f"WITH {ctes}\n{body}"


ADDRESS_HISTORY = f"""SELECT first_name, last_name, email, country, postal_code, day AS valid_from,
        CAST(lead(day) OVER c - INTERVAL 1 DAY AS DATE) AS valid_to
        FROM (SELECT *, lag(country) OVER c AS old_country, lag(postal_code) OVER c AS old_code
              FROM (SELECT first_name, last_name, email, day,
                           coalesce(last_value(nullif(country, '') IGNORE NULLS) OVER c, '') AS country,
                           coalesce(last_value(nullif(postal_code, '') IGNORE NULLS) OVER c, '') AS postal_code
                    FROM (SELECT customer_first_name AS first_name, customer_last_name AS last_name,
                                 customer_email AS email, {_PARSE} AS day, max(customer_country) AS country,
                                 max(customer_postal_code) AS postal_code
                          FROM conformed WHERE sale_date IS NOT NULL AND customer_first_name IS NOT NULL
                            AND customer_last_name IS NOT NULL AND customer_email IS NOT NULL GROUP BY 1, 2, 3, 4)
                    WINDOW c AS (PARTITION BY first_name, last_name, email ORDER BY day))
              WINDOW c AS (PARTITION BY first_name, last_name, email ORDER BY day))
        WHERE old_country IS NULL OR old_country != country OR old_code != postal_code
        WINDOW c AS (PARTITION BY first_name, last_name, email ORDER BY day)"""

ANALYSIS = {
    "top_products": """SELECT product_name, product_category, pet_category, total_revenue,
        total_quantity_sold FROM report_sales_by_product WHERE revenue_rank <= 10
        ORDER BY revenue_rank""",
    "revenue_by_category": """SELECT product_category, sum(total_revenue) AS category_revenue,
        CAST(sum(total_quantity_sold) AS BIGINT) AS category_qty FROM report_sales_by_product
        GROUP BY product_category ORDER BY category_revenue DESC NULLS LAST""",
    "top_customers": """SELECT customer_name, customer_country, pet_type, total_purchases,
        order_count, avg_check FROM report_sales_by_customer WHERE purchase_rank <= 10
        ORDER BY purchase_rank""",
    "customers_by_country": """SELECT customer_country, CAST(count(*) AS BIGINT) AS customer_count,
        sum(total_purchases) AS country_revenue FROM report_sales_by_customer
        GROUP BY customer_country ORDER BY country_revenue DESC NULLS LAST,
        customer_country NULLS LAST LIMIT 15""",
    "monthly_trend": "SELECT * FROM report_sales_by_time ORDER BY year, month",
    "annual_revenue": """SELECT year, sum(monthly_revenue) AS annual_revenue,
        CAST(sum(order_count) AS BIGINT) AS annual_orders FROM report_sales_by_time
        GROUP BY year ORDER BY year""",
    "top_stores": """SELECT store_name, store_city, store_country, total_revenue, avg_check
        FROM report_sales_by_store WHERE revenue_rank <= 5 ORDER BY revenue_rank""",
    "stores_by_country": """SELECT store_country, sum(total_revenue) AS country_revenue,
        CAST(count(*) AS BIGINT) AS store_count FROM report_sales_by_store
        GROUP BY store_country ORDER BY country_revenue DESC NULLS LAST""",
    "top_suppliers": """SELECT supplier_name, supplier_country, main_category, total_revenue,
        avg_product_price, product_count FROM report_sales_by_supplier WHERE revenue_rank <= 5
        ORDER BY revenue_rank""",
    "suppliers_by_country": """SELECT supplier_country, CAST(count(*) AS BIGINT) AS supplier_count,
        sum(total_revenue) AS country_revenue FROM report_sales_by_supplier
        GROUP BY supplier_country ORDER BY country_revenue DESC NULLS LAST""",
    "best_rated_products": """SELECT product_name, product_category, product_brand,
        product_rating, total_sales_volume, total_revenue FROM report_product_quality
        ORDER BY product_rating DESC NULLS LAST, product_name, product_category, product_brand,
        product_reviews NULLS LAST LIMIT 10""",
    "worst_rated_products": """SELECT product_name, product_category, product_brand,
        product_rating, total_sales_volume FROM report_product_quality
        ORDER BY product_rating ASC NULLS LAST, product_name, product_category, product_brand,
        product_reviews NULLS LAST LIMIT 10""",
    "sales_by_rating_band": """SELECT rating_group, CAST(count(*) AS BIGINT) AS product_count,
        sum(total_revenue) AS group_revenue, avg(total_sales_volume) AS avg_sales_volume
        FROM (SELECT *, CASE WHEN product_rating >= 4.0 THEN 'Высокий (4-5)'
                             WHEN product_rating >= 3.0 THEN 'Средний (3-4)'
                             WHEN product_rating >= 2.0 THEN 'Низкий (2-3)'
                             ELSE 'Очень низкий (<2)' END AS rating_group
              FROM report_product_quality)
        GROUP BY rating_group ORDER BY rating_group""",
    "fact_row_count": """SELECT 'fact_sales' AS source, CAST(count(*) AS BIGINT) AS row_count
        FROM fact_rows""",
    "full_names": """SELECT customer_key, first_name || ' ' || last_name AS full_name
        FROM dim_customer""",
    "band_values": """SELECT product_key, rating, CASE WHEN rating >= 4.0 THEN 'Высокий (4-5)'
        WHEN rating >= 3.0 THEN 'Средний (3-4)' WHEN rating >= 2.0 THEN 'Низкий (2-3)'
        ELSE 'Очень низкий (<2)' END AS rating_group FROM dim_product""",
    "join_star": """SELECT f.store_key, s.name, s.city, s.state, s.country, f.quantity,
        f.total_price FROM fact_rows f JOIN dim_store s ON f.store_key = s.store_key""",
    "join_snowflake": """SELECT f.product_key, p.name, p.brand, c.category_name, c.pet_category,
        f.quantity, f.total_price FROM fact_rows f
        JOIN dim_product p ON f.product_key = p.product_key
        JOIN dim_category c ON p.category_key = c.category_key""",
    "join_subdimension": """SELECT m.first_name, m.last_name, m.email, p.pet_key
        FROM merged_customers m JOIN dim_pet p ON m.pet_type = p.pet_type
        AND m.pet_name = p.pet_name AND m.pet_breed = p.pet_breed""",
    "join_key_lookup": """SELECT cu.customer_key, se.seller_key, pr.product_key, st.store_key,
        su.supplier_key, r.sale_date, r.sale_quantity, r.sale_total_price FROM conformed r
        JOIN dim_customer cu ON r.customer_first_name = cu.first_name
          AND r.customer_last_name = cu.last_name AND r.customer_email = cu.email
        JOIN dim_seller se ON r.seller_first_name = se.first_name
          AND r.seller_last_name = se.last_name AND r.seller_email = se.email
        JOIN dim_product pr ON r.product_name = pr.name AND r.product_brand = pr.brand
        JOIN dim_store st ON r.store_name = st.name AND r.store_city = st.city
          AND r.store_country = st.country
        JOIN dim_supplier su ON r.supplier_name = su.name AND r.supplier_email = su.email""",
    "join_parsed_date": f"""SELECT d.date_key, r.sale_quantity, r.sale_total_price
        FROM conformed r JOIN dim_date d ON {_PARSE.replace('sale_date', 'r.sale_date')} = d.full_date""",
    "fact_row_losses": f"""SELECT reason, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT CASE
          WHEN NOT EXISTS (SELECT 1 FROM dim_customer cu WHERE r.customer_first_name = cu.first_name
               AND r.customer_last_name = cu.last_name AND r.customer_email = cu.email) THEN 'customer'
          WHEN NOT EXISTS (SELECT 1 FROM dim_seller se WHERE r.seller_first_name = se.first_name
               AND r.seller_last_name = se.last_name AND r.seller_email = se.email) THEN 'seller'
          WHEN NOT EXISTS (SELECT 1 FROM dim_product pr WHERE r.product_name = pr.name
               AND r.product_brand = pr.brand) THEN 'product'
          WHEN NOT EXISTS (SELECT 1 FROM dim_store st WHERE r.store_name = st.name
               AND r.store_city = st.city AND r.store_country = st.country) THEN 'store'
          WHEN NOT EXISTS (SELECT 1 FROM dim_supplier su WHERE r.supplier_name = su.name
               AND r.supplier_email = su.email) THEN 'supplier'
          WHEN NOT EXISTS (SELECT 1 FROM dim_date d
               WHERE {_PARSE.replace('sale_date', 'r.sale_date')} = d.full_date) THEN 'date'
        END AS reason FROM conformed r) WHERE reason IS NOT NULL GROUP BY reason""",
    "mart_reconciliation": """SELECT mart, mart_revenue, (SELECT sum(total_price) FROM fact_rows)
        AS fact_revenue FROM (
          SELECT 'report_product_quality' AS mart, sum(total_revenue) AS mart_revenue FROM report_product_quality
          UNION ALL SELECT 'report_sales_by_customer', sum(total_purchases) FROM report_sales_by_customer
          UNION ALL SELECT 'report_sales_by_product', sum(total_revenue) FROM report_sales_by_product
          UNION ALL SELECT 'report_sales_by_store', sum(total_revenue) FROM report_sales_by_store
          UNION ALL SELECT 'report_sales_by_supplier', sum(total_revenue) FROM report_sales_by_supplier
          UNION ALL SELECT 'report_sales_by_time', sum(monthly_revenue) FROM report_sales_by_time)
        ORDER BY mart""",
    "union_sources": "SELECT * FROM conformed",
    "union_distinct": "SELECT DISTINCT * FROM conformed",
    "project_entity": """SELECT store_name AS name, store_location AS location, store_city AS city,
        store_state AS state, store_country AS country, store_phone AS phone,
        store_email AS email FROM conformed""",
    "parse_sale_dates": f"""SELECT sale_date, {_PARSE} AS full_date
        FROM (SELECT DISTINCT sale_date FROM conformed)""",
    "merge_by_max": "SELECT * FROM merged_products",
    "surrogate_keys": """SELECT CAST(row_number() OVER (ORDER BY email NULLS LAST,
        first_name NULLS LAST, last_name NULLS LAST) AS BIGINT) AS customer_number,
        first_name, last_name, email FROM (SELECT DISTINCT customer_first_name AS first_name,
        customer_last_name AS last_name, customer_email AS email FROM conformed)""",
    "group_sum_count": """SELECT store_country, sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue,
        CAST(sum(sale_quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS row_count
        FROM conformed GROUP BY store_country""",
    "group_average_check": """SELECT seller_country, sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue,
        CAST(count(*) AS BIGINT) AS row_count, sum(CAST(sale_total_price AS DECIMAL(38,6))) / count(*) AS avg_check
        FROM conformed GROUP BY seller_country""",
    "group_avg": """SELECT pet_category, avg(product_price) AS avg_price,
        CAST(count(product_price) AS BIGINT) AS priced_rows FROM conformed GROUP BY pet_category""",
    "group_count_distinct": """SELECT supplier_country,
        CAST(count(DISTINCT (product_name, product_brand)) AS BIGINT) AS product_count,
        CAST(count(*) AS BIGINT) AS row_count, sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue
        FROM conformed GROUP BY supplier_country""",
    "rank_by_measure": """SELECT store_country, sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue,
        CAST(row_number() OVER (ORDER BY sum(CAST(sale_total_price AS DECIMAL(38,6))) DESC NULLS LAST,
        store_country NULLS LAST) AS INTEGER) AS revenue_rank FROM conformed GROUP BY store_country""",
    "rank_by_two_measures": """SELECT product_name, product_brand, max(product_rating) AS rating,
        sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue, CAST(row_number() OVER (ORDER BY
        max(product_rating) DESC NULLS LAST, sum(CAST(sale_total_price AS DECIMAL(38,6))) DESC NULLS LAST,
        product_name, product_brand) AS INTEGER) AS quality_rank
        FROM conformed GROUP BY product_name, product_brand""",
    "running_total": f"""SELECT year, month, revenue, sum(revenue) OVER (PARTITION BY year
        ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_ytd
        FROM (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
              sum(CAST(sale_total_price AS DECIMAL(38,6))) AS revenue
              FROM (SELECT {_PARSE} AS d, sale_total_price FROM conformed WHERE sale_date IS NOT NULL)
              GROUP BY 1, 2)""",
}

ANALYSIS |= {
    "rating_sales_correlation": """SELECT product_category, product_count,
        CASE WHEN isfinite(a) THEN a END AS rating_units_corr,
        CASE WHEN isfinite(b) THEN b END AS rating_revenue_corr
        FROM (SELECT product_category, count(*) AS product_count, corr(product_rating, total_sales_volume) AS a,
                     corr(product_rating, CAST(total_revenue AS DOUBLE)) AS b
              FROM report_product_quality GROUP BY ROLLUP (product_category))""",
    "customer_cohorts": """SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
        cohort_size, count(DISTINCT customer_key) AS active_customers,
        count(DISTINCT customer_key) / cohort_size AS retention, sum(CAST(total_price AS DECIMAL(38,6))) AS revenue
        FROM (SELECT f.*, CAST(date_trunc('month', d.full_date) AS DATE) AS month
              FROM fact_rows f JOIN dim_date d USING (date_key))
        JOIN (SELECT customer_key, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
              FROM (SELECT customer_key, CAST(date_trunc('month', min(d.full_date)) AS DATE) AS cohort_month
                    FROM fact_rows f JOIN dim_date d USING (date_key) GROUP BY customer_key)) USING (customer_key)
        GROUP BY cohort_month, month, cohort_size""",
    "customer_address_history": ADDRESS_HISTORY,
    "sales_by_past_address": f"""SELECT * FROM (WITH h AS ({ADDRESS_HISTORY})
        SELECT CAST(year({_PARSE}) AS INTEGER) AS sale_year, v.country AS country_then, n.country AS country_now,
               CAST(count(*) AS BIGINT) AS sale_count, CAST(sum(CAST(sale_total_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
        FROM conformed c
        JOIN h v ON v.first_name = customer_first_name AND v.last_name = customer_last_name AND v.email = customer_email
          AND {_PARSE} >= v.valid_from AND {_PARSE} <= coalesce(v.valid_to, DATE '9999-12-31')
        JOIN h n ON n.first_name = v.first_name AND n.last_name = v.last_name AND n.email = v.email AND n.valid_to IS NULL
        GROUP BY ALL)""",
    "sales_cube": """SELECT d.year, s.country AS store_country, category_name AS product_category, pet_type,
        CAST(count(*) AS BIGINT) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue, CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count
        FROM fact_rows f JOIN dim_date d USING (date_key) JOIN dim_store s USING (store_key)
        JOIN dim_product p USING (product_key) JOIN dim_category USING (category_key)
        JOIN dim_customer c USING (customer_key) JOIN dim_pet USING (pet_key)
        GROUP BY CUBE (d.year, s.country, category_name, pet_type)""",
    "active_customers": """SELECT * FROM (WITH sold AS (SELECT s.country, CAST(date_trunc('month', full_date) AS DATE) AS month, customer_key
          FROM fact_rows JOIN dim_date USING (date_key) JOIN dim_store s USING (store_key)),
        shown AS (SELECT DISTINCT country, month, false AS every FROM sold UNION ALL SELECT DISTINCT NULL, month, true FROM sold)
        SELECT h.country AS store_country, h.month,
          count(DISTINCT customer_key) FILTER (WHERE s.month = h.month) AS customers_1m,
          count(DISTINCT customer_key) FILTER (WHERE s.month > h.month - INTERVAL 3 MONTH) AS customers_3m,
          count(DISTINCT customer_key) FILTER (WHERE s.month > h.month - INTERVAL 12 MONTH) AS customers_12m,
          count(DISTINCT customer_key) AS customers_ever
        FROM shown h JOIN sold s ON (every OR s.country = h.country) AND s.month <= h.month GROUP BY 1, 2)""",
    "bought_together": """SELECT p.name AS product_name, p.brand AS product_brand, CAST(r AS INTEGER) AS partner_rank,
        partner_name, partner_brand, n AS baskets_together,
        CAST(n AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_key, date_key FROM fact_rows))
          / (SELECT count(DISTINCT (customer_key, date_key)) FROM fact_rows f WHERE f.product_key = t.a)
          / (SELECT count(DISTINCT (customer_key, date_key)) FROM fact_rows f WHERE f.product_key = t.b) AS lift
        FROM (SELECT a, b, n, q.name AS partner_name, q.brand AS partner_brand,
                     row_number() OVER (PARTITION BY a ORDER BY n DESC, q.name, q.brand) AS r
              FROM (SELECT x.product_key AS a, y.product_key AS b, count(DISTINCT (x.customer_key, x.date_key)) AS n
                    FROM fact_rows x JOIN fact_rows y ON x.customer_key = y.customer_key AND x.date_key = y.date_key
                      AND x.product_key != y.product_key GROUP BY 1, 2)
              JOIN dim_product q ON q.product_key = b) t
        JOIN dim_product p ON p.product_key = t.a WHERE r <= 5""",
}

# The nullable feed with its defaults applied, all 50 columns.
FILL_DEFAULTS = "SELECT " + ", ".join(
    f"COALESCE({n}, '') AS {n}" if (n in TEXT_NAMES and n not in KEEP_NULL_TEXT)
    else (f"COALESCE({n}, 0) AS {n}" if n == "product_reviews" else n)
    for n in RAW_NAMES
) + " FROM sales_feed_a"


def _integrity() -> str:
    refs = (
        ("dim_category", "category_key", "dim_product"),
        ("dim_customer", "customer_key", "fact_rows"),
        ("dim_date", "date_key", "fact_rows"),
        ("dim_pet", "pet_key", "dim_customer"),
        ("dim_product", "product_key", "fact_rows"),
        ("dim_seller", "seller_key", "fact_rows"),
        ("dim_store", "store_key", "fact_rows"),
        ("dim_supplier", "supplier_key", "fact_rows"),
    )
    parts = []
    for dim, key, ref in refs:
        shown = "fact_sales" if ref == "fact_rows" else ref
        parts.append(
            f"SELECT '{dim}' AS table_name, '{key}' AS key, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(DISTINCT {key}) AS BIGINT) AS distinct_keys, "
            f"CAST(min({key}) AS INTEGER) AS min_key, CAST(max({key}) AS INTEGER) AS max_key, "
            f"'{shown}' AS referenced_by, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {ref} r WHERE r.{key} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {dim} d WHERE d.{key} = r.{key})) AS orphan_rows FROM {dim}"
        )
    body = " UNION ALL ".join(parts)
    return (
        f"SELECT *, table_name = 'dim_date' OR (row_count = distinct_keys AND (row_count = 0 OR "
        f"(min_key = 1 AND max_key = row_count))) AS keys_dense FROM ({body}) ORDER BY table_name"
    )


def attribute_conflicts() -> str:
    """Conflicts of every merged column, one column at a time."""
    parts = []
    for spec in KEYED_DIMENSIONS:
        for column in spec.attributes.values():
            key = ", ".join(spec.natural.values())
            text = column in TEXT_NAMES
            value = f"nullif({column}, {chr(39) * 2 if text else 0})"
            parts.append(
                f"SELECT '{column}' AS column_name, count(*) AS member_count, count(*) FILTER (WHERE n > 1) AS conflict_count, "
                f"CAST(coalesce(sum(len(list_filter(held, lambda v: v != top))), 0) AS BIGINT) AS overruled_rows FROM ("
                f"SELECT count(DISTINCT {value}) AS n, max({value}) AS top, list({value}) AS held FROM conformed GROUP BY {key})")
    return " UNION ALL ".join(parts)


def statements() -> dict[str, str]:
    """Every query that has a single-node statement, by query name."""
    out: dict[str, str] = {}
    for name, _ in _BLOCKS:
        if name in {"conformed", "merged_customers", "merged_products", "fact_rows"}:
            continue
        out[name] = with_blocks(f"SELECT * FROM {name}")
    for name, body in ANALYSIS.items():
        out[name] = with_blocks(body)
    out["source_row_count"] = (
        "SELECT 'sales_feed_b' AS source, CAST(count(*) AS BIGINT) AS row_count FROM sales_feed_b"
    )
    out["fill_defaults"] = FILL_DEFAULTS
    out["attribute_conflicts"] = with_blocks(attribute_conflicts())
    out["dimension_integrity"] = with_blocks(_integrity())
    out["raw_append"] = "SELECT * FROM sales_feed_a UNION ALL SELECT * FROM sales_feed_a"
    out["catalog_tables"] = with_blocks(" UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS total_rows FROM {'fact_rows' if name == 'fact_sales' else name}"
        for name in WAREHOUSE_TABLES) + " ORDER BY name")
    out["table_replace"] = with_blocks("SELECT * FROM report_sales_by_store")
    out["cast_types"] = (
        "SELECT id, CAST(product_price AS DOUBLE) AS product_price, "
        "CAST(sale_total_price AS DOUBLE) AS sale_total_price, "
        "CAST(product_weight AS DOUBLE) AS product_weight, "
        "CAST(product_rating AS DOUBLE) AS product_rating, "
        f"{_PARSE} AS sale_date FROM sales_feed_a"
    )
    return out
