"""Expected results of the jobs, stated in DuckDB SQL over the raw tables.

Each constant is one self-contained query over views named ``products_raw``, ``customers_raw``
and ``order_lines_raw``. They restate every rule with DuckDB's own functions, so tests can
compare a Spark job with an independent formulation. Rounding goes through ``DECIMAL`` so that
halves are judged on the shortest decimal text, as Spark's ``round`` does.
"""

from __future__ import annotations

# White space trimmed around numbers: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _amount(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) ELSE 0.0 END"
    )


def _int_part(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
        f"THEN TRY_CAST(regexp_extract({col}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


def _round2(col: str) -> str:
    return f"(CAST(round(CAST({col} AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0)"


def _cents(col: str) -> str:
    return f"CAST(round(CAST({col} AS DECIMAL(38,10)), 2) * 100 AS BIGINT)"


def _money(cents_sum: str) -> str:
    return f"CAST({cents_sum} AS DOUBLE) / 100"


def _name(col: str) -> str:
    ws = "[ \\t\\n\\r\\f]"
    return (
        f"trim(regexp_replace(regexp_replace({col}, '[^A-Za-z \\t\\n\\r\\f]', '', 'g'), '{ws}+', ' ', 'g'), ' ')"
    )


_PHONE_DIGITS = "regexp_replace(regexp_replace(phone, '(?s)[xX#].*', ''), '[^0-9]', '', 'g')"


def _phone(digits: str) -> str:
    d = f"(CASE WHEN length({digits}) = 11 AND substr({digits}, 1, 1) = '1' THEN substr({digits}, 2) ELSE {digits} END)"
    return (
        f"CASE WHEN length({d}) >= 10 THEN substr({d}, 1, 3) || '-' || substr({d}, 4, 3) || '-' || substr({d}, 7, 4) END"
    )


_PRESENT = "coalesce(trim({c}, ' ') <> '', false)"

CLEAN_PRODUCTS_CTE = f"""clean_products AS (
  SELECT trim(product_id, ' ') AS product_id, trim(category, ' ') AS category,
         trim(sub_category, ' ') AS sub_category, trim(product_name, ' ') AS product_name,
         trim(state, ' ') AS state,
         CASE WHEN regexp_full_match(price_per_product, '[0-9]+(\\.[0-9]+)?')
                   AND isfinite(TRY_CAST(price_per_product AS DOUBLE))
              THEN CAST(price_per_product AS DOUBLE) ELSE 0.0 END AS price_per_product,
         source_file, ingested_at
  FROM products_raw
  WHERE {_PRESENT.format(c='product_id')} AND category IS NOT NULL AND sub_category IS NOT NULL
    AND product_name IS NOT NULL
)"""

CLEAN_CUSTOMERS_CTE = f"""clean_customers AS (
  SELECT trim(customer_id, ' ') AS customer_id, {_name('customer_name')} AS customer_name,
         lower(trim(email, ' ')) AS email, {_phone(_PHONE_DIGITS)} AS phone,
         trim(address, ' ') AS address, trim(segment, ' ') AS segment, trim(country, ' ') AS country,
         trim(city, ' ') AS city, trim(state, ' ') AS state, {_int_part('postal_code')} AS postal_code,
         trim(region, ' ') AS region, source_file, ingested_at
  FROM customers_raw
  WHERE sheet = 'Worksheet' AND {_PRESENT.format(c='customer_id')} AND customer_name IS NOT NULL
)"""

CLEAN_ORDERS_CTE = f"""clean_orders AS (
  SELECT row_id, trim(order_id, ' ') AS order_id, {_date('order_date')} AS order_date,
         {_date('ship_date')} AS ship_date, trim(ship_mode, ' ') AS ship_mode,
         trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         coalesce({_int_part('quantity')}, 0) AS quantity, {_amount('price')} AS price,
         CASE WHEN discount >= 0 AND discount <= 1 AND NOT isnan(discount) THEN discount + 0.0 ELSE 0.0 END AS discount,
         {_amount('profit')} AS profit, source_file, ingested_at
  FROM order_lines_raw
  WHERE {_PRESENT.format(c='order_id')} AND {_PRESENT.format(c='customer_id')} AND {_PRESENT.format(c='product_id')}
)"""

PRODUCT_DIM_CTE = """product_dim AS (
  SELECT * FROM clean_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC NULLS LAST,
    category NULLS LAST, sub_category NULLS LAST, product_name NULLS LAST, state NULLS LAST,
    price_per_product NULLS LAST, source_file NULLS LAST) = 1
)"""

CUSTOMER_DIM_CTE = """customer_dim AS (
  SELECT * FROM clean_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
    customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, address NULLS LAST, segment NULLS LAST,
    country NULLS LAST, city NULLS LAST, state NULLS LAST, postal_code NULLS LAST, region NULLS LAST,
    source_file NULLS LAST) = 1
)"""

SILVER_ORDERS_CTE = """silver_orders AS (
  SELECT * FROM clean_orders
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC NULLS LAST,
    order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price, discount,
    profit, source_file) = 1
)"""

ENRICHED_CTE = f"""enriched AS (
  SELECT o.*, {_round2('o.profit')} AS rounded_profit, c.customer_name, c.country, p.category, p.sub_category
  FROM silver_orders o JOIN customer_dim c ON o.customer_id = c.customer_id
  JOIN product_dim p ON o.product_id = p.product_id
)"""

AGGREGATE_CTE = f"""agg AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, sub_category, customer_name,
         {_money('sum(' + _cents('rounded_profit') + ')')} AS total_profit
  FROM enriched GROUP BY ALL
)"""

_GOLD = ",\n".join(
    [CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, PRODUCT_DIM_CTE, CUSTOMER_DIM_CTE, SILVER_ORDERS_CTE, ENRICHED_CTE]
)


# Every CTE up to the enriched gold fact, for statements built on top of it.
GOLD_CTES = _GOLD


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _gold(body: str) -> str:
    return "WITH " + _GOLD + "\n" + body


def _agg(body: str) -> str:
    return "WITH " + _GOLD + ",\n" + AGGREGATE_CTE + "\n" + body


TRIM_TEXT_COLUMNS_SQL = """SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
  trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(address, ' ') AS address, trim(segment, ' ') AS segment,
  trim(country, ' ') AS country, trim(city, ' ') AS city, trim(state, ' ') AS state,
  trim(postal_code, ' ') AS postal_code, trim(region, ' ') AS region, trim(sheet, ' ') AS sheet,
  trim(source_file, ' ') AS source_file, ingested_at
FROM customers_raw"""

NORMALIZE_EMAILS_SQL = """SELECT trim(customer_id, ' ') AS customer_id, email, lower(trim(email, ' ')) AS email_clean
FROM customers_raw WHERE sheet = 'Worksheet'"""

CLEAN_CUSTOMER_NAMES_SQL = f"""SELECT trim(customer_id, ' ') AS customer_id, customer_name, {_name('customer_name')} AS name_clean
FROM customers_raw WHERE sheet = 'Worksheet'"""

NORMALIZE_PHONES_SQL = f"""SELECT trim(customer_id, ' ') AS customer_id, phone, {_phone(_PHONE_DIGITS)} AS phone_clean
FROM customers_raw WHERE sheet = 'Worksheet'"""

PARSE_POSTAL_CODES_SQL = f"""SELECT trim(customer_id, ' ') AS customer_id, postal_code, {_int_part('postal_code')} AS postal_code_int
FROM customers_raw WHERE sheet = 'Worksheet'"""

PARSE_LIST_PRICES_SQL = """SELECT trim(product_id, ' ') AS product_id, price_per_product,
  CASE WHEN regexp_full_match(price_per_product, '[0-9]+(\\.[0-9]+)?') AND isfinite(TRY_CAST(price_per_product AS DOUBLE))
       THEN CAST(price_per_product AS DOUBLE) ELSE 0.0 END AS price_value
FROM products_raw"""

PARSE_ORDER_DATES_SQL = f"""SELECT row_id, order_date, ship_date, {_date('order_date')} AS order_day, {_date('ship_date')} AS ship_day
FROM order_lines_raw"""

PARSE_AMOUNTS_SQL = f"""SELECT row_id, price, profit, {_amount('price')} AS price_value, {_amount('profit')} AS profit_value
FROM order_lines_raw"""

PARSE_QUANTITIES_SQL = f"""SELECT row_id, quantity, coalesce({_int_part('quantity')}, 0) AS quantity_value FROM order_lines_raw"""

RESET_DISCOUNTS_SQL = """SELECT row_id, discount,
  CASE WHEN discount >= 0 AND discount <= 1 AND NOT isnan(discount) THEN discount + 0.0 ELSE 0.0 END AS discount_value
FROM order_lines_raw"""

ROUND_LINE_PROFIT_SQL = f"""SELECT row_id, {_amount('profit')} AS profit_value, {_round2(_amount('profit'))} AS rounded_profit
FROM order_lines_raw"""

CLEAN_PRODUCTS_SQL = _with(CLEAN_PRODUCTS_CTE) + "SELECT * FROM clean_products"
CLEAN_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS_CTE) + "SELECT * FROM clean_customers"
CLEAN_ORDERS_SQL = _with(CLEAN_ORDERS_CTE) + "SELECT * FROM clean_orders"

DROP_MISSING_REQUIRED_SQL = f"""SELECT * FROM order_lines_raw
WHERE {_PRESENT.format(c='order_id')} AND {_PRESENT.format(c='customer_id')} AND {_PRESENT.format(c='product_id')}"""

DROP_DUPLICATE_ROWS_SQL = _with(CLEAN_ORDERS_CTE) + "SELECT DISTINCT * FROM clean_orders"
SILVER_ORDERS_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + "SELECT * FROM silver_orders"
PRODUCT_DIMENSION_SQL = _with(CLEAN_PRODUCTS_CTE, PRODUCT_DIM_CTE) + "SELECT * FROM product_dim"
CUSTOMER_DIMENSION_SQL = _with(CLEAN_CUSTOMERS_CTE, CUSTOMER_DIM_CTE) + "SELECT * FROM customer_dim"

STANDARDIZE_TABLES_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE) + """
SELECT 'products' AS dataset, (SELECT count(*) FROM products_raw) AS rows_in, (SELECT count(*) FROM clean_products) AS rows_out
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers_raw), (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'orders', (SELECT count(*) FROM order_lines_raw), (SELECT count(*) FROM clean_orders)"""

JOIN_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, CUSTOMER_DIM_CTE, SILVER_ORDERS_CTE) + """
SELECT o.row_id, o.customer_id, c.customer_name, c.country FROM silver_orders o JOIN customer_dim c USING (customer_id)"""

JOIN_PRODUCTS_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_ORDERS_CTE, PRODUCT_DIM_CTE, SILVER_ORDERS_CTE) + """
SELECT o.row_id, o.product_id, p.category, p.sub_category FROM silver_orders o JOIN product_dim p USING (product_id)"""

ENRICHED_ORDERS_SQL = _gold("SELECT * FROM enriched")
AGGREGATED_PROFIT_SQL = _agg("SELECT * FROM agg")


def _report(keys: list[str], measure: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    return _agg(f"SELECT {k}, {_money('sum(' + _cents('total_profit') + ')')} AS {measure} FROM agg GROUP BY {k} ORDER BY {order}")


PROFIT_BY_YEAR_SQL = _report(["order_year"], "profit_by_year")
PROFIT_BY_YEAR_CATEGORY_SQL = _report(["order_year", "category"], "profit_by_year_category")
PROFIT_BY_CUSTOMER_SQL = _report(["customer_name"], "profit_by_customer")
PROFIT_BY_CUSTOMER_YEAR_SQL = _report(["customer_name", "order_year"], "profit_by_customer_year")

NAMESAKE_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS_CTE, CUSTOMER_DIM_CTE) + """
SELECT customer_name, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM customer_dim GROUP BY customer_name HAVING count(*) >= 2"""

PROFIT_ROLLUP_SQL = _gold(f"""
SELECT CAST(3 - grouping(order_year) - grouping(category) - grouping(sub_category) AS INTEGER) AS level,
  order_year, category, sub_category, {_money('sum(c)')} AS total_profit, sum(n)::BIGINT AS lines
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, sub_category, {_cents('rounded_profit')} AS c, 1 AS n FROM enriched)
GROUP BY ROLLUP (order_year, category, sub_category)""")

TOP_CUSTOMERS_PER_YEAR_SQL = _gold(f"""
SELECT order_year, CAST(rn AS INTEGER) AS rank, customer_id, customer_name, {_money('c')} AS profit FROM (
  SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY c DESC, customer_id) AS rn FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_id, customer_name, sum({_cents('rounded_profit')}) AS c
    FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL))
WHERE rn <= 10""")

LOSS_MAKING_PRODUCTS_SQL = _gold(f"""
SELECT product_id, category, sub_category, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(price) AS total_price,
  {_money('sum(' + _cents('rounded_profit') + ')')} AS total_profit
FROM enriched GROUP BY product_id, category, sub_category HAVING sum({_cents('rounded_profit')}) < 0""")

MARGIN_BY_CATEGORY_SQL = _gold(f"""
SELECT category, sub_category, count(*) AS lines, sum(price) AS total_price,
  {_money('sum(' + _cents('rounded_profit') + ')')} AS total_profit,
  CASE WHEN sum(price) <> 0 THEN ({_money('sum(' + _cents('rounded_profit') + ')')}) / sum(price) END AS margin
FROM enriched GROUP BY category, sub_category""")

MONTHLY_PROFIT_RUNNING_TOTAL_SQL = _gold(f"""
SELECT month, lines, {_money('c')} AS profit,
  {_money('sum(c) OVER (PARTITION BY year(month) ORDER BY month)')} AS ytd_profit,
  {_money('sum(c) OVER (ORDER BY month)')} AS running_profit
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines, sum({_cents('rounded_profit')}) AS c
      FROM enriched WHERE order_date IS NOT NULL GROUP BY 1)""")

CATEGORY_PROFIT_GROWTH_SQL = _gold(f"""
, y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, sum({_cents('rounded_profit')}) AS c
       FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT a.category, a.order_year, {_money('a.c')} AS profit, {_money('b.c')} AS prior_profit,
  CASE WHEN b.c IS NOT NULL AND b.c <> 0 THEN CAST(a.c - b.c AS DOUBLE) / abs(b.c) END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND a.order_year = b.order_year + 1""".replace(
    "\n, y AS", ", y AS", 1
))

SHIP_DELAY_BY_MODE_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + """
SELECT ship_mode, count(*) AS lines, avg(d) AS avg_days, CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days,
  CAST(sum(CASE WHEN d < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early_lines
FROM (SELECT ship_mode, date_diff('day', order_date, ship_date) AS d FROM silver_orders
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) GROUP BY ship_mode"""

CUSTOMER_ORDER_SUMMARY_SQL = _gold(f"""
SELECT customer_id, min(customer_name) AS customer_name, count(DISTINCT order_id) AS orders, count(*) AS lines,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date, sum(price) AS total_price,
  {_money('sum(' + _cents('rounded_profit') + ')')} AS total_profit
FROM enriched GROUP BY customer_id""")

DISCOUNT_BAND_PROFIT_SQL = _gold(f"""
SELECT band, count(*) AS lines, sum(price) AS total_price, {_money('sum(c)')} AS total_profit,
  {_money('sum(c)')} / count(*) AS profit_per_line
FROM (SELECT CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount <= 0.2 THEN 'low'
                  WHEN discount > 0.2 AND discount <= 0.4 THEN 'mid' WHEN discount > 0.4 AND discount <= 1 THEN 'high' END AS band,
             price, {_cents('rounded_profit')} AS c FROM enriched) GROUP BY band""")

ORDER_TOTALS_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + f"""
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS lines,
  sum(quantity)::BIGINT AS units, sum(price) AS total_price, {_money('sum(' + _cents('profit') + ')')} AS total_profit,
  max(discount) AS max_discount
FROM silver_orders GROUP BY order_id"""

FIRST_PURCHASE_COHORTS_SQL = _gold(f"""
, py AS (SELECT customer_id, CAST(year(order_date) AS INTEGER) AS order_year, sum({_cents('rounded_profit')}) AS c
         FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL),
co AS (SELECT customer_id, min(order_year) AS cohort_year FROM py GROUP BY customer_id),
sz AS (SELECT cohort_year, count(*) AS cohort_size FROM co GROUP BY cohort_year)
SELECT co.cohort_year, py.order_year, sz.cohort_size, count(*) AS active_customers,
  count(*) / sz.cohort_size AS retention, {_money('sum(py.c)')} AS profit
FROM py JOIN co USING (customer_id) JOIN sz USING (cohort_year)
GROUP BY co.cohort_year, py.order_year, sz.cohort_size""".replace("\n, py AS", ", py AS", 1))

DISTINCT_CUSTOMERS_PER_YEAR_SQL = _gold("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_name) AS names, count(DISTINCT order_id) AS orders
FROM enriched GROUP BY 1""")

LATE_ARRIVING_LINES_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + """
SELECT row_id, order_id, order_date, ingested_at, lag_days FROM (
  SELECT *, CAST(date_diff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days
  FROM silver_orders WHERE order_date IS NOT NULL) WHERE lag_days > 7"""

PROFIT_OUTLIER_LINES_SQL = _gold(f"""
, l AS (SELECT row_id, sub_category, rounded_profit, {_cents('rounded_profit')} AS c FROM enriched),
m AS (SELECT sub_category, median(c) AS m FROM l GROUP BY sub_category),
d AS (SELECT l.*, m.m, abs(l.c - m.m) AS dev FROM l JOIN m ON l.sub_category IS NOT DISTINCT FROM m.sub_category),
x AS (SELECT sub_category, median(dev) AS d FROM d GROUP BY sub_category)
SELECT d.row_id, d.sub_category, d.rounded_profit, d.m / 100.0 AS median, x.d / 100.0 AS mad, (d.c - d.m) / x.d AS score
FROM d JOIN x ON d.sub_category IS NOT DISTINCT FROM x.sub_category
WHERE x.d > 0 AND d.dev > 5 * x.d""".replace("\n, l AS", ", l AS", 1))

PROFIT_BY_REGION_SEGMENT_SQL = _gold(f"""
SELECT CAST(grouping(c.region, c.segment) AS INTEGER) AS grouping, c.region, c.segment, count(*) AS lines,
  {_money('sum(' + _cents('e.rounded_profit') + ')')} AS total_profit
FROM enriched e JOIN customer_dim c USING (customer_id)
GROUP BY CUBE (c.region, c.segment)""")

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + """
, b AS (SELECT DISTINCT order_id, product_id FROM silver_orders)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2""".replace("\n, b AS", ", b AS", 1)

ORPHAN_ORDER_LINES_SQL = _with(
    CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, PRODUCT_DIM_CTE, CUSTOMER_DIM_CTE, SILVER_ORDERS_CTE
) + """
SELECT o.row_id, o.customer_id, o.product_id, c.customer_id IS NULL AS missing_customer, p.product_id IS NULL AS missing_product
FROM silver_orders o LEFT JOIN customer_dim c ON o.customer_id = c.customer_id
LEFT JOIN product_dim p ON o.product_id = p.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL"""

LOAD_AUDIT_SQL = f"""
SELECT 'products' AS dataset, source_file, max(ingested_at) AS loaded_at, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products_raw r WHERE r.source_file = p.source_file)) AS repeated_rows,
  CAST(NULL AS BIGINT) AS late_lines
FROM products_raw p GROUP BY source_file
UNION ALL
SELECT 'customers', source_file, max(ingested_at), count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw r WHERE r.source_file = c.source_file)),
  CAST(NULL AS BIGINT)
FROM customers_raw c GROUP BY source_file
UNION ALL
SELECT 'orders', source_file, max(ingested_at), count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw r WHERE r.source_file = o.source_file)),
  sum(CASE WHEN date_diff('day', {_date('order_date')}, CAST(timezone('UTC', ingested_at) AS DATE)) > 7 THEN 1 ELSE 0 END)
FROM order_lines_raw o GROUP BY source_file"""

DUPLICATE_DIMENSION_IDS_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE) + """
SELECT 'products' AS dataset, product_id AS id,
  count(DISTINCT (category, sub_category, product_name, state, price_per_product)) AS versions,
  count(*) AS rows, count(DISTINCT ingested_at) AS loads
FROM clean_products GROUP BY product_id
HAVING count(DISTINCT (category, sub_category, product_name, state, price_per_product)) >= 2
UNION ALL
SELECT 'customers', customer_id,
  count(DISTINCT (customer_name, email, phone, address, segment, country, city, state, postal_code, region)),
  count(*), count(DISTINCT ingested_at)
FROM clean_customers GROUP BY customer_id
HAVING count(DISTINCT (customer_name, email, phone, address, segment, country, city, state, postal_code, region)) >= 2"""


# Job name -> expected-result SQL.
EXPECTED_SQL = {
    "trim_text_columns": TRIM_TEXT_COLUMNS_SQL,
    "normalize_emails": NORMALIZE_EMAILS_SQL,
    "clean_customer_names": CLEAN_CUSTOMER_NAMES_SQL,
    "normalize_phones": NORMALIZE_PHONES_SQL,
    "parse_postal_codes": PARSE_POSTAL_CODES_SQL,
    "parse_list_prices": PARSE_LIST_PRICES_SQL,
    "parse_order_dates": PARSE_ORDER_DATES_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "parse_quantities": PARSE_QUANTITIES_SQL,
    "reset_discounts": RESET_DISCOUNTS_SQL,
    "round_line_profit": ROUND_LINE_PROFIT_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "drop_missing_required": DROP_MISSING_REQUIRED_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "standardize_tables": STANDARDIZE_TABLES_SQL,
    "join_customers": JOIN_CUSTOMERS_SQL,
    "join_products": JOIN_PRODUCTS_SQL,
    "enriched_orders": ENRICHED_ORDERS_SQL,
    "aggregated_profit": AGGREGATED_PROFIT_SQL,
    "profit_by_year": PROFIT_BY_YEAR_SQL,
    "profit_by_year_category": PROFIT_BY_YEAR_CATEGORY_SQL,
    "profit_by_customer": PROFIT_BY_CUSTOMER_SQL,
    "profit_by_customer_year": PROFIT_BY_CUSTOMER_YEAR_SQL,
    "namesake_customers": NAMESAKE_CUSTOMERS_SQL,
    "profit_rollup": PROFIT_ROLLUP_SQL,
    "top_customers_per_year": TOP_CUSTOMERS_PER_YEAR_SQL,
    "loss_making_products": LOSS_MAKING_PRODUCTS_SQL,
    "margin_by_category": MARGIN_BY_CATEGORY_SQL,
    "monthly_profit_running_total": MONTHLY_PROFIT_RUNNING_TOTAL_SQL,
    "category_profit_growth": CATEGORY_PROFIT_GROWTH_SQL,
    "ship_delay_by_mode": SHIP_DELAY_BY_MODE_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "discount_band_profit": DISCOUNT_BAND_PROFIT_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "first_purchase_cohorts": FIRST_PURCHASE_COHORTS_SQL,
    "distinct_customers_per_year": DISTINCT_CUSTOMERS_PER_YEAR_SQL,
    "late_arriving_lines": LATE_ARRIVING_LINES_SQL,
    "profit_outlier_lines": PROFIT_OUTLIER_LINES_SQL,
    "profit_by_region_segment": PROFIT_BY_REGION_SEGMENT_SQL,
    "product_pairs_bought_together": PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "duplicate_dimension_ids": DUPLICATE_DIMENSION_IDS_SQL,
}


# ---------------------------------------------------------------- stored layers and reports

BRONZE_INGEST_SQL = """
SELECT 'products' AS dataset, count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE products_raw)) AS INTEGER) AS columns FROM products_raw
UNION ALL SELECT 'customers', count(*), CAST((SELECT count(*) FROM (DESCRIBE customers_raw)) AS INTEGER) FROM customers_raw
UNION ALL SELECT 'orders', count(*), CAST((SELECT count(*) FROM (DESCRIBE order_lines_raw)) AS INTEGER) FROM order_lines_raw"""

SILVER_REFRESH_SQL = _with(
    CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, PRODUCT_DIM_CTE, CUSTOMER_DIM_CTE, SILVER_ORDERS_CTE
) + """
SELECT 'products' AS dataset, (SELECT count(*) FROM product_dim) AS rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM customer_dim)
UNION ALL SELECT 'orders', (SELECT count(*) FROM silver_orders)"""

GOLD_REFRESH_SQL = AGGREGATED_PROFIT_SQL
FULL_REFRESH_RUN_SQL = AGGREGATED_PROFIT_SQL
ORDER_LINES_UPSERT_SQL = SILVER_ORDERS_SQL
PRODUCT_DIMENSION_UPSERT_SQL = PRODUCT_DIMENSION_SQL
CUSTOMER_DIMENSION_UPSERT_SQL = CUSTOMER_DIMENSION_SQL
GOLD_INCREMENTAL_REFRESH_SQL = AGGREGATED_PROFIT_SQL

_REPORTS_CTE = f"""reports AS (
  SELECT 'year' AS report, order_year, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS customer_name,
         {_money('sum(' + _cents('total_profit') + ')')} AS profit FROM agg GROUP BY order_year
  UNION ALL SELECT 'year_category', order_year, category, NULL, {_money('sum(' + _cents('total_profit') + ')')} FROM agg GROUP BY order_year, category
  UNION ALL SELECT 'customer', NULL, NULL, customer_name, {_money('sum(' + _cents('total_profit') + ')')} FROM agg GROUP BY customer_name
  UNION ALL SELECT 'customer_year', order_year, NULL, customer_name, {_money('sum(' + _cents('total_profit') + ')')} FROM agg GROUP BY customer_name, order_year
)"""

PROFIT_REPORTS_SQL_SQL = "WITH " + _GOLD + ",\n" + AGGREGATE_CTE + ",\n" + _REPORTS_CTE + "\nSELECT * FROM reports"

PREVIEW_PROFIT_REPORTS_SQL = "WITH " + _GOLD + ",\n" + AGGREGATE_CTE + ",\n" + _REPORTS_CTE + """
SELECT report, CAST(position AS INTEGER) AS position, order_year, category, customer_name, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY
    CASE WHEN report IN ('customer', 'customer_year') THEN customer_name END ASC NULLS FIRST,
    order_year ASC NULLS FIRST, category ASC NULLS FIRST) AS position
  FROM reports) WHERE position <= 10"""

PROFIT_RECONCILIATION_SQL = "WITH " + _GOLD + ",\n" + AGGREGATE_CTE + ",\n" + _REPORTS_CTE + f"""
SELECT 'silver' AS stage, count(*) AS lines, {_money('sum(' + _cents(_round2('profit')) + ')')} AS total_profit FROM silver_orders
UNION ALL SELECT 'enriched', count(*), {_money('sum(' + _cents('rounded_profit') + ')')} FROM enriched
UNION ALL SELECT 'aggregated', NULL, {_money('sum(' + _cents('total_profit') + ')')} FROM agg
UNION ALL SELECT report, NULL, {_money('sum(' + _cents('profit') + ')')} FROM reports GROUP BY report"""

REJECTED_ROWS_QUARANTINE_SQL = """
SELECT 'products' AS dataset, product_id AS row_key,
  CASE WHEN NOT coalesce(trim(product_id, ' ') <> '', false) THEN 'missing_id' ELSE 'missing_field' END AS reason, source_file
FROM products_raw
WHERE NOT coalesce(trim(product_id, ' ') <> '', false) OR category IS NULL OR sub_category IS NULL OR product_name IS NULL
UNION ALL
SELECT 'customers', customer_id,
  CASE WHEN sheet IS DISTINCT FROM 'Worksheet' THEN 'other_sheet'
       WHEN NOT coalesce(trim(customer_id, ' ') <> '', false) THEN 'missing_id' ELSE 'missing_field' END, source_file
FROM customers_raw
WHERE sheet IS DISTINCT FROM 'Worksheet' OR NOT coalesce(trim(customer_id, ' ') <> '', false) OR customer_name IS NULL
UNION ALL
SELECT 'orders', CAST(row_id AS VARCHAR), 'missing_id', source_file FROM order_lines_raw
WHERE NOT (coalesce(trim(order_id, ' ') <> '', false) AND coalesce(trim(customer_id, ' ') <> '', false)
           AND coalesce(trim(product_id, ' ') <> '', false))"""

_KEEP_P = f"({_PRESENT.format(c='product_id')} AND category IS NOT NULL AND sub_category IS NOT NULL AND product_name IS NOT NULL)"
_KEEP_C = f"(sheet = 'Worksheet' AND {_PRESENT.format(c='customer_id')} AND customer_name IS NOT NULL)"
_KEEP_O = f"({_PRESENT.format(c='order_id')} AND {_PRESENT.format(c='customer_id')} AND {_PRESENT.format(c='product_id')})"
_AMOUNT_OK = "(regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') AND isfinite(TRY_CAST(trim({c}, " + _WS + ") AS DOUBLE)))"

DATA_QUALITY_SUMMARY_SQL = _with(CLEAN_ORDERS_CTE, SILVER_ORDERS_CTE) + f"""
SELECT 'products' AS dataset, 'missing_id' AS "check", count(*) FILTER (WHERE NOT {_PRESENT.format(c='product_id')}) AS rows FROM products_raw
UNION ALL SELECT 'products', 'missing_field', count(*) FILTER (WHERE {_PRESENT.format(c='product_id')} AND NOT {_KEEP_P}) FROM products_raw
UNION ALL SELECT 'products', 'price_defaulted', count(*) FILTER (WHERE {_KEEP_P} AND price_per_product IS NOT NULL
  AND NOT coalesce(regexp_full_match(price_per_product, '[0-9]+(\\.[0-9]+)?') AND isfinite(TRY_CAST(price_per_product AS DOUBLE)), false)) FROM products_raw
UNION ALL SELECT 'customers', 'other_sheet', count(*) FILTER (WHERE sheet IS DISTINCT FROM 'Worksheet') FROM customers_raw
UNION ALL SELECT 'customers', 'missing_id', count(*) FILTER (WHERE sheet = 'Worksheet' AND NOT {_PRESENT.format(c='customer_id')}) FROM customers_raw
UNION ALL SELECT 'customers', 'missing_field', count(*) FILTER (WHERE sheet = 'Worksheet' AND {_PRESENT.format(c='customer_id')} AND customer_name IS NULL) FROM customers_raw
UNION ALL SELECT 'customers', 'phone_nulled', count(*) FILTER (WHERE {_KEEP_C} AND phone IS NOT NULL AND ({_phone(_PHONE_DIGITS)}) IS NULL) FROM customers_raw
UNION ALL SELECT 'customers', 'postal_nulled', count(*) FILTER (WHERE {_KEEP_C} AND postal_code IS NOT NULL AND ({_int_part('postal_code')}) IS NULL) FROM customers_raw
UNION ALL SELECT 'orders', 'missing_id', count(*) FILTER (WHERE NOT {_KEEP_O}) FROM order_lines_raw
UNION ALL SELECT 'orders', 'order_date_nulled', count(*) FILTER (WHERE {_KEEP_O} AND order_date IS NOT NULL AND ({_date('order_date')}) IS NULL) FROM order_lines_raw
UNION ALL SELECT 'orders', 'ship_date_nulled', count(*) FILTER (WHERE {_KEEP_O} AND ship_date IS NOT NULL AND ({_date('ship_date')}) IS NULL) FROM order_lines_raw
UNION ALL SELECT 'orders', 'price_defaulted', count(*) FILTER (WHERE {_KEEP_O} AND price IS NOT NULL AND NOT coalesce({_AMOUNT_OK.format(c='price')}, false)) FROM order_lines_raw
UNION ALL SELECT 'orders', 'profit_defaulted', count(*) FILTER (WHERE {_KEEP_O} AND profit IS NOT NULL AND NOT coalesce({_AMOUNT_OK.format(c='profit')}, false)) FROM order_lines_raw
UNION ALL SELECT 'orders', 'quantity_defaulted', count(*) FILTER (WHERE {_KEEP_O} AND quantity IS NOT NULL AND ({_int_part('quantity')}) IS NULL) FROM order_lines_raw
UNION ALL SELECT 'orders', 'discount_reset', count(*) FILTER (WHERE {_KEEP_O} AND discount IS NOT NULL AND (isnan(discount) OR discount < 0 OR discount > 1)) FROM order_lines_raw
UNION ALL SELECT 'orders', 'superseded', (SELECT count(*) FROM clean_orders) - (SELECT count(*) FROM silver_orders)"""

CUSTOMER_HISTORY_SCD2_SQL = _with(CLEAN_CUSTOMERS_CTE) + """
, loads AS (
  SELECT * FROM clean_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, ingested_at ORDER BY
    customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, address NULLS LAST, segment NULLS LAST,
    country NULLS LAST, city NULLS LAST, state NULLS LAST, postal_code NULLS LAST, region NULLS LAST,
    source_file NULLS LAST) = 1),
marked AS (
  SELECT *, lag((customer_name, email, phone, address, segment, country, city, state, postal_code, region))
    OVER (PARTITION BY customer_id ORDER BY ingested_at) AS prev
  FROM loads),
starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM (customer_name, email, phone, address, segment, country, city, state, postal_code, region))
SELECT customer_id, customer_name, email, phone, address, segment, country, city, state, postal_code, region,
  ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to,
  lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) IS NULL AS is_current
FROM starts""".replace("\n, loads AS", ", loads AS", 1)

EXPECTED_SQL.update(
    {
        "bronze_ingest": BRONZE_INGEST_SQL,
        "silver_refresh": SILVER_REFRESH_SQL,
        "gold_refresh": GOLD_REFRESH_SQL,
        "full_refresh_run": FULL_REFRESH_RUN_SQL,
        "profit_reports_sql": PROFIT_REPORTS_SQL_SQL,
        "preview_profit_reports": PREVIEW_PROFIT_REPORTS_SQL,
        "profit_reconciliation": PROFIT_RECONCILIATION_SQL,
        "rejected_rows_quarantine": REJECTED_ROWS_QUARANTINE_SQL,
        "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
        "order_lines_upsert": ORDER_LINES_UPSERT_SQL,
        "product_dimension_upsert": PRODUCT_DIMENSION_UPSERT_SQL,
        "customer_dimension_upsert": CUSTOMER_DIMENSION_UPSERT_SQL,
        "customer_history_scd2": CUSTOMER_HISTORY_SCD2_SQL,
        "gold_incremental_refresh": GOLD_INCREMENTAL_REFRESH_SQL,
    }
)

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY column_index) AS INTEGER) AS position,
  column_name AS original_name, lower(replace(replace(trim(column_name, ' '), ' ', '_'), '-', '_')) AS normalized_name
FROM duckdb_columns() WHERE table_name IN ('products_raw', 'customers_raw', 'order_lines_raw')"""

CUSTOMER_IDENTITY_LINKS_SQL = _with(CLEAN_CUSTOMERS_CTE, CUSTOMER_DIM_CTE) + """
, edges AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM customer_dim a JOIN customer_dim b
    ON a.customer_id <> b.customer_id AND ((a.email = b.email AND a.email <> '') OR a.phone = b.phone)),
reach AS (
  WITH RECURSIVE r(id, other) AS (
    SELECT customer_id, customer_id FROM customer_dim
    UNION SELECT r.id, e.dst FROM r JOIN edges e ON r.other = e.src)
  SELECT id, min(other) AS person_id FROM r GROUP BY id)
SELECT id AS customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM reach""".replace(
    "\n, edges AS", ", edges AS", 1
)

EXPECTED_SQL.update(
    {
        "normalize_column_names": NORMALIZE_COLUMN_NAMES_SQL,
        "customer_identity_links": CUSTOMER_IDENTITY_LINKS_SQL,
    }
)

PROFIT_BY_STATE_SQL = _gold(f"""
SELECT c.state, CAST(year(e.order_date) AS INTEGER) AS order_year, count(*) AS lines,
  {_money('sum(' + _cents('e.rounded_profit') + ')')} AS total_profit
FROM enriched e JOIN customer_dim c USING (customer_id) GROUP BY 1, 2""")

PRODUCT_PRICE_HISTORY_SQL = _with(CLEAN_PRODUCTS_CTE) + """
, loads AS (
  SELECT * FROM clean_products
  QUALIFY row_number() OVER (PARTITION BY product_id, ingested_at ORDER BY category NULLS LAST, sub_category NULLS LAST,
    product_name NULLS LAST, state NULLS LAST, price_per_product NULLS LAST, source_file NULLS LAST) = 1)
SELECT product_id, ingested_at, source_file, price_per_product,
  lag(price_per_product) OVER (PARTITION BY product_id ORDER BY ingested_at) AS previous_price,
  price_per_product - lag(price_per_product) OVER (PARTITION BY product_id ORDER BY ingested_at) AS price_change
FROM loads""".replace("\n, loads AS", ", loads AS", 1)

EXPECTED_SQL.update({"profit_by_state": PROFIT_BY_STATE_SQL, "product_price_history": PRODUCT_PRICE_HISTORY_SQL})

STRIP_NON_LETTERS_SQL = """SELECT trim(customer_id, ' ') AS customer_id, customer_name,
  regexp_replace(customer_name, '[^A-Za-z \\t\\n\\r\\f]', '', 'g') AS letters_only
FROM customers_raw WHERE sheet = 'Worksheet'"""

COLLAPSE_WHITESPACE_SQL = """SELECT trim(customer_id, ' ') AS customer_id, customer_name,
  regexp_replace(customer_name, '[ \\t\\n\\r\\f]+', ' ', 'g') AS collapsed
FROM customers_raw WHERE sheet = 'Worksheet'"""

ORDER_YEARS_SQL = _gold("SELECT row_id, order_date, CAST(year(order_date) AS INTEGER) AS order_year FROM enriched")

EXPECTED_SQL.update(
    {
        "strip_non_letters_step": STRIP_NON_LETTERS_SQL,
        "collapse_whitespace_step": COLLAPSE_WHITESPACE_SQL,
        "order_years": ORDER_YEARS_SQL,
        "stored_aggregate_by_name": AGGREGATED_PROFIT_SQL,
        "sql_profit_by_year": PROFIT_BY_YEAR_SQL,
        "sql_profit_by_year_category": PROFIT_BY_YEAR_CATEGORY_SQL,
        "sql_profit_by_customer": PROFIT_BY_CUSTOMER_SQL,
        "sql_profit_by_customer_year": PROFIT_BY_CUSTOMER_YEAR_SQL,
    }
)

# Restated directly: for every load month, the newest version of each line loaded by its end.
PROFIT_AS_REPORTED_SQL = _gold(f"""
, months AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS load_month FROM order_lines_raw),
then_known AS (
  SELECT m.load_month, o.* FROM months m JOIN clean_orders o ON timezone('UTC', o.ingested_at) < m.load_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.load_month, o.row_id ORDER BY o.ingested_at DESC) = 1),
totals AS (
  SELECT load_month, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines, sum({_cents('profit')}) AS c
  FROM then_known JOIN (SELECT customer_id FROM customer_dim) USING (customer_id) JOIN (SELECT product_id FROM product_dim) USING (product_id) GROUP BY ALL),
ordered AS (SELECT load_month, lag(load_month) OVER (ORDER BY load_month) AS previous FROM months)
SELECT t.load_month, t.order_year, t.lines, {_money('t.c')} AS profit, {_money('(t.c - coalesce(p.c, 0))')} AS change
FROM totals t JOIN ordered USING (load_month)
LEFT JOIN totals p ON p.load_month = ordered.previous AND p.order_year IS NOT DISTINCT FROM t.order_year""")

CHARGED_VS_LIST_PRICE_SQL = _gold("""
, loads AS (
  SELECT product_id, ingested_at, CAST(timezone('UTC', ingested_at) AS DATE) AS day, price_per_product FROM clean_products
  QUALIFY row_number() OVER (PARTITION BY product_id, ingested_at ORDER BY category NULLS LAST, sub_category NULLS LAST,
    product_name NULLS LAST, state NULLS LAST, price_per_product NULLS LAST, source_file NULLS LAST) = 1),
matched AS (
  SELECT o.row_id, o.product_id, o.order_date, l.price_per_product AS list_price, o.quantity, o.discount, o.price
  FROM silver_orders o JOIN loads l ON o.product_id = l.product_id AND l.price_per_product <> 0
  WHERE o.order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY l.day <= o.order_date DESC,
    CASE WHEN l.day <= o.order_date THEN -epoch_us(l.ingested_at) ELSE epoch_us(l.ingested_at) END) = 1)
SELECT row_id, product_id, order_date, list_price, list_price * quantity * (1 - discount) AS expected_price, price,
  CASE WHEN list_price * quantity * (1 - discount) <> 0 THEN price / (list_price * quantity * (1 - discount)) END AS realization
FROM matched""")

REPEAT_PURCHASE_INTERVAL_SQL = _gold("""
, placed AS (
  SELECT c.segment, e.customer_id, e.order_id, min(e.order_date) AS day FROM enriched e JOIN customer_dim c USING (customer_id)
  WHERE e.order_date IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS days FROM placed)
SELECT segment, count(DISTINCT customer_id) AS customers,
  count(DISTINCT CASE WHEN days IS NOT NULL THEN customer_id END) AS repeat_customers, count(days) AS intervals,
  avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days
FROM gaps GROUP BY segment""")

_WEB_CTE = f"""web AS (
  SELECT DISTINCT trim(order_id, ' ') AS order_id, CAST(timezone('UTC', order_date::TIMESTAMPTZ) AS DATE) AS order_date, ship_date,
    trim(ship_mode, ' ') AS ship_mode, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
    coalesce(CASE WHEN isfinite(quantity) THEN TRY_CAST(trunc(quantity) AS INTEGER) END, 0) AS quantity,
    CASE WHEN isfinite(price) THEN price ELSE 0 END AS price,
    CASE WHEN {_amount('discount')} BETWEEN 0 AND 1 THEN {_amount('discount')} + 0.0 ELSE 0.0 END AS discount,
    CASE WHEN isfinite(profit) THEN profit ELSE 0 END AS profit, sales_channel, promotion_code, source_file, ingested_at
  FROM web_orders_raw
  WHERE {_PRESENT.format(c='order_id')} AND {_PRESENT.format(c='customer_id')} AND {_PRESENT.format(c='product_id')}),
web_fact AS (
  SELECT w.*, {_round2('w.profit')} AS rounded_profit, c.customer_name, c.country, p.category, p.sub_category
  FROM web w JOIN customer_dim c USING (customer_id) JOIN product_dim p USING (product_id))"""

WEB_ORDERS_REFRESH_SQL = "WITH " + _GOLD + ",\n" + _WEB_CTE + "\nSELECT * FROM web_fact"

PROMOTION_PROFIT_BY_CHANNEL_SQL = "WITH " + _GOLD + ",\n" + _WEB_CTE + f"""
SELECT lower(trim(sales_channel, ' ')) AS channel,
  CASE WHEN discount = 0 THEN 'none' WHEN trim(promotion_code, ' ') <> '' THEN 'promotional' ELSE 'negotiated' END AS discount_kind,
  count(*) AS lines, sum(price) AS total_price, {_money('sum(' + _cents('profit') + ')')} AS total_profit,
  CASE WHEN sum(price) <> 0 THEN ({_money('sum(' + _cents('profit') + ')')}) / sum(price) END AS margin,
  avg(CASE WHEN rounded_profit < 0 THEN 1.0 ELSE 0.0 END) AS loss_rate
FROM web_fact GROUP BY 1, 2"""

EXPECTED_SQL.update(
    {
        "profit_as_reported": PROFIT_AS_REPORTED_SQL,
        "charged_vs_list_price": CHARGED_VS_LIST_PRICE_SQL,
        "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL_SQL,
        "web_orders_refresh": WEB_ORDERS_REFRESH_SQL,
        "promotion_profit_by_channel": PROMOTION_PROFIT_BY_CHANNEL_SQL,
    }
)

# Every cleaned row takes part: lines, customers and products are joined with all their repeats.
REFRESH_WITHOUT_DEDUPE_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE) + f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, p.category, p.sub_category, c.customer_name,
  {_money('sum(' + _cents(_round2('o.profit')) + ')')} AS total_profit
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id JOIN clean_products p ON o.product_id = p.product_id
GROUP BY ALL"""
EXPECTED_SQL["refresh_without_dedupe"] = REFRESH_WITHOUT_DEDUPE_SQL

ALL_ORDERS_REFRESH_SQL = "WITH " + _GOLD + ",\n" + _WEB_CTE + f""",
master AS (
  SELECT order_date, category, sub_category, customer_name, {_cents('rounded_profit')} AS ordered, 0 AS web FROM enriched
  UNION ALL SELECT order_date, category, sub_category, customer_name, 0, {_cents('rounded_profit')} FROM web_fact)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, sub_category, customer_name,
  {_money('sum(ordered)')} AS order_profit, {_money('sum(web)')} AS web_profit, {_money('sum(ordered + web)')} AS total_profit
FROM master GROUP BY ALL"""

_FOLDED = "upper(regexp_replace({c}, '[\\x09-\\x0D\\x20\\x{{A0}}]', '', 'g'))"  # the tables' ids are ASCII


def _repair(key: str, dimension: str) -> str:
    """The known id that an order line means: its own, or the only one like it."""
    own, like = f"o.{key}", f"{_FOLDED.format(c='d.' + key)} = {_FOLDED.format(c='o.' + key)}"
    return f"""CASE WHEN {own} IN (SELECT {key} FROM {dimension}) THEN {own} WHEN {_FOLDED.format(c=own)} <> ''
    THEN (SELECT CASE WHEN count(*) = 1 THEN min(d.{key}) END FROM {dimension} d WHERE {like}) END"""


RECOVERED_ORDER_LINES_SQL = "WITH " + _GOLD + f""",
repaired AS (
  SELECT o.row_id, o.order_date, o.customer_id AS written_customer_id, o.product_id AS written_product_id,
    {_repair('customer_id', 'customer_dim')} AS customer_id, {_repair('product_id', 'product_dim')} AS product_id,
    {_round2('o.profit')} AS rounded_profit
  FROM silver_orders o WHERE o.row_id NOT IN (SELECT row_id FROM enriched))
SELECT r.*, c.customer_name, c.country, p.category, p.sub_category
FROM repaired r JOIN customer_dim c ON r.customer_id = c.customer_id JOIN product_dim p ON r.product_id = p.product_id"""

INACTIVE_CUSTOMER_ERASURE_SQL = "WITH " + _GOLD + ",\n" + _WEB_CTE + """,
placed AS (SELECT customer_id, order_date FROM silver_orders UNION ALL SELECT customer_id, order_date FROM web),
seen AS (SELECT customer_id, max(order_date) AS last_order FROM placed GROUP BY 1),
active AS (
  SELECT c.*, coalesce(last_order, CAST(timezone('UTC', ingested_at::TIMESTAMPTZ) AS DATE)) AS last_active, last_active < DATE '2022-01-01' AS erased
  FROM customer_dim c LEFT JOIN seen ON c.customer_id = seen.customer_id)
SELECT * REPLACE (CASE WHEN erased AND customer_name IS NOT NULL THEN '' ELSE customer_name END AS customer_name,
  CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone, CASE WHEN NOT erased THEN address END AS address)
FROM active"""

EXPECTED_SQL.update(
    {
        "all_orders_refresh": ALL_ORDERS_REFRESH_SQL,
        "recovered_order_lines": RECOVERED_ORDER_LINES_SQL,
        "inactive_customer_erasure": INACTIVE_CUSTOMER_ERASURE_SQL,
    }
)
