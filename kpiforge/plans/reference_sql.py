"""DuckDB SQL stating what the main queries return, used to test the Spark plans.

Each constant is a complete query over the raw tables registered as views
under their stored names (``order_headers``, ``order_lines``, ...,
``rate_quotes``).  DuckDB rounds doubles on their binary value, Spark on their
shortest decimal text, so doubles are rounded through their text form here.
"""

from __future__ import annotations


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _int(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(12,2)) END"


def _round(x: str, n: int) -> str:
    """Half-up rounding of a double on its shortest decimal text, as a double."""
    return f"CAST(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), {n}) AS DECIMAL(18,{n})) AS DOUBLE)"


def _eur(amount: str) -> str:
    return (f"CASE WHEN f.rate_per_eur <> 0 THEN TRY_CAST(round(TRY_CAST(CAST(CAST({amount} AS DOUBLE) / f.rate_per_eur "
            f"AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) END")


# Stored rate table: each landing time is a batch; a batch inserts the dates above the
# running maximum of earlier batches' in-window dates, smallest value per new date.
RATES_CTE = f"""
feed AS (
  SELECT {_day('TIME_PERIOD')} AS rate_date, upper(trim(CURRENCY)) AS currency,
         TRY_CAST(OBS_VALUE AS DOUBLE) AS rate_per_eur, landed_at
  FROM rate_quotes),
quotes AS (SELECT * FROM feed WHERE rate_date IS NOT NULL AND rate_per_eur IS NOT NULL AND isfinite(rate_per_eur)),
in_window AS (SELECT * FROM quotes WHERE rate_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'),
batch_top AS (SELECT currency, landed_at, max(rate_date) AS top FROM in_window GROUP BY currency, landed_at),
batch_mark AS (
  SELECT currency, landed_at,
         max(top) OVER (PARTITION BY currency ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM batch_top),
stored_rates AS (
  SELECT w.rate_date, w.currency, min(w.rate_per_eur) AS rate_per_eur
  FROM in_window w JOIN batch_mark b ON w.currency = b.currency AND w.landed_at = b.landed_at
  WHERE b.mark IS NULL OR w.rate_date > b.mark
  GROUP BY w.rate_date, w.currency),
brl AS (SELECT rate_date, rate_per_eur FROM stored_rates WHERE currency = 'BRL'),
brl_days AS (
  SELECT CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date FROM brl),
fx_daily AS (
  SELECT d.rate_date, b.rate_per_eur, d.rate_date <> b.rate_date AS is_filled
  FROM brl_days d ASOF LEFT JOIN brl b ON d.rate_date >= b.rate_date)"""

ORDERS_CTE = f"""
typed_orders AS (
  SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
         {_ts('order_purchase_timestamp')} AS purchase_ts,
         {_ts('order_approved_at')} AS approved_ts,
         {_ts('order_delivered_carrier_date')} AS delivered_carrier_ts,
         {_ts('order_delivered_customer_date')} AS delivered_customer_ts,
         {_day('substr(order_estimated_delivery_date, 1, 10)')} AS estimated_delivery_date
  FROM order_headers),
clean_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST, order_status NULLS LAST,
      purchase_ts NULLS LAST, approved_ts NULLS LAST, delivered_carrier_ts NULLS LAST,
      delivered_customer_ts NULLS LAST, estimated_delivery_date NULLS LAST) AS rn
    FROM typed_orders) WHERE rn = 1)"""

ITEMS_CTE = f"""
typed_items AS (
  SELECT order_id, {_int('order_item_id')} AS order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_ts,
         {_money('price')} AS price_brl, {_money('freight_value')} AS freight_brl
  FROM order_lines),
dedup_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY product_id NULLS LAST,
      seller_id NULLS LAST, shipping_limit_ts NULLS LAST, price_brl NULLS LAST, freight_brl NULLS LAST) AS rn
    FROM typed_items) WHERE rn = 1),
clean_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_ts, i.price_brl, i.freight_brl,
         f.rate_per_eur AS fx_brl_per_eur, {_eur('i.price_brl')} AS price_eur, {_eur('i.freight_brl')} AS freight_eur
  FROM dedup_items i
  LEFT JOIN clean_orders o ON o.order_id = i.order_id
  LEFT JOIN fx_daily f ON f.rate_date = CAST(o.purchase_ts AS DATE))"""

REVIEWS_CTE = f"""
review_rollup AS (
  SELECT order_id, min(s) AS review_score_min, {_round('avg(s)', 2)} AS review_score_avg, count(*) AS review_count
  FROM (SELECT order_id, {_int('review_score')} AS s FROM order_reviews) GROUP BY order_id)"""

PRODUCTS_CTE = f"""
names AS (SELECT product_category_name, min(product_category_name_english) AS english
          FROM category_names GROUP BY product_category_name),
products AS (
  SELECT p.product_id,
         coalesce(n.english,
                  CASE p.product_category_name
                    WHEN 'pc_gamer' THEN 'pc_gamer'
                    WHEN 'portateis_cozinha_e_preparadores_de_alimentos' THEN 'portable_kitchen_and_food_preparers'
                  END,
                  'unknown') AS category,
         CASE WHEN p.product_category_name IS NOT NULL AND n.english IS NULL THEN 1 ELSE 0 END AS category_not_translated,
         {_int('product_weight_g')} AS weight_g
  FROM product_catalog p LEFT JOIN names n ON n.product_category_name = p.product_category_name)"""

FACTS_CTE = f"""
totals AS (
  SELECT order_id, count(*) AS item_count, sum(price_brl) AS order_value_brl,
         sum(price_eur) AS order_value_eur, sum(freight_brl) AS freight_brl
  FROM clean_order_items GROUP BY order_id),
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status,
         CAST(o.purchase_ts AS DATE) AS purchase_date, o.estimated_delivery_date,
         CAST(o.delivered_customer_ts AS DATE) AS delivered_date,
         CAST(o.order_status = 'delivered' AS INTEGER) AS is_delivered,
         CAST(o.order_status IN ('canceled', 'unavailable') AS INTEGER) AS is_canceled,
         CAST(CAST(o.delivered_customer_ts AS DATE) <= o.estimated_delivery_date AS INTEGER) AS delivery_on_time,
         CASE WHEN o.delivered_customer_ts >= o.purchase_ts
              THEN CAST(date_diff('day', CAST(o.purchase_ts AS DATE), CAST(o.delivered_customer_ts AS DATE)) AS INTEGER) END
           AS lead_time_days,
         CAST(date_diff('day', o.estimated_delivery_date, CAST(o.delivered_customer_ts AS DATE)) AS INTEGER) AS days_late,
         r.review_score_min, CAST(r.review_score_min <= 2 AS INTEGER) AS is_complaint,
         coalesce(t.item_count, 0) AS item_count,
         CAST(coalesce(t.order_value_brl, 0) AS DECIMAL(22,2)) AS order_value_brl,
         CAST(coalesce(t.order_value_eur, 0) AS DECIMAL(22,2)) AS order_value_eur,
         CAST(coalesce(t.freight_brl, 0) AS DECIMAL(22,2)) AS freight_brl
  FROM clean_orders o
  LEFT JOIN review_rollup r ON r.order_id = o.order_id
  LEFT JOIN totals t ON t.order_id = o.order_id),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, o.order_status,
         CAST(o.purchase_ts AS DATE) AS purchase_date, i.price_brl, i.freight_brl, i.price_eur, i.freight_eur,
         CAST(o.delivered_carrier_ts <= i.shipping_limit_ts AS INTEGER) AS handover_on_time,
         CASE WHEN o.delivered_carrier_ts >= o.approved_ts
              THEN CAST(date_diff('day', CAST(o.approved_ts AS DATE), CAST(o.delivered_carrier_ts AS DATE)) AS INTEGER) END
           AS seller_processing_days,
         CAST(CAST(o.delivered_customer_ts AS DATE) <= o.estimated_delivery_date AS INTEGER) AS delivery_on_time,
         r.review_score_min, CAST(r.review_score_min <= 2 AS INTEGER) AS is_complaint
  FROM clean_order_items i
  JOIN clean_orders o ON o.order_id = i.order_id
  LEFT JOIN review_rollup r ON r.order_id = i.order_id)"""

WEEKLY_CTE = f"""
customer_weeks AS (
  SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS orders,
         {_round('avg(is_canceled)', 4)} AS cancellation_rate, {_round('avg(delivery_on_time)', 4)} AS customer_otd,
         count(*) FILTER (WHERE delivery_on_time = 0) AS late_orders,
         {_round('avg(lead_time_days)', 2)} AS avg_lead_time_days, {_round('avg(is_complaint)', 4)} AS complaint_rate
  FROM fact_orders GROUP BY 1),
supplier_weeks AS (
  SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS order_items,
         CAST(sum(price_eur) AS DECIMAL(22,2)) AS revenue_eur, CAST(sum(price_brl) AS DECIMAL(22,2)) AS revenue_brl,
         {_round('avg(handover_on_time)', 4)} AS supplier_otd,
         count(*) FILTER (WHERE handover_on_time = 0) AS late_handovers,
         {_round('avg(seller_processing_days)', 2)} AS avg_seller_processing_days,
         count(DISTINCT seller_id) AS active_suppliers
  FROM fact_order_items GROUP BY 1),
weekly_kpis AS (
  SELECT coalesce(c.week_start, s.week_start) AS week_start,
         c.orders, c.cancellation_rate, c.customer_otd, c.late_orders, c.avg_lead_time_days, c.complaint_rate,
         s.order_items, s.revenue_eur, s.revenue_brl, s.supplier_otd, s.late_handovers,
         s.avg_seller_processing_days, s.active_suppliers,
         coalesce(c.week_start, s.week_start) BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' AS is_analysis_period
  FROM customer_weeks c FULL OUTER JOIN supplier_weeks s ON c.week_start = s.week_start)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CORE = (RATES_CTE, ORDERS_CTE, ITEMS_CTE, REVIEWS_CTE)

CLEAN_ORDERS = _with(ORDERS_CTE) + "\nSELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = _with(*_CORE) + "\nSELECT * FROM clean_order_items"
REVIEW_ROLLUP = _with(REVIEWS_CTE) + "\nSELECT * FROM review_rollup"
TRANSLATE_CATEGORIES = _with(PRODUCTS_CTE) + "\nSELECT * FROM products"
CLEAN_CUSTOMERS = ("SELECT customer_id, customer_unique_id, customer_city AS city, upper(customer_state) AS state "
                   "FROM customer_accounts")
CLEAN_SELLERS = "SELECT seller_id, seller_city AS city, upper(seller_state) AS state FROM seller_accounts"
RATE_FEED_NORMALIZE = _with(RATES_CTE) + "\nSELECT rate_date, currency, rate_per_eur FROM quotes"
RATE_INCREMENT_LOAD_QUOTES = _with(RATES_CTE) + "\nSELECT rate_date, currency, rate_per_eur FROM stored_rates"
FORWARD_FILL_DAILY = _with(RATES_CTE) + "\nSELECT rate_date, rate_per_eur, is_filled FROM fx_daily"
ORDER_TOTALS = _with(*_CORE) + """
SELECT order_id, count(*) AS item_count, sum(price_brl) AS order_value_brl, sum(price_eur) AS order_value_eur,
       sum(freight_brl) AS freight_brl
FROM clean_order_items GROUP BY order_id"""
FACT_ORDERS = _with(*_CORE, FACTS_CTE) + "\nSELECT * FROM fact_orders"
FACT_ORDER_ITEMS = _with(*_CORE, FACTS_CTE) + "\nSELECT * FROM fact_order_items"
WEEKLY_KPIS = _with(*_CORE, FACTS_CTE, WEEKLY_CTE) + "\nSELECT * FROM weekly_kpis"
WEEKLY_CUSTOMER_KPIS = _with(*_CORE, FACTS_CTE, WEEKLY_CTE) + "\nSELECT * FROM customer_weeks"
WEEKLY_SUPPLIER_KPIS = _with(*_CORE, FACTS_CTE, WEEKLY_CTE) + "\nSELECT * FROM supplier_weeks"
SUPPLIER_SCORECARD = _with(*_CORE, FACTS_CTE) + f"""
SELECT seller_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS order_items,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS revenue_eur, {_round('avg(handover_on_time)', 4)} AS supplier_otd,
       count(*) FILTER (WHERE handover_on_time = 0) AS late_handovers,
       {_round('avg(seller_processing_days)', 2)} AS avg_seller_processing_days,
       {_round('avg(is_complaint)', 4)} AS complaint_rate
FROM fact_order_items GROUP BY 1, 2"""
EXISTENCE_FLAGS = _with(*_CORE) + """
SELECT o.order_id,
       EXISTS (SELECT 1 FROM clean_order_items i WHERE i.order_id = o.order_id) AS has_item,
       EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id) AS has_review
FROM clean_orders o"""
DATE_SPINE = _with(ORDERS_CTE) + """
SELECT CAST(unnest(generate_series(min(CAST(purchase_ts AS DATE)), max(CAST(purchase_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
FROM clean_orders"""
PERIOD_REVENUE = _with(*_CORE, FACTS_CTE) + """
SELECT count(*) AS items, CAST(coalesce(sum(price_eur), 0) AS DECIMAL(38,2)) AS revenue_eur,
       CAST(coalesce(sum(price_brl), 0) AS DECIMAL(38,2)) AS revenue_brl
FROM fact_order_items WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'"""
PERIOD_AVERAGE_RATE = _with(RATES_CTE) + """
SELECT p.period, count(f.rate_date) AS quoted_days, avg(f.rate_per_eur) AS avg_rate
FROM (VALUES ('A', DATE '2017-01-01', DATE '2017-08-31'), ('B', DATE '2018-01-01', DATE '2018-08-31')) p(period, lo, hi)
LEFT JOIN fx_daily f ON NOT f.is_filled AND f.rate_date BETWEEN p.lo AND p.hi
GROUP BY p.period"""
SUITE_CTE = """
o AS (SELECT * FROM clean_orders),
n_orders AS (SELECT count(*) AS n FROM o),
results AS (
  SELECT 1 AS check_id, 'orders' AS table_name, 'Completeness' AS dimension,
         (SELECT count(*) FROM o WHERE order_status = 'delivered' AND delivered_customer_ts IS NULL) AS failed_rows,
         (SELECT n FROM n_orders) AS total_rows
  UNION ALL SELECT 2, 'orders', 'Completeness',
         (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM clean_order_items)), (SELECT n FROM n_orders)
  UNION ALL SELECT 3, 'orders', 'Completeness',
         (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM review_rollup)), (SELECT n FROM n_orders)
  UNION ALL SELECT 4, 'orders', 'Validity', (SELECT count(*) FROM o WHERE purchase_ts IS NULL), (SELECT n FROM n_orders)
  UNION ALL SELECT 5, 'orders', 'Consistency',
         (SELECT count(*) FROM o WHERE delivered_carrier_ts < approved_ts), (SELECT n FROM n_orders)
  UNION ALL SELECT 6, 'orders', 'Consistency',
         (SELECT count(*) FROM o WHERE delivered_carrier_ts < purchase_ts), (SELECT n FROM n_orders)
  UNION ALL SELECT 7, 'orders', 'Consistency',
         (SELECT count(*) FROM o WHERE delivered_customer_ts < delivered_carrier_ts), (SELECT n FROM n_orders)
  UNION ALL SELECT 8, 'orders', 'Consistency',
         (SELECT count(*) FROM o WHERE order_status <> 'delivered' AND delivered_customer_ts IS NOT NULL),
         (SELECT n FROM n_orders)
  UNION ALL SELECT 9, 'order_items', 'Validity',
         (SELECT count(*) FROM clean_order_items WHERE price_brl IS NULL OR price_brl <= 0),
         (SELECT count(*) FROM clean_order_items)
  UNION ALL SELECT 10, 'order_reviews', 'Uniqueness',
         (SELECT count(*) - count(DISTINCT review_id) FROM order_reviews), (SELECT count(*) FROM order_reviews)
  UNION ALL SELECT 11, 'products', 'Completeness',
         (SELECT count(*) FROM products WHERE category = 'unknown'), (SELECT count(*) FROM products)
  UNION ALL SELECT 12, 'products', 'Completeness',
         (SELECT count(*) FROM products WHERE category_not_translated = 1), (SELECT count(*) FROM products)
  UNION ALL SELECT 13, 'order_items', 'Integrity',
         (SELECT count(*) FROM clean_order_items WHERE seller_id NOT IN (SELECT seller_id FROM seller_accounts)),
         (SELECT count(*) FROM clean_order_items))"""

DQ_ORDER_SUITE = _with(*_CORE, PRODUCTS_CTE, SUITE_CTE) + """
SELECT check_id, table_name, dimension, CAST(failed_rows AS BIGINT) AS failed_rows,
       CAST(total_rows AS BIGINT) AS total_rows, failed_rows = 0 AS passed
FROM results"""

KEYED_CTE = """
keyed_days AS (
  SELECT currency, CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM stored_rates GROUP BY currency),
fx_keyed AS (
  SELECT d.currency, d.rate_date, r.rate_per_eur, d.rate_date <> r.rate_date AS is_filled
  FROM keyed_days d ASOF LEFT JOIN stored_rates r ON d.currency = r.currency AND d.rate_date >= r.rate_date)"""

FORWARD_FILL_KEYED = _with(RATES_CTE, KEYED_CTE) + "\nSELECT currency, rate_date, rate_per_eur, is_filled FROM fx_keyed"

CURRENCY_GROWTH = _with(*_CORE, FACTS_CTE) + """,
sums AS (
  SELECT CAST(coalesce(sum(price_brl) FILTER (WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'), 0) AS DECIMAL(38,2)) AS brl_a,
         CAST(coalesce(sum(price_brl) FILTER (WHERE purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-08-31'), 0) AS DECIMAL(38,2)) AS brl_b,
         CAST(coalesce(sum(price_eur) FILTER (WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'), 0) AS DECIMAL(38,2)) AS eur_a,
         CAST(coalesce(sum(price_eur) FILTER (WHERE purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-08-31'), 0) AS DECIMAL(38,2)) AS eur_b
  FROM fact_order_items)
SELECT brl_a, brl_b, eur_a, eur_b,
       CASE WHEN brl_a <> 0 THEN 100 * (CAST(brl_b AS DOUBLE) / CAST(brl_a AS DOUBLE) - 1) END AS growth_brl_pct,
       CASE WHEN eur_a <> 0 THEN 100 * (CAST(eur_b AS DOUBLE) / CAST(eur_a AS DOUBLE) - 1) END AS growth_eur_pct
FROM sums"""

EXTREME_WEEKS = _with(*_CORE, FACTS_CTE, WEEKLY_CTE) + """
SELECT * FROM (
  SELECT 'top_revenue' AS kind, week_start, orders, revenue_eur, customer_otd, late_orders
  FROM weekly_kpis WHERE is_analysis_period AND revenue_eur IS NOT NULL ORDER BY revenue_eur DESC, week_start LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'lowest_otd', week_start, orders, revenue_eur, customer_otd, late_orders
  FROM weekly_kpis WHERE is_analysis_period AND customer_otd IS NOT NULL ORDER BY customer_otd, week_start LIMIT 1)"""

SCORECARD_CTE = f"""
scorecard AS (
  SELECT seller_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS order_items,
         CAST(sum(price_eur) AS DECIMAL(22,2)) AS revenue_eur, {_round('avg(handover_on_time)', 4)} AS supplier_otd
  FROM fact_order_items GROUP BY 1, 2)"""

SUPPLIER_OTD_TREND = _with(*_CORE, FACTS_CTE, SCORECARD_CTE) + """
SELECT c.seller_id, c.month, c.supplier_otd, p.supplier_otd AS prev_supplier_otd,
       c.supplier_otd - p.supplier_otd AS otd_change, c.revenue_eur, p.revenue_eur AS prev_revenue_eur,
       c.revenue_eur - p.revenue_eur AS revenue_change
FROM scorecard c JOIN scorecard p ON p.seller_id = c.seller_id AND p.month + INTERVAL 1 MONTH = c.month
WHERE c.month IS NOT NULL"""

TOP_SELLERS_BY_REVENUE = _with(*_CORE, FACTS_CTE, SCORECARD_CTE) + """
SELECT month, CAST(rank AS INTEGER) AS rank, seller_id, revenue_eur, order_items, supplier_otd FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue_eur DESC, seller_id) AS rank
  FROM scorecard WHERE month IS NOT NULL AND revenue_eur IS NOT NULL)
WHERE rank <= 10"""

OTD_BY_CUSTOMER_STATE = _with(*_CORE, FACTS_CTE) + f""",
states AS (SELECT customer_id, min(upper(customer_state)) AS state FROM customer_accounts GROUP BY customer_id)
SELECT s.state, count(*) AS orders, count(f.delivery_on_time) AS delivered_orders,
       {_round('avg(f.delivery_on_time)', 4)} AS customer_otd,
       count(*) FILTER (WHERE f.delivery_on_time = 0) AS late_orders,
       {_round('avg(f.lead_time_days)', 2)} AS avg_lead_time_days
FROM fact_orders f LEFT JOIN states s ON s.customer_id = f.customer_id
GROUP BY s.state"""

SELLER_STATE_OTD = _with(*_CORE, FACTS_CTE) + f""",
states AS (SELECT seller_id, min(upper(seller_state)) AS state FROM seller_accounts GROUP BY seller_id)
SELECT s.state, count(*) AS order_items, count(DISTINCT f.seller_id) AS sellers,
       CAST(sum(f.price_eur) AS DECIMAL(22,2)) AS revenue_eur,
       {_round('avg(f.handover_on_time)', 4)} AS supplier_otd,
       count(*) FILTER (WHERE f.handover_on_time = 0) AS late_handovers
FROM fact_order_items f LEFT JOIN states s ON s.seller_id = f.seller_id
GROUP BY s.state"""

CATEGORY_MONTHLY_REVENUE = _with(*_CORE, FACTS_CTE, PRODUCTS_CTE) + f"""
SELECT p.category, CAST(date_trunc('month', f.purchase_date) AS DATE) AS month, count(*) AS order_items,
       CAST(sum(f.price_eur) AS DECIMAL(22,2)) AS revenue_eur, CAST(sum(f.price_brl) AS DECIMAL(22,2)) AS revenue_brl,
       {_round('avg(f.is_complaint)', 4)} AS complaint_rate
FROM fact_order_items f LEFT JOIN products p ON p.product_id = f.product_id
GROUP BY 1, 2"""

REPEAT_CUSTOMER_SHARE = _with(ORDERS_CTE) + f""",
persons AS (SELECT customer_id, min(customer_unique_id) AS person FROM customer_accounts GROUP BY customer_id),
person_months AS (
  SELECT DISTINCT p.person, CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month
  FROM clean_orders o JOIN persons p ON p.customer_id = o.customer_id WHERE o.purchase_ts IS NOT NULL)
SELECT m.month, count(*) AS buyers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM person_months e WHERE e.person = m.person AND e.month < m.month))
         AS returning_buyers,
       {_round('count(*) FILTER (WHERE EXISTS (SELECT 1 FROM person_months e WHERE e.person = m.person AND e.month < m.month)) / count(*)', 4)}
         AS returning_share
FROM person_months m GROUP BY m.month"""

DQ_NOT_BEFORE = _with(ORDERS_CTE) + """
SELECT 'orders' AS table_name, check_name, 'Consistency' AS dimension, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (
  SELECT 'order:purchase_ts<=approved_ts' AS check_name, count(*) FILTER (WHERE approved_ts < purchase_ts) AS failed_rows, count(*) AS total_rows FROM clean_orders
  UNION ALL SELECT 'order:approved_ts<=delivered_carrier_ts', count(*) FILTER (WHERE delivered_carrier_ts < approved_ts), count(*) FROM clean_orders
  UNION ALL SELECT 'order:purchase_ts<=delivered_carrier_ts', count(*) FILTER (WHERE delivered_carrier_ts < purchase_ts), count(*) FROM clean_orders
  UNION ALL SELECT 'order:delivered_carrier_ts<=delivered_customer_ts', count(*) FILTER (WHERE delivered_customer_ts < delivered_carrier_ts), count(*) FROM clean_orders
  UNION ALL SELECT 'order:purchase_ts<=delivered_customer_ts', count(*) FILTER (WHERE delivered_customer_ts < purchase_ts), count(*) FROM clean_orders)"""

DQ_RANGE = _with(*_CORE, PRODUCTS_CTE) + f"""
SELECT table_name, check_name, 'Validity' AS dimension, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (
  SELECT 'order_reviews' AS table_name, 'range:review_score[1,5]' AS check_name,
         count(*) FILTER (WHERE {_int('review_score')} < 1 OR {_int('review_score')} > 5) AS failed_rows,
         count(*) AS total_rows FROM order_reviews
  UNION ALL SELECT 'order_items', 'range:price_brl[0,None]', count(*) FILTER (WHERE price_brl < 0), count(*) FROM clean_order_items
  UNION ALL SELECT 'order_items', 'range:freight_brl[0,None]', count(*) FILTER (WHERE freight_brl < 0), count(*) FROM clean_order_items
  UNION ALL SELECT 'products', 'range:weight_g[0,None]', count(*) FILTER (WHERE weight_g < 0), count(*) FROM products)"""

DQ_UNIQUE = """
SELECT table_name, check_name, 'Uniqueness' AS dimension, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (
  SELECT 'order_headers' AS table_name, 'unique:order_id' AS check_name,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers)) AS failed_rows, count(*) AS total_rows
  FROM order_headers
  UNION ALL SELECT 'order_lines', 'unique:order_id+order_item_id',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines)), count(*) FROM order_lines
  UNION ALL SELECT 'order_reviews', 'unique:review_id',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)), count(*) FROM order_reviews
  UNION ALL SELECT 'customer_accounts', 'unique:customer_id',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_accounts)), count(*) FROM customer_accounts
  UNION ALL SELECT 'seller_accounts', 'unique:seller_id',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM seller_accounts)), count(*) FROM seller_accounts
  UNION ALL SELECT 'product_catalog', 'unique:product_id',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM product_catalog)), count(*) FROM product_catalog
  UNION ALL SELECT 'category_names', 'unique:product_category_name',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_names)), count(*) FROM category_names
  UNION ALL SELECT 'rate_quotes', 'unique:CURRENCY+TIME_PERIOD',
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT CURRENCY, TIME_PERIOD FROM rate_quotes)), count(*) FROM rate_quotes)"""

DQ_SCORE = _with(*_CORE, PRODUCTS_CTE, SUITE_CTE) + """
SELECT count(*) AS checks, count(*) FILTER (WHERE failed_rows <> 0) AS failed_checks,
       CAST(sum(failed_rows) AS BIGINT) AS failed_rows, CAST(sum(total_rows) AS BIGINT) AS total_rows,
       CASE WHEN sum(total_rows) <> 0 THEN 1 - CAST(sum(failed_rows) AS DOUBLE) / CAST(sum(total_rows) AS DOUBLE) END AS score
FROM results"""

GATE_METRICS = _with(*_CORE, PRODUCTS_CTE, SUITE_CTE, FACTS_CTE, WEEKLY_CTE) + f"""
SELECT test, CAST(actual AS DECIMAL(38,2)) AS actual FROM (VALUES
  ('raw_orders_rows', (SELECT CAST(count(*) AS DOUBLE) FROM order_headers)),
  ('raw_items_rows', (SELECT count(*) FROM order_lines)),
  ('raw_reviews_rows', (SELECT count(*) FROM order_reviews)),
  ('rate_rows', (SELECT count(*) FROM stored_rates)),
  ('fact_orders_rows', (SELECT count(*) FROM fact_orders)),
  ('fact_items_rows', (SELECT count(*) FROM fact_order_items)),
  ('items_without_eur', (SELECT count(*) FROM fact_order_items WHERE price_eur IS NULL)),
  ('revenue_brl', (SELECT sum(price_brl) FROM fact_order_items)),
  ('revenue_eur', (SELECT sum(price_eur) FROM fact_order_items)),
  ('canceled_orders', (SELECT sum(is_canceled) FROM fact_orders)),
  ('late_orders', (SELECT count(*) FILTER (WHERE delivery_on_time = 0) FROM fact_orders)),
  ('late_handovers', (SELECT count(*) FILTER (WHERE handover_on_time = 0) FROM fact_order_items)),
  ('customer_otd_pct', (SELECT {_round('100 * sum(delivery_on_time) / count(delivery_on_time)', 2)} FROM fact_orders)),
  ('supplier_otd_pct', (SELECT {_round('100 * sum(handover_on_time) / count(handover_on_time)', 2)} FROM fact_order_items)),
  ('dq_checks_latest', (SELECT count(*) FROM results)),
  ('dq_failed_latest', (SELECT sum(failed_rows) FROM results)),
  ('weekly_kpi_rows', (SELECT count(*) FROM weekly_kpis))
) AS t(test, actual)"""

REVIEW_SCORE_BY_DELAY = _with(*_CORE, FACTS_CTE) + f"""
SELECT greatest(-10, least(10, days_late)) AS days_late_band, count(*) AS orders,
       {_round('avg(review_score_min)', 2)} AS avg_worst_score, {_round('avg(is_complaint)', 4)} AS complaint_rate
FROM fact_orders WHERE days_late IS NOT NULL AND review_score_min IS NOT NULL GROUP BY 1"""

SELLER_DELAY_BREAKDOWN = _with(*_CORE, FACTS_CTE) + f"""
SELECT f.seller_id, CAST(date_trunc('month', f.purchase_date) AS DATE) AS month, count(*) AS order_items,
       {_round('avg(f.seller_processing_days)', 2)} AS avg_processing_days,
       {_round("avg(CASE WHEN o.delivered_customer_ts >= o.delivered_carrier_ts THEN date_diff('day', CAST(o.delivered_carrier_ts AS DATE), CAST(o.delivered_customer_ts AS DATE)) END)", 2)} AS avg_carrier_days,
       {_round('avg(1 - f.delivery_on_time)', 4)} AS late_item_rate
FROM fact_order_items f LEFT JOIN clean_orders o ON o.order_id = f.order_id
GROUP BY 1, 2"""

LATE_RATE_BY_PROMISE = _with(*_CORE, FACTS_CTE) + f"""
SELECT date_diff('day', purchase_date, estimated_delivery_date) AS promised_days, count(*) AS orders,
       count(*) FILTER (WHERE delivery_on_time = 0) AS late_orders, {_round('avg(1 - delivery_on_time)', 4)} AS late_rate
FROM fact_orders WHERE delivery_on_time IS NOT NULL GROUP BY 1"""

FREIGHT_SHARE_BY_STATE = _with(*_CORE, FACTS_CTE) + f""",
states AS (SELECT customer_id, min(upper(customer_state)) AS state FROM customer_accounts GROUP BY customer_id),
summary AS (
  SELECT s.state, CAST(date_trunc('month', f.purchase_date) AS DATE) AS month, count(*) AS orders,
         sum(f.order_value_brl) AS value_brl, sum(f.freight_brl) AS freight_brl
  FROM fact_orders f LEFT JOIN states s ON s.customer_id = f.customer_id
  WHERE f.item_count > 0 GROUP BY 1, 2)
SELECT state, month, orders, CAST(value_brl AS DECIMAL(32,2)) AS value_brl, CAST(freight_brl AS DECIMAL(32,2)) AS freight_brl,
       CASE WHEN value_brl <> 0 THEN {_round('CAST(freight_brl AS DOUBLE) / CAST(value_brl AS DOUBLE)', 4)} END AS freight_share
FROM summary"""

RATE_REVISION_REPORT = _with(RATES_CTE) + """,
stored_at AS (
  SELECT w.currency, w.rate_date, min(w.rate_per_eur) AS stored_rate, min(w.landed_at) AS stored_batch
  FROM in_window w JOIN batch_mark b ON w.currency = b.currency AND w.landed_at = b.landed_at
  WHERE b.mark IS NULL OR w.rate_date > b.mark
  GROUP BY w.currency, w.rate_date),
later AS (
  SELECT s.currency, s.rate_date, s.stored_rate, q.rate_per_eur, q.landed_at
  FROM stored_at s JOIN quotes q ON q.currency = s.currency AND q.rate_date = s.rate_date AND q.landed_at > s.stored_batch),
last_offer AS (
  SELECT currency, rate_date, rate_per_eur AS last_offered_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY landed_at DESC, rate_per_eur DESC) AS rn FROM later)
  WHERE rn = 1)
SELECT l.currency, l.rate_date, min(l.stored_rate) AS stored_rate,
       count(*) FILTER (WHERE l.rate_per_eur <> l.stored_rate) AS revisions, min(o.last_offered_rate) AS last_offered_rate
FROM later l JOIN last_offer o ON o.currency = l.currency AND o.rate_date = l.rate_date
GROUP BY l.currency, l.rate_date
HAVING count(*) FILTER (WHERE l.rate_per_eur <> l.stored_rate) > 0"""

# Columns of the eight raw tables, in stored order.
RAW_COLUMNS = {
    "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                    "freight_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                      "review_creation_date", "review_answer_timestamp"],
    "customer_accounts": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                          "customer_state"],
    "seller_accounts": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "product_catalog": ["product_id", "product_category_name", "product_name_length", "product_description_length",
                        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                        "product_width_cm"],
    "category_names": ["product_category_name", "product_category_name_english"],
    "rate_quotes": ["KEY", "FREQ", "CURRENCY", "CURRENCY_DENOM", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "landed_at"],
}

DQ_NOT_NULL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, 'not_null:{column}' AS check_name, 'Completeness' AS dimension, "
    f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS failed_rows, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE \"{column}\" IS NULL) = 0 AS passed FROM {table}"
    for table, columns in RAW_COLUMNS.items()
    for column in columns
)

WEEKLY_KPI_MATURITY = _with(*_CORE, FACTS_CTE) + f""",
dated AS (SELECT order_id, CAST(date_trunc('week', purchase_ts) AS DATE) AS week_start, CAST(delivered_customer_ts AS DATE) AS delivered
          FROM clean_orders WHERE purchase_ts IS NOT NULL),
scores AS (SELECT order_id, {_int('review_score')} AS s, CAST({_ts('review_creation_date')} AS DATE) AS created FROM order_reviews),
grid AS (SELECT d.*, f.delivery_on_time, k AS weeks_later, d.week_start + CAST(6 + 7 * k AS INTEGER) AS cut_off
         FROM dated d JOIN fact_orders f USING (order_id), generate_series(0, 12) g(k)),
known AS (
  SELECT g.week_start, g.weeks_later, g.order_id,
         any_value(CASE WHEN g.delivered <= g.cut_off THEN g.delivery_on_time END) AS on_time,
         min(CASE WHEN r.created <= g.cut_off THEN r.s END) AS worst
  FROM grid g LEFT JOIN scores r ON r.order_id = g.order_id GROUP BY ALL)
SELECT week_start, CAST(weeks_later AS INTEGER) AS weeks_later, count(on_time) AS delivered_orders, {_round('avg(on_time)', 4)} AS customer_otd,
       count(worst) AS reviewed_orders, {_round('avg(CAST(worst <= 2 AS INTEGER))', 4)} AS complaint_rate
FROM known GROUP BY week_start, weeks_later"""

SUPPLIER_COMPLAINT_PARETO = _with(*_CORE, FACTS_CTE) + """,
late AS (SELECT DISTINCT seller_id, order_id, is_complaint FROM fact_order_items WHERE delivery_on_time = 0 AND handover_on_time = 0),
sellers AS (SELECT seller_id, count(*) AS late_orders, coalesce(sum(is_complaint), 0) AS complaints, count(is_complaint) AS judged
            FROM late GROUP BY seller_id),
placed AS (SELECT *, row_number() OVER w AS rank, sum(complaints) OVER w AS so_far, sum(complaints) OVER () AS total
           FROM sellers WINDOW w AS (ORDER BY complaints DESC, late_orders DESC, seller_id))
SELECT rank, seller_id, late_orders, CAST(complaints AS BIGINT) AS complaints,
       complaints - judged * (SELECT avg(is_complaint) FROM fact_orders WHERE delivery_on_time = 1) AS excess_complaints,
       CASE WHEN total > 0 THEN so_far / total END AS cumulative_share
FROM placed"""

REVIEW_DELAY_REPORT = _with(ORDERS_CTE) + f""",
timed AS (
  SELECT o.purchase_ts, o.delivered_customer_ts, {_ts('r.review_creation_date')} AS created, {_ts('r.review_answer_timestamp')} AS answered
  FROM (SELECT DISTINCT * FROM order_reviews) r JOIN clean_orders o USING (order_id)),
measured AS (
  SELECT CAST(date_trunc('week', purchase_ts) AS DATE) AS week_start,
         CASE WHEN CAST(created AS DATE) >= CAST(delivered_customer_ts AS DATE)
              THEN date_diff('day', CAST(delivered_customer_ts AS DATE), CAST(created AS DATE)) END AS delay,
         CASE WHEN answered >= created THEN epoch(answered) - epoch(created) END AS seconds
  FROM timed)
SELECT week_start, count(*) AS reviews, {_round('avg(delay)', 2)} AS avg_delay_days,
       {_round('avg(CAST(delay > 30 AS INTEGER))', 4)} AS late_share, avg(seconds) / 3600 AS avg_answer_hours
FROM measured GROUP BY week_start"""

WEEKLY_KPI_CONTROL_CHART = _with(*_CORE, FACTS_CTE, WEEKLY_CTE) + """,
series AS (
  UNPIVOT (SELECT week_start, CAST(cancellation_rate AS DOUBLE) AS cancellation_rate, CAST(customer_otd AS DOUBLE) AS customer_otd,
                  CAST(avg_lead_time_days AS DOUBLE) AS avg_lead_time_days, CAST(complaint_rate AS DOUBLE) AS complaint_rate,
                  CAST(supplier_otd AS DOUBLE) AS supplier_otd, CAST(avg_seller_processing_days AS DOUBLE) AS avg_seller_processing_days
           FROM weekly_kpis WHERE is_analysis_period)
  ON COLUMNS(* EXCLUDE week_start) INTO NAME kpi VALUE value),
steps AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY kpi ORDER BY week_start)) AS step FROM series),
limits AS (SELECT kpi, avg(value) AS center, 2.66 * avg(step) AS reach FROM steps GROUP BY kpi)
SELECT kpi, week_start, value, center, center - reach AS lower_limit, center + reach AS upper_limit,
       CASE WHEN value > center + reach + 0.000001 THEN 'above' WHEN value < center - reach - 0.000001 THEN 'below' ELSE 'none' END AS signal
FROM series JOIN limits USING (kpi)"""

REJECTED_VALUES = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {record} AS record_id, '{column}' AS column_name, {column} AS raw_value, count(*) AS occurrences "
    f"FROM {table} WHERE {column} IS NOT NULL AND ({typed}) IS NULL GROUP BY ALL"
    for table, record, column, typed in [
        *(("order_headers", "order_id", c, _ts(c)) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")),
        ("order_headers", "order_id", "order_estimated_delivery_date", _day("substr(order_estimated_delivery_date, 1, 10)")),
        ("order_lines", "order_id", "order_item_id", _int("order_item_id")),
        ("order_lines", "order_id", "shipping_limit_date", _ts("shipping_limit_date")),
        ("order_lines", "order_id", "price", _money("price")),
        ("order_lines", "order_id", "freight_value", _money("freight_value")),
        ("order_reviews", "review_id", "review_score", _int("review_score")),
        ("product_catalog", "product_id", "product_weight_g", _int("product_weight_g")),
    ]
)

REPORT_DIMENSIONS = _with(*_CORE, PRODUCTS_CTE, FACTS_CTE) + "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS dimension, coalesce(l.id, f.id) AS member_id, l.grp AS group_name, l.id IS NOT NULL AS is_listed,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows
FROM (SELECT {name}_id AS id, min({group}) AS grp FROM {listing} GROUP BY 1) l
FULL JOIN (SELECT {name}_id AS id, count(*) AS n FROM {facts} GROUP BY 1) f ON l.id = f.id"""
    for name, group, listing, facts in [
        ("customer", "upper(customer_state)", "customer_accounts", "fact_orders"),
        ("seller", "upper(seller_state)", "seller_accounts", "fact_order_items"),
        ("product", "category", "products", "fact_order_items"),
    ]
)

SUPPLIER_OTD_CHANGE_DRIVERS = _with(*_CORE, PRODUCTS_CTE, FACTS_CTE) + f""",
states AS (SELECT customer_id, min(upper(customer_state)) AS state FROM customer_accounts GROUP BY customer_id),
measured AS (
  SELECT CAST(date_trunc('week', f.purchase_date) AS DATE) AS week_start, f.handover_on_time AS hit,
         unnest([{{'dimension': 'seller', 'member': f.seller_id}}, {{'dimension': 'category', 'member': p.category}},
                 {{'dimension': 'customer_state', 'member': s.state}}], recursive := true)
  FROM fact_order_items f LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN states s ON s.customer_id = f.customer_id
  WHERE f.purchase_date IS NOT NULL AND f.handover_on_time IS NOT NULL),
members AS (SELECT week_start, dimension, member, count(*) AS n, sum(hit) AS k FROM measured GROUP BY ALL),
weeks AS (SELECT week_start, count(*) AS n, sum(hit) AS k FROM measured WHERE dimension = 'seller' GROUP BY ALL),
neighbours AS (
  SELECT w.week_start, w.n, w0.week_start AS before, w0.n AS n0, w0.k AS k0
  FROM weeks w JOIN weeks w0 ON w0.week_start = w.week_start - 7),
sides AS (
  SELECT b.week_start, b.n AS total, b.n0 AS total0, b.k0 AS hits0, m.dimension, m.member, m.n, m.k, 0 AS n0, 0 AS k0
  FROM neighbours b JOIN members m ON m.week_start = b.week_start
  UNION ALL
  SELECT b.week_start, b.n, b.n0, b.k0, m.dimension, m.member, 0, 0, m.n, m.k
  FROM neighbours b JOIN members m ON m.week_start = b.before)
SELECT week_start, dimension, member, CAST(sum(n) AS BIGINT) AS items, CAST(sum(n0) AS BIGINT) AS prev_items,
       {_round('(total0 * (sum(k) * total0 - sum(n) * hits0) - total * (sum(k0) * total0 - sum(n0) * hits0)) / (total * total0 * total0)', 9)} AS contribution
FROM sides GROUP BY week_start, dimension, member, total, total0, hits0"""

STOCK_FOR_SERVICE_LEVEL = _with(*_CORE, FACTS_CTE) + """,
sold AS (SELECT * FROM fact_order_items WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'),
daily AS (SELECT product_id, purchase_date AS day, count(*) AS n FROM sold GROUP BY ALL),
values_eur AS (SELECT product_id, CAST(sum(price_eur) AS DOUBLE) / nullif(count(price_eur), 0) AS unit_value_eur FROM sold GROUP BY ALL),
windows AS (
  SELECT p.product_id, p.unit_value_eur, CAST(w.first AS DATE) AS first
  FROM values_eur p, range(DATE '2017-01-01', DATE '2018-08-19', INTERVAL 1 DAY) AS w(first)),
demands AS (
  SELECT w.product_id, any_value(w.unit_value_eur) AS unit_value_eur, w.first, coalesce(sum(d.n), 0) AS demand
  FROM windows w LEFT JOIN daily d ON d.product_id = w.product_id AND d.day BETWEEN w.first AND w.first + 13
  GROUP BY w.product_id, w.first),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY demand) AS covered, count(*) OVER (PARTITION BY product_id) AS n FROM demands)
SELECT product_id, CAST(level AS INTEGER) AS service_level_pct, CAST(min(demand) AS BIGINT) AS stock_units,
       any_value(unit_value_eur) AS unit_value_eur, min(demand) * any_value(unit_value_eur) AS capital_eur
FROM ranked, range(90, 100) AS l(level) WHERE 100 * covered >= level * n GROUP BY product_id, level"""

COMPLAINT_PHRASES = f"""
WITH scored AS (
  SELECT {_int('review_score')} <= 2 AS bad, lower(nfc_normalize(coalesce(review_comment_title, ''))) AS title,
         lower(nfc_normalize(coalesce(review_comment_message, ''))) AS message
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE {_int('review_score')} IS NOT NULL),
worded AS (
  SELECT row_number() OVER () AS id, bad, regexp_extract_all(title, '(?:[\\p{{L}}\\p{{Nd}}]\\p{{M}}*)+') AS t,
         regexp_extract_all(message, '(?:[\\p{{L}}\\p{{Nd}}]\\p{{M}}*)+') AS m FROM scored),
kept AS (SELECT * FROM worded WHERE len(t) + len(m) > 0),
places AS (SELECT id, bad, words, unnest(range(1, len(words) + 1)) AS i FROM (SELECT id, bad, unnest([t, m]) AS words FROM kept)),
phrases AS (
  SELECT DISTINCT id, bad, n, array_to_string(words[i:i + n - 1], ' ') AS phrase
  FROM places, range(1, 4) AS l(n) WHERE i + n - 1 <= len(words)),
totals AS (SELECT count(*) AS reviews, count(*) FILTER (WHERE bad) AS complaints FROM kept)
SELECT phrase, CAST(n AS INTEGER) AS words, count(*) AS reviews, count(*) FILTER (WHERE bad) AS complaints,
       {_round('((count(*) FILTER (WHERE bad)) * any_value(a.reviews) - count(*) * any_value(a.complaints)) / any_value(a.reviews)', 6)} AS excess_complaints
FROM phrases, totals a GROUP BY phrase, n"""
