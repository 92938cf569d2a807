"""Reference SQL for the point-in-time features, for checking the window plans.

Written for DuckDB over the stored tables registered as views under their own
names. ``H`` is formed literally: a self-join on customer and time range,
numbered newest first and cut at 2,000 rows. That is quadratic and only meant
for test-sized data, which is exactly why the operators do not work this way.
"""

HISTORY_MEMBERS_CTE = """
WITH h AS (
  SELECT *, epoch_us(transaction_time) AS ts FROM payment_history
),
ranked AS (
  SELECT p.event_id AS probe_id, q.event_id AS history_event_id, q.ts, q.amount_minor, q.currency,
         q.merchant_id, q.merchant_category, q.country, q.region, q.latitude, q.longitude,
         q.authentication_result,
         row_number() OVER (PARTITION BY p.event_id ORDER BY q.ts DESC, q.transaction_id DESC) AS rk
  FROM h p JOIN h q
    ON q.customer_id = p.customer_id AND q.ts < p.ts AND q.ts >= p.ts - 90 * 86400000000
),
m AS (SELECT * FROM ranked WHERE rk <= 2000)
"""

HISTORY_AS_OF_SQL = HISTORY_MEMBERS_CTE + """
SELECT probe_id AS event_id, history_event_id, CAST(rk AS INTEGER) AS rank FROM m
"""

_R6 = "round_even(({x}) * 1000000, 0) / 1000000"

CUSTOMER_FEATURES_SQL = HISTORY_MEMBERS_CTE + """
, agg AS (
  SELECT p.event_id,
    count(m.history_event_id) AS h_size,
    count(m.history_event_id) FILTER (WHERE m.currency = p.currency) AS n_cur,
    avg(m.amount_minor) FILTER (WHERE m.currency = p.currency) AS mean_cur,
    quantile_cont(m.amount_minor, 0.5) FILTER (WHERE m.currency = p.currency) AS median_cur,
    stddev_pop(m.amount_minor) FILTER (WHERE m.currency = p.currency) AS sd_cur,
    max(m.amount_minor) FILTER (WHERE m.currency = p.currency AND m.ts >= p.ts - 30 * 86400000000) AS recent_max,
    count(m.history_event_id) FILTER (WHERE m.ts >= p.ts - 120000000) AS c2m,
    count(m.history_event_id) FILTER (WHERE m.ts >= p.ts - 3600000000) AS c1h,
    CAST(coalesce(sum(m.amount_minor::HUGEINT) FILTER (WHERE m.ts >= p.ts - 120000000), 0) AS DECIMAL(38,0)) AS s2m,
    CAST(coalesce(sum(m.amount_minor::HUGEINT) FILTER (WHERE m.ts >= p.ts - 3600000000), 0) AS DECIMAL(38,0)) AS s1h,
    count(DISTINCT m.merchant_id) FILTER (WHERE m.ts >= p.ts - 3600000000) AS merchants_1h,
    count(m.history_event_id) FILTER (WHERE m.ts >= p.ts - 600000000 AND m.authentication_result = 'failure') AS fail10,
    count(m.history_event_id) FILTER (WHERE m.merchant_category = p.merchant_category) AS same_cat,
    count(m.history_event_id) FILTER (WHERE m.merchant_id = p.merchant_id) AS same_merchant,
    arg_max(m.latitude, m.rk * -1) AS prev_lat,
    arg_max(m.longitude, m.rk * -1) AS prev_lon,
    max(m.ts) AS prev_ts
  FROM h p LEFT JOIN m ON m.probe_id = p.event_id
  GROUP BY p.event_id
),
calc AS (
  SELECT p.event_id, p.amount_minor, p.authentication_result, p.failed_attempts_last_10m, p.ts, a.*,
    CASE WHEN a.h_size > 0 THEN
      6371.0088 * 2 * atan2(sqrt(hav), sqrt(1 - hav)) ELSE 0 END AS dist
  FROM h p JOIN (
    SELECT *, least(1.0, greatest(0.0,
      pow(sin(radians(lat2 - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - prev_lon) / 2), 2))) AS hav
    FROM (SELECT agg.*, hp.latitude AS lat2, hp.longitude AS lon2 FROM agg JOIN h hp USING (event_id))
  ) a USING (event_id)
)
SELECT event_id,
  CAST(n_cur AS INTEGER) AS amount_history_count,
  CASE WHEN n_cur > 0 THEN """ + _R6.format(x="mean_cur") + """ ELSE 0.0 END AS customer_average_amount_minor,
  CASE WHEN n_cur > 0 THEN """ + _R6.format(x="median_cur") + """ ELSE 0.0 END AS customer_median_amount_minor,
  CAST(coalesce(recent_max, 0) AS BIGINT) AS recent_max_amount_minor,
  CASE WHEN n_cur > 0 THEN """ + _R6.format(x="amount_minor / median_cur") + """ ELSE 1.0 END AS amount_to_normal_ratio,
  CASE WHEN n_cur = 0 THEN 0.0
       WHEN n_cur >= 2 AND sd_cur > 0 THEN """ + _R6.format(x="abs(amount_minor - mean_cur) / sd_cur") + """
       WHEN median_cur > 0 THEN """ + _R6.format(x="abs(amount_minor - median_cur) / median_cur") + """
       ELSE 0.0 END AS amount_deviation_from_normal,
  CAST(c2m AS INTEGER) AS transactions_previous_2m,
  CAST(c1h AS INTEGER) AS transactions_previous_1h,
  s2m AS amount_spent_previous_2m_minor,
  s1h AS amount_spent_previous_1h_minor,
  CAST(merchants_1h AS INTEGER) AS recent_merchant_count_1h,
  h_size > 0 AS previous_location_known,
  CASE WHEN h_size > 0 THEN """ + _R6.format(x="dist") + """ ELSE 0.0 END AS distance_from_previous_km,
  CASE WHEN h_size > 0 THEN """ + _R6.format(x="(ts - prev_ts) / 1e6") + """ ELSE 0.0 END
    AS seconds_since_previous_transaction,
  CASE WHEN h_size > 0 THEN """ + _R6.format(x="dist / ((ts - prev_ts) / 1e6 / 3600.0)") + """ ELSE 0.0 END
    AS travel_speed_kmh,
  coalesce(h_size > 0 AND dist >= 100 AND dist / ((ts - prev_ts) / 1e6 / 3600.0) > 900, false) AS impossible_travel,
  CASE WHEN h_size > 0 THEN """ + _R6.format(x="1.0 - same_cat / h_size") + """ ELSE 0.0 END
    AS merchant_category_rarity,
  same_merchant = 0 AS merchant_is_new,
  CAST(greatest(fail10, failed_attempts_last_10m) AS INTEGER) AS recent_authentication_failures_10m,
  authentication_result = 'success' AND greatest(fail10, failed_attempts_last_10m) > 0
    AS authentication_failures_then_success
FROM calc
"""
