"""Reference SQL (DuckDB, stored tables as views) stating what some queries return.

Used by the tests to check the Spark plans against an independent, literal
formulation; the feature statements form ``H`` with quadratic self-joins and
are only meant for test-sized tables.
"""

from riskloom.operators.feature_sql import CUSTOMER_FEATURES_SQL, HISTORY_AS_OF_SQL


def _features(*cols: str) -> str:
    return f"SELECT event_id, {', '.join(cols)} FROM ({CUSTOMER_FEATURES_SQL})"


AMOUNT_BASELINE_SQL = _features("amount_history_count", "customer_average_amount_minor",
                                "customer_median_amount_minor", "recent_max_amount_minor")
AMOUNT_DEVIATION_SQL = _features("amount_to_normal_ratio", "amount_deviation_from_normal")
VELOCITY_SQL = _features("transactions_previous_2m", "transactions_previous_1h",
                         "amount_spent_previous_2m_minor", "amount_spent_previous_1h_minor")
MERCHANT_SPREAD_SQL = _features("recent_merchant_count_1h")
TRAVEL_SQL = _features("previous_location_known", "distance_from_previous_km",
                       "seconds_since_previous_transaction", "travel_speed_kmh", "impossible_travel")
MERCHANT_FAMILIARITY_SQL = _features("merchant_category_rarity", "merchant_is_new")
AUTH_FAILURES_SQL = _features("recent_authentication_failures_10m", "authentication_failures_then_success")

DEVICE_NOVELTY_SQL = """
SELECT p.event_id,
  count(q.event_id) > 0 AS device_first_seen_known,
  CASE WHEN count(q.event_id) > 0
       THEN (epoch_us(p.transaction_time) - epoch_us(min(q.transaction_time))) / 1e6 ELSE 0.0 END
    AS device_age_seconds,
  count(q.event_id) = 0 AS device_is_new
FROM payment_history p LEFT JOIN payment_history q
  ON q.device_id = p.device_id AND q.transaction_time < p.transaction_time
GROUP BY p.event_id, p.transaction_time
"""

DEVICE_SHARING_SQL = """
SELECT p.event_id, CAST(count(DISTINCT q.account_id) AS INTEGER) AS device_account_count
FROM payment_history p LEFT JOIN payment_history q
  ON q.device_id = p.device_id AND q.transaction_time < p.transaction_time
GROUP BY p.event_id
"""

DEVICE_DENY_STATUS_SQL = """
SELECT p.event_id,
  coalesce(d.device_id IS NOT NULL AND (d.expires_at IS NULL OR d.expires_at > p.transaction_time), false)
    AS device_deny_listed,
  NOT coalesce(d.device_id IS NOT NULL AND (d.expires_at IS NULL OR d.expires_at > p.transaction_time), false)
    AND EXISTS (SELECT 1 FROM payment_history q WHERE q.device_id = p.device_id
                AND q.transaction_time < p.transaction_time) AS device_is_known
FROM payment_history p LEFT JOIN device_deny_list d ON d.device_id = p.device_id
"""

MERCHANT_RISK_LOOKUP_SQL = """
SELECT p.event_id, round_even(least(1.0, greatest(0.0, coalesce(m.fraud_rate, 0.0))) * 1000000, 0) / 1000000
  AS merchant_fraud_rate
FROM payment_history p LEFT JOIN merchant_risk m ON m.merchant_id = p.merchant_id
"""

USUAL_LOCATIONS_SQL = """
SELECT p.event_id,
  CASE WHEN len(coalesce(c.usual_countries, [])) > 0 THEN c.usual_countries
       WHEN c.home_country IS NOT NULL THEN [c.home_country] ELSE []::VARCHAR[] END AS usual_countries,
  CASE WHEN len(coalesce(c.usual_regions, [])) > 0 THEN c.usual_regions
       WHEN c.home_region IS NOT NULL THEN [c.home_region] ELSE []::VARCHAR[] END AS usual_regions
FROM payment_history p LEFT JOIN customer_profiles c ON c.customer_id = p.customer_id
"""

COMBINE_AND_DECIDE_SQL = """
WITH s AS (
  SELECT record_id, rules_contribution + anomaly_contribution AS uncapped,
         least(100, rules_contribution + anomaly_contribution) AS final, rule_override_action AS o
  FROM risk_decisions
), c AS (
  SELECT *, CASE WHEN final <= 39 THEN 0 WHEN final <= 69 THEN 1 ELSE 2 END AS sr,
    CASE o WHEN 'hold_for_review' THEN 2 WHEN 'additional_verification' THEN 1 ELSE -1 END AS orank
  FROM s
)
SELECT record_id, CAST(uncapped AS INTEGER) AS uncapped_score, CAST(final AS INTEGER) AS final_score,
  ['low', 'medium', 'high'][sr + 1] AS score_category,
  ['low', 'medium', 'high'][greatest(sr, orank) + 1] AS category,
  ['approve', 'additional_verification', 'hold_for_review'][greatest(sr, orank) + 1] AS recommended_action,
  greatest(sr, orank) > sr AS override_applied
FROM c
"""

RISK_DISTRIBUTION_SQL = """
WITH cats(category) AS (VALUES ('low'), ('medium'), ('high')),
t AS (SELECT count(*) AS n FROM risk_decisions)
SELECT cats.category, count(d.record_id) AS decisions,
  CASE WHEN max(t.n) = 0 THEN 0.0 ELSE count(d.record_id) / max(t.n) END AS share
FROM cats CROSS JOIN t LEFT JOIN risk_decisions d ON d.effective_category = cats.category
GROUP BY cats.category
"""

RULE_FREQUENCY_SQL = """
WITH hits AS (
  SELECT DISTINCT record_id, unnest(list_transform(triggered_rules, lambda h: h.rule_id)) AS rule_id FROM risk_decisions
)
SELECT rule_id, count(*) AS decisions, count(*) / (SELECT count(*) FROM risk_decisions) AS share
FROM hits GROUP BY rule_id
"""

CONSUMER_LAG_SQL = """
SELECT consumer_group, topic, partition, arg_max(observed_at, (observed_at, high_watermark)) AS observed_at,
  CAST(greatest(0, arg_max(high_watermark - committed_offset, (observed_at, high_watermark))) AS BIGINT) AS lag
FROM offset_samples WHERE committed_offset IS NOT NULL
GROUP BY consumer_group, topic, partition
"""

AUDIT_SNAPSHOT_SQL = """
SELECT record_id, transaction_id, customer_id, final_score, effective_category, recommended_action,
  list_transform(triggered_rules, lambda h: h.reason) AS rule_reasons, anomaly_deviations, ruleset_version,
  model_version
FROM risk_decisions WHERE record_id = 'event:' || input_event_id
"""

REGISTER_VERSIONS_SQL = """
SELECT 'ruleset' AS kind, ruleset_version AS version, min(created_at) AS first_used_at,
  max(created_at) AS last_used_at, count(*) AS decisions
FROM risk_decisions WHERE ruleset_version IS NOT NULL GROUP BY ruleset_version
UNION ALL
SELECT 'model', model_version, min(created_at), max(created_at), count(*)
FROM risk_decisions WHERE model_version IS NOT NULL GROUP BY model_version
"""

TRUTH_CASES_SQL = """
WITH l AS (
  SELECT transaction_id, count(*) AS n, any_value(amount_minor) AS amount_minor, any_value(is_fraud) AS is_fraud,
         any_value(scenario) AS scenario
  FROM fraud_labels GROUP BY transaction_id
)
SELECT l.transaction_id, l.amount_minor, l.is_fraud, 'ground_truth' AS label_source, d.final_score,
  d.effective_category AS category, d.recommended_action, l.scenario AS label_context
FROM l JOIN risk_decisions d USING (transaction_id)
WHERE l.n = 1 AND l.amount_minor > 0
"""

LABEL_ISSUES_SQL = """
WITH l AS (SELECT transaction_id, count(*) AS n,
                  count(*) FILTER (WHERE amount_minor IS NULL OR amount_minor <= 0) AS bad
           FROM fraud_labels GROUP BY transaction_id),
d AS (SELECT transaction_id, count(*) AS n FROM risk_decisions GROUP BY transaction_id)
SELECT transaction_id, 'duplicate_label' AS issue, n AS count FROM l WHERE n > 1
UNION ALL SELECT transaction_id, 'duplicate_decision', n FROM d WHERE n > 1
UNION ALL SELECT transaction_id, 'missing_decision', n FROM l WHERE transaction_id NOT IN (SELECT transaction_id FROM d)
UNION ALL SELECT transaction_id, 'invalid_amount', bad FROM l WHERE bad > 0
"""

UPSERT_PROFILES_SQL = """
WITH u AS (
  SELECT customer_id, arg_max(struct_pack(home_country, home_region, usual_countries, usual_regions,
                                           normal_behavior, updated_at), (updated_at, update_id)) AS v
  FROM profile_updates GROUP BY customer_id
)
SELECT coalesce(p.customer_id, u.customer_id) AS customer_id,
  CASE WHEN u.v IS NULL THEN p.home_country ELSE u.v.home_country END AS home_country,
  CASE WHEN u.v IS NULL THEN p.home_region ELSE u.v.home_region END AS home_region,
  CASE WHEN u.v IS NULL THEN p.usual_countries ELSE u.v.usual_countries END AS usual_countries,
  CASE WHEN u.v IS NULL THEN p.usual_regions ELSE u.v.usual_regions END AS usual_regions,
  CASE WHEN u.v IS NULL THEN p.normal_behavior ELSE u.v.normal_behavior END AS normal_behavior,
  p.last_activity_at,
  CASE WHEN u.v IS NULL THEN p.updated_at ELSE u.v.updated_at END AS updated_at
FROM customer_profiles p FULL OUTER JOIN u ON u.customer_id = p.customer_id
"""

CUSTOMER_TIMELINES_SQL = """
SELECT * FROM (
  SELECT h.customer_id,
    CAST(row_number() OVER (PARTITION BY h.customer_id ORDER BY h.transaction_time DESC, h.transaction_id)
         AS INTEGER) AS position,
    h.transaction_id, h.transaction_time, h.amount_minor, d.final_score, d.effective_category
  FROM payment_history h JOIN risk_decisions d USING (transaction_id)
) WHERE position <= 20
"""

ORACLES = {
    "history_as_of": HISTORY_AS_OF_SQL,
    "amount_baseline": AMOUNT_BASELINE_SQL,
    "amount_deviation": AMOUNT_DEVIATION_SQL,
    "velocity": VELOCITY_SQL,
    "merchant_spread": MERCHANT_SPREAD_SQL,
    "travel": TRAVEL_SQL,
    "merchant_familiarity": MERCHANT_FAMILIARITY_SQL,
    "auth_failures": AUTH_FAILURES_SQL,
    "device_novelty": DEVICE_NOVELTY_SQL,
    "device_sharing": DEVICE_SHARING_SQL,
    "device_deny_status": DEVICE_DENY_STATUS_SQL,
    "merchant_risk_lookup": MERCHANT_RISK_LOOKUP_SQL,
    "usual_locations": USUAL_LOCATIONS_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "rule_frequency": RULE_FREQUENCY_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "audit_snapshot": AUDIT_SNAPSHOT_SQL,
    "register_versions": REGISTER_VERSIONS_SQL,
    "upsert_profiles": UPSERT_PROFILES_SQL,
    "customer_timelines": CUSTOMER_TIMELINES_SQL,
}
