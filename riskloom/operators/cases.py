"""Case management: alerts and analyst actions, profiles, versions and audit.

Alert state is derived from an append-only action log rather than updated in
place. Actions apply in (occurred_at, seq) order. An action on an unknown or
already resolved alert is refused, and a review is refused when its review id
appeared in any earlier review. Because resolution is final, the whole state
machine reduces to finding each alert's first accepted final review: actions
after it are refused, actions before it are accepted if their alert exists
(and, for reviews, their id is fresh). That is one window per review id and
one per alert -- both small, evenly spread keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.percentiles import exact_percentiles
from riskloom.operators.outputs import alerts_of
from riskloom.session import materialize

FINAL_OUTCOMES = ["confirmed_fraud", "legitimate"]
INTERIM_OUTCOMES = ["needs_further_investigation"]


def judged_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Every action with ``accepted``, ``status_before``, ``status_after`` and
    ``assignee_before`` (the alert's assignee just before the action)."""
    order = [F.col("occurred_at"), F.col("seq")]
    # The first review row of each review id, by a grouped minimum (rows
    # without a review id, such as every assign, take no part in it).
    first_reviews = (actions.where((F.col("kind") == "review") & F.col("review_id").isNotNull())
                     .groupBy("review_id").agg(F.min(F.struct(*order))["seq"].alias("_first_seq")))
    is_review = (F.col("kind") == "review") & F.col("review_id").isNotNull()
    known = alerts.select("alert_id", F.lit(True).alias("_known"), F.col("created_at").alias("_created_at"))
    a = (actions
         .join(first_reviews, "review_id", "left")
         .withColumn("_fresh_id", F.when(is_review, F.col("seq") == F.col("_first_seq")).otherwise(F.lit(True)))
         .drop("_first_seq")
         .join(known, "alert_id", "left")
         .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))))
    resolving = (F.col("_known") & (F.col("kind") == "review") & F.col("_fresh_id")
                 & F.col("outcome").isin(FINAL_OUTCOMES))
    by_alert = Window.partitionBy("alert_id")
    a = a.withColumn("_resolved_by", F.min(F.when(resolving, F.struct(*order))).over(by_alert))
    before_or_at = F.col("_resolved_by").isNull() | (F.struct(*order) <= F.col("_resolved_by"))
    ok = F.col("_known") & before_or_at & F.when(F.col("kind") == "review", F.col("_fresh_id")).otherwise(True)
    ok = ok & F.col("kind").isin("assign", "review")
    a = a.withColumn("accepted", ok)
    timeline = Window.partitionBy("alert_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    accepted_assign = F.col("accepted") & (F.col("kind") == "assign")
    a = (a.withColumn("assignee_before", F.last(F.when(accepted_assign, F.col("analyst_id")), True).over(timeline))
         .withColumn("_assigned_before", F.max(accepted_assign.cast("int")).over(timeline)))
    status_before = F.when(F.coalesce(F.col("_assigned_before"), F.lit(0)) == 1, F.lit("assigned")).otherwise("open")
    after = (F.when(F.col("kind") == "assign", F.lit("assigned"))
             .when(F.col("outcome").isin(FINAL_OUTCOMES), F.lit("resolved"))
             .otherwise(status_before))
    return (a.withColumn("status_before", F.when(F.col("accepted"), status_before))
            .withColumn("status_after", F.when(F.col("accepted"), after))
            .drop("_assigned_before"))


def apply_assignments(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per assign action: accepted, and the assignee just before it."""
    return (judged_actions(alerts, actions).where(F.col("kind") == "assign")
            .select("seq", "alert_id", "analyst_id", "accepted",
                    F.col("assignee_before").alias("previous_assignee")))


def apply_reviews(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per review action: accepted, and the status it moved from and to."""
    return (judged_actions(alerts, actions).where(F.col("kind") == "review")
            .select("seq", "alert_id", "review_id", "outcome", "accepted",
                    F.col("status_before").alias("previous_status"),
                    F.col("status_after").alias("new_status")))


def review_history(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """The accepted reviews, the table analysts' decisions are read from."""
    return (judged_actions(alerts, actions)
            .where((F.col("kind") == "review") & F.col("accepted"))
            .select("review_id", "alert_id", "analyst_id", "outcome", "notes",
                    F.col("occurred_at").alias("reviewed_at"), "seq"))


def alert_state(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Current status, assignee and times of every alert, with or without actions."""
    judged = judged_actions(alerts, actions).where("accepted")
    summary = judged.groupBy("alert_id").agg(
        F.max_by(F.struct("analyst_id", "occurred_at"),
                 F.when(F.col("kind") == "assign", F.struct("occurred_at", "seq"))).alias("_last_assign"),
        F.max(F.when(F.col("status_after") == "resolved", 1).otherwise(0)).alias("_resolved"),
        F.max(F.when(F.col("kind") == "assign", 1).otherwise(0)).alias("_assigned"),
        F.max("occurred_at").alias("_updated_at"),
    )
    state = alerts.join(summary, "alert_id", "left")
    status = (F.when(F.col("_resolved") == 1, F.lit("resolved"))
              .when(F.col("_assigned") == 1, F.lit("assigned")).otherwise(F.lit("open")))
    return state.select(
        "alert_id", status.alias("status"),
        F.when(F.col("_assigned") == 1, F.col("_last_assign.analyst_id")).alias("assigned_to"),
        F.when(F.col("_assigned") == 1, F.col("_last_assign.occurred_at")).alias("assigned_at"),
        "created_at",
        F.coalesce(F.col("_updated_at"), F.col("created_at")).alias("updated_at"),
        *[c for c in ("record_id", "transaction_id", "customer_id", "final_score", "effective_category",
                      "recommended_action") if c in alerts.columns],
    )


def alert_backlog(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Alerts created, resolved and still open, for every day and category.

    Days run from the first to the last creation or resolution, with or without
    alerts. ``median_hours`` is the time from creation to resolution of the
    alerts resolved that day.
    """
    none = F.lit(0).cast("long")
    resolutions = (judged_actions(alerts, actions)
                   .where(F.col("accepted") & (F.col("kind") == "review") & F.col("outcome").isin(FINAL_OUTCOMES))
                   .select("alert_id", "outcome", "occurred_at"))
    category = F.col("effective_category").alias("category")
    created = alerts.select(F.to_date("created_at").alias("day"), category, F.lit(1).cast("long").alias("created"),
                            none.alias("resolved"), none.alias("confirmed_fraud"),
                            F.lit(None).cast("double").alias("hours"))
    resolved = alerts.join(resolutions, "alert_id").select(
        F.to_date("occurred_at").alias("day"), category, none.alias("created"), F.lit(1).cast("long").alias("resolved"),
        (F.col("outcome") == "confirmed_fraud").cast("long").alias("confirmed_fraud"),
        ((F.unix_micros("occurred_at") - F.unix_micros("created_at")) / F.lit(3.6e9)).alias("hours"))
    changes = materialize(created.unionByName(resolved))
    keys, counted = ["day", "category"], ["created", "resolved", "confirmed_fraud"]
    medians = exact_percentiles(changes, "hours", [0.5], keys=keys, names=["median_hours"]).drop("n")
    calendar = (changes.agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
                .select(F.explode(F.sequence("_from", "_to")).alias("day"))
                .withColumn("category", F.explode(F.array(F.lit("medium"), F.lit("high")))))
    daily = (calendar.join(changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counted]), keys, "left")
             .fillna(0, counted).join(medians, keys, "left"))
    # One row per day and category by now, so each window is as long as the calendar.
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*keys, *counted, F.sum(F.col("created") - F.col("resolved")).over(so_far).alias("backlog"),
                        "median_hours")


def decision_alerts(decisions: DataFrame) -> DataFrame:
    """Open alerts of the stored decisions (medium and high effective category)."""
    return alerts_of(decisions)


PROFILE_FIELDS = ["home_country", "home_region", "usual_countries", "usual_regions", "normal_behavior"]


def upsert_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The latest update per customer, by (updated_at, update_id), replaces all
    five profile fields -- nulls included -- and ``updated_at``."""
    latest = (updates.groupBy("customer_id")
              .agg(F.max(F.struct("updated_at", "update_id", *PROFILE_FIELDS)).alias("_u")))
    joined = profiles.join(latest, "customer_id", "full_outer")
    has_update = F.col("_u").isNotNull()
    cols = [F.when(has_update, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_FIELDS]
    return joined.select(
        "customer_id", *cols, "last_activity_at",
        F.when(has_update, F.col("_u.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def last_activity(profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Profiles for every customer seen in payments; ``last_activity_at`` only moves forward."""
    latest = history.groupBy("customer_id").agg(F.max("transaction_time").alias("_latest"))
    empty = F.array().cast("array<string>")
    joined = profiles.join(latest, "customer_id", "full_outer")
    return joined.select(
        "customer_id", "home_country", "home_region",
        F.coalesce(F.col("usual_countries"), empty).alias("usual_countries"),
        F.coalesce(F.col("usual_regions"), empty).alias("usual_regions"),
        F.greatest(F.col("last_activity_at"), F.col("_latest")).alias("last_activity_at"),
        "normal_behavior",
        F.coalesce(F.col("updated_at"), F.col("_latest")).alias("updated_at"),
    )


def used_versions(decisions: DataFrame) -> DataFrame:
    """Ruleset and model versions used by decisions, with first and last use."""
    kinds = F.explode(F.array(
        F.struct(F.lit("ruleset").alias("kind"), F.col("ruleset_version").alias("version")),
        F.struct(F.lit("model").alias("kind"), F.col("model_version").alias("version"))))
    return (decisions.select(kinds.alias("_v"), "created_at")
            .where(F.col("_v.version").isNotNull())
            .groupBy(F.col("_v.kind").alias("kind"), F.col("_v.version").alias("version"))
            .agg(F.min("created_at").alias("first_used_at"), F.max("created_at").alias("last_used_at"),
                 F.count(F.lit(1)).alias("decisions")))


def register_versions(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Versions not yet registered; adding them to the registry inserts each once."""
    return candidates.join(registry.select("kind", "version"), ["kind", "version"], "left_anti")


AUDIT_COLUMNS = ["audit_id", "action", "entity_id", "occurred_at", "actor", "details"]


def _audit(df: DataFrame, action: str, entity: str, at: str, actor, source_key, details) -> DataFrame:
    return df.select(
        F.sha2(F.concat_ws("|", F.lit(action), source_key), 256).alias("audit_id"),
        F.lit(action).alias("action"), F.col(entity).alias("entity_id"), F.col(at).alias("occurred_at"),
        actor.alias("actor"), F.to_json(details).alias("details"))


def audit_trail(decisions: DataFrame, dead_letters: DataFrame, judged: DataFrame,
                updates: DataFrame) -> DataFrame:
    """One chronological log of decisions, rejected events, accepted alert actions
    and profile upserts. Ids are hashes of (action, source row), so reruns match."""
    created = _audit(decisions, "decision.created", "record_id", "created_at", F.lit(None).cast("string"),
                     F.col("record_id"),
                     F.struct("transaction_id", "final_score", "effective_category", "recommended_action",
                              "ruleset_version", "model_version"))
    rejected = _audit(dead_letters, "event.rejected", "dead_letter_key", "published_at",
                      F.lit(None).cast("string"),
                      F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")),
                      F.struct("topic", "partition", "offset", "error_paths"))
    accepted = judged.where("accepted")
    assigned = _audit(accepted.where(F.col("kind") == "assign"), "alert.assigned", "alert_id", "occurred_at",
                      F.col("actor"), F.col("seq").cast("string"),
                      F.struct("seq", "analyst_id", F.col("assignee_before").alias("previous_assignee")))
    reviewed = _audit(accepted.where(F.col("kind") == "review"), "alert.reviewed", "alert_id", "occurred_at",
                      F.col("actor"), F.col("seq").cast("string"),
                      F.struct("seq", "review_id", "outcome", F.col("status_before").alias("previous_status"),
                               F.col("status_after").alias("new_status")))
    upserted = _audit(updates, "customer_profile.upserted", "customer_id", "updated_at",
                      F.lit(None).cast("string"), F.col("update_id").cast("string"),
                      F.struct("update_id", "home_country", "home_region"))
    return created.unionByName(rejected).unionByName(assigned).unionByName(reviewed).unionByName(upserted)


def audit_snapshot(decisions: DataFrame) -> DataFrame:
    """Ten-column evidence view; rows whose record id does not match their event are left out."""
    return (decisions.where(F.col("record_id") == F.concat(F.lit("event:"), F.col("input_event_id")))
            .select("record_id", "transaction_id", "customer_id", "final_score", "effective_category",
                    "recommended_action",
                    F.transform("triggered_rules", lambda h: h["reason"]).alias("rule_reasons"),
                    "anomaly_deviations", "ruleset_version", "model_version"))
