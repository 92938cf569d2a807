"""Point-in-time payment features.

For a payment at time ``t`` its history ``H`` is the same customer's payments
in ``[t - lookback, t)`` -- payments with an equal timestamp never see each
other -- keeping only the newest ``limit`` by (time, transaction id). Device
features look at every customer's earlier payments with no lookback or cap.
Dimensions (deny list, merchant risk, profiles) are current snapshots.

How it runs. Each customer's payments are numbered in (time, id) order by
:func:`~riskloom.operators.timeline.timeline_positions` and laid out in
bounded (customer, chunk) groups (see ``timeline.chunked_timeline``), so a hot
customer is spread over many tasks. ``H`` is a range of a group's stored
payments, and so is every time frame ``[t - d, t)`` within it. Each task sorts
its groups once and describes the ranges of all their payments together:
counts and sums are differences of running totals, medians, maxima and
distinct counts come from an index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    as_decimal,
    casefold,
    haversine_km,
    round6,
)
from riskloom.functions.ranges import RangeIndex
from riskloom.operators.timeline import asof_count, chunked_timeline, timeline_positions

LOOKBACK_DAYS = 90
HISTORY_LIMIT = 2000
RECENT_MAX_DAYS = 30
IMPOSSIBLE_TRAVEL_KM = 100.0
IMPOSSIBLE_TRAVEL_KMH = 900.0

TIMELINE_COLUMNS = [
    "event_id", "transaction_id", "customer_id", "account_id", "amount_minor", "currency",
    "merchant_id", "merchant_category", "device_id", "region", "country", "latitude",
    "longitude", "authentication_result", "failed_attempts_last_10m", "transaction_time",
]

AMOUNT_FEATURES = [
    "amount_history_count", "customer_average_amount_minor", "customer_median_amount_minor",
    "recent_max_amount_minor", "amount_to_normal_ratio", "amount_deviation_from_normal",
]
VELOCITY_FEATURES = [
    "transactions_previous_2m", "transactions_previous_1h",
    "amount_spent_previous_2m_minor", "amount_spent_previous_1h_minor",
]
TRAVEL_FEATURES = [
    "previous_location_known", "distance_from_previous_km",
    "seconds_since_previous_transaction", "travel_speed_kmh", "impossible_travel",
]
FEATURE_COLUMNS = [
    "amount_history_count", "customer_average_amount_minor", "customer_median_amount_minor",
    "recent_max_amount_minor", "amount_to_normal_ratio", "amount_deviation_from_normal",
    "transactions_previous_2m", "transactions_previous_1h", "amount_spent_previous_2m_minor",
    "amount_spent_previous_1h_minor", "recent_merchant_count_1h", "device_is_new",
    "device_account_count", "device_first_seen_known", "device_age_seconds",
    "device_deny_listed", "device_is_known", "previous_location_known",
    "distance_from_previous_km", "seconds_since_previous_transaction", "travel_speed_kmh",
    "impossible_travel", "unusual_country", "unusual_region", "merchant_category_rarity",
    "merchant_is_new", "merchant_fraud_rate", "recent_authentication_failures_10m",
    "authentication_failures_then_success",
]


def _hist(x: Column) -> Column:
    """Value counted only on history rows of a group."""
    return F.when(F.col("is_hist"), x)


def _running(x: Column, w: Window, upper: int) -> Column:
    """Sum of ``x`` over rows whose ordering value is at most current + ``upper``."""
    return F.coalesce(F.sum(x).over(w.rangeBetween(Window.unboundedPreceding, upper)), F.lit(0))


def _between(x: Column, w: Window, width: int) -> Column:
    """Sum of ``x`` over ordering values in ``[current - width, current)`` as a
    difference of two running totals (constant work per row)."""
    return _running(x, w, -1) - _running(x, w, -width - 1)


TASK_ROWS = 25_000  # payments whose groups are described in one task


def _tasks(spark: SparkSession, payments: int) -> int:
    """How many tasks describe so many payments: all cores have work, and no task gets more as the tables grow."""
    return max(payments // TASK_ROWS, min(payments // 1000, spark.sparkContext.defaultParallelism)) + 1


def layout(timeline: DataFrame, limit: int = HISTORY_LIMIT,
           chunk_rows: int | None = None) -> DataFrame:
    """Number each customer's payments and place them in bounded (customer, chunk) groups.

    A sort of the groups holds all rows of its task. So the number of tasks follows the number of payments, there
    and where positions are found.
    """
    tasks = _tasks(timeline.sparkSession, timeline.count())
    order = [name for name in ("transaction_id", "latitude", "longitude") if name in timeline.columns]
    positioned = timeline_positions(
        timeline.withColumn("ts", F.unix_micros("transaction_time")),
        key="customer_id", ts_micros="ts", tiebreak=F.struct(*order), tasks=tasks)
    groups = chunked_timeline(positioned, lookback=limit,
                              chunk_rows=chunk_rows if chunk_rows else limit)
    return groups.repartition(tasks, "customer_id", "chunk")


def history_bounds(laid_out: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                   limit: int = HISTORY_LIMIT) -> DataFrame:
    """Per group row: ``h_end`` (positions before the payment's timestamp) and
    ``h_size`` (|H|), so that ``H`` is positions ``[h_end - h_size, h_end)``."""
    wt = Window.partitionBy("customer_id", "chunk").orderBy("ts")
    cnt_a = F.least(F.col("okey"), F.lit(limit))
    cnt_b = _between(_hist(F.lit(1)), wt, lookback_days * MICROS_PER_DAY)
    return (laid_out.withColumn("h_end", F.col("okey"))
            .withColumn("h_size", F.least(cnt_a, cnt_b).cast("long")))


PIECE_ROWS = 50_000  # rows of several groups that are described together


def _complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in larger pieces that never part the rows of one (customer, chunk)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        customers, chunks = batch.column("customer_id"), batch.column("chunk")
        in_last = pc.and_(pc.equal(customers, customers[-1]), pc.equal(chunks, chunks[-1]))
        cut = len(batch) - (pc.sum(in_last).as_py() or 0)  # where the last group starts
        if cut and sum(map(len, held)) + cut >= PIECE_ROWS:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


#: What is passed on of a payment beside the statistics of its history.
DESCRIBED = ["event_id", "ts", "amount_minor", "latitude", "longitude", "authentication_result", "failed_attempts_last_10m"]
RANGE_COUNTS = ["history_size", "_count_2m", "_count_1h", "_high_2m", "_low_2m", "_high_1h", "_low_1h", "_failures",
                "_same_category", "_same_merchant", "_same_country", "_same_region"]


def _range_statistics(rows: pa.Table, limit: int, lookback: int, amounts: bool) -> pa.Table:
    """The payments to describe among whole groups, with what their histories tell."""
    asked = np.flatnonzero(rows.column("is_probe"))

    def codes(name: str) -> np.ndarray:
        found = rows.column(name).combine_chunks().dictionary_encode().indices
        return pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1

    customer, chunk, okey, ts = codes("customer_id"), *(rows.column(name).to_numpy() for name in ("chunk", "okey", "ts"))
    opens = np.append(True, (customer[1:] != customer[:-1]) | (chunk[1:] != chunk[:-1]))
    group = np.cumsum(opens) - 1
    position = (group << 32) + okey - np.minimum.reduceat(okey, np.flatnonzero(opens))[group]
    stored = np.flatnonzero(rows.column("is_hist"))
    stored = stored[np.argsort(position[stored])]  # by group and position, so by time too

    # A history is the range from a start to ``stop`` of the stored payments.
    stop = np.searchsorted(position[stored], position[asked])
    times = np.unique(ts)
    moments = group[stored] * (len(times) + 1) + np.searchsorted(times, ts[stored])

    def since(width: int) -> np.ndarray:
        earliest = group[asked] * (len(times) + 1) + np.searchsorted(times, ts[asked] - width)
        return np.maximum(np.searchsorted(moments, earliest), stop - limit)

    def total(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[stop] - running[start]

    def alike(name: str):
        """The stored payments by group, value and position, and where a range starts or stops among those of its value."""
        value = codes(name)
        value += group * (value.max() + 1)
        order = np.argsort(value[stored], kind="stable")
        places = value[stored][order] * (len(stored) + 1) + order
        return order, lambda place: np.searchsorted(places, value[asked] * (len(stored) + 1) + place)

    def count_alike(name: str) -> np.ndarray:
        place_of = alike(name)[1]
        return place_of(stop) - place_of(start)

    start, hour, minutes = since(lookback), since(MICROS_PER_HOUR), since(2 * MICROS_PER_MINUTE)
    # Sums of amounts and of their squares can exceed 64 bits.
    amount = pc.fill_null(rows.column("amount_minor"), 0).to_numpy()[stored]
    exact, high, low = amount.astype(object), amount >> 32, amount & 0xFFFFFFFF
    failed = pc.fill_null(pc.equal(rows.column("authentication_result"), "failure"), False).to_numpy()[stored]
    newest = pa.array(stored[np.maximum(stop - 1, 0)], mask=stop == start)
    found = {
        "history_size": stop - start, "_count_2m": stop - minutes, "_count_1h": stop - hour,
        "_high_2m": total(high, minutes, stop), "_low_2m": total(low, minutes, stop),
        "_high_1h": total(high, hour, stop), "_low_1h": total(low, hour, stop),
        "_failures": total(failed.astype(np.int64), since(10 * MICROS_PER_MINUTE), stop),
        "_same_category": count_alike("merchant_category"), "_same_merchant": count_alike("merchant_id"),
        "_same_country": count_alike("country"), "_same_region": count_alike("region"),
        **{f"_previous_{name}": rows.column(name).take(newest) for name in ("ts", "latitude", "longitude")},
    }
    if amounts:
        order, place_of = alike("currency")
        first, recent, last = place_of(start), place_of(since(30 * MICROS_PER_DAY)), place_of(stop)
        n = last - first
        spent, squares = total(exact[order], first, last), total(exact[order] ** 2, first, last)
        variance = (n * squares - spent * spent).astype(float) / np.maximum(n, 1).astype(float) ** 2
        values, ranks = np.unique(amount[order], return_inverse=True)
        index, values = RangeIndex(ranks), np.append(values, 0)

        def amount_at(starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
            return values.take(index.smallest(starts, last, np.maximum(ranks, 0)), mode="clip")

        # A merchant counts where its payment before lies outside the hour.
        order = alike("merchant_id")[0]
        merchant = (group * len(rows) + codes("merchant_id"))[stored][order]
        again = merchant[1:] == merchant[:-1]
        before = np.zeros(len(stored), np.int64)  # place of the merchant's payment before, counted from 1
        before[order[1:][again]] = order[:-1][again] + 1
        found |= {
            "_n": n, "_mean": spent.astype(float) / np.maximum(n, 1), "_sd": np.sqrt(variance),
            "_median": (amount_at(first, (n - 1) // 2) + amount_at(first, np.minimum(n // 2, n - 1))) / 2,
            "_recent_max": np.where(last > recent, amount_at(recent, last - recent - 1), 0),
            "_merchants": RangeIndex(before).below(hour, stop, hour + 1),
        }
    described = rows.select(DESCRIBED).take(pa.array(asked))
    for name, values in found.items():
        described = described.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
    return described


def with_range_statistics(groups: DataFrame, limit: int, lookback: int, amounts: bool) -> DataFrame:
    """The payments to describe, with counts, sums and order statistics of their histories.

    Every window over a frame would sort the groups again, and ``percentile`` and
    ``collect_set`` build up the whole frame for every row. Here array passes
    answer all payments of many groups at once. ``groups`` is partitioned by
    (customer, chunk) already and only sorted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _complete_groups(batches):
            yield from _range_statistics(rows.combine_chunks(), limit, lookback, amounts).to_batches()

    added = {name: "long" for name in RANGE_COUNTS} | {
        "_previous_ts": "long", "_previous_latitude": "double", "_previous_longitude": "double"}
    if amounts:
        added |= {"_n": "long", "_mean": "double", "_sd": "double", "_median": "double", "_recent_max": "long",
                  "_merchants": "long"}
    schema = groups.select(*DESCRIBED, *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema
    read = dict.fromkeys([*DESCRIBED, "customer_id", "chunk", "okey", "is_hist", "is_probe", "currency", "merchant_id",
                          "merchant_category", "country", "region"])
    return groups.select(*read).sortWithinPartitions("customer_id", "chunk").mapInArrow(run, schema)


def customer_features(timeline: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                      limit: int = HISTORY_LIMIT, chunk_rows: int | None = None,
                      amounts: bool = True) -> DataFrame:
    """History-based features for every row of ``timeline`` (one row per payment).

    ``timeline`` holds the payments (stored and new alike) with the columns of
    :data:`TIMELINE_COLUMNS`; an ``is_target`` column says which of them to
    describe, by default all. Returns ``event_id`` with the amount, velocity,
    merchant-spread, travel, merchant-familiarity and authentication features,
    plus ``country_in_history`` / ``region_in_history`` / ``history_size`` for
    :func:`unusual_location`. Without ``amounts`` the features that compare
    amounts and the count of merchants are left out.
    """
    cap = int(limit)
    g = layout(timeline, cap, max(int(chunk_rows) if chunk_rows else cap, cap, 1))
    if "is_target" in timeline.columns:
        g = g.withColumn("is_probe", F.col("is_probe") & F.col("is_target"))
    folded = {name: casefold(name) for name in ("country", "region")}
    probes = with_range_statistics(g.withColumns(folded), cap, lookback_days * MICROS_PER_DAY, amounts)
    n, mean, sd, median = (F.col(name) for name in ("_n", "_mean", "_sd", "_median"))
    amount = F.col("amount_minor").cast("double")
    deviation = (F.when(n == 0, F.lit(0.0))
                 .when(sd > 0, F.abs(amount - mean) / sd)
                 .when(median > 0, F.abs(amount - median) / median)
                 .otherwise(F.lit(0.0)))
    has_prev = F.col("history_size") > 0
    distance = haversine_km(F.col("_previous_latitude"), F.col("_previous_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = (F.col("ts") - F.col("_previous_ts")).cast("double") / F.lit(1e6)
    speed = F.when(seconds > 0, distance / (seconds / F.lit(3600.0))).otherwise(
        F.when(distance > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
    failures = F.greatest(F.col("_failures").cast("int"), F.coalesce(F.col("failed_attempts_last_10m"), F.lit(0)))

    def spent(time: str) -> Column:
        return (as_decimal(F.col(f"_high_{time}")) * F.lit(1 << 32) + F.col(f"_low_{time}")).cast("decimal(38,0)")

    compared = [
        n.cast("int").alias("amount_history_count"),
        F.when(n > 0, round6(mean)).otherwise(F.lit(0.0)).alias("customer_average_amount_minor"),
        F.when(n > 0, round6(median)).otherwise(F.lit(0.0)).alias("customer_median_amount_minor"),
        F.col("_recent_max").alias("recent_max_amount_minor"),
        F.when((n > 0) & (median > 0), round6(amount / median)).otherwise(F.lit(1.0))
        .alias("amount_to_normal_ratio"),
        round6(deviation).alias("amount_deviation_from_normal"),
        F.col("_merchants").cast("int").alias("recent_merchant_count_1h"),
    ]
    return probes.select(
        "event_id",
        *(compared if amounts else []),
        F.col("_count_2m").cast("int").alias("transactions_previous_2m"),
        F.col("_count_1h").cast("int").alias("transactions_previous_1h"),
        spent("2m").alias("amount_spent_previous_2m_minor"),
        spent("1h").alias("amount_spent_previous_1h_minor"),
        has_prev.alias("previous_location_known"),
        F.when(has_prev, round6(distance)).otherwise(F.lit(0.0)).alias("distance_from_previous_km"),
        F.when(has_prev, round6(seconds)).otherwise(F.lit(0.0)).alias("seconds_since_previous_transaction"),
        F.when(~has_prev, F.lit(0.0))
        .when(F.abs(speed) == F.lit(float("inf")), F.lit(1_000_000.0))
        .otherwise(round6(speed)).alias("travel_speed_kmh"),
        (has_prev & (distance >= IMPOSSIBLE_TRAVEL_KM) & (speed > IMPOSSIBLE_TRAVEL_KMH))
        .alias("impossible_travel"),
        F.when(F.col("history_size") > 0,
               round6(F.lit(1.0) - F.col("_same_category") / F.col("history_size")))
        .otherwise(F.lit(0.0)).alias("merchant_category_rarity"),
        (F.col("_same_merchant") == 0).alias("merchant_is_new"),
        failures.cast("int").alias("recent_authentication_failures_10m"),
        ((F.col("authentication_result") == "success") & (failures > 0))
        .alias("authentication_failures_then_success"),
        (F.col("_same_country") > 0).alias("country_in_history"),
        (F.col("_same_region") > 0).alias("region_in_history"),
        "history_size",
    )


def history_as_of(timeline: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                  limit: int = HISTORY_LIMIT, chunk_rows: int | None = None) -> DataFrame:
    """Members of each payment's ``H``: (event_id, history_event_id, rank), newest = 1.

    ``H`` is a range of positions, so members are generated from the bounds
    and fetched by an equi-join on (customer, position); no pair outside
    ``H`` is ever formed.
    """
    g = history_bounds(layout(timeline, limit, chunk_rows), lookback_days, limit)
    probes = (g.filter("is_probe").filter(F.col("h_size") > 0)
              .select("event_id", "customer_id", "h_end",
                      F.explode(F.sequence(F.col("h_end") - F.col("h_size"), F.col("h_end") - 1))
                      .alias("member_pos")))
    members = (g.filter("is_hist").select(
        "customer_id", F.col("pos").alias("member_pos"), F.col("event_id").alias("history_event_id"))
        .dropDuplicates(["customer_id", "member_pos"]))
    return probes.join(members, ["customer_id", "member_pos"]).select(
        "event_id", "history_event_id", (F.col("h_end") - F.col("member_pos")).cast("int").alias("rank"))


def device_first_seen(probes: DataFrame, timeline: DataFrame) -> DataFrame:
    """``device_first_seen_known``, ``device_age_seconds`` and the unseen flag.

    The first use of every device is one partial aggregation over all payments
    (no lookback or cap), joined to the probes by device.
    """
    first = timeline.groupBy("device_id").agg(F.min("transaction_time").alias("_first_seen"))
    known = F.coalesce(F.col("_first_seen") < F.col("transaction_time"), F.lit(False))
    age = (F.unix_micros("transaction_time") - F.unix_micros("_first_seen")).cast("double") / F.lit(1e6)
    return (probes.join(first, "device_id", "left")
            .withColumn("device_first_seen_known", known)
            .withColumn("device_age_seconds", F.when(known, age).otherwise(F.lit(0.0)))
            .drop("_first_seen"))


def device_sharing(probes: DataFrame, timeline: DataFrame) -> DataFrame:
    """``device_account_count``: distinct accounts that used the device strictly earlier.

    Each (device, account) pair contributes its first use; the count of first
    uses before the payment is an as-of count bounded per (device, minute).
    """
    first_use = (timeline.groupBy("device_id", "account_id")
                 .agg(F.unix_micros(F.min("transaction_time")).alias("_ts")))
    counted = asof_count(first_use.select("device_id", "_ts"),
                         probes.withColumn("_ts", F.unix_micros("transaction_time")),
                         key="device_id", ts_micros="_ts")
    return counted.withColumn("device_account_count", F.col("earlier").cast("int")).drop("earlier", "_ts")


def device_deny_status(probes: DataFrame, deny_list: DataFrame,
                       declared_trust: str | None = None) -> DataFrame:
    """``device_deny_listed``: on the list with no expiry or an expiry after the payment
    (``added_at`` is ignored; an expiry equal to the payment time does not deny), or
    declared ``deny_listed`` by the event when ``declared_trust`` names that column.
    Needs ``device_first_seen_known`` for ``device_is_known``. The deny list is a small
    dimension, so the planner broadcasts it.
    """
    deny = deny_list.select("device_id", F.col("expires_at").alias("_expires"),
                            F.lit(True).alias("_listed"))
    active = F.coalesce(F.col("_listed") & (F.col("_expires").isNull()
                                            | (F.col("_expires") > F.col("transaction_time"))), F.lit(False))
    if declared_trust:
        active = active | F.coalesce(F.col(declared_trust) == "deny_listed", F.lit(False))
    return (probes.join(deny, "device_id", "left")
            .withColumn("device_deny_listed", active)
            .withColumn("device_is_known", ~F.col("device_deny_listed") & F.col("device_first_seen_known"))
            .drop("_expires", "_listed"))


def usual_locations(probes: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profile's usual countries and regions; the home value only when a list is empty."""
    empty = F.array().cast("array<string>")
    prof = profiles.select("customer_id", F.col("home_country").alias("_hc"), F.col("home_region").alias("_hr"),
                           F.col("usual_countries").alias("_uc"), F.col("usual_regions").alias("_ur"))

    def usual(lst: str, home: str) -> Column:
        return (F.when(F.size(F.coalesce(F.col(lst), empty)) > 0, F.col(lst))
                .when(F.col(home).isNotNull(), F.array(F.col(home)))
                .otherwise(empty))

    return (probes.join(prof, "customer_id", "left")
            .withColumn("usual_countries", usual("_uc", "_hc"))
            .withColumn("usual_regions", usual("_ur", "_hr"))
            .drop("_hc", "_hr", "_uc", "_ur"))


def unusual_location(df: DataFrame) -> DataFrame:
    """``unusual_country`` / ``unusual_region`` from history membership and usual lists.

    Needs ``country_in_history``, ``region_in_history``, ``history_size`` and the
    columns of :func:`usual_locations`. Case never matters.
    """
    def unusual(value: str, in_hist: str, usual: str) -> Column:
        folded = F.transform(F.col(usual), lambda x: casefold(x))
        known_any = (F.col("history_size") > 0) | (F.size(F.col(usual)) > 0)
        seen = F.col(in_hist) | F.coalesce(F.array_contains(folded, casefold(value)), F.lit(False))
        return known_any & ~seen

    return (df.withColumn("unusual_country", unusual("country", "country_in_history", "usual_countries"))
            .withColumn("unusual_region", unusual("region", "region_in_history", "usual_regions")))


def merchant_risk(probes: DataFrame, merchants: DataFrame) -> DataFrame:
    """``merchant_fraud_rate`` clamped to [0, 1], 0 without a row."""
    m = merchants.select("merchant_id", F.col("fraud_rate").alias("_rate"))
    rate = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.col("_rate"), F.lit(0.0))))
    return probes.join(m, "merchant_id", "left").withColumn("merchant_fraud_rate", round6(rate)).drop("_rate")


def build_features(timeline: DataFrame, profiles: DataFrame, deny_list: DataFrame,
                   merchants: DataFrame, targets: DataFrame | None = None,
                   lookback_days: int = LOOKBACK_DAYS, limit: int = HISTORY_LIMIT,
                   chunk_rows: int | None = None, declared_trust: str | None = None,
                   keep: list[str] | None = None, device_uses: DataFrame | None = None) -> DataFrame:
    """All 29 features, one row per payment of ``targets`` (default: every timeline row).

    ``timeline`` is every payment the features may look at (stored history plus
    the payments being scored); ``targets`` are the payments to describe, with
    the timeline columns and optionally a declared ``trust_status``. Extra
    ``keep`` columns of ``targets`` are carried through. A device counts as known
    however long ago it was used, so when ``timeline`` holds recent payments only,
    ``device_uses`` must hold device, account and time of all payments.
    """
    base = timeline.select(*TIMELINE_COLUMNS, *[c for c in timeline.columns if c == "is_target"])
    cust = customer_features(base, lookback_days, limit, chunk_rows)
    tgt = targets if targets is not None else base
    carry = ["event_id", "customer_id", "account_id", "device_id", "merchant_id", "country", "region",
             "transaction_time"] + ([declared_trust] if declared_trust else []) + list(keep or [])
    carry = list(dict.fromkeys(carry))
    rows = tgt.select(*carry)
    uses = base if device_uses is None else device_uses
    rows = device_first_seen(rows, uses)
    rows = device_sharing(rows, uses)
    rows = device_deny_status(rows, deny_list, declared_trust)
    declared_new = F.coalesce(F.col(declared_trust) == "new", F.lit(False)) if declared_trust else F.lit(False)
    rows = rows.withColumn("device_is_new", declared_new | ~F.col("device_first_seen_known"))
    rows = usual_locations(rows, profiles)
    rows = merchant_risk(rows, merchants)
    # Joined last: counting accounts reads its payments several times, and these must not bring the windows along.
    # What is joined to the features by event sorts its rows there too, so the number of tasks follows the payments.
    rows = rows.repartition(_tasks(tgt.sparkSession, tgt.count()), "event_id")
    rows = unusual_location(rows.join(cust, "event_id"))
    return rows.select("event_id", *FEATURE_COLUMNS, *[c for c in (keep or []) if c != "event_id"])
