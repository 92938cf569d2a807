"""Tables that change as a whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cases
from riskloom.sources.versions import latest_version, merge_into, publish_version


@pytest.fixture
def path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="riskloom-versions-"), "table")


def test_each_version_is_registered_once(spark, path):
    """The digests of two runs over growing decisions; the second run brings one new version."""
    schema = "kind string, version string, first_used_at int, last_used_at int, decisions int"
    used = spark.createDataFrame([("model", "m1", 1, 5, 9), ("ruleset", "r1", 1, 5, 9)], schema)
    more = used.union(spark.createDataFrame([("model", "m2", 7, 8, 2)], schema))

    def register(candidates):
        return merge_into(path, candidates.limit(0), lambda registry: registry.unionByName(
            cases.register_versions(registry, candidates)))

    for candidates in (used, used, more, more):
        assert sorted(register(candidates).collect()) == sorted(candidates.collect())
    assert len(os.listdir(path)) == 2  # runs without news write nothing


def test_a_stop_midway_leaves_the_old_version(spark, path):
    assert latest_version(spark, path) is None
    publish_version(spark.range(3), path)
    failing = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up for the test"):
        publish_version(failing, path)
    assert latest_version(spark, path).count() == 3
    assert publish_version(spark.range(7), path).count() == latest_version(spark, path).count() == 7


def test_profiles_take_the_latest_update_and_keep_it(spark, path):
    """Made-up profiles: a null replaces a value, an older update changes nothing, a new customer gets a row."""
    profile = ("customer_id string, home_country string, home_region string, usual_countries array<string>, "
               "usual_regions array<string>, normal_behavior string, last_activity_at timestamp, updated_at timestamp")
    update = ("update_id long, customer_id string, home_country string, home_region string, usual_countries array<string>, "
              "usual_regions array<string>, normal_behavior string, updated_at timestamp")
    day = [F.to_timestamp(F.lit(f"2026-01-0{n}")) for n in range(1, 5)]
    profiles = spark.createDataFrame([("a", "FR", "Lyon", [], [], "x", None, None), ("b", "DE", None, ["DE"], [], None, None, None)],
                                     profile).withColumn("updated_at", day[0])
    updates = spark.createDataFrame([(1, "a", "IT", "Rome", ["IT"], [], None, None), (2, "a", "ES", None, [], [], None, None),
                                     (3, "c", None, None, [], [], "y", None)], update).withColumn("updated_at", day[1])
    for _ in range(2):
        merged = merge_into(path, profiles, lambda stored: cases.upsert_profiles(stored, updates))
        found = {row.customer_id: (row.home_country, row.home_region, row.normal_behavior) for row in merged.collect()}
        assert found == {"a": ("ES", None, None), "b": ("DE", None, None), "c": (None, None, "y")}
    assert len(os.listdir(path)) == 1

    payments = spark.createDataFrame([("a",), ("d",)], "customer_id string").withColumn("transaction_time", day[2])
    late = payments.withColumn("transaction_time", day[0])
    for seen in (payments, late):  # activity never moves back
        merged = merge_into(path, profiles, lambda stored: cases.last_activity(stored, seen))
        active = {row.customer_id: str(row.last_activity_at)[:10] for row in merged.collect()}
        assert active == {"a": "2026-01-03", "b": "None", "c": "None", "d": "2026-01-03"}
