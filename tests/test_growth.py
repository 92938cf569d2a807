"""What a task, a batch or a plan has to do must not grow with the tables; payments are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from made_up import START, payments
from riskloom.operators import features
from riskloom.operators.timeline import timeline_positions
from riskloom.plans import jobs
from riskloom.sources.tables import read_table


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_tasks_follow_the_number_of_payments(spark, monkeypatch):
    monkeypatch.setattr(features, "TASK_ROWS", 50)
    made = payments(spark, *[{"id": i, "customer_id": f"C{i % 300}", "transaction_time": START + timedelta(hours=i)}
                             for i in range(1500)])
    tasks = features.layout(made).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 25 and max(task["count"] for task in tasks) <= 150


def test_features_are_joined_in_tasks_that_follow_the_payments(spark, small, monkeypatch):
    monkeypatch.setattr(features, "TASK_ROWS", 50)
    made = payments(spark, *[{"id": i, "customer_id": f"C{i % 300}", "transaction_time": START + timedelta(hours=i)}
                             for i in range(1500)])
    made = made.withColumns({name: F.lit(None).cast(kind) for name, kind in (
        ("region", "string"), ("country", "string"), ("latitude", "double"), ("longitude", "double"),
        ("authentication_result", "string"), ("failed_attempts_last_10m", "int"))})
    dimensions = [read_table(spark, small, name) for name in ("customer_profiles", "device_deny_list", "merchant_risk")]
    tasks = features.build_features(made, *dimensions).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 25 and max(task["count"] for task in tasks) <= 150 and sum(task["count"] for task in tasks) == 1500


def test_positions_are_found_in_as_many_tasks_as_asked(spark):
    rows = spark.range(3000).selectExpr("id % 7 AS customer", "id * 60000000 AS ts", "id")
    placed = timeline_positions(rows, "customer", "ts", "id", tasks=30)
    tasks = placed.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 25 and sum(task["count"] for task in tasks) == 3000
    assert placed.where("pos != id div 7").isEmpty()


def test_customer_windows_are_computed_once(spark, small, capsys):
    assert plan_of(jobs.history_features(spark, small), capsys).count("MapInArrow") == 1


def test_histories_are_sorted_once(spark, small, capsys):
    """Every further order would hold all of a task's payments in memory once more."""
    plan = plan_of(features.customer_features(read_table(spark, small, "payment_history")), capsys)
    assert "Window" not in plan[:plan.index("MapInArrow")]
    below = plan[plan.index("MapInArrow"):]
    assert "Window" not in below[:below.index("Exchange")] and below[:below.index("Exchange")].count("Sort [") == 1
