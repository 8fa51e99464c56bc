"""A warehouse kept current by a stream equals one built at once, whatever the order in which files land."""

from __future__ import annotations

import random
import shutil
import threading

import pytest
from pyspark.sql import functions as F
from starmart.session import run_together

VERSIONS = {"orders": ("customers", "sk_customer"), "payments": ("customers", "sk_customer"), "order_items": ("products", "sk_product")}


def bound(fact, versions, key):
    """A fact with the start of its version in place of the surrogate key."""
    return fact.join(versions.select(key, F.col("effective_from").alias("version_from")), key).drop(key)


def test_steps_run_side_by_side_in_the_callers_job_group(spark):
    context, both = spark.sparkContext, threading.Barrier(2, timeout=30)

    def step(name):
        both.wait()  # passes only while the other step runs too
        return name, context.getLocalProperty("spark.jobGroup.id")

    context.setJobGroup("load", "a made-up group")
    try:
        assert run_together([(step, ("a",)), (step, ("b",))]) == [("a", "load"), ("b", "load")]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
