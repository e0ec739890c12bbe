"""Reading CSV and JSON-lines exports."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from churnlens.sources.documents import ingest_activity, type_activity, type_onboarding


@pytest.mark.parametrize("typed", [type_activity, type_onboarding])
def test_documents_are_typed_by_compiled_code(spark, typed):
    """No expression is left to the generator, which would interpret it."""
    raw = spark.range(1).select(F.col("id").alias("log_seq"), F.lit(None).cast("timestamp").alias("received_at"), F.concat(F.lit('{"member_id": '), "id", F.lit("}")).alias("doc"))
    plan = typed(raw)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate", plan), plan
