"""Ingest: keep rules, number coercion, quarantine reasons and late arrivals."""

from __future__ import annotations

import bz2
import os

from adpulse.operators.arrivals import late_arrivals
from adpulse.schema import AD_LOG_FIELDS


def test_late_arrivals_chunking_does_not_change_results(spark):
    rows = [("f", i, t) for i, t in enumerate([100, 5000, 1000, None, 9000, 1500, 9500, 100])]
    timed = spark.createDataFrame(rows, "source_file string, line_id long, t long")
    a = late_arrivals(timed, 3600, chunk_lines=1_000_000).collect()
    b = late_arrivals(timed, 3600, chunk_lines=2).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b] == [("f", 8, 7, 3, 9400)]


def _line(values):
    return ",".join(values)


def _good_fields():
    return ["7" if k == "int" else ("1.5" if k == "double" else "x") for _, k in AD_LOG_FIELDS]
