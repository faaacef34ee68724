"""Attorneys under several ids and spellings, calibrated scores, and the case overview on small inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from docketflow.operators.calibration import calibrated, purchase_outcomes
from docketflow.operators.components import connected_components
from docketflow.operators.people import attorney_identities
from tests.util import at, events

RECORDS = "attorney_id string, attorney_email string"


def test_records_link_over_ids_and_spellings(spark):
    records = spark.createDataFrame(
        [("A3", "x@a.example"), ("A3", "Y@a.example "), ("A2", "y@A.example"), ("A2", None), ("A1", None), ("A4", "  "), ("A2", "y@A.example")],
        RECORDS,
    )
    seen = events(spark, [{"event_timestamp": "2025-01-01 00:00:00", "attorney_email": e} for e in ("X@a.example", "z@a.example", " Z@a.example", "A2")])
    found = {r.attorney_email: (r.person, r.spellings) for r in attorney_identities(records, seen).collect()}
    one, other = ("A2", 4), ("z@a.example", 2)
    assert found == {
        "x@a.example": one, "Y@a.example ": one, "y@A.example": one, "X@a.example": one,
        "z@a.example": other, " Z@a.example": other, "A2": ("a2", 1),
    }
    assert attorney_identities(records.limit(0), seen.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    name = lambda n: F.format_string("%04d", n)
    chain = spark.range(40).select(name(F.col("id")).alias("a"), name(F.col("id") + 1).alias("b"))
    rows = connected_components(chain).collect()
    assert len(rows) == 41 and {r.component for r in rows} == {"0000"}


def pooled(rows):
    """Shares of (observations, hits) in order of the score, with falling neighbours pooled."""
    blocks = []
    for n, hits in rows:
        blocks.append([n, hits, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [hits / n for n, hits, size in blocks for _ in range(size)]


def test_chances_never_fall_as_scores_rise(spark):
    counts = [(1 + i * 7 % 11, i * 5 % (2 + i * 7 % 11)) for i in range(200)]
    table = spark.createDataFrame([(i / 256, n, h) for i, (n, h) in enumerate(counts, 1)], "confidence_score float, observations long, hits long")
    got = [r.chance for r in calibrated(table.repartition(7)).orderBy("confidence_score").collect()]
    assert all(abs(a - b) < 1e-12 for a, b in zip(got, pooled(counts), strict=True))
    assert calibrated(table.limit(0)).collect() == []


def test_a_purchase_counts_after_the_event_and_within_its_days(spark):
    day = lambda score, time, client="C": {"confidence_score": score, "event_timestamp": time, "client_id": client}
    seen = events(spark, [
        day(0.5, "2025-01-01 00:00:00"), day(0.5, "2025-01-01 00:00:00"), day(0.25, "2025-01-01 00:00:00"),
        day(0.5, "2025-01-31 00:00:00"), day(0.5, "2024-12-31 23:59:59"), day(0.0, "2025-01-01 00:00:00"),
        day(float("nan"), "2025-01-01 00:00:00"), day(float("inf"), "2025-01-01 00:00:00"),
        day(0.5, "2025-01-01 00:00:00", "c"), day(0.5, "2025-03-01 00:00:00"),
    ])
    bought = spark.createDataFrame([("C", at("2025-01-31 00:00:00")), ("C", None), (None, at("2025-01-02 00:00:00"))], "client_id string, purchased_at timestamp")
    rows = purchase_outcomes(seen, bought, at("2025-02-01 00:00:00")).collect()
    assert {tuple(r) for r in rows} == {(0.5, 4, 1), (0.25, 1, 1)}
