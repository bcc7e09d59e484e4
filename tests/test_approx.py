"""Approximate aggregates against exact brute-force answers."""

import math
import os

from oracle import duck_connect
from tablewash.plans import messages


def test_distinct_ids_within_two_percent(spark, sf001):
    got = messages.message_distinct_ids_approx(spark, sf001).collect()[0]
    con = duck_connect(sf001)
    deliveries, ids = con.sql(
        f"SELECT count(*), count(DISTINCT ID) FROM ({messages.PERSON_MESSAGE_STREAM_INGEST_SQL})"
    ).fetchall()[0]
    assert got.deliveries == deliveries
    assert abs(got.ids - ids) <= 0.02 * ids
