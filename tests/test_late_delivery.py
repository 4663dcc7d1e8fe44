"""The late-delivery model on orders that it has not seen."""

import datetime as dt

import numpy as np

from supplystar.jobs.warehouse import typed_staging
from supplystar.plans.late_delivery import late_delivery_probabilities, order_examples

SPLIT = dt.date(2024, 7, 1)


def test_later_orders_are_ranked_by_their_risk(spark, sf001):
    staging = typed_staging(spark, sf001)
    late = {r.order_id: (r.late, r.ordered_at) for r in order_examples(staging).collect()}
    scores = {r.order_id: r.late_probability for r in late_delivery_probabilities(staging, SPLIT).collect()}
    assert scores.keys() == {o for o, (_, at) in late.items() if at is not None and at.date() >= SPLIT}
    assert all(0 <= s <= 1 for s in scores.values())
    yes, no = (np.array([s for o, s in scores.items() if late[o][0] == label]) for label in (1, 0))
    assert len(yes) + len(no) > 500
    assert np.mean(yes[:, None] > no) > 0.65


def test_only_what_is_known_when_ordering_counts(spark, sf001):
    staging = typed_staging(spark, sf001)
    changed = staging.withColumns({c: staging[c].substr(1, 0) for c in ("delivery_status", "order_status")})
    changed = changed.withColumn("days_for_shipping_real", staging.days_for_shipping_real * 0).drop("shipping_date")
    one, other = (dict(late_delivery_probabilities(s, SPLIT).collect()) for s in (staging, changed))
    assert one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-6 for k in one)
