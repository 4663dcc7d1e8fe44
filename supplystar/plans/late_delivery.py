"""Predicting late deliveries when the order is placed.

The model is a logistic regression over hashed features of the order. It
learns from orders placed before a given day and scores those placed later.
Nothing that is known only after ordering enters: no shipping time, real days
or delivery status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.operators.ordering import checkpoint_folder

LABELS = ["shipping_mode", "market", "order_region", "payment_type", "customer_segment", "category_name"]
AMOUNTS = ["order_item_quantity", "order_item_product_price", "order_item_discount_rate"]
HASHED_FEATURES = 1 << 12


def order_examples(stg: DataFrame) -> DataFrame:
    """One row per order id: what is known when ordering, and ``late``, the greatest risk flag of its rows.

    Rows that disagree count by their greatest value; a missing label is a
    label of its own and a missing amount 0.
    """
    examples = stg.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("order_date").alias("ordered_at"),
        F.max("late_delivery_risk").cast("double").alias("late"),
        *[F.coalesce(F.max(c), F.lit("")).alias(c) for c in LABELS],
        *[F.coalesce(F.avg(c), F.lit(0)).cast("double").alias(c) for c in AMOUNTS],
    )
    price = F.log1p(F.greatest("order_item_product_price", F.lit(0.0)))
    return examples.withColumns(
        {
            "order_item_product_price": price,
            "weekday": F.coalesce(F.dayofweek("ordered_at").cast("string"), F.lit("")),
            "hour": F.coalesce(F.hour("ordered_at").cast("string"), F.lit("")),
        }
    )


def late_delivery_probabilities(stg: DataFrame, learn_until: dt.date) -> DataFrame:
    """(order_id, late_probability) of the orders placed on or after ``learn_until``.

    Orders without a time are neither learnt from nor scored. With no earlier
    order that has a risk flag there is nothing to learn from, which is an error.
    """
    checkpoint_folder(stg.sparkSession)
    examples = order_examples(stg).checkpoint()  # fitting reads them several times
    first_scored = F.lit(dt.datetime.combine(learn_until, dt.time())).cast("timestamp_ntz")
    features = [*LABELS, *AMOUNTS, "weekday", "hour"]
    hasher = FeatureHasher(inputCols=features, outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(featuresCol="features", labelCol="late", regParam=0.002, maxIter=50)
    past = examples.where((F.col("ordered_at") < first_scored) & F.col("late").isNotNull())
    model = Pipeline(stages=[hasher, regression]).fit(past)
    scored = model.transform(examples.where(F.col("ordered_at") >= first_scored))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))
