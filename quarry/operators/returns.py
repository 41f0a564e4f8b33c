"""How likely each customer is to come back soon, learned from who came back the last time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.metrics import CUSTOMER, DATE

#: Days back over which a customer's active days are counted, besides all.
SPANS = (14, 30, 90)
FEATURES = ("since_last", "since_first", "days_ever", *(f"days_in_{span}" for span in SPANS))
#: A customer whose chance can't be learned, as nobody was there long enough before.
UNKNOWN = 0.5


def habits(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer seen by ``as_of``: days since the first and last visit, and active days, on a log scale."""
    ago = F.datediff(F.lit(as_of), DATE)
    counts = days.where(F.col(DATE) <= F.lit(as_of)).groupBy(CUSTOMER).agg(
        F.min(ago).alias("since_last"),
        F.max(ago).alias("since_first"),
        F.count(F.lit(1)).alias("days_ever"),
        *[F.count_if(ago < span).alias(f"days_in_{span}") for span in SPANS],
    )
    return counts.select(CUSTOMER, *[F.log1p(name).alias(name) for name in FEATURES])


def return_chances(rows: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """``return_probability`` of every customer seen by ``as_of``: to have a row in the ``horizon_days`` after it.

    A logistic regression learns how habits led to a return over the last ``horizon_days`` before ``as_of``, and
    applies that to the habits by ``as_of``. Later rows take no part. Rows without a customer or date are left
    out. Repeated rows count once, as only days matter, so even a very busy customer has few.
    """
    days = rows.where(F.col(CUSTOMER).isNotNull() & (F.col(DATE) <= F.lit(as_of))).select(CUSTOMER, DATE).distinct()
    days = days.checkpoint()  # read for the past and for the present
    before = as_of - dt.timedelta(days=horizon_days)
    came = days.where(F.col(DATE) > F.lit(before)).select(CUSTOMER).distinct().withColumn("label", F.lit(1.0))
    past = habits(days, before).join(came, CUSTOMER, "left").fillna(0.0, ["label"])
    present = habits(days, as_of)
    if past.isEmpty():
        return present.select(CUSTOMER, F.lit(UNKNOWN).alias("return_probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(vectors.transform(past))
    chance = vector_to_array("probability")
    return model.transform(vectors.transform(present)).select(
        CUSTOMER, F.coalesce(F.try_element_at(chance, F.lit(2)), F.lit(0.0)).alias("return_probability")
    )
