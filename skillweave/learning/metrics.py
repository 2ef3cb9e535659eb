"""Model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from skillweave.functions.numbers import to_millionths
from skillweave.storage.store import Store

logger = logging.getLogger(__name__)


def compute_auc(df: DataFrame, score: Column, is_positive: Column) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the area under the ROC curve (``auc``).

    Scores range from 0 to 1 and are compared to six decimal places, which bounds the size of the histogram used for
    the cumulative sum.
    """
    histogram = df.groupBy(to_millionths(score).alias("level")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    return histogram.withColumn("wins", negatives_below * col("positives")).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(
            F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def report(store: Store, model_name: str, metrics: DataFrame) -> None:
    """Write one row of metrics to the ``<model name>_evaluation`` table and log it."""
    table = f"{model_name}_evaluation"
    store.publish({table: metrics}, recreate=True)
    logger.info("%s: %s", table, store[table].first().asDict())
