"""Community detection in weighted graphs by label propagation (Raghavan, Albert and Kumara, Phys. Rev. E 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skillweave.operators.ranking import first_per_key
from skillweave.storage.scratch import materialize, release


def propagate_labels(edges: DataFrame, passes: int = 5) -> DataFrame:
    """Return each ``node`` with its community ``label``.

    ``edges`` must have ``src``, ``dst`` and an integer ``weight``, include both directions, and be cheap to rescan.
    In each pass, every node adopts the label with the highest total weight among its neighbours. Each node also gets
    a self-loop with its maximum edge weight, so that two nodes converge instead of oscillating between labels.
    """
    self_loops = materialize(
        edges.groupBy("src").agg(
            col("src").alias("dst"), F.max("weight").alias("weight")
        )
    )
    all_edges = edges.select(*self_loops.columns).union(self_loops)
    labels = self_loops.selectExpr("src AS node", "src AS label")
    for _ in range(passes):
        votes = (
            all_edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(col("src").alias("node"), "label")
            .agg(F.sum("weight").alias("votes"))
        )
        previous_labels = labels
        labels = materialize(
            first_per_key(votes, ["node"], ["votes DESC", "label"]).drop("votes")
        )
        release(previous_labels)
    return labels
