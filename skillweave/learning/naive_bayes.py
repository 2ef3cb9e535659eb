"""A naive Bayes text classifier stored as two tables of counts.

The vocabulary stays distributed, so its size is not limited. Because the model consists only of counts, a document's
own contribution can be subtracted exactly. This gives leave-one-out predictions for every training document from a
single training run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    inline,
    log,
    log1p,
    size,
    struct,
)

from skillweave.frames import Tables
from skillweave.functions.numbers import MILLION, to_millionths
from skillweave.operators.joins import lookup_join
from skillweave.storage.store import Store

# Weight of a word's per-label frequency relative to its corpus frequency (Jelinek-Mercer smoothing).
LABEL_ODDS = 0.5


@dataclass(frozen=True)
class NaiveBayes:
    """A trained model: document and word counts per label (``labels``), document counts per word and label (``words``).

    A document has a unique ``doc_id`` and an array of distinct ``words``. A training example also has a ``label``.
    """

    labels: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, store: Store, name: str) -> "NaiveBayes":
        """Train a model on the examples, save it in the store under ``name``, and return it."""
        labels = examples.groupBy("label").agg(
            count("*").alias("documents"), F.sum(size("words")).alias("length")
        )
        counts = (
            examples.select("label", explode("words").alias("word"))
            .groupBy("word", "label")
            .count()
        )
        words = (
            lookup_join(counts, labels, "label")
            .groupBy("word")
            .agg(
                F.sum("count").alias("total"),
                collect_list(struct("label", "count", "length")).alias("by_label"),
            )
        )
        store.publish({f"{name}_labels": labels, f"{name}_words": words}, recreate=True)
        return cls.load(store, name)

    @classmethod
    def load(cls, store: Tables, name: str) -> "NaiveBayes":
        """Load a model saved by ``train``."""
        return cls(store[f"{name}_labels"], store[f"{name}_words"])

    def probabilities(
        self, documents: DataFrame, held_out: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``probability`` of each ``label`` for each ``doc_id``.

        ``held_out`` contains examples that the model was trained on. A document whose id matches one of them is
        scored with that example's counts subtracted (leave-one-out).
        """
        if held_out is None:
            documents = documents.selectExpr(
                "doc_id",
                "words",
                "NULL AS own_label",
                "slice(words, 1, 0) AS own_words",
            )
        else:
            held_out_examples = held_out.selectExpr(
                "doc_id", "label AS own_label", "words AS own_words"
            )
            documents = documents.select("doc_id", "words").join(
                held_out_examples, "doc_id", "left"
            )
            documents = documents.withColumn(
                "own_words", coalesce("own_words", array())
            )

        scores = (
            self._priors(documents)
            .union(self._word_evidence(documents))
            .groupBy("doc_id", "label")
            .agg((F.sum(to_millionths(col("evidence"))) / MILLION).alias("score"))
        )
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        doc_window = (
            Window.partitionBy("doc_id").orderBy("label").rowsBetween(*unbounded_frame)
        )
        odds = scores.withColumn(
            "odds", exp(col("score") - F.max("score").over(doc_window))
        )
        return odds.select(
            "doc_id",
            "label",
            (col("odds") / F.sum("odds").over(doc_window)).alias("probability"),
        )

    def _priors(self, documents: DataFrame) -> DataFrame:
        labels = self.labels.agg(collect_list(struct("label", "documents"))).scalar()
        return (
            documents.withColumn("labels", labels)
            .select("doc_id", "own_label", inline("labels"))
            .withColumn("others", expr("documents - int(label <=> own_label)"))
            .filter("others > 0")
            .select("doc_id", "label", log("others").alias("evidence"))
        )

    def _word_evidence(self, documents: DataFrame) -> DataFrame:
        """Compute each word's log-likelihood ratio per label, relative to a label in which the word never occurs."""
        words_by_own_count = expr(
            "map(1, array_intersect(words, own_words), 0, array_except(words, own_words))"
        )
        doc_columns = ["doc_id", "own_label", "own_length"]
        counts = (
            documents.withColumn("own_length", size("own_words"))
            .select(
                *doc_columns, explode(words_by_own_count).alias("own_count", "words")
            )
            .select(*doc_columns, "own_count", explode("words").alias("word"))
            .join(self.words, "word")
            .select(*doc_columns, "own_count", "total", inline("by_label"))
        )
        is_own_label = expr("int(label <=> own_label)")
        count_in_label = col("count") - col("own_count") * is_own_label
        label_length = col("length") - col("own_length") * is_own_label
        count_in_corpus = col("total") - col("own_count")
        corpus_length = self.labels.agg(F.sum("length")).scalar() - col("own_length")
        lift = (count_in_label / label_length) / (count_in_corpus / corpus_length)
        return counts.filter(count_in_label > 0).select(
            "doc_id", "label", log1p(lift * LABEL_ODDS).alias("evidence")
        )
