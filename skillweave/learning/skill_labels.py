"""Predict the feed's categories and skill types from names and descriptions.

Scoring is leave-one-out: a skill's own label never leaks into its prediction, so a mismatch suggests that the label
is wrong. To score new skills with the saved models, use ``NaiveBayes.load`` and ``as_documents``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
)

from skillweave.functions.text import extract_words
from skillweave.learning.metrics import report, compute_auc
from skillweave.learning.naive_bayes import NaiveBayes
from skillweave.model import SKILL_TYPES
from skillweave.operators.partitioning import spread_out
from skillweave.operators.ranking import first_per_key
from skillweave.plans.feed import SKILL_TYPE
from skillweave.storage.scratch import materialize, materialize_all
from skillweave.storage.store import Store

CATEGORY_MODEL = "category_model"
TYPE_MODEL = "type_model"


def as_documents(
    skills: DataFrame, id_column: str, *extra_columns: Column | str
) -> DataFrame:
    """Convert skills to classifier documents containing the distinct words of the full name and description."""
    words = array_distinct(extract_words("concat_ws(' ', name, description)"))
    has_description = coalesce(col("description") != "", lit(False))
    return spread_out(skills).select(
        col(id_column).alias("doc_id"),
        words.alias("words"),
        has_description.alias("is_described"),
        *extra_columns
    )


def predict_categories(batch: DataFrame, store: Store) -> DataFrame:
    """Predict the most likely category for each row of a feed batch, with its ``confidence``.

    The model is written to the store, along with its leave-one-out accuracy and the majority-class baseline.
    """
    documents = materialize(
        as_documents(batch, "source_id", col("category_id").alias("label"))
    )
    examples = documents.filter("label IS NOT NULL")
    probabilities = NaiveBayes.train(examples, store, CATEGORY_MODEL).probabilities(
        documents, held_out=examples
    )
    top_labels = first_per_key(probabilities, ["doc_id"], ["probability DESC", "label"])
    predictions = materialize(
        documents.selectExpr(
            "doc_id AS source_id", "label AS category_id", "is_described"
        ).join(
            top_labels.toDF("source_id", "predicted_category_id", "confidence"),
            "source_id",
            "left",
        )
    )
    report(
        store,
        CATEGORY_MODEL,
        _accuracy(predictions.filter("is_described AND category_id IS NOT NULL")),
    )
    return predictions.drop("is_described")


def predict_types(batch: DataFrame, skills: DataFrame, store: Store) -> DataFrame:
    """Predict the probability that each skill is a soft skill, training on the feed batch rows that have a type.

    The model is written to the store, along with its AUC against the skills' existing types.
    """
    examples, documents = materialize_all(
        as_documents(
            batch.filter("type_name IS NOT NULL"),
            "skill_id",
            expr(SKILL_TYPE).alias("label"),
        ),
        as_documents(skills.filter("skill_id IS NOT NULL"), "skill_id", "skill_type"),
    )
    probabilities = NaiveBayes.train(examples, store, TYPE_MODEL).probabilities(
        documents, held_out=examples
    )
    scored = materialize(
        documents.join(
            probabilities.filter("label = 'soft'"), "doc_id", "left"
        ).selectExpr(
            "doc_id AS skill_id",
            "skill_type",
            "coalesce(probability, 0) AS soft_score",
            "is_described",
        )
    )
    evaluation_set = scored.filter(
        col("is_described") & col("skill_type").isin(*SKILL_TYPES)
    )
    report(
        store,
        TYPE_MODEL,
        compute_auc(evaluation_set, col("soft_score"), col("skill_type") == "soft"),
    )
    return scored.drop("is_described").withColumn(
        "predicted_type", expr("if(soft_score >= 0.5, 'soft', 'hard')")
    )


def _accuracy(predictions: DataFrame) -> DataFrame:
    by_category = predictions.groupBy("category_id").agg(
        count("*").alias("skills"),
        count_if(expr("predicted_category_id = category_id")).alias("correct"),
    )
    return by_category.selectExpr(
        "sum(skills) AS skills",
        "sum(correct) / sum(skills) AS accuracy",
        "max(skills) / sum(skills) AS baseline_accuracy",
    )
