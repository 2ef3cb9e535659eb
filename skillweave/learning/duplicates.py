"""Train a duplicate skill classifier on curator decisions and propose new redirects.

Candidates are all pairs of skills with similar names or a shared synonym. A logistic regression separates pairs linked
by a ``duplicate`` redirect from pairs that curators labelled as distinct. If there are no labelled negatives, the
remaining candidates are used instead. These are unlabelled rather than negative (positive-unlabelled learning), so the
predicted probability is then divided by its mean over the positives (Elkan and Noto, KDD 2008).
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from skillweave import model
from skillweave.analysis.duplicate_skills import (
    PAIR,
    near_duplicate_names,
    redirect_pairs,
)
from skillweave.analysis.vocabulary import normalize_synonyms
from skillweave.concurrency import map_concurrently, run_concurrently
from skillweave.frames import Tables, literal_frame, union_all
from skillweave.functions.text import normalize_text, word_jaccard, extract_words
from skillweave.learning.metrics import report, compute_auc
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.ranking import first_per_key
from skillweave.plans.merge import STATE_RANK
from skillweave.storage.scratch import (
    materialize,
    materialize_all,
    materialize_measured,
)
from skillweave.storage.store import Store

MODEL = "duplicate_model"

# Similar names may differ by one edit per this many characters of the longer name, up to two edits.
_CHARACTERS_PER_EDIT = 3
_MAX_NAME_EDITS = 2
# Pairs are hashed into this many folds, one of which is held out for evaluation.
_FOLDS = 4
# Names that differ in a number are often two versions of one product rather than two spellings.
_NUMBERS = "regexp_extract_all({}, '[0-9]+', 0)"


def propose_redirects(
    serving: Tables,
    store: Store,
    distinct_pairs: DataFrame | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Propose at most one new ``duplicate`` redirect per skill, with its ``score`` and feature values.

    ``distinct_pairs`` lists the pairs (``skill_id``, ``other_skill_id``) that curators labelled as distinct; these are
    never proposed. Each proposal targets the more established skill and excludes retired skills, so accepting all of
    them cannot create a cycle. The model's coefficients and holdout metrics are written to the store.
    If either class has no training examples, no model is trained and the result is empty.
    """
    skills, terms, links, redirects = materialize_all(
        _skill_features(serving[model.SKILLS.name]),
        normalize_synonyms(serving[model.SYNONYMS.name])
        .select("skill_id", "term")
        .dropna()
        .distinct(),
        serving[model.LINKS.name].select("skill_id", "capability_id").dropna(),
        serving[model.REDIRECTS.name],
    )
    pairs = materialize(
        _label_pairs(
            _candidate_pairs(skills, terms, redirects), redirects, distinct_pairs
        )
    )
    examples, counts = materialize_measured(
        _build_examples(pairs, skills, terms, links),
        **{
            kind: count_if(expr(f"is_training AND kind = '{kind}'"))
            for kind in ("duplicate", "distinct", "open")
        },
    )
    score = lit(None).cast("double")
    if counts["duplicate"] and (counts["distinct"] or counts["open"]):
        score = _fit(
            examples, store, against="distinct" if counts["distinct"] else "open"
        )

    retired = (
        redirects.filter("to_skill_id IS NOT NULL").select("from_skill_id").distinct()
    )
    scored = examples.filter("kind = 'open'").withColumns(
        {"reason": lit("duplicate"), "score": score}
    )
    proposals = scored.filter(col("score") >= min_score)
    for id_column in ("to_skill_id", "from_skill_id"):
        proposals = lookup_join(
            proposals, retired.toDF(id_column), id_column, "left_anti"
        )
    proposals = proposals.select(
        "from_skill_id", "to_skill_id", "reason", "score", "evidence.*"
    )
    return first_per_key(proposals, ["from_skill_id"], ["score DESC", "to_skill_id"])


def _skill_features(skills: DataFrame) -> DataFrame:
    # In a duplicate pair, the skill with the smaller sort key becomes the redirect target.
    sort_key = expr(
        f"struct({STATE_RANK} AS state, length(skill_id) AS length, skill_id)"
    )
    return skills.filter("skill_id != ''").select(
        "skill_id",
        normalize_text("name").alias("name"),
        array_distinct(extract_words("description")).alias("words"),
        sort_key.alias("standing"),
    )


def _candidate_pairs(
    skills: DataFrame, terms: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return all pairs with similar or equal names or a shared synonym. The result is not deduplicated."""

    def match_by_name(max_edits: int) -> DataFrame:
        """Find pairs whose longer name allows ``max_edits``. The one-edit pass also finds equal, very short names."""
        allowed_edits = least(
            floor(length("name") / _CHARACTERS_PER_EDIT), lit(_MAX_NAME_EDITS)
        )
        min_length = 1 if max_edits == 1 else max_edits * (_CHARACTERS_PER_EDIT - 1)
        matches = near_duplicate_names(
            skills.filter(allowed_edits <= max_edits), redirects, max_edits, min_length
        )
        return matches.filter(
            f"edit_distance * {_CHARACTERS_PER_EDIT} <= greatest(length(name_a), length(name_b))"
        )

    name_matches, synonym_matches = run_concurrently(
        lambda: map_concurrently(match_by_name, range(1, _MAX_NAME_EDITS + 1)),
        lambda: tiled_join(
            *(terms.toDF(id_column, "term") for id_column in PAIR), ["term"]
        ).filter("skill_a_id < skill_b_id"),
    )
    return union_all(pairs.select(*PAIR) for pairs in [*name_matches, synonym_matches])


def _label_pairs(
    candidates: DataFrame, redirects: DataFrame, distinct_pairs: DataFrame | None
) -> DataFrame:
    """Deduplicate candidate and curator-labelled pairs and set ``kind`` to ``duplicate``, ``distinct`` or ``open``.

    Pairs that are redirected for another reason or have conflicting curator decisions are dropped.
    """
    pairs_by_source = {
        "open": candidates,
        "duplicate": redirect_pairs(redirects.filter("reason = 'duplicate'")),
        "redirected": redirect_pairs(redirects),
    }
    if distinct_pairs is not None:
        normalized_ids = distinct_pairs.select(
            normalize_text("skill_id"), normalize_text("other_skill_id")
        )
        pairs_by_source["distinct"] = redirect_pairs(
            normalized_ids.toDF("from_skill_id", "to_skill_id")
        )
    kind = """CASE WHEN any(sign = 'distinct') THEN if(any(sign = 'redirected'), NULL, 'distinct')
                   WHEN NOT any(sign = 'open') THEN NULL
                   WHEN any(sign = 'duplicate') THEN 'duplicate'
                   WHEN NOT any(sign = 'redirected') THEN 'open' END AS kind"""
    tagged_pairs = union_all(
        pairs.withColumn("sign", lit(source))
        for source, pairs in pairs_by_source.items()
    )
    return tagged_pairs.groupBy(*PAIR).agg(expr(kind)).filter("kind IS NOT NULL")


def _jaccard_similarities(
    pairs: DataFrame, members: DataFrame, output_column: str
) -> DataFrame:
    """Compute Jaccard similarity for pairs that share a member. ``members`` holds distinct (skill, member) rows."""
    sizes = members.groupBy("skill_id").count()
    overlaps = (
        tiled_join(
            pairs.select(*PAIR), members.toDF("skill_a_id", "member"), ["skill_a_id"]
        )
        .join(
            members.toDF("skill_b_id", "member"), ["skill_b_id", "member"], "left_semi"
        )
        .groupBy(*PAIR)
        .agg(count("*").alias("shared"))
    )
    for id_column, size_column in zip(PAIR, ("size_a", "size_b"), strict=True):
        overlaps = lookup_join(overlaps, sizes.toDF(id_column, size_column), id_column)
    return materialize(
        overlaps.selectExpr(
            *PAIR, f"shared / (size_a + size_b - shared) AS {output_column}"
        )
    )


def _build_examples(
    pairs: DataFrame, skills: DataFrame, terms: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the ``evidence`` features for pairs of known skills, with the more established skill as the target."""
    synonym_overlaps, link_overlaps = run_concurrently(
        lambda: _jaccard_similarities(pairs, terms, "synonym_overlap"),
        lambda: _jaccard_similarities(pairs, links, "link_overlap"),
    )
    max_name_length = greatest(length("a.name"), length("b.name"))
    features = {
        "name_similarity": 1
        - try_divide(levenshtein("a.name", "b.name"), max_name_length),
        "same_name": expr("double(a.name = b.name)"),
        "same_numbers": expr(
            f"double({_NUMBERS.format('a.name')} = {_NUMBERS.format('b.name')})"
        ),
        "name_word_overlap": word_jaccard(
            extract_words("a.name"), extract_words("b.name")
        ),
        "synonym_overlap": col("synonym_overlap"),
        "description_overlap": word_jaccard("a.words", "b.words"),
        "link_overlap": col("link_overlap"),
    }
    skill_attributes = skills.selectExpr("skill_id", "struct(*)")
    return (
        pairs.join(synonym_overlaps, PAIR, "left")
        .join(link_overlaps, PAIR, "left")
        .join(skill_attributes.toDF("skill_a_id", "a"), "skill_a_id")
        .join(skill_attributes.toDF("skill_b_id", "b"), "skill_b_id")
        .select(
            greatest("a.standing", "b.standing")["skill_id"].alias("from_skill_id"),
            least("a.standing", "b.standing")["skill_id"].alias("to_skill_id"),
            struct(
                *(zeroifnull(value).alias(name) for name, value in features.items())
            ).alias("evidence"),
            "kind",
            (pmod(xxhash64(*PAIR), _FOLDS) > 0).alias("is_training"),
        )
    )


def _fit(examples: DataFrame, store: Store, against: str) -> Column:
    """Fit the model with ``against`` as the negative class, save and evaluate it, and return its score expression."""
    label = (col("kind") == "duplicate").cast("double")
    labelled = examples.filter(col("kind").isin("duplicate", against)).withColumn(
        "label", label
    )
    training = labelled.filter("is_training").select(
        "label", array_to_vector(array("evidence.*")).alias("features")
    )
    lr_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    feature_names = examples.select("evidence.*").columns
    # Round to remove floating-point noise caused by the order in which gradients were summed.
    coefficients = dict(
        zip(
            feature_names,
            lr_model.coefficients.toArray().round(4).tolist(),
            strict=True,
        )
    )
    intercept = round(lr_model.intercept, 4)
    terms = [("intercept", intercept), *coefficients.items()]
    store.publish(
        {
            MODEL: literal_frame(
                store.spark, terms, {"term": "string", "coefficient": "double"}
            )
        }
    )

    log_odds = sum(
        (col(f"evidence.{name}") * value for name, value in coefficients.items()),
        lit(intercept),
    )
    probability = 1 / (1 + exp(-log_odds))
    report(
        store,
        MODEL,
        compute_auc(labelled.filter("NOT is_training"), probability, col("label") == 1),
    )
    label_frequency = (
        labelled.filter("label = 1").agg(avg(probability)).first()[0]
        if against == "open"
        else 1
    )
    return F.round(least(probability / label_frequency, lit(1.0)), 4)
