"""Intent classification for the help chat: training on labelled questions and replying to messages."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, expr, from_json
from pyspark.sql.types import StructType

from sillon.domain import SEED
from sillon.functions.sql import columns, literal, to_aliased_columns, named_struct
from sillon.operators.joins import lookup_join
from sillon.operators.ordering import with_running_totals, with_rank
from sillon.operators.tfidf import count_known_terms, fit_vocabulary
from sillon.runtime import (
    run_concurrently,
    coalesce_small_partitions,
    lookup_table,
    materialize,
    precompute,
)

MAX_ITERATIONS = 1000
# Approximate convergence tolerance on the summed loss.
TOLERANCE = 0.01
EXAMPLES_PER_TASK = 100_000

# MLlib divides each feature by its standard deviation, which inflates low-variance terms so much that
# its optimiser needs thousands of passes. Each rare term therefore gets a synthetic scaling row, whose
# large value raises the standard deviation and whose tiny weight changes the coefficient by at most
# ``SCALING_ROW_INFLUENCE``. At the optimum no coefficient exceeds its term's document count, so the
# softmax cannot overflow there. A line search step may; MLlib then logs "bad values" and halves the step.
RARE_TERM_DOCUMENTS = 30
SCALING_ROW_VALUE = "300D / doc_count"
SCALING_ROW_INFLUENCE = 0.001

QUIT_WORD = "quit"
GOODBYE_MESSAGE = "La conversation est close. Bonne saison !"


@dataclass(frozen=True)
class IntentModel:
    """An intent classifier with precomputed intent-to-``label`` and term-to-``feature`` lookup tables."""

    classes: DataFrame
    vocabulary: DataFrame
    classifier: LogisticRegressionModel

    def classify(self, texts: DataFrame, key: str, text_col: str) -> DataFrame:
        """Add each text's most probable intent and its ``probability``."""
        tfidf = _with_tfidf_entries(texts, key, text_col, self.vocabulary)
        scored = self.classifier.transform(
            tfidf.withColumn("features", _to_sparse_vector(self.classifier.numFeatures))
        )
        max_probability = array_max(vector_to_array("probability")).alias("probability")
        labelled = scored.select(
            *texts.columns,
            *to_aliased_columns(label="int(prediction)"),
            max_probability,
        )
        intent_names = precompute(
            self.classes.selectExpr("label", "intent AS predicted_intent")
        )
        return lookup_join(labelled, intent_names, "label", "left").select(
            *texts.columns, "predicted_intent", "probability"
        )


def labelled_questions(utterances: DataFrame) -> DataFrame:
    """Return the training corpus: all questions with an intent, including duplicates and empty ones."""
    return utterances.filter("intent IS NOT NULL")


def fit_intents(utterances: DataFrame) -> IntentModel:
    """Fit an L2-regularised multinomial logistic regression on TF-IDF features.

    The objective is the summed log loss plus half the sum of squared coefficients.
    """
    corpus = labelled_questions(utterances)
    classes, vocabulary = run_concurrently(
        utterances.sparkSession,
        lambda: _index_distinct_values(
            precompute(corpus.select("intent").distinct()), "intent", "label"
        ),
        lambda: _index_distinct_values(
            fit_vocabulary(corpus, "question"), "term", "feature"
        ),
    )
    if classes.isEmpty():
        raise ValueError("There are no labelled questions to learn intents from.")

    questions = _with_tfidf_entries(corpus, "utterance_id", "question", vocabulary)
    deduplicated = questions.groupBy("entries", "intent").agg(
        *to_aliased_columns(copies="double(count(*))")
    )
    scaling_rows = vocabulary.filter(f"doc_count <= {RARE_TERM_DOCUMENTS}").selectExpr(
        f"array({named_struct(feature='feature', weight=SCALING_ROW_VALUE)})",
        f"feature % {classes.count()}",
        f"{literal(SCALING_ROW_INFLUENCE)} / ({SCALING_ROW_VALUE})",
    )
    examples = (
        lookup_join(deduplicated, classes, "intent")
        .select("entries", "label", "copies")
        .union(scaling_rows)
    )
    examples = materialize(
        examples.select(
            _to_sparse_vector(max(vocabulary.count(), 1)).alias("features"),
            "label",
            "copies",
        )
    )
    n_examples, total_weight = examples.selectExpr("count(*)", "sum(copies)").first()
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="copies",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE / total_weight,
    )
    return IntentModel(
        classes,
        vocabulary,
        estimator.fit(
            coalesce_small_partitions(examples, n_examples, EXAMPLES_PER_TASK)
        ),
    )


def _index_distinct_values(
    precomputed: DataFrame, value_col: str, index_col: str
) -> DataFrame:
    """Assign a zero-based index to already distinct values, in sorted order."""
    ranked = with_rank(
        precomputed,
        [],
        [] if precomputed.isLocal() else [f"left({value_col}, 3)"],
        value_col,
    )
    return precompute(
        ranked.selectExpr(*precomputed.columns, f"int(rank_no - 1) AS {index_col}")
    )


def _with_tfidf_entries(
    texts: DataFrame, key: str, text_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Add ``entries``: each known term's feature index and L2-normalised TF-IDF weight, sorted by index."""
    raw_weights = (
        "sort_array(collect_list(struct(feature, term_count * idf AS weight)))"
    )
    l2_norm = "sqrt(aggregate(products.weight, 0D, (total, weight) -> total + weight * weight))"
    normalized = f"transform(products, one -> {named_struct(feature='one.feature', weight='one.weight / length')})"
    tfidf = (
        count_known_terms(texts, key, text_col, vocabulary)
        .groupBy(key)
        .agg(*to_aliased_columns(products=raw_weights))
        .withColumns(columns(length=l2_norm))
        .selectExpr(key, f"if(length > 0, {normalized}, NULL) AS entries")
    )
    return texts.join(tfidf, key, "left").withColumns(
        columns(entries="coalesce(entries, array())")
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert ``entries`` to a sparse vector. A JSON round trip is the only way to do so within the JVM."""
    vector_struct = named_struct(
        type="0", size=literal(size), indices="entries.feature", values="entries.weight"
    )
    return from_json(
        expr(f"to_json({named_struct(vector=vector_struct)})"),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def answer(messages: DataFrame, model: IntentModel, replies: DataFrame) -> DataFrame:
    """Classify each message and select a reply for its intent, or the goodbye message for a quit command.

    The reply is selected by hashing the message id, so it is deterministic across task retries.
    """
    reply_expr = (
        f"replies[int(pmod(xxhash64(message_id, {SEED}), array_size(replies)))]"
    )
    reply_lookup = lookup_table(replies.withColumnRenamed("intent", "predicted_intent"))
    return (
        model.classify(messages, "message_id", "body")
        .join(reply_lookup, "predicted_intent", "left")
        .withColumns(columns(is_quit=f"lower(body) <=> {literal(QUIT_WORD)}"))
        .selectExpr(
            "message_id",
            "session_id",
            "sent_at",
            "is_quit",
            "if(is_quit, NULL, predicted_intent) AS intent",
            f"if(is_quit, {literal(GOODBYE_MESSAGE)}, {reply_expr}) AS reply",
        )
    )


def with_turn_numbers(messages: DataFrame) -> DataFrame:
    """Number each session's messages chronologically; ``turn_no`` is null after the first quit command.

    Running totals are bucketed by minute, so that a very long session does not end up in one task.
    """
    with_totals = with_running_totals(
        messages,
        groups=["session_id"],
        buckets=[
            "(unix_date(date(sent_at)) * 24L + hour(sent_at)) * 60 + minute(sent_at)"
        ],
        order="sent_at, message_id",
        amounts={"turns": "1", "quits": "int(is_quit)"},
    )
    return with_totals.selectExpr(
        *messages.columns, "if(quits = int(is_quit), int(turns), NULL) AS turn_no"
    )


def build_transcript(numbered_messages: DataFrame) -> DataFrame:
    """Return each session's messages up to and including its first quit command."""
    return numbered_messages.filter("turn_no IS NOT NULL").select(
        "message_id", "session_id", "turn_no", "is_quit", "intent", "reply"
    )
