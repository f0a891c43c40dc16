"""Text processing jobs for the help chat."""

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.cleaning import fix_mojibake
from sillon.operators import intents
from sillon.operators.tfidf import fit_vocabulary, compute_tfidf
from sillon.runtime import materialize
from sillon.sources.tables import read_messages, read_table, read_utterances


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace known mojibake in the chat messages with plain ASCII."""
    repaired_df = read_messages(spark, data_dir).selectExpr(
        "*", f"{fix_mojibake('body')} AS repaired"
    )
    return repaired_df.selectExpr(
        "message_id", "repaired", "NOT repaired <=> body AS changed"
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for the labelled questions."""
    corpus = intents.labelled_questions(read_utterances(spark, data_dir))
    tfidf_df = compute_tfidf(
        corpus, "utterance_id", "question", fit_vocabulary(corpus, "question")
    )
    return tfidf_df.select(
        "utterance_id", "term", "term_count", "doc_count", "idf", "weight"
    )


def tfidf_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for chat messages using the vocabulary fitted on the labelled questions."""
    corpus = intents.labelled_questions(read_utterances(spark, data_dir))
    vocabulary = fit_vocabulary(corpus, "question")
    tfidf_df = compute_tfidf(
        read_messages(spark, data_dir), "message_id", "body", vocabulary
    )
    return tfidf_df.select("message_id", "term", "term_count", "weight")


def intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intent classifier on the labelled questions and classify every question."""
    utterances = read_utterances(spark, data_dir)
    model = intents.fit_intents(utterances)
    return model.classify(utterances, "utterance_id", "question").drop("question")


def chatbot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intent classifier and generate replies for each session up to its first quit message."""
    model = intents.fit_intents(read_utterances(spark, data_dir))
    replies = read_table(spark, data_dir, "intent_replies")
    answered_df = materialize(
        intents.answer(read_messages(spark, data_dir), model, replies)
    )
    return intents.build_transcript(intents.with_turn_numbers(answered_df))
