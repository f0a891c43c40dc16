"""Tests for the intent classifier against a reference solver, and for chat session replies."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from sillon.plans import chat, chat_sql
from tests.builders import make_rows, collect_rows, read_parquet_rows, write_tables
from tests.compare import assert_matches_sql, connect_duckdb
from tests.solvers import fit_multinomial_momentum, softmax


def test_classifier_matches_reference_solver(spark, medium_dir):
    predictions = collect_rows(
        chat.intent_classifier(spark, medium_dir), "utterance_id"
    )
    corpus = [row for row in predictions if row["intent"] is not None]
    tfidf = connect_duckdb(medium_dir).sql(chat_sql.TFIDF).fetchnumpy()
    terms, term_idx = np.unique(tfidf["term"], return_inverse=True)
    row_idx = np.searchsorted(
        [row["utterance_id"] for row in corpus], tfidf["utterance_id"]
    )
    features = np.zeros((len(corpus), len(terms)))
    features[row_idx, term_idx] = tfidf["weight"]
    intents, class_idx = np.unique(
        [row["intent"] for row in corpus], return_inverse=True
    )
    intercepts, coefficients = fit_multinomial_momentum(
        features, np.eye(len(intents))[class_idx]
    )

    assert (
        len(predictions)
        == len(read_parquet_rows(medium_dir, "utterances"))
        > len(corpus)
    )
    assert all(row["predicted_intent"] in intents for row in predictions)
    for row, reference_probs in zip(
        corpus, softmax(intercepts + features @ coefficients)
    ):
        expected_prob = reference_probs[
            np.searchsorted(intents, row["predicted_intent"])
        ]
        assert expected_prob == pytest.approx(reference_probs.max(), abs=0.005)
        assert row["probability"] == pytest.approx(expected_prob, abs=0.005)


@pytest.mark.parametrize(
    ("questions", "probability"),
    [
        ([("il pleut", "a"), ("il gèle", "a")], 1.0),
        ([("?", "a"), (None, "a"), ("y", "b")], 2 / 3),
    ],
    ids=["one intent", "no terms"],
)
def test_degenerate_corpus_predicts_majority_intent(
    spark, tmp_path, questions, probability
):
    # The questions are synthetic test data.
    rows = make_rows(
        "utterance_id", {}, [{"question": q, "intent": i} for q, i in questions]
    )
    for row in collect_rows(
        chat.intent_classifier(spark, write_tables(tmp_path, utterances=rows))
    ):
        assert row["predicted_intent"] == "a"
        assert row["probability"] == pytest.approx(probability, abs=0.005)


def test_chatbot_replies_until_quit_message(spark, awkward_dir):
    transcript = chat.chatbot_run(spark, awkward_dir)
    assert_matches_sql(
        transcript.drop("intent", "reply"), awkward_dir, chat_sql.CHAT_TURNS
    )

    replies = {
        row["intent"]: row["replies"]
        for row in read_parquet_rows(awkward_dir, "intent_replies")
    }
    bodies = {
        row["message_id"]: row["body"]
        for row in read_parquet_rows(awkward_dir, "chat_messages")
    }
    intents_by_body = defaultdict(set)
    reply_counts = Counter()
    for turn in collect_rows(transcript):
        if turn["is_quit"]:
            assert turn["intent"] is None and turn["reply"]
        else:
            assert turn["reply"] in replies.get(turn["intent"], [None])
            intents_by_body[(bodies[turn["message_id"]] or "").lower()].add(
                turn["intent"]
            )
            reply_counts[turn["reply"]] += 1
    assert all(
        len(intents) == 1 and None not in intents
        for intents in intents_by_body.values()
    )
    assert min(reply_counts[reply] for reply in replies["pluie"]) > 50
