"""Streaming job that replies to incoming chat messages.

The transcript table is the only state. A late message renumbers subsequent turns and a late quit
retracts them. Handling this with per-session streaming state would require holding an entire
session in one task.
"""

from pyspark.sql import DataFrame, SparkSession

from sillon.operators import intents
from sillon.runtime import materialize, new_shared_path
from sillon.sources.intent_models import load_intent_model, save_intent_model
from sillon.sources.storage import exists
from sillon.sources.tables import read_table, read_utterances, stream_table, table_path
from sillon.streaming.sinks import UpsertTable, checkpoint_path, run_foreach_batch

TRANSCRIPT_TABLE = "transcript"

# Messages sent after their session closed are stored with a null turn_no, so they still count as processed.
TRANSCRIPT_SCHEMA = """message_id BIGINT, session_id BIGINT, sent_at TIMESTAMP_NTZ, is_quit BOOLEAN,
    intent STRING, reply STRING, turn_no INT"""


def stream_chat_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reply to new messages and upsert them into each session's transcript in event-time order."""
    output_dir = output_dir or new_shared_path(spark, "chat")
    table = UpsertTable(
        spark,
        table_path(output_dir, TRANSCRIPT_TABLE),
        TRANSCRIPT_SCHEMA,
        ["session_id", "message_id"],
    )
    model = _load_or_fit_model(spark, data_dir, output_dir)
    replies = read_table(spark, data_dir, "intent_replies")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.rows_for(batch_df, batch_id)
        new_df = batch_df.distinct().join(existing_df, "message_id", "left_anti")
        answered_df = intents.answer(new_df, model, replies).selectExpr(
            "*", "0 AS stored_turn"
        )
        messages = answered_df.unionByName(
            existing_df.withColumnRenamed("turn_no", "stored_turn")
        )
        changed_df = intents.with_turn_numbers(materialize(messages)).filter(
            "NOT turn_no <=> stored_turn"
        )
        table.write(changed_df.drop("stored_turn"), batch_id)

    stream = stream_table(spark, data_dir, "chat_messages", files_per_batch)
    run_foreach_batch(stream, process_batch, output_dir, TRANSCRIPT_TABLE)
    return intents.build_transcript(table.rows())


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> intents.IntentModel:
    """Load the saved model when resuming from a checkpoint; otherwise fit and save a new one."""
    if exists(spark, checkpoint_path(output_dir, TRANSCRIPT_TABLE)):
        return load_intent_model(spark, output_dir)
    model = intents.fit_intents(read_utterances(spark, data_dir))
    save_intent_model(spark, model, output_dir)
    return model
