"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from sillon.plans import audit_sql, chat, chat_sql
from sillon.sources import prediction_log
from sillon.sources.tables import table_path
from sillon.streaming import monitors, scoring, streams_sql
from sillon.streaming.chat import stream_chat_replies
from sillon.streaming.sinks import UpsertTable
from tests.builders import (
    make_arrow_table,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, physical_plan


class FileStreamFeed:
    """A copy of a data directory in which one table's rows arrive in random order across three files."""

    def __init__(self, source_dir, table, folder):
        self.data_dir = f"{folder}/data"
        self.output_dir = f"{folder}/out"
        self._table = table
        shutil.copytree(
            source_dir, self.data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        Path(table_path(self.data_dir, table)).mkdir()
        self._rows = read_parquet_rows(source_dir, table)
        random.Random(5).shuffle(self._rows)

    def deliver(self, *parts):
        for part in parts:
            path = f"{table_path(self.data_dir, self._table)}/{part}.parquet"
            pq.write_table(make_arrow_table(self._table, self._rows[part::3]), path)

    def run(self, spark, job):
        return job(spark, self.data_dir, self.output_dir, files_per_batch=1)

    def run_and_crash(self, spark, job):
        """Run the job and fail after a micro-batch writes its output but before Spark commits it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise OSError("simulated crash")

            return original_foreach_batch(writer, process_and_fail)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                self.run(spark, job)


STREAM_CASES = {
    monitors.stream_quality_profile: ("harvests", streams_sql.QUALITY_PROFILE),
    monitors.stream_segment_profile: ("harvests", streams_sql.SEGMENT_MEANS),
    monitors.stream_log_daily: ("prediction_log", streams_sql.LOG_DAILY),
    scoring.stream_predict_and_log: ("plot_requests", audit_sql.AUDIT_RECORDS),
    scoring.stream_score_uploads: ("upload_lines", streams_sql.UPLOAD_METRICS),
}


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_stream_recovers_from_restart_and_batch_replay(
    spark, awkward_dir, tmp_path, job
):
    table, expected_sql = STREAM_CASES[job]
    feed = FileStreamFeed(awkward_dir, table, tmp_path)
    feed.deliver(0)
    assert_matches_sql(feed.run(spark, job), feed.data_dir, expected_sql)
    feed.deliver(1, 2)
    feed.run_and_crash(spark, job)
    assert_matches_sql(feed.run(spark, job), awkward_dir, expected_sql)


def test_requests_are_scored_once_across_restarts(spark, awkward_dir, tmp_path):
    feed = FileStreamFeed(awkward_dir, "plot_requests", tmp_path)
    assert feed.run(spark, scoring.stream_score_requests).isEmpty()
    for parts in ([0], [1, 2], []):
        feed.deliver(*parts)
        scores_df = feed.run(spark, scoring.stream_score_requests)
        assert_matches_sql(scores_df, feed.data_dir, streams_sql.REQUEST_SCORES)
    assert (
        "RocksDB"
        in Path(feed.output_dir, "checkpoints/request_scores/offsets/0").read_text()
    )


def test_late_messages_renumber_turns_and_restart_reuses_model(
    spark, awkward_dir, tmp_path
):
    feed = FileStreamFeed(awkward_dir, "chat_messages", tmp_path)
    feed.deliver(0)
    partial_df = feed.run(spark, stream_chat_replies)
    assert_matches_sql(
        partial_df.drop("intent", "reply"), feed.data_dir, chat_sql.CHAT_TURNS
    )

    write_tables(feed.data_dir, utterances=[])
    feed.deliver(1, 2)
    feed.run_and_crash(spark, stream_chat_replies)
    transcript = collect_rows(feed.run(spark, stream_chat_replies), "message_id")
    assert transcript == collect_rows(
        chat.chatbot_run(spark, awkward_dir), "message_id"
    )


def test_upsert_table_compacts_and_pushes_down_key_filters(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"])
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        table.write(
            spark.range(batch_id, batch_id + 3).selectExpr(
                "id AS key", f"{batch_id}L AS value"
            ),
            batch_id,
        )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
    assert dict(table.rows().collect()) == expected
    assert {Path(file).parent.name for file in table.rows().inputFiles()} == {
        "batch_id=3",
        "batch_id=5",
    }
    previous_df = table.rows_for(spark.range(5, 6).toDF("key"), batch_id=5)
    assert previous_df.collect() == [(5, 4)] and "EqualTo(key,5)" in physical_plan(
        previous_df
    )


def test_log_pushes_down_key_filters_and_continues_ids_across_markers(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(prediction_log, "IDS_PER_MARKER", 0)
    records_df = (
        prediction_log.PredictionLog(spark, small_dir).records().drop("request_id")
    )
    records_df = records_df.withColumnRenamed("log_id", "request_id")
    log = prediction_log.PredictionLog(spark, str(tmp_path))
    for part in range(3):
        log.append(log.unlogged(records_df.filter(f"request_id % 3 <= {part}")))
    assert sorted(row.log_id for row in log.records().collect()) == list(
        range(1, records_df.count() + 1)
    )
    assert "In(request_id, [" in physical_plan(log.unlogged(records_df.limit(2)))
