"""Report files are written without a shuffle and read back in parallel."""

from sillon.runtime import num_compute_partitions
from sillon.sources.report_pages import publish_reports, read_published_reports


def test_pages_are_written_without_a_shuffle_and_read_in_parallel(
    spark, tmp_path, monkeypatch
):
    pages_df = spark.range(400).selectExpr(
        "id AS request_id", "concat('<p>é', id, '</p>') AS html"
    )
    output_dir = str(tmp_path / "été 2024")
    with monkeypatch.context() as patch:
        patch.setattr(type(pages_df), "repartition", None)
        publish_reports(pages_df, output_dir, dealt=True)

    reports_df = read_published_reports(
        spark.range(1000).selectExpr("id % 500 AS request_id"), output_dir
    )
    rows = reports_df.selectExpr(
        "request_id", "html", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(i, f"<p>é{i}</p>") for i in range(400)]
    assert len({row.task for row in rows}) >= min(num_compute_partitions(spark), 4)
