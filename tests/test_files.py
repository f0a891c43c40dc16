"""Tests for writing job outputs and reading them back."""

import csv
from html.parser import HTMLParser
from types import SimpleNamespace

import pytest

from sillon import cli, runtime
from sillon.operators.forms import AUDIT_FIELDS
from sillon.plans import audit, exploration, predictions
from sillon.sources import csv_files, storage
from sillon.sources.csv_files import read_csv, read_optional_csv, write_csv
from sillon.sources.prediction_log import PredictionLog
from sillon.sources.tables import read_harvests
from tests.builders import (
    read_csv_rows,
    make_harvests,
    make_requests,
    collect_rows,
    read_parquet_rows,
    write_tables,
)

CSV_EDGE_CASE_TEXTS = [" a ", 'x"y', '"', "a,b", "l1\nl2", "l1\r\nl2", "cr\r"]
CSV_EDGE_CASE_TEXTS += ["\\", '\\"', "#", "null", "\0", "é😀", "\ufeffb", "\t"]


@pytest.mark.parametrize(
    "one_task_bytes", [csv_files.ONE_TASK_BYTES, 0], ids=["read whole", "cut up"]
)
def test_csv_round_trip_preserves_values(spark, tmp_path, monkeypatch, one_task_bytes):
    monkeypatch.setattr(csv_files, "ONE_TASK_BYTES", one_task_bytes)
    numeric_values = {
        "altitude_m": 0.1 + 0.2,
        "superficie_ha": 5e-324,
        "pluviometrie_mm": None,
    }
    rows = make_harvests(
        [{**numeric_values, "province": text} for text in CSV_EDGE_CASE_TEXTS],
        first=2**62 + 1,
    )
    harvests_df = read_harvests(spark, write_tables(tmp_path, harvests=rows))
    for columns in (
        harvests_df.columns,
        ["province", *harvests_df.drop("province").columns][::-1],
    ):
        write_csv(harvests_df.select(*columns).repartition(3), str(tmp_path), "export")
        assert (
            collect_rows(
                exploration.import_harvests(spark, f"{tmp_path}/export"), "row_id"
            )
            == rows
        )
        assert sorted(
            row["province"] for row in read_csv_rows(tmp_path / "export")
        ) == sorted(CSV_EDGE_CASE_TEXTS)


def test_spreadsheet_csv_is_read_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffname,unused,n\r\nblé,x,1.0\r\n,x,\r\nriz,x,NaN\r\n".encode()
    )
    assert collect_rows(read_csv(spark, str(tmp_path), "n INT, name STRING")) == [
        {"n": 1, "name": "blé"},
        {"n": None, "name": None},
        {"n": None, "name": "riz"},
    ]
    with pytest.raises(ValueError, match="lack the column.*rain"):
        read_csv(spark, str(tmp_path), "name STRING, rain DOUBLE")


def test_reads_csv_files_with_different_column_orders(spark, tmp_path):
    files = {
        "a.csv": "n,name\n1,un\n",
        "b 2.csv": 'NAME,x,n\n"de\nux",,2\n',
        "c.csv": "n,name\n3,trois",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    df = read_csv(spark, str(tmp_path), "id BIGINT, n INT, name STRING", "id")
    assert sorted(df.collect()) == [(1, 1, "un"), (2, 2, "de\nux"), (3, 3, "trois")]
    (tmp_path / "d.csv").write_text("n\n4\n")
    with pytest.raises(ValueError, match="d.csv lack the column.*name"):
        read_csv(spark, str(tmp_path), "n INT, name STRING")


@pytest.mark.parametrize("line_breaks", [True, False])
def test_rows_without_ids_are_numbered_in_file_order(spark, tmp_path, line_breaks):
    for name, values in {"a.csv": range(1, 10), "b.csv": range(10, 300)}.items():
        (tmp_path / name).write_text("\n".join(["N", *map(str, values)]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    rows = collect_rows(
        read_csv(session, str(tmp_path), "id BIGINT, n INT", "id", line_breaks), "id"
    )
    assert rows == [{"id": number, "n": number} for number in range(1, 300)]


@pytest.mark.parametrize("cell", ["1.5", "douze"])
def test_read_csv_raises_on_lossy_or_invalid_cast(spark, tmp_path, cell):
    (tmp_path / "a.csv").write_text(f"n\n{cell}\n")
    with pytest.raises(Exception, match=f"n is not of type int: {cell}"):
        read_csv(spark, str(tmp_path), "n INT").collect()


def test_rerun_replaces_export_without_deleting_files(spark, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for crops in ([], ["Maïs", "Riz"]):
        returned_rows = collect_rows(
            exploration.slice_export(spark, awkward_dir, str(tmp_path), [], crops)
        )
        written_rows = read_csv_rows(tmp_path / "selected_harvests")
        assert sorted(
            (int(row["row_id"]), row["culture"]) for row in written_rows
        ) == sorted((row["row_id"], row["culture"]) for row in returned_rows)
    assert {row["culture"] for row in written_rows} == {"Mais", "Riz"}
    assert (tmp_path / "notes.txt").exists()
    (backup_dir,) = tmp_path.glob("_replaced/*/selected_harvests")
    assert len(read_csv_rows(backup_dir)) > len(written_rows)


def test_failed_rerun_preserves_previous_report(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path), "report")
    with pytest.raises(Exception, match="broken"):
        write_csv(
            spark.range(3).selectExpr("string(raise_error('broken')) AS id"),
            str(tmp_path),
            "report",
        )
    assert len(read_csv_rows(tmp_path / "report")) == 3


def test_report_stays_readable_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    def read_report():
        return read_optional_csv(spark, f"{tmp_path}/report", "id BIGINT")

    def fail_on_staged_move(spark, source, target, original_move=storage._move):
        if "_staged" in source:
            raise OSError("simulated crash")
        original_move(spark, source, target)

    write_csv(spark.range(3), str(tmp_path), "report")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(storage, "_move", fail_on_staged_move)
        write_csv(spark.range(4), str(tmp_path), "report")
    assert read_report().count() == 3
    write_csv(spark.range(5), str(tmp_path), "report")
    assert read_report().count() == 5


def test_prediction_log_is_append_only_and_idempotent(spark, small_dir, tmp_path):
    existing_rows = collect_rows(PredictionLog(spark, small_dir).records(), "log_id")
    new_rows = collect_rows(
        audit.predict_and_log(spark, small_dir, str(tmp_path)), "request_id"
    )
    assert (
        collect_rows(
            audit.predict_and_log(spark, small_dir, str(tmp_path)), "request_id"
        )
        == new_rows
    )

    log = collect_rows(PredictionLog(spark, str(tmp_path)).records(), "log_id")
    assert log[: len(existing_rows)] == existing_rows
    assert [row["request_id"] for row in log[len(existing_rows) :]] == [
        row["request_id"] for row in new_rows
    ]
    assert len({row["log_id"] for row in log}) == len(log)


class PageParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tags, self.texts = [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, attrs))

    def handle_data(self, data):
        self.texts.append(data)


def test_reports_render_record_and_prevent_html_injection(spark, small_dir, tmp_path):
    # Synthetic crop name containing an HTML injection payload.
    malicious_crop = "</td><script x='1'>&\"@auc@"
    plots = [
        {"culture": crop, "utilisation_engrais": 0}
        for crop in ("inconnue", malicious_crop)
    ]
    data_dir = write_tables(
        tmp_path,
        small_dir,
        harvests=read_parquet_rows(small_dir, "harvests"),
        plot_requests=make_requests(plots),
    )
    baseline_report, report = collect_rows(
        predictions.row_reports(spark, data_dir, data_dir), "request_id"
    )
    page = PageParser(report["html"])

    assert page.tags == PageParser(baseline_report["html"]).tags
    assert page.tags.count(("tr", [])) == 4 + 1 + report["n_advice"] + len(AUDIT_FIELDS)
    expected_texts = [
        "2025-03-30 02:30:00",
        report["prediction"],
        f"{report['probabilite_bonne'] * 100:.1f}%",
        f"{report['auc']:.3f}",
        "Arbre de decision",
        "Regression logistique",
        f"Chiffrer un apport d'engrais pour {malicious_crop}.",
        malicious_crop,
    ]
    assert sorted(expected_texts, key=page.texts.index) == expected_texts
    assert report in read_parquet_rows(data_dir, "reports")


def test_each_report_is_one_file_that_can_be_fetched_by_id(
    spark, awkward_dir, tmp_path
):
    expected = collect_rows(predictions.row_reports(spark, awkward_dir), "request_id")
    (tmp_path / "report_pages").mkdir()
    (tmp_path / "report_pages/earlier.html").touch()
    actual = collect_rows(
        predictions.report_files(spark, awkward_dir, str(tmp_path)), "request_id"
    )
    files = {
        path.name: path.read_bytes() for path in tmp_path.glob("report_pages/**/*.html")
    }
    assert files == {
        f"rapport_prediction_agricole_{r['request_id']}.html": r["html"].encode()
        for r in expected
    }
    for row, report in zip(actual, expected, strict=True):
        assert (row["prediction"], row["html"]) == (
            report["prediction"],
            report["html"],
        )
        assert row["n_bytes"] == len(files[row["file_name"]])
    fetched_df = predictions.fetch_reports(
        spark, str(tmp_path), [actual[0]["request_id"]] * 2 + [-77]
    )
    assert collect_rows(fetched_df) == actual[:1]


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    options = f"--output-dir {tmp_path} --provinces --crops Riz --years 2019 2019"
    cli.main(
        [
            "slice_export",
            small_dir,
            "--save",
            f"{tmp_path}/result.parquet",
            *options.split(),
        ]
    )
    saved_rows = read_parquet_rows(tmp_path, "result")
    assert {(row["culture"], row["annee"]) for row in saved_rows} == {("Riz", 2019)}
    assert len(read_csv_rows(tmp_path / "selected_harvests")) == len(saved_rows)


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_shared_path(
        spark, "anything"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_large_export_is_split_into_files_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 40)
    csv_files.write_csv(spark.range(100, numPartitions=1), str(tmp_path), "ids")
    assert len(list(tmp_path.glob("ids/*.csv"))) == 3
    df = csv_files.read_csv(
        spark, f"{tmp_path}/ids", "id BIGINT, place BIGINT", number_as="place"
    )
    assert sorted(df.collect()) == [(number, number + 1) for number in range(100)]
