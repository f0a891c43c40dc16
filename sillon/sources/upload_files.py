"""Read raw CSV uploads, each with its own header, into DataFrames of records."""

from dataclasses import dataclass
from posixpath import basename
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sillon.functions.sql import columns
from sillon.operators.joins import lookup_join
from sillon.runtime import materialize, precompute, spread
from sillon.sources.csv_records import (
    SplitCsvFiles,
    split_csv_contents,
    split_csv_files,
)
from sillon.sources.storage import exists
from sillon.sources.tables import read_table, table_path


@dataclass(frozen=True)
class UploadFiles:
    """The records of all uploaded files, with any error code in ``problem``. Record 0 is the header.

    ``unclosed_quote`` marks a record whose unterminated quote extends to the end of the file. A file
    flagged ``bad_encoding`` or ``empty_file`` has a single row with a null ``csv_line``.
    """

    records: DataFrame

    @property
    def uploads(self) -> DataFrame:
        """The files with a valid header record, in the ``uploads`` schema."""
        headers = self.records.filter("record_no = 0 AND problem IS NULL")
        return headers.selectExpr(
            "file_id AS upload_id",
            "file_name",
            "received_at",
            "csv_line AS header_line",
        )

    @property
    def lines(self) -> DataFrame:
        """The valid data records, in the ``upload_lines`` schema plus ``record_no``."""
        data_records = self.records.filter("record_no > 0 AND problem IS NULL")
        return data_records.selectExpr(
            "line_id", "file_id AS upload_id", "csv_line", "record_no"
        )

    @property
    def set_aside(self) -> DataFrame:
        """The rejected files and records, with their error codes."""
        rejected_records = self.records.filter("problem IS NOT NULL")
        return rejected_records.select(
            "file_id", "file_name", "record_no", "problem", "csv_line"
        )


def read_upload_files(spark: SparkSession, folder: str) -> UploadFiles:
    """Read the ``upload_files`` table in ``folder`` and split each file into records.

    If the table does not exist, read the raw files in ``folder`` and assign IDs in name order.
    """
    has_table = exists(spark, table_path(folder, "upload_files"))
    files, split_result = (
        _read_from_table(spark, folder)
        if has_table
        else _read_from_folder(spark, folder)
    )
    files = precompute(files)
    records = lookup_join(split_result.records, files, "file")
    records = records.withColumns(
        columns(problem="if(unclosed, 'unclosed_quote', NULL)")
    )
    invalid_files = (
        files.join(split_result.files, "file", "left")
        .filter("NOT (is_utf8 AND has_records) <=> true")
        .withColumns(
            columns(
                record_no="0L", problem="if(NOT is_utf8, 'bad_encoding', 'empty_file')"
            )
        )
    )
    all_records = records.unionByName(invalid_files, allowMissingColumns=True)
    return UploadFiles(
        materialize(
            all_records.select(
                "file_id",
                "record_no",
                "file_name",
                "csv_line",
                "problem",
                "line_id",
                "received_at",
            )
        )
    )


def _read_from_table(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, SplitCsvFiles]:
    files_df = read_table(spark, folder, "upload_files").selectExpr(
        "file_id AS file", "*"
    )
    return files_df.drop("content"), split_csv_contents(
        spread(files_df.select("file", "content"))
    )


def _read_from_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, SplitCsvFiles]:
    files_df = spark.read.load(folder, "binaryFile")
    # The scan skips empty files. inputFiles() includes them, but formats local URIs differently.
    uris = sorted(uri.replace("file:///", "file:/", 1) for uri in files_df.inputFiles())
    listing = {
        "file": uris,
        "file_id": range(1, len(uris) + 1),
        "file_name": [unquote(basename(uri)) for uri in uris],
    }
    listing_df = spark.createDataFrame(
        pa.table(listing), "file STRING, file_id BIGINT, file_name STRING"
    )
    timestamps_df = files_df.selectExpr(
        "_metadata.file_path AS file",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
    )
    return listing_df.join(timestamps_df, "file", "left"), split_csv_files(
        spark, folder
    )
