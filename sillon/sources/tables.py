"""Schemas and batch and streaming readers for the input tables.

Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from sillon.runtime import spread
from sillon.sources.storage import find_published_path

PLOT_SCHEMA = """saison STRING, province STRING, culture STRING, annee INT, altitude_m DOUBLE,
    pluviometrie_mm DOUBLE, temperature_moy_c DOUBLE, superficie_ha DOUBLE, nb_menages INT,
    utilisation_engrais INT, acces_irrigation INT"""

SCHEMAS = {
    "harvests": """row_id BIGINT, annee INT, saison STRING, province STRING, culture STRING,
        altitude_m DOUBLE, pluviometrie_mm DOUBLE, temperature_moy_c DOUBLE, superficie_ha DOUBLE,
        utilisation_engrais INT, acces_irrigation INT, nb_menages INT, rendement_t_ha DOUBLE,
        production_totale_t DOUBLE, bonne_recolte INT""",
    "plot_requests": f"""request_id BIGINT, submitted_at TIMESTAMP_NTZ, model_key STRING,
        seuil DOUBLE, {PLOT_SCHEMA}, rain_delta DOUBLE, temp_delta DOUBLE, sim_engrais INT,
        sim_irrigation INT""",
    "uploads": "upload_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, header_line STRING",
    "upload_lines": "line_id BIGINT, upload_id BIGINT, csv_line STRING",
    "upload_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content BINARY",
    "scenarios": """scenario_id BIGINT, scenario STRING, province STRING, culture STRING,
        altitude_m DOUBLE, pluviometrie_mm DOUBLE, temperature_moy_c DOUBLE,
        utilisation_engrais INT, acces_irrigation INT""",
    "data_filters": """filter_id BIGINT, provinces ARRAY<STRING>, cultures ARRAY<STRING>,
        year_from INT, year_to INT""",
    "prediction_log": f"""log_id BIGINT, saved_at TIMESTAMP_NTZ, modele STRING, seuil DOUBLE,
        prediction STRING, niveau_risque STRING, probabilite_bonne DOUBLE,
        probabilite_modele_brut DOUBLE, probabilite_historique_csv DOUBLE,
        source_conformite STRING, conformite_csv STRING, consensus DOUBLE, {PLOT_SCHEMA}""",
    "model_inputs": """colonne STRING, kind STRING, categories ARRAY<STRING>, default_value STRING,
        fill_value STRING, center DOUBLE, spread DOUBLE, coefficients ARRAY<DOUBLE>""",
    "model_nodes": """node_key STRING, model_key STRING, tree_no INT, node_path STRING,
        is_leaf BOOLEAN, colonne STRING, category STRING, threshold DOUBLE, p_good DOUBLE""",
    "utterances": "utterance_id BIGINT, question STRING, intent STRING",
    "chat_messages": "message_id BIGINT, session_id BIGINT, sent_at TIMESTAMP_NTZ, body STRING",
    "intent_replies": "intent STRING, replies ARRAY<STRING>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark sorts NaN above every number."""
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return nan_as_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    published_path = find_published_path(spark, path)
    return (
        nan_as_null(spark.read.schema(schema).parquet(published_path))
        if published_path
        else empty_table(spark, schema)
    )


def read_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observed plots, both labelled and unlabelled."""
    return read_table(spark, data_dir, "harvests")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plot requests, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "plot_requests").distinct()


def read_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled questions, partitioned across all cores since text is CPU-heavy for its size."""
    return spread(read_table(spark, data_dir, "utterances"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat messages, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "chat_messages").distinct()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. The path is a glob so that single-file tables also work."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_as_null(reader.parquet(table_path(data_dir, "{" + name + "}")))
