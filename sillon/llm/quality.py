"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The normalised
difference between a text's two compressed sizes indicates which class it resembles. A logistic
regression fitted on held-out labelled texts converts this to a probability. Highly repetitive text
barely uses either dictionary, so a second feature measures how much better a text compresses than
typical good text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    length,
    lit,
    median,
    substring,
    when,
    xxhash64,
    zip_with,
)

from sillon.llm.expressions import bind_once, text_bytes, use_small_batches
from sillon.operators.ordering import first_rows
from sillon.runtime import coalesce_small_partitions, materialize

COMPRESSION_LEVEL = 3
# Dictionaries are trained on fixed-size chunks of text. They consist of short segments, so that
# even a small sample contributes content from each of its text types and languages.
PIECE_BYTES = 1024
SNIPPET_BYTES = 64
# Compress in small frames. On longer inputs, zstandard adapts to the text and the dictionary has less effect.
FRAME_BYTES = 512


@dataclass(frozen=True)
class QualitySettings:
    """Training parameters and sample size limits.

    Up to ``sample_rows`` labelled documents per class are sampled by id hash. Every second one is used
    to train the class's dictionary, up to ``sample_bytes``; the rest are held out to calibrate the score.
    """

    sample_rows: int = 5000
    sample_bytes: int = 4 << 20
    dictionary_bytes: int = 32 << 10
    penalty: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: both dictionaries, the median compression ratio of good text, and the regression coefficients."""

    bad: bytes
    good: bytes
    usual_ratio: float = 1.0
    slopes: Sequence[float] = (0.0, 0.0)
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column: the probability that the whole text is good.

        Null text is scored as empty text, which favours neither dictionary.
        """
        use_small_batches(docs.sparkSession)
        return docs.withColumn("score", self._probability())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep rows scoring at least ``threshold``, preserving all columns regardless of their names."""
        use_small_batches(docs.sparkSession)
        return docs.filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        features = _features(
            _compression_features(self.bad, self.good), self.usual_ratio
        )
        terms = zip_with(
            features, lit(list(self.slopes)), lambda x, coefficient: x * coefficient
        )
        return 1 / (
            1
            + exp(-aggregate(terms, lit(self.intercept), lambda acc, term: acc + term))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on documents whose ``quality`` in ``labels`` is 0 or 1. Conflicts resolve to the lower label.

    If the calibration set does not contain both classes, the model scores every text as 0.5.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, settings))
    excerpts = (
        sample.filter("excerpt IS NOT NULL")
        .select("rank_no", "quality", "excerpt")
        .collect()
    )
    bad_dict, good_dict = (
        _train_dictionary(
            [bytes(row.excerpt) for row in sorted(excerpts) if row.quality == quality],
            settings,
        )
        for quality in (0, 1)
    )
    calibration = sample.filter("excerpt IS NULL").select(
        _compression_features(bad_dict, good_dict).alias("evidence"),
        "quality",
        "weight",
    )
    calibration = materialize(
        coalesce_small_partitions(calibration, 2 * settings.sample_rows, 100_000)
    )
    median_ratios = dict(
        calibration.groupBy("quality").agg(median("evidence.ratio")).collect()
    )
    if len(median_ratios) < 2:
        return QualityModel(bad_dict, good_dict)
    examples = calibration.withColumn(
        "features", array_to_vector(_features(col("evidence"), median_ratios[1]))
    )
    lr_model = LogisticRegression(
        labelCol="quality", weightCol="weight", regParam=settings.penalty
    ).fit(examples)
    return QualityModel(
        bad_dict,
        good_dict,
        median_ratios[1],
        tuple(map(float, lr_model.coefficients)),
        lr_model.intercept,
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return a stratified sample with each text's sampling ``weight`` and, for dictionary training texts, an ``excerpt``."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(matched_labels.groupBy("quality").count().collect())
    weights = [
        max(class_sizes.get(quality, 0) / settings.sample_rows, 1.0)
        for quality in (0, 1)
    ]
    weight = lit(weights)[col("quality").cast("int")]
    # Prefilter to the ids with the lowest hashes, so only about twice the sample size needs ranking.
    candidates = matched_labels.filter(
        (xxhash64("doc_id") / 2.0**64 + 0.5) * weight <= 2
    )
    sampled_ids = first_rows(
        candidates, ["quality"], "xxhash64(doc_id)", settings.sample_rows
    ).drop("rank_no")
    # At most sample_rows ids per class are broadcast. Rank again to limit the row count if ids are duplicated.
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    ranked = first_rows(
        texts, ["quality"], "xxhash64(doc_id), text", settings.sample_rows
    )

    is_training = col("rank_no") % 2 == 1
    size = when(is_training, length("text")).otherwise(0)
    remaining_bytes = (
        settings.sample_bytes
        - F.sum(size).over(Window.partitionBy("quality").orderBy("rank_no"))
        + size
    )
    excerpt = when(
        is_training & (remaining_bytes > 0),
        substring("text", 1, remaining_bytes.cast("int")),
    )
    return ranked.withColumns({"excerpt": excerpt, "weight": weight})


def _train_dictionary(texts: Sequence[bytes], settings: QualitySettings) -> bytes:
    chunks = [
        text[start : start + PIECE_BYTES]
        for text in texts
        for start in range(0, len(text), PIECE_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, chunks, SNIPPET_BYTES, 6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # There is too little training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)


def _features(compression_stats: Column, median_ratio: float) -> Column:
    return bind_once(
        compression_stats,
        lambda stats: array(
            stats.difference, greatest(median_ratio - stats.ratio, lit(0.0))
        ),
    )


def _compression_features(bad_dict: bytes, good_dict: bytes) -> Column:
    """Compute the normalised ``difference`` in compressed size and the compression ``ratio`` under the good dictionary."""

    @arrow_udf("difference DOUBLE, ratio DOUBLE")
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_content_size=False,
                write_dict_id=False,
            )
            for dict_data in (bad_dict, good_dict)
        ]
        result_type = pa.struct({"difference": pa.float64(), "ratio": pa.float64()})
        overhead = len(compressors[0].compress(b""))

        def compute_stats(text: bytes) -> tuple[float, float]:
            frames = [
                text[start : start + FRAME_BYTES]
                for start in range(0, len(text), FRAME_BYTES)
            ]
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, frames)))
                for compressor in compressors
            )
            # Smooth the denominator by one frame so that a few bytes cannot dominate a short text's score.
            difference = (bad_size - good_size) / (bad_size + good_size + FRAME_BYTES)
            return difference, len(compressors[1].compress(text)) / (
                len(text) + overhead
            )

        for texts in batches:
            yield pa.array([compute_stats(text.as_py()) for text in texts], result_type)

    return compress(text_bytes())
