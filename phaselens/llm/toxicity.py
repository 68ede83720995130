"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents, using text as its only input. All documents
are then scored in parallel, and the thresholds are calibrated on the full labelled set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    length,
    lit,
    max_by,
    struct,
)

from phaselens.llm.batches import BATCH_BYTES, map_batches, values
from phaselens.llm.corpus import (
    IDENTITY_COLUMNS,
    KEY_COLUMNS,
    to_keyed_documents,
    select_and_cast,
    spill_to_storage,
    drop_rejected,
)
from phaselens.llm.text_cnn import TextCnn, TrainingConfig
from phaselens.llm.words import concat_tokenized, tokenize_words
from phaselens.operators.joins import lookup_join

_SCORE_BINS = 100


@dataclass(frozen=True)
class ToxicityFilter:
    """Toxic document filter trained on `labels` (`doc_id`, `toxic`). The documents' `lang` column is optional.

    Training uses at most `sample_documents` texts totalling at most `sample_bytes`. A language uses `default_threshold`
    unless it has at least `min_examples` of each class. Labels other than 0 or 1, including null, are ignored, and a
    document with conflicting labels is treated as toxic.
    """

    sample_documents: int = 8_000
    sample_bytes: int = 32 << 20
    default_threshold: float = 0.3
    min_examples: int = 20
    training: TrainingConfig = TrainingConfig()

    def judge(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's `lang`, `score` (0 to 1), per-language `threshold` and `rejected` flag.

        Null and empty texts are scored as texts with no tokens, and a null language uses the default threshold.
        Duplicate rows get identical results. Nothing is rejected if there are no toxic examples.
        """
        scores = spill_to_storage(score(documents, self.train(documents, labels)))
        with_thresholds = lookup_join(
            scores, self.calibrate(scores, labels), ["lang"], "left"
        )
        threshold = coalesce("threshold", lit(self.default_threshold))
        return with_thresholds.select(
            *IDENTITY_COLUMNS,
            "lang",
            "score",
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("rejected"),
        )

    def drop_toxic(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Filter out the documents that `judge` rejects."""
        return drop_rejected(
            documents, self.judge(documents, labels).filter("rejected")
        )

    def train(self, documents: DataFrame, labels: DataFrame) -> TextCnn:
        """Fit the classifier on a deduplicated sample selected by text hash.

        If the sample exceeds `sample_bytes`, the longest texts are dropped so that a few outliers cannot use up the budget.
        """
        keyed_docs = to_keyed_documents(documents)
        labelled = keyed_docs.select(
            *IDENTITY_COLUMNS, length("content").alias("size")
        ).join(_clean_labels(labels), "doc_id")
        deduplicated = labelled.groupBy("text_key", "size").agg(
            F.min("id_key").alias("id_key"), F.max("toxic").alias("toxic")
        )
        sort_columns = ["text_key", "id_key"]
        candidates = (
            deduplicated.filter(col("size") <= self.sample_bytes)
            .orderBy(sort_columns)
            .limit(self.sample_documents)
        )
        cumulative_sizes = candidates.withColumn(
            "bytes", F.sum("size").over(Window.orderBy("size", *sort_columns))
        )
        sample_keys = cumulative_sizes.filter(col("bytes") <= self.sample_bytes).select(
            *KEY_COLUMNS, "toxic"
        )
        sample = (
            keyed_docs.join(broadcast(sample_keys), KEY_COLUMNS)
            .drop("doc_id")
            .distinct()
            .toArrow()
        )
        sample = sample.sort_by([(name, "ascending") for name in sort_columns])
        batch_indices = np.array_split(
            np.arange(len(sample)), 1 + sample.nbytes // BATCH_BYTES
        )
        tokenized = concat_tokenized(
            [
                tokenize_words(values(sample["content"].take(indices)))
                for indices in batch_indices
            ]
        )
        return TextCnn.fit(tokenized, np.asarray(sample["toxic"]), self.training)

    def calibrate(self, scores: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the F1-maximizing `threshold` per `lang` with enough labels. Ties go to the one nearest the default."""
        score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1))
        histogram = (
            scores.join(_clean_labels(labels), "doc_id")
            .groupBy("lang", score_bin.alias("bin"))
            .agg(count("*").alias("n"), F.sum("toxic").alias("toxic"))
        )
        lang_window = Window.partitionBy("lang")
        desc_window = lang_window.orderBy(desc("bin"))
        # All thresholds between a bin and the next lower non-empty bin classify the labelled documents identically.
        lower_bound = (lead("bin", 1, 0).over(desc_window) + 1) / _SCORE_BINS
        threshold = least(
            greatest(lit(self.default_threshold), lower_bound), col("bin") / _SCORE_BINS
        )
        n_toxic = F.sum("toxic").over(lang_window)
        candidates = histogram.select(
            "lang",
            threshold.alias("threshold"),
            (
                2
                * F.sum("toxic").over(desc_window)
                / (F.sum("n").over(desc_window) + n_toxic)
            ).alias("f1"),
            least(n_toxic, F.sum("n").over(lang_window) - n_toxic).alias("examples"),
        ).filter(col("examples") >= self.min_examples)
        ranking_key = struct(
            "f1", -F.abs(col("threshold") - self.default_threshold), "threshold"
        )
        return candidates.groupBy("lang").agg(
            max_by("threshold", ranking_key).alias("threshold")
        )


def score(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return each document's `lang` and its `score` from a trained classifier, without a shuffle."""
    passthrough_columns = [*IDENTITY_COLUMNS, "lang"]

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(passthrough_columns).columns,
            model.scores(tokenize_words(values(batch["content"]))),
        ]

    return map_batches(
        to_keyed_documents(documents, "lang"),
        score_batch,
        "score double",
        passthrough_columns,
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = select_and_cast(labels, doc_id="bigint", toxic="int").filter(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
