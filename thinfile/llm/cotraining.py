"""Score document quality by co-training (Blum and Mitchell, 1998).

Two naive Bayes classifiers use disjoint feature sets, or views. The text view uses the words. The page view uses only
page metadata: origin, size, layout and character class ratios. Both are first trained on the labelled documents. In
each round, each view pseudo-labels its high-confidence unlabelled documents for the other, and both are refitted from
scratch. A held-out set of labelled documents is used to calibrate the views and weight them in the final score.

There is no sampling: each round is one pass over the stored features of all documents and returns model-sized counts.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    get_list_offsets,
    segment_sums,
    sliced_udf,
    slices,
)
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.llm.words import GOLDEN, mix64, dictionary_encode_words
from thinfile.operators.frames import broadcast_if_small

VIEWS = ("text", "page")

# Number of feature hashing buckets per view.
HASH_BUCKETS = 2**16

# One in this many labelled documents is held out from training for calibration.
CALIBRATION_MODULUS = 4

# Byte classes whose ratios are page view features: uppercase letters, digits, whitespace, symbols and non-ASCII bytes.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\n\x0b\x0c\r",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
    bytes(range(128, 256)),
)

_UNLABELLED = -1


@dataclass(frozen=True)
class CoTrainingConfig:
    """The number of co-training rounds and the confidence threshold for pseudo-labels."""

    rounds: int = 3
    confidence: float = 0.98


@dataclass(frozen=True)
class Classifiers:
    """The weights of both views, and the logistic weights that convert their margins to log odds of good quality."""

    evidence: (
        np.ndarray
    )  # per view and bucket: log ratio of its frequency in good versus bad documents
    calibration: np.ndarray  # per view: slope and intercept
    combination: np.ndarray  # a weight for each calibrated view, and an intercept

    def view_odds(self, margins: np.ndarray) -> np.ndarray:
        """Return each document's calibrated log odds under each view."""
        return margins * self.calibration[:, 0] + self.calibration[:, 1]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_score`, `page_score`, `quality_score` and `kept` for each input row.

    The scores are the probability of good quality under each view and under both combined. `kept` is true when
    `quality_score` is at least 0.5. `labels` has `doc_id` and `label` (1 for good, 0 for bad). `metadata` lists the
    columns of `docs` that describe a page, such as its source and language.

    Null text is treated as empty, and null metadata as its own category. Documents with a null id, or with missing,
    null or conflicting labels, are unlabelled. Duplicate rows are counted each time they occur. Unless both classes
    have training examples, every document scores 0.5. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")))
    )
    valid_labels = valid_labels.toDF("doc_id", "label").filter(
        F.col("label").isin(0, 1)
    )
    with ScratchDir(docs.sparkSession) as scratch:
        features = _build_features(docs, metadata).join(
            broadcast_if_small(valid_labels), "doc_id", "left"
        )
        label = F.coalesce(F.col("label").cast("int"), F.lit(_UNLABELLED))
        is_held_out = (label != _UNLABELLED) & (
            F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_MODULUS)) == 0
        )
        features = scratch.keep(
            features.withColumns({"label": label, "calibrates": is_held_out})
        )
        held_out = scratch.keep(features.filter("calibrates"))

        classifiers = None
        for _ in range(training.rounds + 1):
            classifiers = _calibrate(
                held_out,
                _fit_views(
                    features.filter("NOT calibrates"), classifiers, training.confidence
                ),
            )
        scores = features.mapInArrow(
            partial(_score, classifiers),
            "doc_id long, text_score double, page_score double, quality_score double",
        )
        return materialize(scores.withColumn("kept", F.col("quality_score") >= 0.5))


def _build_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return `doc_id` and each view's feature buckets: `text` as packed uint16 values and `page` as an array."""

    def hash_column(name: str) -> Column:
        return F.pmod(F.hash(F.lit(name), name), F.lit(HASH_BUCKETS))

    extract_udf = sliced_udf(_extract_features, "text binary, page array<int>")
    features = docs.select(
        F.col("doc_id").cast("long"),
        F.array(*map(hash_column, metadata)).cast("array<int>").alias("stated"),
        extract_udf(F.col("text").cast("string")).alias("found"),
    )
    return features.select(
        "doc_id", "found.text", F.concat("stated", "found.page").alias("page")
    )


def _extract_features(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    return to_struct_array(text=_text_features(texts), page=_page_features(texts))


def _text_features(texts: pa.Array) -> pa.Array:
    """Hash each word to a bucket. Words that repeat the previous word all map to the reserved bucket 0."""
    words = dictionary_encode_words(texts)
    buckets = (words.hashes() % np.uint64(HASH_BUCKETS - 1) + np.uint64(1)).astype(
        np.uint16
    )
    is_repeat = np.append(words.codes == np.roll(words.codes, 1), False)
    is_repeat[words.bounds] = False
    buckets[is_repeat[:-1]] = 0
    return pa.array(
        [
            doc_buckets.tobytes()
            for doc_buckets in np.split(buckets, words.bounds[1:-1])
        ],
        pa.binary(),
    )


def _page_features(texts: pa.Array) -> pa.Array:
    """Bin each page statistic and hash the bin to a bucket."""
    stats = []
    for page in texts.cast(pa.binary()).to_pylist():
        size, num_lines = max(len(page), 1), page.count(b"\n") + 1
        class_ratios = [
            (len(page) - len(page.translate(None, byte_class))) / size
            for byte_class in _BYTE_CLASSES
        ]
        stats.append(
            [
                size,
                num_lines,
                size / num_lines,
                len(zlib.compress(page, 1)) / size,
                *class_ratios,
            ]
        )
    stats = np.array(stats)
    bins = np.hstack([np.log2(1 + stats[:, :3]), 12 * np.sqrt(stats[:, 3:])]).astype(
        np.uint64
    )
    buckets = mix64(
        bins + GOLDEN * np.arange(1, bins.shape[1] + 1, dtype=np.uint64)
    ) % np.uint64(HASH_BUCKETS)
    return to_list_array(
        buckets.astype(np.int32).ravel(), np.arange(len(texts) + 1) * bins.shape[1]
    )


def _unpack_features(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield slices of feature rows, each with the flat buckets and document offsets of both views."""
    for batch in batches:
        for row_slice in slices(batch["text"], SLICE_BYTES):
            text = batch["text"][row_slice]
            page = batch["page"][row_slice]
            lengths = pc.binary_length(text).to_numpy() // 2
            text_view = np.frombuffer(
                b"".join(text.to_pylist()), np.uint16
            ), lengths_to_offsets(lengths)
            yield batch[row_slice], [
                text_view,
                (page.flatten().to_numpy(), get_list_offsets(page)),
            ]


def _compute_margins(
    log_ratios: np.ndarray, views: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each document's mean feature log ratio per view. Unlike the sum, the mean does not grow with length."""
    return np.column_stack(
        [
            segment_sums(weights.take(buckets), offsets, float)
            / np.maximum(np.diff(offsets), 1)
            for weights, (buckets, offsets) in zip(log_ratios, views, strict=True)
        ]
    )


def exchange_labels(
    labels: np.ndarray, log_odds: np.ndarray, confidence: float
) -> np.ndarray:
    """Return each view's training labels: the given label if there is one, otherwise the other view's pseudo-label.

    A pseudo-label is used only if it meets `confidence` and the receiving view does not predict the opposite class at
    least as confidently.
    """
    other_log_odds = log_odds[:, ::-1]
    is_confident = (np.abs(other_log_odds) >= np.log(confidence / (1 - confidence))) & (
        other_log_odds * (other_log_odds + log_odds) > 0
    )
    return np.where(
        labels[:, None] != _UNLABELLED,
        labels[:, None],
        np.where(is_confident, other_log_odds > 0, _UNLABELLED),
    )


def _count(
    teachers: Classifiers | None, confidence: float, batches: Batches
) -> Batches:
    counts = np.zeros(
        (len(VIEWS), 3 * HASH_BUCKETS), np.int64
    )  # one block of buckets each for unlabelled, bad and good
    for batch, views in _unpack_features(batches):
        log_odds = (
            teachers.view_odds(_compute_margins(teachers.evidence, views))
            if teachers
            else np.zeros((len(batch), len(VIEWS)))
        )
        training_labels = exchange_labels(
            batch["label"].to_numpy(), log_odds, confidence
        )
        for view_counts, labels, (buckets, offsets) in zip(
            counts, training_labels.T, views, strict=True
        ):
            view_counts += np.bincount(
                np.repeat((labels + 1) * HASH_BUCKETS, np.diff(offsets)) + buckets,
                minlength=len(view_counts),
            )
    counts = counts[:, HASH_BUCKETS:].ravel()
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _fit_views(
    features: DataFrame, teachers: Classifiers | None, confidence: float
) -> np.ndarray:
    """Count each view's features by class and return their log frequency ratios. Unseen buckets get zero weight."""
    sparse_counts = features.mapInArrow(
        partial(_count, teachers, confidence), "cell long, count long"
    )
    sparse_counts = (
        sparse_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(VIEWS), 2, HASH_BUCKETS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    totals = counts.sum(axis=2, keepdims=True)
    # Smooth both classes by the same frequency; otherwise every rare feature would favour the minority class.
    frequencies = counts / np.maximum(totals, 1) + 0.5 / np.maximum(
        totals.min(axis=1, keepdims=True), 1
    )
    return np.log(frequencies[:, 1] / frequencies[:, 0]) * (totals.min(axis=1) > 0)


def _calibrate(held_out: DataFrame, log_ratios: np.ndarray) -> Classifiers:
    """Fit Platt scaling for each view and then for their combination, using a histogram of all held-out margins."""

    def bin_margins(batches: Batches) -> Batches:
        for batch, views in _unpack_features(batches):
            bins = np.round(
                np.arcsinh(_compute_margins(log_ratios, views)), 2
            )  # under 1,000 bins cover all margins
            yield pa.record_batch([*bins.T, batch["label"]], names=[*VIEWS, "label"])

    histogram = (
        held_out.mapInArrow(bin_margins, "text double, page double, label int")
        .groupBy(*VIEWS, "label")
        .count()
    )
    histogram = histogram.toArrow().sort_by(
        [(name, "ascending") for name in (*VIEWS, "label")]
    )
    margins = np.sinh(np.column_stack([histogram[view].to_numpy() for view in VIEWS]))
    labels = histogram["label"].to_numpy()
    counts = histogram["count"].to_numpy() * log_ratios.any()
    calibration = np.array(
        [
            _fit_logistic(view_margins[:, None], labels, counts)
            for view_margins in margins.T
        ]
    )
    log_odds = margins * calibration[:, 0] + calibration[:, 1]
    return Classifiers(log_ratios, calibration, _fit_logistic(log_odds, labels, counts))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with the damped Newton method and return the weights, followed by the intercept.

    A weak L2 prior assumes that the inputs are already log odds (weights of 1, intercept of 0).
    """
    design = np.column_stack([inputs, np.ones(len(inputs))])
    prior = np.append(np.ones(inputs.shape[1]), 0)
    reg_strength = 0.1

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + reg_strength * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - labels)) + reg_strength * (
            weights - prior
        )
        hessian = (
            design.T * counts * probs * (1 - probs)
        ) @ design + reg_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        weights = weights - step
    return weights


def _score(classifiers: Classifiers, batches: Batches) -> Batches:
    for batch, views in _unpack_features(batches):
        log_odds = classifiers.view_odds(_compute_margins(classifiers.evidence, views))
        combined_log_odds = (
            log_odds @ classifiers.combination[:-1] + classifiers.combination[-1]
        )
        columns = [batch["doc_id"], *_sigmoid(log_odds).T, _sigmoid(combined_log_odds)]
        yield pa.record_batch(
            columns, names=["doc_id", "text_score", "page_score", "quality_score"]
        )
