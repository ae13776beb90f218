"""Train and apply a language detector using messages that have a language tag."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.text import character_ngrams, has_letter, words
from thinfile.models.training_data import is_holdout
from thinfile.operators.assistant import deduplicate_messages, resolve_language
from thinfile.operators.frames import broadcast_if_small
from thinfile.session import checkpoint

HASH_BUCKETS = 2**16

# Most buckets are empty for any given language, so add-one smoothing would overwhelm the counts of rare languages.
SMOOTHING = 0.01

# Sentinel term added to every message to carry each tag's prior. It keeps tags with no other matching term as candidates.
_PRIOR_BUCKET = -1


def _with_terms(messages: DataFrame) -> DataFrame:
    """Add hashed `terms`: character bigrams distinguish scripts, and words distinguish languages within a script."""
    padded = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    buckets = F.transform(
        F.concat("words", character_ngrams(padded, 2)),
        lambda x: F.pmod(F.hash(x), HASH_BUCKETS),
    )
    # Deduplicate terms within each message so that one very long message cannot dominate its language's counts.
    terms = F.array_union(buckets, F.lit([_PRIOR_BUCKET]))
    return messages.withColumn("words", words(F.col("text"))).withColumn("terms", terms)


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to integer millionths, so that sums are order-independent and identical texts get the same tag."""
    return F.round(log_value * 1e6).cast("bigint")


@dataclass(frozen=True)
class LanguageDetector:
    """Naive Bayes over hashed words and character bigrams, stored as one row per observed (`tag`, `term`) pair.

    A term's log probability is the tag's `unseen` value, plus `gain` if the pair has a row. Tags are free text and
    may have high cardinality, but the table is sparse: each tag stores only the terms in its own messages.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, messages: DataFrame) -> "LanguageDetector":
        """Fit on messages that have a `language_code` and contain a letter. If there are none, nothing is detected."""
        tagged_df = _with_terms(
            messages.filter(
                F.col("language_code").isNotNull() & has_letter(F.col("text"))
            )
        )
        tag_terms = tagged_df.select(
            F.col("language_code").alias("tag"), F.explode_outer("terms").alias("term")
        )
        counts = checkpoint(tag_terms.groupBy("tag", "term").count())
        count = F.col("count")
        is_prior = F.col("term") == _PRIOR_BUCKET
        unseen_log_prob = F.log(SMOOTHING / (F.sum(count) + SMOOTHING * HASH_BUCKETS))
        tag_stats = (
            counts.filter(~is_prior)
            .groupBy("tag")
            .agg(_to_fixed_point(unseen_log_prob).alias("unseen"))
        )
        gain = _to_fixed_point(
            F.when(is_prior, F.log(count)).otherwise(F.log1p(count / SMOOTHING))
        )
        return cls(
            checkpoint(
                counts.join(tag_stats, "tag").select(
                    "tag", "term", "unseen", gain.alias("gain")
                )
            )
        )

    def with_language(self, messages: DataFrame) -> DataFrame:
        """Add `detected_code` (null if the text has no letters) and the `user_language` to respond in.

        `utterance_id` must be unique.
        """
        tokenized = _with_terms(
            messages.filter(has_letter(F.col("text"))).repartition("utterance_id")
        )
        terms = tokenized.selectExpr(
            "utterance_id", "size(terms) - 1 AS length", "explode_outer(terms) AS term"
        )
        log_likelihood = F.sum("gain") + F.max(F.col("length") * F.col("unseen"))
        predictions = (
            terms.join(broadcast_if_small(self.weights), "term")
            .groupBy("utterance_id", "tag")
            .agg((-log_likelihood).alias("cost"))
            .groupBy("utterance_id")
            .agg(F.min(F.struct("cost", "tag"))["tag"].alias("detected_code"))
        )
        detected = messages.join(predictions, "utterance_id", "left")
        return detected.withColumn(
            "user_language", resolve_language(F.col("detected_code"))
        )

    def fill_missing_tags(self, messages: DataFrame) -> DataFrame:
        """Fill null `language_code` values with the detected language."""
        is_tagged = F.col("language_code").isNotNull()
        detected = self.with_language(messages.filter(~is_tagged)).withColumn(
            "language_code", F.col("detected_code")
        )
        return messages.filter(is_tagged).unionByName(
            checkpoint(detected.select(messages.columns))
        )


def detect_language(utterances: DataFrame) -> DataFrame:
    """Train on 80% of the messages and detect the language of all of them. `held_out` flags the other 20%."""
    columns = ("utterance_id", "text", "language_code", is_holdout("utterance_id"))
    messages = checkpoint(deduplicate_messages(utterances).select(*columns))
    detector = LanguageDetector.fit(messages.filter(~F.col("held_out")))
    return detector.with_language(messages).select(
        "utterance_id", "held_out", "detected_code", "user_language"
    )
