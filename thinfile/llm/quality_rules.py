"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

Runs in a single pass over the rows, with no shuffle. Each line rule starts with a cheap pre-check so that most lines
skip the more expensive regex.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.text import contains_any
from thinfile.llm.batches import (
    to_struct_array,
    get_list_offsets,
    is_duplicated,
    offsets_to_segment_ids,
    segment_sums,
    sliced_udf,
)
from thinfile.llm.columns import ends_with_any, evaluate_once, with_struct_fields
from thinfile.llm.words import (
    GOLDEN,
    tokenize_words,
    hash_words,
    window_hashes,
    sliding_windows,
)

SYMBOL_PATTERN = "[#*$%&|<>]"

# Sentence terminators in Latin, CJK, Devanagari, Arabic and Ethiopic scripts, plus the colon that introduces a list.
SENTENCE_TERMINATORS = ".!?…。！？।۔؟።:"

# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = "|>»›·•"

# Phrases commonly found in website boilerplate notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
MAX_NOTICE_CHARS = 200


def lacks_punctuation(line: Column) -> Column:
    """Check whether most of the line follows its last sentence terminator. A short trailing fragment is allowed."""
    sentences = F.regexp_extract(line, f"(?s)^.*[{SENTENCE_TERMINATORS}]", 0)
    return ~ends_with_any(line, SENTENCE_TERMINATORS) & (
        2 * F.length(sentences) < F.length(F.rtrim(line))
    )


def overuses_punctuation(line: Column) -> Column:
    """Check whether runs of symbols, exclamation marks or question marks make up more than 10% of the line."""
    punctuation = "[#*$%&|<>!?~^=+@_]"
    chars_in_runs = F.length(line) - F.length(
        F.regexp_replace(line, punctuation + "{2,}", "")
    )
    return line.rlike(punctuation * 2) & (10 * chars_in_runs > F.length(line))


def is_navigation(line: Column) -> Column:
    """Check whether the line looks like a menu: three or more delimited entries averaging under 30 characters."""
    num_separators = F.regexp_count(line, F.lit(f" [{MENU_SEPARATORS}] "))
    is_menu = evaluate_once(
        num_separators, lambda count: (count >= 2) & (F.length(line) < 30 * (count + 1))
    )
    return contains_any(line, MENU_SEPARATORS) & is_menu


def is_notice(line: Column) -> Column:
    """Check whether the line is short and contains a legal or technical boilerplate phrase."""
    return (F.length(line) <= MAX_NOTICE_CHARS) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )


LINE_RULES = {
    "navigation": is_navigation,
    "excess_punctuation": overuses_punctuation,
    "missing_punctuation": lacks_punctuation,
    "boilerplate": is_notice,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level quality thresholds. `max_repeated_words` and `max_lost_text` are percentages."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_words: int = 30
    max_lost_text: int = 50


def clean_lines(
    text: Column, rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES
) -> Column:
    """Remove lines that fail a rule and return a struct of `clean_text`, `lost_share` and `removed_lines`.

    `lost_share` is the fraction of characters removed, and `removed_lines` counts lines by the first rule they failed.
    Lines are split on line feeds, and blank lines are always kept. Null text is treated as empty, with nothing removed.
    """
    text = F.coalesce(text, F.lit(""))

    def apply_rules(line: Column) -> Column:
        skip_blank = F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
        failed_rule = reduce(
            lambda acc, name: acc.when(rules[name](line), name), rules, skip_blank
        )
        return F.struct(line.alias("line"), failed_rule.alias("failed"))

    def build_result(lines: Column) -> Column:
        def filter_by_rule(name: str | None) -> Column:
            return F.filter(lines, lambda line: line["failed"].eqNullSafe(name))

        removed = F.map_from_arrays(
            F.lit(list(rules)),
            F.array(*[F.size(filter_by_rule(name)) for name in rules]),
        )
        return evaluate_once(
            F.array_join(filter_by_rule(None)["line"], "\n"),
            lambda clean_text: F.struct(
                clean_text.alias("clean_text"),
                (
                    (F.length(text) - F.length(clean_text))
                    / F.greatest(F.length(text), F.lit(1))
                ).alias("lost_share"),
                removed.alias("removed_lines"),
            ),
        )

    return evaluate_once(F.transform(F.split(text, "\n"), apply_rules), build_result)


def judge_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
) -> DataFrame:
    """Add the `measure_texts` metrics, the `clean_lines` fields, and the `base_failed` and `kept` flags.

    A document fails the base check if it has too few words or too many repeated words. It is kept if it passes that
    check and line cleaning did not remove too much text. Thresholds are inclusive. Null and empty texts fail the
    minimum word count. Rows are evaluated independently, regardless of id. Existing columns are preserved unless an
    output column has the same name.
    """
    metrics_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    metrics_udf = sliced_udf(
        partial(measure_texts, window=thresholds.repeat_window), metrics_schema
    )
    text = F.col("text").cast("string")
    docs = with_struct_fields(
        with_struct_fields(docs, metrics_udf(text)), clean_lines(text, rules)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_words * n_words
    )
    within_loss_limit = F.col("lost_share") <= thresholds.max_lost_text / 100
    return docs.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def measure_texts(texts: pa.Array, window: int) -> pa.StructArray:
    """Per text: its words, their code points, its `SYMBOLS`, its lines with a word that equal an earlier line, and the
    words that lie in any run of `window` words that the text holds more than once."""
    words, offsets = tokenize_words(texts)
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        n_symbols=pc.count_substring_regex(texts, SYMBOL_PATTERN)
        .fill_null(0)
        .cast(pa.int64()),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=_count_repeated_words(hash_words(words), offsets, window),
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "").to_numpy(
        zero_copy_only=False
    )
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (offsets_to_segment_ids(get_list_offsets(lines)) << 32 | codes)[non_blank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(
    hashes: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    starts, window_offsets = sliding_windows(offsets, window)
    keys = (
        window_hashes(hashes, window)[starts]
        + offsets_to_segment_ids(window_offsets).astype(np.uint64) * GOLDEN
    )
    starts = starts[is_duplicated(keys)]
    covered = np.zeros(len(hashes), bool)
    for i in range(window):
        covered[starts + i] = True
    return segment_sums(covered, offsets)
