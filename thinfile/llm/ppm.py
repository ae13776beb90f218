"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

The context trie is stored as one table per depth. A row's key holds the symbol in its lowest byte and the preceding
bytes above it. Dropping the lowest byte gives the context; dropping the highest gives the parent, which is the same
symbol in a context one byte shorter. A context has at most 256 rows and a row at most 256 children, so no step can be
skewed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.llm.batches import lengths_to_offsets

MAX_ORDER = 6

# Neither byte occurs in UTF-8. START pads the context before a text, and END is the end-of-text symbol.
START, END = b"\xfe", b"\xff"


def byte_events(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each symbol and its `order` preceding bytes, along with per-text offsets.

    Texts are first normalized to ASCII-lowercased words separated by single spaces.
    """
    normalized = pc.replace_substring_regex(
        pc.ascii_trim_whitespace(texts.fill_null("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    encoded = pc.ascii_lower(normalized).cast(pa.binary()).to_pylist()
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    stream = b"".join(START * 7 + text + END for text in encoded)
    byte_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
    is_symbol = np.ones(len(byte_windows), bool)
    is_symbol[
        (offsets[1:-1] + 7 * np.arange(len(encoded) - 1))[:, None] + np.arange(7)
    ] = False
    return (byte_windows & (256 ** (order + 1) - 1))[is_symbol], offsets


def with_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add `log_chance`, the log10 probability of each key's symbol given its context, to a table of `key` and `count`.

    A context weights each seen symbol by its count, and the escape by the number of distinct symbols seen. An escape
    backs off to the next shorter context, excluding the symbols already seen. The final fallback is a uniform
    distribution over the remaining bytes.
    """
    context_window = Window.partitionBy(F.shiftright("key", 8))
    is_seen = F.col("count") > 0

    levels = [counts]
    for depth in range(order, 0, -1):
        parents = levels[-1].groupBy(_truncate_key(depth).alias("key"))
        levels.append(parents.agg(F.sum("count").alias("count")))

    def with_context_stats(level: DataFrame) -> DataFrame:
        return level.withColumns(
            {
                "total": F.sum("count").over(context_window),
                "kinds": F.count_if(is_seen).over(context_window),
            }
        )

    trie = with_context_stats(levels.pop()).withColumn(
        "after_escape", -F.log10(F.greatest(256 - F.col("kinds"), F.lit(1)))
    )
    for depth in range(1, order + 1):
        parents = trie.select(F.struct("*").alias("parent"))
        level = with_context_stats(
            levels.pop().join(parents, _truncate_key(depth) == F.col("parent.key"))
        )
        excluded_count = F.sum(
            F.when(is_seen, F.col("parent.count")).otherwise(0)
        ).over(context_window)
        backoff_stats = F.col("parent.total") - excluded_count, F.col(
            "parent.kinds"
        ) - F.col("kinds")
        trie = level.withColumn(
            "after_escape",
            _symbol_log_probability(
                F.col("parent.count"), *backoff_stats, F.col("parent.after_escape")
            ),
        )
        trie = trie.drop("parent")
    log_prob = _symbol_log_probability(
        F.col("count"), F.col("total"), F.col("kinds"), F.col("after_escape")
    )
    return trie.select(*counts.columns, log_prob.alias("log_chance"))


def _truncate_key(num_bytes: int) -> Column:
    return F.col("key").bitwiseAND(256**num_bytes - 1)


def _symbol_log_probability(
    count: Column, total: Column, num_distinct: Column, backoff_log_prob: Column
) -> Column:
    """Return the log10 probability of a symbol in a context. Escaping from an empty context has no cost."""
    escape_log_prob = F.when(
        num_distinct > 0, F.log10(F.try_divide(num_distinct, total + num_distinct))
    ).otherwise(0.0)
    return F.when(
        count > 0, F.log10(F.try_divide(count, total + num_distinct))
    ).otherwise(escape_log_prob + backoff_log_prob)
