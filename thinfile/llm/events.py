"""Count corpus events, such as words or byte n-grams, and sum a model's values over each document's events.

A model has one row per distinct event, so it grows with the corpus and cannot be broadcast. Only its most frequent
rows are broadcast, up to a fixed limit. The remaining events are joined with the full table, and none of them is
frequent enough to skew the join. Nothing is pruned, and the number of broadcast rows does not affect the results.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_list_array,
    to_struct_array,
    segment_sums,
    sliced_udf,
    slices,
)

# Maps texts to a flat array of 64-bit event keys and each text's offsets into that array.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_FREQUENT_EVENTS = 2**20

# A task merges its buffered counts when they exceed this limit, and flushes them if over half the limit remains.
_MAX_BUFFERED_COUNTS = 2**21
_COUNT_COLUMNS = ["key", "count", "uses"]


def count_events(
    docs: DataFrame, is_train: Column, events: EventExtractor
) -> DataFrame:
    """Count each distinct `key` in all texts (`uses`) and in those where `is_train` is true (`count`, possibly 0)."""
    counts = docs.select("text", is_train.alias("trains"))
    counts = counts.mapInArrow(
        partial(_count, events), ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    return counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _aggregate_counts(
    keys: np.ndarray, counts: np.ndarray, uses: np.ndarray | None = None
) -> np.ndarray:
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    sums = (np.bincount(codes, weights).astype(np.int64) for weights in (counts, uses))
    return np.stack([encoded.dictionary.to_numpy(), *sums])


def _count(events: EventExtractor, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        for part in slices(batch["text"], 2 * SLICE_BYTES):
            keys, offsets = events(batch["text"][part])
            buffer.append(
                _aggregate_counts(
                    keys,
                    np.repeat(
                        batch["trains"][part].to_numpy(zero_copy_only=False),
                        np.diff(offsets),
                    ),
                )
            )
            if sum(counts.shape[1] for counts in buffer) > _MAX_BUFFERED_COUNTS:
                buffer = [_aggregate_counts(*np.hstack(buffer))]
                if 2 * buffer[0].shape[1] > _MAX_BUFFERED_COUNTS:
                    yield pa.record_batch(list(buffer.pop()), names=_COUNT_COLUMNS)
    if buffer:
        yield pa.record_batch(
            list(_aggregate_counts(*np.hstack(buffer))), names=_COUNT_COLUMNS
        )
    pa.default_memory_pool().release_unused()


def _select_most_frequent(model: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the highest `uses`. The cutoff comes from a histogram to avoid a global sort."""
    log_bin = F.floor(4 * F.log2("uses"))
    histogram = sorted(model.groupBy(log_bin).count().collect(), reverse=True)
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    return model.filter(
        log_bin
        > next(
            (
                row[0]
                for row, total in zip(histogram, running_totals, strict=True)
                if total > max_rows
            ),
            -1,
        )
    )


def sum_frequent_events(
    text: Column,
    model: DataFrame,
    value_cols: Sequence[str],
    events: EventExtractor,
    max_frequent: int,
) -> Column:
    """Return a struct of the `events` count, each value column's sum over frequent events, and the `rare` event keys."""
    frequent_events = (
        _select_most_frequent(model, max_frequent)
        .select("key", *value_cols)
        .toArrow()
        .sort_by("key")
    )
    lookup = model.sparkSession.sparkContext.broadcast(
        {
            name: frequent_events[name].to_numpy()
            for name in frequent_events.column_names
        }
    )
    return_schema = ", ".join(
        ["events long", *(f"{name} double" for name in value_cols), "rare array<long>"]
    )
    return sliced_udf(partial(_lookup_and_sum, events, lookup), return_schema)(text)


def _lookup_and_sum(
    events: EventExtractor, lookup: Broadcast, texts: pa.Array
) -> pa.StructArray:
    keys, offsets = events(texts)
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    lookup_keys = lookup.value["key"]
    order = distinct_keys.argsort()
    positions = np.empty(len(distinct_keys), np.int64)
    positions[order] = lookup_keys.searchsorted(distinct_keys[order])
    found = positions < len(lookup_keys)
    found[found] = lookup_keys[positions[found]] == distinct_keys[found]

    sums = {}
    for name in list(lookup.value)[1:]:
        values = np.zeros(len(distinct_keys))
        values[found] = lookup.value[name][positions[found]]
        sums[name] = segment_sums(values.take(codes), offsets, float)
    rare_indices = np.flatnonzero((~found).take(codes))
    return to_struct_array(
        events=np.diff(offsets),
        **sums,
        rare=to_list_array(keys[rare_indices], rare_indices.searchsorted(offsets)),
    )


def sum_rare_events(
    df: DataFrame,
    id_col: str,
    rare_keys: Column,
    model: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum each value column over `rare_keys`, grouped by `id_col`. Rows without rare keys are omitted."""
    matched = df.select(id_col, F.explode(rare_keys).alias("key")).join(model, "key")
    return matched.groupBy(id_col).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
