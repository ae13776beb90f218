"""Deduplicate text spans across documents using the corpus's compacted de Bruijn graph.

Each repeated nonbranching path is read once from its source document, no matter how many documents contain it. The
text of each walk is reconstructed from its paths, and the span is removed only if it exactly matches the document's
words at that position. Fingerprint collisions therefore never cause words to be removed incorrectly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import to_struct_array, sliced_udf
from thinfile.llm.columns import unique_column_name, with_struct_fields
from thinfile.llm.de_bruijn import (
    BUCKET_BYTES,
    PAGE_EDGES,
    compact_paths,
    find_shared_walks,
)
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.operators.frames import look_up

WINDOW = 13

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, `removed_spans` (word positions: `start`, exclusive `end`) and `clean_text`, which
    preserves the whitespace around the remaining words. Words are compared on the original input without
    normalization, so the first document containing a span keeps it. Repeats within a single document are not removed.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows that share an id count as one
    document, so duplicate rows get the same result and are not deduplicated against each other. Existing columns are
    preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    join_key = unique_column_name(docs, "claimed_id")
    candidates_col = unique_column_name(docs, "claims")
    with ScratchDir(docs.sparkSession) as scratch:
        walks = scratch.keep(find_shared_walks(texts, window, bucket_bytes))
        pages = scratch.keep(_read_path_words(compact_paths(walks), texts, window))
        candidates = (
            _reconstruct_spans(walks, pages, window)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end", "words")))
        )
        candidates = materialize(candidates.toDF(join_key, candidates_col))

    result_schema = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, clean_text string"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    result = sliced_udf(_verify_and_remove_spans, result_schema)(
        F.struct(text.alias("text"), F.col(candidates_col).alias("claims"))
    )
    docs = with_struct_fields(
        docs.join(candidates, F.col("doc_id") == F.col(join_key), "left"), result
    ).drop(join_key, candidates_col)
    return docs.withColumn("clean_text", F.coalesce("clean_text", text))


def _page_key(start_col: str) -> Column:
    return F.struct(
        "source_id", F.floor(F.col(start_col) / PAGE_EDGES).alias("number")
    ).alias("page")


def _read_path_words(paths: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return each source page's sorted paths, with the words of their first `node` and those `added` by their edges."""
    sources = paths.groupBy("source_id").agg(
        F.collect_list(F.struct("start", "edges")).alias("paths")
    )
    sources = sources.join(texts.toDF("source_id", "text"), "source_id")
    sources = sources.select(
        "source_id",
        "paths",
        F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
    )

    def slice_words(start: Column, count: Column) -> Column:
        return F.array_join(F.slice("words", start + 1, count), " ")

    node = slice_words(F.col("start"), F.lit(window - 1))
    added = slice_words(F.col("start") + window - 1, F.col("edges"))
    path = F.struct("start", node.alias("node"), added.alias("added")).alias("path")
    path_words = sources.select("source_id", "words", F.inline("paths")).select(
        "source_id", _page_key("start"), path
    )
    pages = path_words.groupBy("source_id", "page").agg(
        F.sort_array(F.collect_set("path")).alias("paths")
    )
    return pages.drop("source_id")


def _reconstruct_spans(walks: DataFrame, pages: DataFrame, window: int) -> DataFrame:
    """Return each walk's span in its document, with the expected `words` reconstructed from its paths."""
    source_start = F.col("source_start")
    edges = F.col("edges")
    walk_paths = F.filter(
        "paths",
        lambda path: (path["start"] >= source_start)
        & (path["start"] < source_start + edges),
    )
    walks = look_up(
        walks.select("*", _page_key("source_start")), pages, "page"
    ).withColumn("taken", walk_paths)
    words = F.ltrim(F.concat_ws(" ", F.get("taken", 0)["node"], F.col("taken.added")))
    return walks.select(
        "doc_id",
        "start",
        (F.col("start") + edges + window - 1).alias("end"),
        words.alias("words"),
    )


def _verify_and_remove_spans(rows: pa.StructArray) -> pa.StructArray:
    """Remove the candidate spans that match the text. `clean_text` is null if unchanged, to avoid sending it back."""
    word_counts = []
    removed_spans = []
    clean_texts = []
    texts = rows.field("text").cast(pa.binary()).to_pylist()
    for text, candidates in zip(texts, rows.field("claims").to_pylist(), strict=True):
        words = text.split()
        verified = sorted(
            (span["start"], span["end"])
            for span in candidates or ()
            if span["end"] <= len(words)
            and b" ".join(words[span["start"] : span["end"]]) == span["words"].encode()
        )
        word_counts.append(len(words))
        removed_spans.append(_merge_spans(verified))
        clean_texts.append(_remove_spans(text, removed_spans[-1]) if verified else None)
    return to_struct_array(
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        removed_spans=pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
        clean_text=pa.array(clean_texts, pa.binary()).view(pa.string()),
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in `spans`, along with their trailing whitespace."""
    text_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (text_bytes == ord(" ")) | (
        (text_bytes >= ord("\t")) & (text_bytes <= ord("\r"))
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
