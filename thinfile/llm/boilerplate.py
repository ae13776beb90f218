"""Remove boilerplate: lines that appear on too large a share of a host's pages.

Lines are counted by 64-bit hash with partial aggregation before the shuffle, so neither a very large host nor a very
common line causes skew. A host has at most (average lines per page) / `max_share` boilerplate lines, so its full list
is small enough to join to each of its pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.columns import (
    ends_with_any,
    evaluate_once,
    unique_column_name,
    with_struct_fields,
)
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.operators.frames import BROADCAST_BYTES, look_up, size_in_bytes

MAX_SHARE = 0.02
MIN_PAGES = 5

_SPACES = " \t\x0b\x0c\r"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare site name, without a leading "www.". Returns "" for null."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?)?([^/?#:]*)", 1
    )
    return F.coalesce(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def _split_lines() -> Column:
    return F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing whitespace. Returns null for a blank line."""
    whitespace = F.lit(_SPACES)
    trimmed = F.ltrim(
        F.when(ends_with_any(line, _SPACES), F.rtrim(line, whitespace)).otherwise(line),
        whitespace,
    )
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _hash_page_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return one row per page with its `host` and its distinct line hashes in `lines`."""
    # Add a null sentinel to each page so that pages per host are counted in the same pass as the lines.
    line_hashes = F.array_union(
        F.array(F.lit(None).cast("long")), F.transform(_split_lines(), _line_hash)
    )
    return docs.select(host.alias("host"), line_hashes.alias("lines"))


def _find_boilerplate_lines(
    pages: DataFrame, max_share: float, min_pages: int, scratch: ScratchDir
) -> DataFrame:
    """Return `host`, `line` (the hash), `pages` and `share` for each host's boilerplate lines."""
    # The array is never empty, but plain explode would make Spark hash every line again to check for that.
    counts = pages.select("host", F.explode_outer("lines").alias("line"))
    counts = counts.groupBy("host", "line").agg(F.count("*").alias("pages"))
    counts = scratch.keep(counts.filter(F.col("pages") >= min_pages))
    host_totals = counts.filter("line IS NULL").select(
        "host", F.col("pages").alias("host_pages")
    )
    shares = look_up(counts.filter("line IS NOT NULL"), host_totals, "host")
    return shares.selectExpr(
        "host", "line", "pages", "pages / host_pages AS share"
    ).filter(F.col("share") > max_share)


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove boilerplate lines, adding `clean_text`, `n_lines` and `n_removed`. Text is split on line feeds.

    A line is removed from all pages of a host if it appears on more than `max_share` of them and on at least
    `min_pages`. The minimum protects the content of small sites. Blank lines and lines exactly at `max_share` are kept.

    Every row counts as a page, including duplicates, and no id is required. An article that is duplicated often enough
    on one host therefore loses all its lines in every copy. With `count_copies=False`, a host's pages with the same
    lines count once, which leaves such an article intact for a later deduplication step.

    Null text is treated as one empty line. Pages with a null host are grouped as one host. Other columns are
    preserved, unless an output column of the same name replaces them.
    """
    host = F.coalesce(host.cast("string"), F.lit(""))
    host_col = unique_column_name(docs, "site")
    hashes_col = unique_column_name(docs, "banned")
    page_hashes = _hash_page_lines(docs, host)
    with ScratchDir(docs.sparkSession) as scratch:
        boilerplate = _find_boilerplate_lines(
            page_hashes if count_copies else page_hashes.distinct(),
            max_share,
            min_pages,
            scratch,
        )
        hashes_by_host = materialize(
            boilerplate.groupBy("host")
            .agg(F.collect_list("line"))
            .toDF(host_col, hashes_col)
        )

    pages = docs.withColumn(host_col, host)
    if (
        hashes_by_host.agg(size_in_bytes(hashes_by_host)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        pages = pages.join(F.broadcast(hashes_by_host), host_col, "left")
    else:
        pages = look_up(pages, hashes_by_host, host_col)
    return with_struct_fields(
        pages,
        evaluate_once(
            _split_lines(), lambda lines: _remove_lines(lines, F.col(hashes_col))
        ),
    ).drop(host_col, hashes_col)


def _remove_lines(lines: Column, boilerplate_hashes: Column) -> Column:
    def filter_lines(buckets: Column) -> Column:
        def is_boilerplate(key: Column) -> Column:
            return F.coalesce(
                F.array_contains(buckets[F.pmod(key, F.size(buckets))], key),
                F.lit(False),
            )

        return F.filter(
            lines, lambda line: ~evaluate_once(_line_hash(line), is_boilerplate)
        )

    def build_result(clean_lines: Column) -> Column:
        return F.struct(
            F.array_join(clean_lines, "\n").alias("clean_text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(clean_lines)).cast("long").alias("n_removed"),
        )

    matched_hashes = F.array_intersect(
        F.coalesce(boilerplate_hashes, F.array()), F.transform(lines, _line_hash)
    )
    return evaluate_once(
        evaluate_once(evaluate_once(matched_hashes, _build_hash_table), filter_lines),
        build_result,
    )


def _build_hash_table(keys: Column) -> Column:
    """Group the keys into hash buckets, since a linear scan of all keys for every line is too slow on long pages."""
    num_buckets = F.floor(F.sqrt(F.size(keys))) + 1
    bucket_ids = F.sequence(F.lit(0), num_buckets - 1)
    return F.transform(
        bucket_ids,
        lambda bucket_id: F.filter(
            keys, lambda key: F.pmod(key, num_buckets) == bucket_id
        ),
    )
