"""Extract the main text of web pages using one wrapper per host, inferred from all its pages.

Pages are never shuffled by host. Each task pre-aggregates pages with the same structure, and only
those small summaries are shuffled and aligned. Alignment runs in several levels to spread large
hosts across many tasks. A wrapper is joined to every page of its host, so its size is capped.
For hosts that exceed the cap, statistics for all nodes of all pages are also aggregated by path,
and each page is joined to the totals for its own paths.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import named
from shopgauge.llm import wrappers
from shopgauge.llm.article import extract_article_blocks
from shopgauge.llm.markup import tokenize
from shopgauge.llm.rows import struct_fields_except, text_or_empty
from shopgauge.llm.tasks import Batches, map_elements, ship_package, iter_slices
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize_as_parquet

_SAMPLE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "wrapper": pa.binary(),
        "trimmed": pa.bool_(),
    }
)
_NODES_TYPE = "array<struct<path long, repeated boolean, characters long, linked long, literal long>>"
# Offset that maps unsigned literal hashes into Spark's signed long range.
_SIGN_BIT = 1 << 63
# Maximum number of partial wrappers per host after each merge level.
_MERGE_LEVELS = (1024, 32, 1)
_SHAPE_BATCH_SIZE = 512


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)
    )


def _to_record_batches(samples: Iterator[tuple]) -> Batches:
    while rows := list(islice(samples, _SHAPE_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*rows)), _SAMPLE_SCHEMA)


def _aggregate_by_shape(max_parts: int, batches: Batches) -> Iterator[tuple]:
    """Pre-aggregate page patterns by host and shape. The input need not be sorted."""
    patterns_by_key: dict[tuple, wrappers.Pattern] = {}

    def flush() -> Iterator[tuple]:
        while patterns_by_key:
            key, pattern = patterns_by_key.popitem()
            yield *key, wrappers.dump_wrapper(pattern), pattern.trimmed

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = wrappers.trim_wrapper(
                wrappers.build_page_pattern(tokenize(html.as_py())), max_parts
            )
            signature = []
            for node in page.walk():
                signature.append(f"{node.label}/{len(node.parts)}")
                node.blocks.clear()
            key = host, xxh3_64_intdigest("|".join(signature).encode()) >> 1
            patterns_by_key[key] = (
                wrappers.generalise(patterns_by_key[key], page)
                if key in patterns_by_key
                else page
            )
            if len(patterns_by_key) >= _SHAPE_BATCH_SIZE:
                yield from flush()
    yield from flush()


def _align_samples(max_parts: int, batches: Batches) -> Iterator[tuple]:
    """Merge sorted samples sequentially into one wrapper per host and bucket (`lane`)."""

    def merge_patterns(patterns: Iterable[wrappers.Pattern]) -> wrappers.Pattern:
        return reduce(
            lambda acc, x: wrappers.trim_wrapper(
                wrappers.generalise(acc, x), max_parts
            ),
            patterns,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for key, samples in groupby(rows, itemgetter("host", "lane")):
        by_shape = groupby(samples, itemgetter("shape"))
        shape_patterns = (
            merge_patterns(wrappers.load(row["wrapper"]) for row in group)
            for _, group in by_shape
        )
        wrapper = merge_patterns(shape_patterns)
        yield *key, wrappers.dump_wrapper(wrapper), wrapper.trimmed


def _select_host_and_html(pages: DataFrame) -> DataFrame:
    return pages.select(
        extract_host(text_or_empty("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )


def _explode_paths(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one row of node statistics per `page` and `path` for the given `hosts`."""

    def extract_path_stats(html: str) -> list[tuple]:
        return [
            (
                path,
                node.repeated,
                node.characters,
                node.linked,
                (node.literal or 0) - _SIGN_BIT,
            )
            for path, node in wrappers.iter_hashed_paths(
                wrappers.build_page_pattern(tokenize(html))
            )
        ]

    path_stats = map_elements(
        pages.sparkSession, extract_path_stats, F.col("html"), _NODES_TYPE
    )
    return (
        join_summary(_select_host_and_html(pages), hosts, ["host"])
        .select(
            "host", F.xxhash64("host", "html").alias("page"), path_stats.alias("found")
        )
        .selectExpr("host", "page", "inline(found)")
    )


def _aggregate_path_stats(path_stats: DataFrame) -> DataFrame:
    """Aggregate statistics into a `total` per host and path, keeping paths on multiple pages."""
    total_expr = """struct(
        count(*) AS pages, bool_or(repeated) AS repeated, sum(characters) AS characters,
        sum(linked) AS linked, if(min(literal) = max(literal), min(literal), NULL) AS literal
    )"""
    return (
        path_stats.groupBy("host", "path")
        .agg(*named(total=total_expr))
        .where("total.pages > 1")
    )


def infer_wrappers(pages: DataFrame, max_parts: int = 2000) -> DataFrame:
    """Infer and materialize a `wrapper` for each `host` from the `url` and `html` columns.

    The result is independent of input order and partitioning. Each wrapper keeps its `max_parts`
    most frequent nodes. A host whose wrapper was `trimmed` gets extra rows with a null wrapper,
    holding the host-wide `total` for every `path` that occurs on at least two pages.
    """
    ship_package(pages.sparkSession)

    def map_partitions(df: DataFrame, func: Callable) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _to_record_batches(func(max_parts, batches)),
            from_arrow_schema(_SAMPLE_SCHEMA),
        )

    samples = map_partitions(_select_host_and_html(pages), _aggregate_by_shape)
    for num_buckets in _MERGE_LEVELS:
        partitioned = samples.withColumn(
            "lane", F.col("shape") % num_buckets
        ).repartition("host", "lane")
        samples = map_partitions(
            partitioned.sortWithinPartitions("host", "lane", "shape"), _align_samples
        )
    wrappers_df = materialize_as_parquet(samples.drop("shape"), "wrappers")
    trimmed_hosts = wrappers_df.where("trimmed").select("host")
    totals = _aggregate_path_stats(_explode_paths(pages, trimmed_hosts))
    return union_by_name(
        [
            wrappers_df,
            (
                totals.limit(0)
                if trimmed_hosts.isEmpty()
                else materialize_as_parquet(totals, "path-totals")
            ),
        ]
    )


def _with_path_totals(
    df: DataFrame, pages: DataFrame, wrappers_df: DataFrame
) -> DataFrame:
    """Add the path `totals` for each `row`, or null if its host's wrapper was not trimmed."""
    trimmed_hosts = wrappers_df.where("trimmed").select("host")
    if trimmed_hosts.isEmpty():
        return df.withColumn("totals", F.lit(None).cast("array<long>"))
    page_paths = (
        _explode_paths(pages, trimmed_hosts).select("path", "host", "page").distinct()
    )
    path_totals = wrappers_df.where("path IS NOT NULL").select("path", "host", "total")
    page_totals = (
        join_summary(page_paths, path_totals, ["path", "host"])
        .groupBy("page", "host")
        .agg(*named(totals="collect_list(struct(path, total.*))"))
    )
    keyed_pages = df.withColumn("page", F.xxhash64("host", text_or_empty("row.html")))
    return join_summary(
        keyed_pages,
        materialize_as_parquet(page_totals, "page-totals"),
        ["page", "host"],
        "left",
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(maxsize=128)(wrappers.load)

    def extract_main_text(
        html: str, wrapper: bytes | None, totals: pa.ListScalar
    ) -> str:
        page = wrappers.build_page_pattern(tokenize(html))
        totals_by_path = {total["path"]: total for total in totals.as_py() or ()}
        for total in totals_by_path.values():
            if total["literal"] is not None:
                total["literal"] += _SIGN_BIT
        return "\n\n".join(
            extract_article_blocks(
                page, wrapper and load_wrapper(wrapper), totals_by_path
            )
        )

    for htmls, serialized_wrappers, totals in batches:
        for row_slice in iter_slices(htmls):
            texts = map(
                extract_main_text,
                htmls[row_slice].to_pylist(),
                serialized_wrappers[row_slice].to_pylist(),
                totals[row_slice],
            )
            yield pa.array(texts, pa.string())


def extract_text(pages: DataFrame, wrappers_df: DataFrame | None = None) -> DataFrame:
    """Add a `text` column of each page's article blocks, in order and separated by blank lines.

    `wrappers_df` is the output of `infer_wrappers`, inferred from `pages` by default. Null or empty
    pages, and pages with no article, get empty text. Pages without a host share one wrapper, and a
    page whose host has no wrapper is evaluated on its own. Pages are not deduplicated: each copy
    counts towards the statistics and gets its text.
    """
    ship_package(pages.sparkSession)
    page_structs = pages.select(
        extract_host(text_or_empty("url")).alias("host"), F.struct("*").alias("row")
    )
    wrappers_df = infer_wrappers(pages) if wrappers_df is None else wrappers_df
    host_wrappers = wrappers_df.where("wrapper IS NOT NULL").select("host", "wrapper")
    joined = join_summary(
        _with_path_totals(page_structs, pages, wrappers_df),
        host_wrappers,
        ["host"],
        "left",
    )
    text = F.arrow_udf(_extract_text_batches, "string")(
        text_or_empty("row.html"), "wrapper", "totals"
    )
    return joined.select(
        *struct_fields_except("row", pages.columns, ["text"]), text.alias("text")
    )
