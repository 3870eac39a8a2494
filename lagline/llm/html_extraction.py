"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from lagline.llm.frames import unique_column_name, text_or_empty
from lagline.llm.html_article import find_article_blocks
from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    rows_to_batches,
    slice_by_bytes,
    batches_to_rows,
)
from lagline.llm.url_filter import extract_host
from lagline.llm.wrappers import (
    Term,
    dumps,
    generalise,
    loads,
    parse_page,
    prune_wrapper,
    walk,
)
from lagline.operators.joins import join_group_stats

_WRAPPERS_SCHEMA = "host string, wrapper string"
_MAX_HOSTS_IN_MEMORY = 256
_MERGE_GROUPS = 256


def infer_wrappers(
    pages: DataFrame,
    max_terms: int = 1000,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per ``host`` with the JSON ``wrapper`` inferred from all of its pages.

    Each task incrementally aligns its pages into partial wrappers per host. These are merged in two further
    stages, so only wrappers are shuffled and a host's pages stay distributed across tasks. A wrapper retains
    the ``max_terms`` terms shared by the most pages; extraction reads any other terms from the page itself.
    """
    schema = ddl_to_arrow_schema(_WRAPPERS_SCHEMA)

    def merge(acc: Term, term: Term) -> Term:
        return prune_wrapper(generalise(acc, term), max_terms)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cache: dict[str, Term] = {}
        for host, html in batches_to_rows(batches):
            page = parse_page(html)[0]
            for term in walk(page):
                term.blocks.clear()
            cache[host] = (
                merge(cache.pop(host), page)
                if host in cache
                else prune_wrapper(page, max_terms)
            )
            if len(cache) > _MAX_HOSTS_IN_MEMORY:
                lru_host = next(iter(cache))
                yield lru_host, dumps(cache.pop(lru_host))
        yield from ((host, dumps(wrapper)) for host, wrapper in cache.items())

    def reduce_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for host, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            yield host, dumps(reduce(merge, (loads(wrapper) for _, wrapper in rows)))

    def merge_by(df: DataFrame, *keys: str) -> DataFrame:
        sorted_df = (
            df.repartition(*keys)
            .select(*schema.names)
            .sortWithinPartitions(*schema.names)
        )
        return sorted_df.mapInArrow(
            lambda batches: rows_to_batches(reduce_by_host(batches), schema),
            _WRAPPERS_SCHEMA,
        )

    html_df = pages.select(
        extract_host(text_or_empty(url_column)).alias("host"),
        text_or_empty(html_column).alias("html"),
    )
    partial_df = html_df.mapInArrow(
        lambda batches: rows_to_batches(build_partials(batches), schema),
        _WRAPPERS_SCHEMA,
    )
    return merge_by(
        merge_by(
            partial_df.withColumn("group", spark_partition_id() % _MERGE_GROUPS),
            "host",
            "group",
        ),
        "host",
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    min_pages: int = 5,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, separated by newlines.

    Each page is aligned with its host's row in ``wrappers``, which defaults to :func:`infer_wrappers` of
    ``pages``. The wrapper identifies template text (identical on at least ``min_pages`` pages that are not all
    duplicates), slots with high link density, and repeated records such as comments. These are removed, along
    with elements marked up as menus, adverts, forms and similar. The article is the element marked up as one,
    falling back to a title and the text that follows it, and then to the smallest subtree that contains most
    of the remaining text.

    Null or empty pages produce an empty string, and long pages are not truncated. Pages without a host share
    one wrapper. If a host has no wrapper or only one page, extraction uses the page's own structure. Duplicate
    pages retain their article. Ties between equally long candidates go to the first.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    df = pages.withColumn(host_col, extract_host(text_or_empty(url_column)))
    df = join_group_stats(
        df,
        df.select(host_col)
        .distinct()
        .join(wrappers.toDF(host_col, wrapper_col), host_col, "left"),
        [host_col],
    )

    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(_MAX_HOSTS_IN_MEMORY)(
            lambda wrapper_json: wrapper_json and loads(wrapper_json)
        )
        for html_batch, wrapper_batch in batches:
            for chunk in slice_by_bytes(html_batch):
                pairs = zip(html_batch[chunk], wrapper_batch[chunk])
                yield pa.array(
                    [
                        main_text(
                            html.as_py(), load_wrapper(wrapper.as_py()), min_pages
                        )
                        for html, wrapper in pairs
                    ]
                )

    return df.withColumn(
        "text",
        arrow_udf(extract_text, "string")(text_or_empty(html_column), wrapper_col),
    ).drop(host_col, wrapper_col)


def main_text(html: str, wrapper: Term | None, min_pages: int) -> str:
    """Extract the article text of a single page using its host's wrapper."""
    page, block_texts = parse_page(html)
    if wrapper:
        page = generalise(wrapper, page, keep_unmatched=False)
    return "\n".join(
        block_texts[block] for block in find_article_blocks(page, min_pages)
    )
