"""Extract the main text of web pages by removing site boilerplate.

Each block element's subtree is hashed, Spark counts the pages containing each hash per host and per section, and
frequent subtrees are removed. Elements marked up as non-content are also removed, because frequency counts cannot detect
boilerplate that differs on every page, such as comments, or the template of a single-page host.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
)

from lullwatch.llm.frames import settled, text_or_empty
from lullwatch.llm.page_outline import PageOutline, hash_text
from lullwatch.llm.words import split_batches
from lullwatch.operators.sizing import join_dimension


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's or section's pages that a template subtree must appear on."""

    pages: int
    share: float

    def reached(self, page_count: Column, total_pages: Column) -> Column:
        """Return whether ``page_count`` out of ``total_pages`` meets both minimums."""
        return (page_count >= self.pages) & (page_count >= self.share * total_pages)


def learn_site_templates(
    pages: DataFrame,
    layout: TemplateThreshold = TemplateThreshold(3, 0.05),
    prose: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Return ``(host, section, template)`` with the hashes of recurring subtrees, for pages with ``url`` and ``html``.

    Articles quote each other, so paragraphs, headings and anything marked up as an article use the ``prose``
    threshold, while other subtrees use ``layout``. Pages are deduplicated by main text so that duplicate content is
    not mistaken for boilerplate. A template contains at most ``1 / share`` times as many subtrees as an average page,
    regardless of host size.

    The row with a null section applies to the whole host, and the other rows add section-specific subtrees. A section
    is the first directory in the URL path, or the empty string for top-level pages.
    """
    sources = pages.select(
        *_extract_host_and_section(), _sanitize_html_encoding().alias("text")
    ).filter("host <> ''")
    schema = "host string, section string, content long, layout array<long>, prose array<long>"
    outlines = sources.mapInArrow(_parse_outline_batches, schema).groupBy(
        "host", "section", "content"
    )
    section_pages = settled(
        outlines.agg(F.min(struct("layout", "prose")).alias("page"))
    )
    host_pages = section_pages.groupBy("host", "content").agg(
        F.min("page").alias("page")
    )

    def find_template_subtrees(distinct_pages: DataFrame, keys: list[str]) -> DataFrame:
        totals = distinct_pages.groupBy(*keys).agg(count("*").alias("total"))

        def find_frequent(kind: str, threshold: TemplateThreshold) -> DataFrame:
            occurrences = distinct_pages.select(
                *keys, explode(f"page.{kind}").alias("subtree")
            )
            counts = (
                occurrences.groupBy(*keys, "subtree")
                .count()
                .filter(col("count") >= threshold.pages)
            )
            return join_dimension(counts, totals, keys, salt_by="subtree").filter(
                threshold.reached(col("count"), col("total"))
            )

        return settled(
            find_frequent("layout", layout)
            .union(find_frequent("prose", prose))
            .select(*keys, "subtree")
        )

    host_subtrees = find_template_subtrees(host_pages, ["host"])
    section_subtrees = find_template_subtrees(section_pages, ["host", "section"]).join(
        host_subtrees, ["host", "subtree"], "left_anti"
    )
    subtrees = section_subtrees.unionByName(host_subtrees, allowMissingColumns=True)
    return settled(
        subtrees.groupBy("host", "section").agg(
            collect_list("subtree").alias("template")
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, id_col: str = "page_id"
) -> DataFrame:
    """Return ``(id, url, text, n_template_blocks)`` per row, using the given templates or learning them from ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    document order with a blank line. If a page marks up an article, only that article is kept. Null, empty or
    all-template pages return an empty string, and malformed markup is parsed on a best-effort basis. A URL without a
    host has no template. Null and duplicate ids pass through, and other columns are ignored.
    """
    templates = learn_site_templates(pages) if templates is None else templates
    if "section" not in templates.columns:
        templates = templates.withColumn("section", lit(None).cast("string"))
    by_host = templates.filter("section IS NULL").select("host", "template")
    by_section = templates.filter("section IS NOT NULL").select(
        "host", "section", col("template").alias("local")
    )
    sources = pages.select(
        col(id_col).alias("id"),
        "url",
        *_extract_host_and_section(),
        _sanitize_html_encoding().alias("text"),
    )
    schema = f"id {sources.schema['id'].dataType.simpleString()}, url string, text string, n_template_blocks long"
    sources = join_dimension(
        join_dimension(sources, by_host, ["host"], salt_by="id"),
        by_section,
        ["host", "section"],
        salt_by="id",
    )
    template = concat(*(coalesce(name, array()) for name in ("template", "local")))
    extracted = sources.select(
        "id", "url", "text", template.alias("template")
    ).mapInArrow(_extract_main_text_batches, schema)
    return extracted.withColumnRenamed("id", id_col)


def _extract_host_and_section() -> tuple[Column, Column]:
    host = lower(regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))
    section = regexp_extract(text_or_empty("url"), "^[^/?#]*://[^/?#]*/([^/?#]*)/", 1)
    return host.alias("host"), section.alias("section")


def _sanitize_html_encoding() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _parse_outline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hash_list_type = pa.list_(pa.int64())
    for batch in split_batches(batches):
        outlines = [PageOutline(html) for html in batch["text"].to_pylist()]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "section": batch["section"],
                "content": [hash_text(outline.main_text()) for outline in outlines],
                "layout": pa.array(
                    (outline.hashes(prose=False) for outline in outlines),
                    hash_list_type,
                ),
                "prose": pa.array(
                    (outline.hashes(prose=True) for outline in outlines), hash_list_type
                ),
            }
        )


def _extract_main_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, deleted_counts = [], []
        for html, template in zip(
            batch["text"].to_pylist(), batch["template"].to_numpy(zero_copy_only=False)
        ):
            outline = PageOutline(html)
            deleted_counts.append(
                0 if template is None else outline.delete(set(template.tolist()))
            )
            texts.append(outline.main_text())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "url": batch["url"],
                "text": texts,
                "n_template_blocks": deleted_counts,
            }
        )
