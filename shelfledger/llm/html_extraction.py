"""Extract the main text of web pages. Partitions are processed independently, with no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from shelfledger.llm.quality_rules import DEFAULT_RULES, apply_rules
from shelfledger.llm.text_density import extract_main_content


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, via ``text_density``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. HTML entities are decoded, whitespace within a block is collapsed to a single space,
    and blocks are joined with newlines in document order.

    A page that is null, empty, or contains only links and boilerplate yields an empty string.
    Malformed HTML is parsed leniently, as in a browser. If subtrees tie on text density, the first
    is chosen as the core of the content.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_content(page.as_py() or "") for page in html_batch),
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf(make_valid_utf8("html")))


def label_by_content(pages_df: DataFrame) -> DataFrame:
    """Build ``url_filter`` labels from previously fetched pages, one per input row.

    Returns ``url`` and ``bad``, which is true if the page's main text fails the quality rules.
    """
    texts_df = extract_main_text(pages_df.select("url", "html"))
    return apply_rules(texts_df, DEFAULT_RULES).select(
        "url", (~col("kept")).alias("bad")
    )
