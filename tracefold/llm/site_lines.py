"""Remove a site's boilerplate lines from its pages.

A line's frequency is relative to its site: the pages of the host that contain
it, divided by all pages of the host.  Lines over ``RATIO`` are navigation,
banners and footers, and are dropped from every page of the host.  A line on fewer
than ``MIN_PAGES`` pages always stays, as small sites say little about frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.sources.storage import checkpoint_root

RATIO, MIN_PAGES = 0.3, 3
_HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BLOCK = (
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|"
    r"ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def visible_lines(html: Column) -> Column:
    """Text lines of a page: one for each block of its HTML, spaces collapsed, none empty."""
    text = F.regexp_replace(F.coalesce(html.cast("string"), F.lit("")), _HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCK, "\n"), "<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.filter(lines, lambda line: line != "")


def drop_site_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``page_id, host, text, n_lines, n_dropped`` for every row of ``pages``.

    Each row counts as a page.  A page whose URL is null or has no host keeps all its
    lines; null HTML has none.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    lines = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), visible_lines(F.col(html_col)).alias("_lines"))
    sited = lines.where("host IS NOT NULL")
    totals = sited.groupBy("host").agg(F.count(F.lit(1)).alias("_pages"))
    held = sited.select("host", F.explode(F.array_distinct(F.transform("_lines", lambda line: F.xxhash64(line)))).alias("_line"))
    common = held.groupBy("host", "_line").agg(F.count(F.lit(1)).alias("_holding")).where(F.col("_holding") >= min_pages)
    common = common.join(totals, "host").where(F.col("_holding") > ratio * F.col("_pages"))
    # At most (lines of an average page / ratio) lines of a host can be that common.
    common = common.groupBy("host").agg(F.collect_set("_line").alias("_common"))
    common = common.checkpoint()  # stored, so that Spark can split a large host in the join below
    kept = F.when(
        F.col("_common").isNotNull(),
        F.filter("_lines", lambda line: ~F.array_contains("_common", F.xxhash64(line))),
    ).otherwise(F.col("_lines"))
    return lines.join(common, "host", "left").select(
        "page_id",
        "host",
        F.array_join(kept, "\n").alias("text"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(kept)).alias("n_dropped"),
    )
