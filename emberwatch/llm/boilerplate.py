"""Boilerplate lines of web sites: lines that a large share of a host's pages repeat.

Pages are cut into visible text lines. A line is boilerplate on a host where
more than ``max_share`` of the host's pages hold it; such lines are dropped
from every page of that host. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.storage import stored

MAX_SHARE = 0.1
MIN_PAGES = 3

#: Elements that begin a new line of text when shown.
BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|"
    "li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul"
)

#: The named character references that markup itself needs.
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; an address without a host gives an empty one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def text_lines(html: Column) -> Column:
    """Visible lines of a page in order, trimmed, without empty ones; a null page has none.

    Comments, scripts and styles go; one that never closes runs to the end of
    the page, as in a browser.
    """
    unseen = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
    text = F.regexp_replace(F.coalesce(html, F.lit("")), unseen, "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z][^>]*>|<![^>]*>", "")
    for name, sign in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(sign))
    lines = F.transform(F.split(F.regexp_replace(text, r"[^\S\n]+", " "), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def drop_boilerplate(
    pages: DataFrame,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add host, n_lines, n_dropped and text (kept lines joined by newlines) to every page.

    A line goes where more than ``max_share`` of the host's pages, and at
    least ``min_pages`` of them, hold it; a line counts once per page. Pages of
    a host with the same lines count as one page, so that copies of an article
    do not make it boilerplate. Pages without a host form one site.

    A host has at most (lines per page / ``max_share``) such lines, so its list
    stays small, and only that list is joined to the pages. Counts are summed
    within each task before the shuffle; a host that holds much of the data is
    split by adaptive execution in the final join.
    """
    parsed = pages.withColumns({"host": host_of(F.col(url_col)), "_lines": text_lines(F.col(html_col))})
    hashes = F.array_distinct(F.transform("_lines", lambda line: F.xxhash64(line)))
    # The null line stands for the page itself, so one count gives both.
    counted = (
        parsed.select("host", hashes.alias("lines"))
        .distinct()
        .select("host", F.explode(F.concat("lines", F.array(F.lit(None).cast("bigint")))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("line").isNull() | (F.col("pages") >= min_pages))
    )
    counts = stored(counted, "site-lines")
    sites = counts.where("line is null").select("host", F.col("pages").alias("site_pages"))
    frequent = (
        counts.where("line is not null")
        .join(sites, "host")
        .where(F.col("pages") > max_share * F.col("site_pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("_frequent"))
    )
    kept = F.filter("_lines", lambda line: ~F.array_contains(F.coalesce("_frequent", F.expr("cast(array() as array<bigint>)")), F.xxhash64(line)))
    return (
        parsed.join(stored(frequent, "site-boilerplate"), "host", "left")
        .withColumn("_kept", kept)
        .withColumns({"n_lines": F.size("_lines").cast("bigint"), "n_dropped": (F.size("_lines") - F.size("_kept")).cast("bigint"), "text": F.array_join("_kept", "\n")})
        .drop("_lines", "_kept", "_frequent")
    )
