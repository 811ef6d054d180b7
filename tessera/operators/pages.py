"""Web-page corpus jobs: plain-text excerpts, metadata with fallbacks, category lists, feeds.

All parsing is regular expressions inside Spark SQL functions, so it runs in
the JVM over whole pages; nothing is parsed row by row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WS = r"[\t\n\x0B\f\r ]+"
DROP_BLOCKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
TAG = r"(?s)<[^>]*>"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: str | Column) -> Column:
    """Each run of white space becomes one space; ends trimmed."""
    return F.regexp_replace(F.regexp_replace(_c(c), WS, " "), r"^ | $", "")


def plain_text(html: str | Column) -> Column:
    """Markup removed: script, style and comment blocks with their content first, then every tag."""
    return collapse_ws(F.regexp_replace(F.regexp_replace(_c(html), DROP_BLOCKS, ""), TAG, ""))


def page_excerpts(pages: DataFrame, words: int = 45) -> DataFrame:
    """Word count and the first ``words`` words of each page's plain text."""
    text = pages.select("page_id", plain_text("html").alias("_t"))
    tokens = F.when(F.col("_t") == "", F.array().cast("array<string>")).otherwise(F.split("_t", " "))
    return text.select("page_id", F.size(tokens).cast("int").alias("words"),
                       F.array_join(F.slice(tokens, 1, words), " ").alias("excerpt"))


def url_path(url: str | Column) -> Column:
    return F.regexp_extract(_c(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def url_host(url: str | Column) -> Column:
    authority = F.regexp_extract(_c(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", ""))


def path_segments(url: str | Column) -> Column:
    """Non-empty segments of the URL path."""
    return F.filter(F.split(url_path(url), "/"), lambda s: s != "")


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def page_metadata(pages: DataFrame, default_lang: str = "en") -> DataFrame:
    """Canonical URL, host, language and title, each with fallbacks."""
    segs = path_segments("url")
    canonical = F.regexp_replace(F.regexp_replace("url", r"[?#].*$", ""), r"index\.html$", "")
    html_lang = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([^\"'\s>]+)", 1))
    first = F.try_element_at(segs, F.lit(1))
    path_lang = F.when(first.rlike(r"^[A-Za-z]{2}$"), F.lower(first))
    title = plain_text(F.regexp_extract("html", r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1))
    h1 = plain_text(F.regexp_extract("html", r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1))
    last = F.try_element_at(segs, F.lit(-1))
    host = url_host("url")
    return pages.select(
        "page_id", canonical.alias("canonical_url"), host.alias("host"),
        F.coalesce(_blank_to_null(html_lang), path_lang, F.lit(default_lang)).alias("lang"),
        F.coalesce(_blank_to_null(title), _blank_to_null(h1), _blank_to_null(last), host).alias("title"))


def category_index(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Pages under each known category, taken from the first URL path segment (lower-cased).

    The category list is a small literal table, so it is broadcast.
    """
    first = F.lower(F.try_element_at(path_segments("url"), F.lit(1)))
    tagged = pages.select("page_id", first.alias("category")).where(F.col("category").isNotNull())
    return tagged.join(F.broadcast(categories), "category").select("category", "page_id")


def latest_documents(docs: DataFrame, date: str = "date", key: str = "page_id", n: int = 20,
                     draft: str = "draft", keep: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest documents, then drafts removed: the limit comes first, so fewer may remain."""
    newest = docs.orderBy(F.col(date).desc(), F.col(key).asc()).limit(n)
    return newest.where(~F.coalesce(F.col(draft), F.lit(False))).select(key, date, *keep)
