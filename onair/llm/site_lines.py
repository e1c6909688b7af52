"""Removal of boilerplate lines by their frequency within a site.

A line that recurs on a host's pages beside different text is part of the
site's frame, however common or rare it is elsewhere.  Text that recurs since
the pages themselves are near copies of one another is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import unused_name
from onair.session import stored

LINES = "split({text}, '\\n', -1)"

#: Each mask gives a sketch of a page: the least of its word triples' hashes under that mask.
MASKS = (0, 0x5A3C96E10F4B7D28, 0x2E71C05BD9863AF4, 0x714DF82A36B5C09E,
         0x1B87E4D39C60F2A5, 0x63F05A7C81DE2B49, 0x49A21D96E7350CFB, 0x37DC6B08542FA9E1)
#: Part of a line's pages that must differ in their sketches, or the pages are near copies.
LEAST_SPREAD = 0.4


def _sketches(text: str) -> F.Column:
    """One value per mask; two texts agree in about the share of word triples that they have in common."""
    triples = (f"transform(transform(array(split({text}, '\\\\s+')), w -> transform(w, (x, i) -> "
               "xxhash64(x, get(w, i + 1), get(w, i + 2)))), t -> array({}))[0]")
    return F.expr(triples.format(", ".join(f"array_min(transform(t, x -> x ^ {mask}L))" for mask in MASKS)))


def boilerplate_lines(docs: DataFrame, most_share: float = 0.002, fewest_pages: int = 5,
                      host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``host``, ``line`` (hash), ``pages`` and ``share`` of frame lines on more than ``most_share`` of a host's pages.

    Pages of a host with the same text count once.  A line needs
    ``fewest_pages`` pages, or all pages of a site that has fewer, but at least
    two.  The pages must also differ apart from the line, so that near copies
    of one page do not turn its own text into boilerplate, however many they
    are.  So a frame also stays where it makes up most of each page's words.
    Blank lines never count.  Lines are compared by a 64-bit hash of their exact characters.
    Pages without a host form one site.
    """
    lines = F.expr(f"array_distinct(transform(filter({LINES.format(text='text')}, x -> trim(x) <> ''), x -> xxhash64(x)))")
    pages = (docs.select(F.col(host_col).alias("host"), F.col(text_col).alias("text")).where("text is not null")
                 .select("host", F.xxhash64("text").alias("page"), F.struct(lines.alias("lines"), _sketches("text").alias("sketches")).alias("seen"))
                 .groupBy("host", "page").agg(F.first("seen").alias("seen")).select("host", "seen.*"))
    pages = stored(pages, "site-pages")
    totals = pages.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("total"))
    needed = F.greatest(F.lit(2), F.least(F.lit(fewest_pages), F.col("total")))
    counts = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
    common = stored(counts.where("pages > 1").join(totals, F.col("host").eqNullSafe(F.col("_host")))
                          .withColumn("share", F.col("pages") / F.col("total"))
                          .where((F.col("share") > most_share) & (F.col("pages") >= needed))
                          .select("host", "line", "pages", "share"), "common-lines")
    keys = common.select(F.col("host").alias("_host"), F.col("line").alias("_line"), "pages", "share")
    same = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
    differing = (pages.select("host", "sketches", F.explode("lines").alias("line")).join(keys, same)
                      .select("host", "line", "pages", "share", F.posexplode("sketches").alias("mask", "sketch")).distinct()
                      .groupBy("host", "line", "pages", "share").agg(F.count("*").alias("sketches")))
    spread = (F.col("sketches") / len(MASKS) - 1) / (F.col("pages") - 1)
    return differing.where(spread >= LEAST_SPREAD).select("host", "line", "pages", "share")


def drop_site_lines(docs: DataFrame, most_share: float = 0.002, fewest_pages: int = 5,
                    host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines cut from each whole text, and their number in ``dropped_lines``.

    Every row stays, even if its text becomes empty; a null text stays null
    with no line dropped.  See :func:`boilerplate_lines` for what is cut.  A
    host has at most its pages' mean number of lines divided by ``most_share``
    such lines; they are stored, and sent to the documents where small.  A
    column already named ``dropped_lines`` is replaced.
    """
    found = boilerplate_lines(docs, most_share, fewest_pages, host_col, text_col)
    host, common, rest = (unused_name(docs, c) for c in ("host", "common", "kept"))
    by_host = stored(found.groupBy(F.col("host").alias(host)).agg(F.collect_list("line").alias(common)), "site-lines")
    lines = LINES.format(text=f"`{text_col}`")
    kept = F.expr(f"filter({lines}, x -> not array_contains({common}, xxhash64(x)))")
    marked = (docs.join(by_host, F.col(host_col).eqNullSafe(F.col(host)), "left")
                  .withColumn(rest, F.when(F.col(common).isNotNull(), kept)))
    dropped = F.coalesce(F.size(F.expr(lines)) - F.size(rest), F.lit(0))
    return (marked.withColumn("dropped_lines", dropped)
                  .withColumn(text_col, F.when(F.col("dropped_lines") > 0, F.array_join(rest, "\n")).otherwise(F.col(text_col)))
                  .drop(host, common, rest))
