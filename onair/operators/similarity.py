"""Joining texts that differ by few edits, without comparing all pairs.

Two texts may differ by a number of edits that grows with the longer one's
length.  Cut the longer text into one piece more than the edits allowed: one
piece at least survives them unchanged, and it stands in the shorter text at
most a few places from where it was.  So both texts are listed under their
pieces, an equality join on (length, piece number, piece) finds all
candidates, and the join itself measures the distance of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.session import stored


def _pieces(texts: DataFrame, per_edit: int) -> DataFrame:
    """Each text with its pieces: ``size``, ``part``, ``piece``, and the number of edits it allows."""
    edits = F.floor(F.char_length("text") / per_edit).cast("int")
    cut = (texts.withColumns({"size": F.char_length("text"), "edits": edits}).where("edits > 0")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits")))))
    return cut.selectExpr("text AS longer", "edits", "size", "part",
                          f"substring(text, {_start('part')} + 1, {_start('(part + 1)')} - {_start('part')}) AS piece")


def _start(part: str) -> str:
    """Where piece number ``part`` of a text of length ``size`` begins."""
    return f"int(({part} * size) div (edits + 1))"


def _probes(texts: DataFrame, per_edit: int) -> DataFrame:
    """Each text with every stretch that could be an unchanged piece of an equally long or longer text.

    If the first pieces are the ones with edits, piece ``part`` has moved by at
    most ``part`` places seen from the left, and by at most ``edits - part``
    seen from the right end.
    """
    longest = F.floor(F.char_length("text") * per_edit / (per_edit - 1)).cast("int")
    sizes = (texts.select("text", F.char_length("text").alias("own"), F.explode(F.sequence(F.char_length("text"), longest)).alias("size"))
                  .withColumn("edits", F.floor(F.col("size") / per_edit).cast("int")).where("edits > 0 AND size - own <= edits"))
    parts = (sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
                  .selectExpr("*", f"{_start('part')} AS start", f"{_start('(part + 1)')} - {_start('part')} AS width")
                  .selectExpr("*", "greatest(0, start - part, start - (size - own) - (edits - part)) AS low",
                              "least(own - width, start + part, start - (size - own) + (edits - part)) AS high")
                  .where("low <= high"))
    return (parts.withColumn("at", F.explode(F.sequence("low", "high")))
                 .selectExpr("text AS shorter", "size", "part", "substring(text, at + 1, width) AS piece").distinct())


def similar_texts(texts: DataFrame, per_edit: int = 5) -> DataFrame:
    """``text_1``, ``text_2``, ``distance`` of all different texts with one edit or less per ``per_edit`` code points.

    ``texts`` has a column ``text`` of distinct values; NULL and empty texts
    match nothing.  An edit inserts, deletes or replaces one code point, and
    the longer text's length counts.  ``text_1`` comes first in code point order.
    """
    texts = texts.select("text").where("text <> ''")
    pieces = stored(_pieces(texts, per_edit), "text-pieces")
    probes = stored(_probes(texts, per_edit), "text-probes")
    ordered = "(char_length(shorter) < size OR shorter < longer)"
    near = "levenshtein(shorter, longer, edits) >= 0"
    found = probes.join(pieces, ["size", "part", "piece"]).where(f"{ordered} AND {near}").select("shorter", "longer").distinct()
    return found.select(F.least("shorter", "longer").alias("text_1"), F.greatest("shorter", "longer").alias("text_2"),
                        F.levenshtein("shorter", "longer").alias("distance"))
