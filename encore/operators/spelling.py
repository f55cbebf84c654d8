"""Catalog songs for plays whose artist or title is spelt slightly differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.operators.model import play_events


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form, without outer white space, in lower case."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).strip().lower(), na_action="ignore")


def _most_edits(n: Column, m: Column) -> Column:
    """The edits allowed between texts of ``n`` and ``m`` characters: one for five of the longer."""
    return F.floor(F.greatest(n, m) / 5)


def _close_lengths(n: Column) -> Column:
    """The lengths of all texts that can be close to one of ``n`` characters."""
    return F.sequence(F.ceil(n * 4 / 5), F.floor(n * 5 / 4))


def _piece(text: Column, m: Column, edits: Column, i: Column, shift: Column) -> Column:
    """Piece ``i`` of the ``edits + 1`` even ones of a text of ``m`` characters, as found in ``text``
    moved by ``shift``. It is marked with the three numbers, so that only equal cuts compare."""
    start = F.floor(i * m / (edits + 1))
    size = F.floor((i + 1) * m / (edits + 1)) - start
    found = F.substring(text, (start + shift + 1).cast("int"), size.cast("int"))
    return F.concat_ws(" ", m, edits, i, found)


def _pieces(text: Column) -> Column:
    """A text cut into one piece more than it may have edits, for each number of edits that texts
    close to it allow. So one piece is left whole in any of them."""
    m, none = F.char_length(text), F.lit(0).cast("bigint")
    return F.flatten(F.transform(F.sequence(F.floor(m / 5), F.floor(m / 4)), lambda edits: F.transform(
        F.sequence(none, edits), lambda i: _piece(text, m, edits, i, none))))


def _places(text: Column) -> Column:
    """What ``text`` holds wherever a piece of a close text can lie in it. A piece moved by s takes s
    edits before it, and after it as many as are needed to make up for the difference in length."""
    n, none = F.char_length(text), F.lit(0).cast("bigint")

    def of_length(m: Column) -> Column:
        edits = _most_edits(n, m)
        shifts = F.sequence(F.ceil((n - m - edits) / 2), F.floor((n - m + edits) / 2))
        return F.flatten(F.transform(F.sequence(none, edits), lambda i: F.transform(
            shifts, lambda shift: _piece(text, m, edits, i, shift))))

    return F.array_distinct(F.flatten(F.transform(_close_lengths(n), of_length)))


def close_texts(left: DataFrame, right: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All pairs of ``left.text`` and ``right.other``, equal in ``by``, with their ``edits``: at most one
    for five characters of the longer text. Both inputs hold distinct rows without NULLs.

    Without ``by``, texts meet only if a piece of one lies near its place in the other, which every such
    pair has. Within the groups of ``by``, which hold few texts each, all of close length meet. The
    rows are small but their comparison is not, so they are dealt to a full set of tasks.
    """
    text, other = F.col("text"), F.col("other")
    keys = ((_close_lengths(F.char_length(text)), F.array(F.char_length(other).cast("bigint"))) if by
            else (_places(text), _pieces(other)))
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [side.select("*", F.explode(key).alias("_key")).repartition(tasks, *by, "_key")
             for side, key in zip((left, right), keys)]
    most = "cast(floor(greatest(char_length(text), char_length(other)) / 5) as int)"
    pairs = (sides[0].join(sides[1], [*by, "_key"]).drop("_key")
             .withColumn("edits", F.expr(f"levenshtein(text, other, {most})"))  # -1 beyond the most
             .where("edits >= 0"))
    return pairs if by else pairs.distinct()


def missing_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played artists and songs that the catalog has under no such names: ``plays``, and both texts in
    plain form."""
    known = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
    return (play_events(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
            .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
            .join(known, ["artist", "song"], "left_anti")
            .select("*", plain_text("artist").alias("plain_artist"),
                    plain_text("song").alias("plain_song")))


def plain_catalog(songs: DataFrame) -> DataFrame:
    """Distinct song ids with artist and title in plain form; rows without one of the three are left
    out."""
    return (songs.select("song_id", "artist_name", "title").dropna().distinct()
            .select("song_id", plain_text("artist_name").alias("catalog_artist"),
                    plain_text("title").alias("other")).distinct())


def suggest_catalog_matches(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each missing song all catalog songs whose artist and title are both close to it.

    ``missing`` is :func:`missing_songs` and ``catalog`` :func:`plain_catalog`, both best stored. Artists
    are compared first, each different name once; then titles, only between artists that are close.
    """
    artists = close_texts(missing.select(F.col("plain_artist").alias("text")).distinct(),
                          catalog.select(F.col("catalog_artist").alias("other")).distinct()).select(
        F.col("text").alias("plain_artist"), F.col("other").alias("catalog_artist"),
        F.col("edits").alias("_artist_edits"))
    wanted = (missing.select("plain_artist", F.col("plain_song").alias("text")).distinct()
              .join(artists, "plain_artist"))
    titles = close_texts(wanted, catalog.select("catalog_artist", "other").distinct(),
                         by=("catalog_artist",))
    return (missing.join(titles.withColumnRenamed("text", "plain_song"), ["plain_artist", "plain_song"])
            .join(catalog, ["catalog_artist", "other"])
            .groupBy("artist", "song", "song_id")
            .agg(F.first("plays").alias("plays"),
                 F.min(F.col("edits") + F.col("_artist_edits")).cast("int").alias("edits")))
