"""New songs for each listener, from what they and others played before.

The model: a listener next plays a song with the probability

    (1 - w) * P(song) + w * P(artist | listener) * P(song | artist)

Songs and artists are counted by listener, so that nobody's repeats weigh more. The weight ``w`` of a
listener's own artists is learned: it is the one under which the latest part of the past was most
likely, given the part before it.

Both terms grow with a song's number of listeners. The best new songs of someone who knows h songs are
thus among the first h + 10 of all songs, or of one of their artists, and only those are scored. The
number of candidates grows with the past plays, not with listeners times songs, and no song that would
score higher is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_ids
from encore.plans.warehouse import stored

WEIGHTS = tuple(w / 20 for w in range(1, 20))


def first_plays(songplay: DataFrame) -> DataFrame:
    """Each listener ('' excluded) and song with the first play, and the song's artist: the least id,
    should the catalog give several."""
    return (songplay.where(F.col("user_id") != "").groupBy("user_id", "song_id")
            .agg(F.min("start_time").alias("first_play"), F.min("artist_id").alias("artist_id")))


def _song_counts(past: DataFrame) -> DataFrame:
    """Listeners of each song, and of all songs of its artist."""
    songs = past.groupBy("song_id").agg(F.min("artist_id").alias("artist_id"),
                                        F.count(F.lit(1)).alias("listeners"))
    artists = songs.groupBy("artist_id").agg(F.sum("listeners").alias("artist_listeners"))
    return songs.join(artists, "artist_id")


def _known_artists(past: DataFrame, songs: DataFrame) -> DataFrame:
    """How many songs of each artist, and of all, a listener knows."""
    known = (past.select("user_id", "song_id").join(songs.select("song_id", "artist_id"), "song_id")
             .groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("known_of_artist")))
    return known.join(known.groupBy("user_id").agg(F.sum("known_of_artist").alias("known")), "user_id")


def _terms() -> tuple[Column, Column]:
    popular = F.col("listeners") / F.col("total")
    own = F.coalesce(F.col("known_of_artist") / F.col("known"), F.lit(0.0))
    return popular, own * F.col("listeners") / F.col("artist_listeners")


def learned_weight(past: DataFrame, share: float = 0.2) -> float:
    """The weight of a listener's own artists under which the latest ``share`` of first plays is most
    likely, given those before. 0.5 if there is nothing to learn from."""
    seconds = F.unix_seconds(F.col("first_play").cast("timestamp"))
    moment = past.select(F.percentile_approx(seconds, 1 - share, 1000)).first()[0]
    if moment is None:
        return 0.5
    early, late = past.where(seconds < moment), past.where(seconds >= moment)
    songs = _song_counts(early)
    known = _known_artists(early, songs)
    popular, own = _terms()
    fit = (late.select("user_id", "song_id").join(songs, "song_id")
           .join(known.select("user_id", "known").distinct(), "user_id", "left_semi")
           .join(known, ["user_id", "artist_id"], "left")
           .crossJoin(F.broadcast(early.agg(F.count(F.lit(1)).alias("total"))))
           .agg(*[F.sum(F.log((1 - w) * popular + w * own)).alias(str(w)) for w in WEIGHTS]).first())
    return max(WEIGHTS, key=lambda w: fit[str(w)]) if fit[0] is not None else 0.5


def recommend_songs(past: DataFrame, n: int = 10, weight: float | None = None) -> DataFrame:
    """The ``n`` songs that each listener of ``past`` is most likely to play next of those that others
    know and they don't, or all such songs if there are fewer. Ties go by song id.

    ``past`` is :func:`first_plays` up to some moment. The first places of a ranking meet nearly all
    listeners; Spark splits these joins where one place has too many rows for a task.
    """
    w = learned_weight(past) if weight is None else weight
    songs = stored(_song_counts(past), "song-counts")
    known = stored(_known_artists(past, songs), "known-artists")
    # Songs with equally many listeners are dealt over many groups, each numbered on its own.
    order = -F.col("listeners") * 1000 + F.pmod(F.hash("song_id"), F.lit(1000))
    ranked = with_dense_ids(songs.withColumn("_order", order), "place", ["_order", "song_id"], start=1,
                            coarse=F.floor(F.col("_order") / 1000))
    of_artist = songs.withColumn("place", F.row_number().over(
        Window.partitionBy("artist_id").orderBy(F.col("listeners").desc(), "song_id")))

    def first(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(1).cast("bigint"), count + n)).alias("place")

    candidates = (
        known.select("user_id", "known").distinct().select("user_id", first(F.col("known")))
        .join(ranked, "place").select("user_id", "song_id")
        .union(known.select("user_id", "artist_id", first(F.col("known_of_artist")))
               .join(of_artist, ["artist_id", "place"]).select("user_id", "song_id"))
        .distinct().join(past.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti"))
    popular, own = _terms()
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "song_id")
    return (candidates.join(songs, "song_id").join(known, ["user_id", "artist_id"], "left")
            .crossJoin(F.broadcast(past.agg(F.count(F.lit(1)).alias("total"))))
            .select("user_id", "song_id", ((1 - w) * popular + w * own).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "song_id", "score"))


def recommendation_quality(found: DataFrame, past: DataFrame, later: DataFrame) -> DataFrame:
    """One row: songs that listeners of the past first played later (``later_pairs``, of songs known
    before), how many of them were recommended, that share, and how many ``random_hits`` as many songs
    drawn at random from each listener's candidates would have had."""
    per_user = (past.groupBy("user_id").agg(F.count(F.lit(1)).alias("_known"))
                .join(found.groupBy("user_id").agg(F.count(F.lit(1)).alias("_given")), "user_id"))
    total = past.agg(F.count_distinct("song_id").alias("_songs"))
    hit = found.select("user_id", "song_id", F.lit(1).alias("_hit"))
    return (later.select("user_id", "song_id").join(past.select("song_id"), "song_id", "left_semi")
            .join(per_user, "user_id").join(hit, ["user_id", "song_id"], "left")
            .crossJoin(F.broadcast(total))
            .agg(F.count(F.lit(1)).alias("later_pairs"), F.count("_hit").alias("recommended"),
                 (F.count("_hit") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("share"),
                 F.sum(F.col("_given") / (F.col("_songs") - F.col("_known"))).alias("random_hits")))
