"""Learned suggestions: audience forecasts for plays and genres for untagged songs.

Both models are aggregates computed by Spark (group medians, co-occurrence
counts) joined back to the rows they score, so fitting and scoring partition
like any other job; only a handful of validation scores reach the driver to
pick the model.  Each family includes the plain prior, and a validation
split of the training rows decides how much the finer features are trusted,
so where the features carry no signal the model falls back to the prior.
Fitted models are stored as Parquet tables and reloaded to score new rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onair.functions import read_play_time, upper_name
from onair.operators.dedupe import latest_delivery
from onair.session import cut_lineage, stored

TEST_FROM = "2023-07-01"
VALID_FROM = "2023-06-01"


def _c(name: str) -> Column:
    return F.col(name)


# ------------------------------------------------------------------ audience forecast

def forecast_rows(plays: DataFrame) -> DataFrame:
    """De-duplicated plays with a readable start and a positive audience, with features."""
    kept = latest_delivery(plays).withColumn("start_ts", read_play_time("start_time"))
    return (kept.where(_c("start_ts").isNotNull())
                .select("daily_song_id", "show_id", "song_id", "start_ts", "num_of_listeners",
                        F.hour("start_ts").alias("hour"), F.dayofweek("start_ts").alias("weekday")))


# Candidate groupings (empty: the overall median) and shrinkage strengths.
GROUPINGS = [[], ["show_id"], ["hour"], ["weekday"], ["show_id", "hour"], ["song_id"]]
SHRINKAGE = [0, 50, 500]


@dataclass
class ListenerModel:
    """Predicts exp of a group's median log audience, shrunk toward the overall median."""

    grouping: list[str]
    shrinkage: int
    overall: float
    groups: DataFrame | None

    def predict(self, rows: DataFrame) -> DataFrame:
        base = F.lit(self.overall)
        if not self.grouping:
            return rows.withColumn("predicted", F.exp(base))
        k = F.lit(float(self.shrinkage))
        joined = rows.join(self.groups, self.grouping, "left")
        n = F.coalesce(_c("_n"), F.lit(0)).cast("double")
        shrunk = (n * F.coalesce(_c("_median"), base) + k * base) / F.greatest(n + k, F.lit(1.0))
        return joined.withColumn("predicted", F.exp(F.when(n > 0, shrunk).otherwise(base))).drop("_n", "_median")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"grouping": self.grouping, "shrinkage": self.shrinkage, "overall": self.overall}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").parquet(f"{path}/meta")
        if self.groups is not None:
            self.groups.write.mode("overwrite").parquet(f"{path}/groups")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ListenerModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        groups = spark.read.parquet(f"{path}/groups") if meta["grouping"] else None
        return ListenerModel(meta["grouping"], meta["shrinkage"], meta["overall"], groups)


def _log_y() -> Column:
    return F.log(_c("num_of_listeners").cast("double"))


def fit_listener_model(train: DataFrame, grouping: list[str], shrinkage: int) -> ListenerModel:
    overall = train.agg(F.percentile_approx(_log_y(), 0.5, 10000)).first()[0]
    groups = None
    if grouping:
        groups = train.groupBy(*grouping).agg(F.percentile_approx(_log_y(), 0.5, 10000).alias("_median"),
                                              F.count(F.lit(1)).alias("_n"))
    return ListenerModel(grouping, shrinkage, float(overall), groups)


def select_listener_model(train: DataFrame) -> ListenerModel:
    """Pick grouping and shrinkage on the last month of training, then refit on all of it.

    Every candidate is scored in one pass: the validation rows are left
    joined once to each grouping's medians (tables with one row per group,
    stored first, so that the join can split the plays of a hot song),
    and one aggregation averages the errors of all (grouping, shrinkage)
    pairs, so a single row of scores reaches the driver.
    """
    early = train.where(_c("start_ts") < F.lit(VALID_FROM).cast("timestamp"))
    valid = train.where(_c("start_ts") >= F.lit(VALID_FROM).cast("timestamp"))
    overall = early.agg(F.percentile_approx(_log_y(), 0.5, 10000)).first()[0]
    if overall is None:
        return fit_listener_model(train, [], 0)
    base = F.lit(float(overall))
    scored = valid.select(*{c for g in GROUPINGS for c in g}, _log_y().alias("_y"))
    candidates = [([], 0, base)]
    for i, grouping in enumerate(g for g in GROUPINGS if g):
        groups = stored(early.groupBy(*grouping)
                             .agg(F.percentile_approx(_log_y(), 0.5, 10000).alias(f"_m{i}"),
                                  F.count(F.lit(1)).cast("double").alias(f"_n{i}")), "early-medians")
        scored = scored.join(groups, grouping, "left")
        n = F.coalesce(_c(f"_n{i}"), F.lit(0.0))
        for k in SHRINKAGE:
            kk = F.lit(float(k))
            shrunk = (n * F.coalesce(_c(f"_m{i}"), base) + kk * base) / F.greatest(n + kk, F.lit(1.0))
            candidates.append((grouping, k, F.when(n > 0, shrunk).otherwise(base)))
    errors = scored.agg(*[F.avg(F.abs(pred - _c("_y"))).alias(f"_e{j}")
                          for j, (_, _, pred) in enumerate(candidates)]).first()
    scores = []
    for j, (grouping, k, _) in enumerate(candidates):
        err = errors[f"_e{j}"]
        scores.append((float("inf") if err is None else err, len(grouping), k, grouping))
    best = min(scores, key=lambda s: (s[0], s[1], s[2]))
    return fit_listener_model(train, best[3], best[2])


def listener_forecast(plays: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted audience for every test play (starts from ``TEST_FROM``), trained on earlier plays."""
    rows = cut_lineage(forecast_rows(plays))
    cut = F.lit(TEST_FROM).cast("timestamp")
    train = rows.where((_c("start_ts") < cut) & (_c("num_of_listeners") > 0))
    test = rows.where((_c("start_ts") >= cut) & (_c("num_of_listeners") > 0)).drop("num_of_listeners")
    model = select_listener_model(train)
    if model_path:
        model.save(plays.sparkSession, model_path)
        model = ListenerModel.load(plays.sparkSession, model_path)
    return model.predict(test).select("daily_song_id", _c("predicted").cast("double"))


# ------------------------------------------------------------------ genre suggestions

def _long(df: DataFrame) -> DataFrame:
    """``df`` marked as too long to broadcast: a row per song or album takes few bytes in a file, but many in memory."""
    return df.hint("merge")


def song_features(songs: DataFrame, credits: DataFrame, albums: DataFrame) -> DataFrame:
    """(song_id, feature) rows: album, album artist, each credited artist and language."""
    s = songs.select("song_id", "album_id", upper_name("languag").alias("lang"))
    album_artist = albums.select("album_id", _c("artist_id").alias("_aa")).distinct()
    parts = [
        s.where(_c("album_id").isNotNull()).select("song_id", F.concat(F.lit("album:"), _c("album_id")).alias("feature")),
        s.join(_long(album_artist), "album_id").where(_c("_aa").isNotNull())
         .select("song_id", F.concat(F.lit("album_artist:"), _c("_aa")).alias("feature")),
        credits.select("song_id", F.concat(F.lit("artist:"), _c("artist_id")).alias("feature")),
        s.where(_c("lang").isNotNull()).select("song_id", F.concat(F.lit("lang:"), _c("lang")).alias("feature")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


@dataclass
class GenreModel:
    """Smoothed naive Bayes over song features; ``smoothing`` None means the prior alone.

    score(song, g) = (1 + F) log p(g) + sum over the song's features f of
    log(1 + c(f, g) / (smoothing * p(g))), where c counts training songs with
    feature f tagged g and F is the song's number of features.  Only genres
    seen with one of the song's features, plus the most common genre, can win,
    so scoring never pairs every song with every genre.
    """

    smoothing: float | None
    priors: DataFrame
    counts: DataFrame

    def suggest(self, targets: DataFrame, features: DataFrame) -> DataFrame:
        p = self.priors
        top = p.orderBy(_c("log_prior").desc(), _c("genre_id").asc()).limit(1).select(
            _c("genre_id").alias("_top"), _c("log_prior").alias("_top_prior"))
        feats = features.join(_long(targets.select("song_id")), "song_id", "left_semi")
        nfeat = feats.groupBy("song_id").agg(F.count(F.lit(1)).alias("_f"))
        base = targets.select("song_id").join(_long(nfeat), "song_id", "left").join(F.broadcast(top), how="left")
        base = base.select("song_id", F.coalesce("_f", F.lit(0)).alias("_f"), "_top", "_top_prior")
        fallback = base.select("song_id", _c("_top").alias("genre_id"),
                               ((1 + _c("_f")) * _c("_top_prior")).alias("score"))
        if self.smoothing is None:
            return fallback.select("song_id", "genre_id")
        a = F.lit(float(self.smoothing))
        evidence = (feats.join(_long(self.counts), "feature").join(F.broadcast(p), "genre_id")
                         .groupBy("song_id", "genre_id")
                         .agg(F.sum(F.log1p(_c("c") / (a * F.exp("log_prior")))).alias("_gain"),
                              F.first("log_prior").alias("log_prior")))
        scored = (evidence.join(_long(base.select("song_id", "_f")), "song_id")
                          .select("song_id", "genre_id", ((1 + _c("_f")) * _c("log_prior") + _c("_gain")).alias("score")))
        both = scored.unionByName(fallback)
        best = both.groupBy("song_id").agg(F.max_by("genre_id", F.struct("score", -_c("genre_id"))).alias("genre_id"))
        return best

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps({"smoothing": self.smoothing}),)], "meta string") \
             .write.mode("overwrite").parquet(f"{path}/meta")
        self.priors.write.mode("overwrite").parquet(f"{path}/priors")
        self.counts.write.mode("overwrite").parquet(f"{path}/counts")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "GenreModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        return GenreModel(meta["smoothing"], spark.read.parquet(f"{path}/priors"),
                          spark.read.parquet(f"{path}/counts"))


SMOOTHINGS = [None, 100.0, 20.0, 5.0, 1.0]


def fit_genre_model(labels: DataFrame, features: DataFrame, genres: DataFrame,
                    smoothing: float | None) -> GenreModel:
    n = labels.select(F.count_distinct("song_id")).scalar()
    per_genre = labels.groupBy("genre_id").agg(F.count_distinct("song_id").alias("_songs"))
    g = F.lit(genres.select(F.count_distinct("genre_id")).scalar())
    priors = (genres.select("genre_id").distinct().join(per_genre, "genre_id", "left")
                    .select("genre_id", F.log((F.coalesce("_songs", F.lit(0)) + 1) / (n + g)).alias("log_prior")))
    counts = (features.join(_long(labels), "song_id").groupBy("feature", "genre_id")
                      .agg(F.count(F.lit(1)).alias("c")))
    return GenreModel(smoothing, priors, counts)


def validation_hit_rates(model: GenreModel, check_songs: DataFrame, check_labels: DataFrame,
                         features: DataFrame, smoothings: list[float | None]) -> dict[float | None, float]:
    """Share of ``check_songs`` whose suggestion is among their labels, for every smoothing at once.

    The fitted counts do not depend on the smoothing, so each candidate adds
    one sum to the same evidence aggregation and one ``max_by`` to the same
    per-song pick; a single row of hit counts reaches the driver.
    """
    p = model.priors
    top = p.orderBy(_c("log_prior").desc(), _c("genre_id").asc()).limit(1).select(
        _c("genre_id").alias("_top"), _c("log_prior").alias("_top_prior"))
    feats = features.join(_long(check_songs), "song_id", "left_semi")
    nfeat = feats.groupBy("song_id").agg(F.count(F.lit(1)).alias("_f"))
    base = (check_songs.join(_long(nfeat), "song_id", "left").join(F.broadcast(top), how="left")
                       .select("song_id", F.coalesce("_f", F.lit(0)).alias("_f"), "_top", "_top_prior"))
    real = [a for a in smoothings if a is not None]
    gains = [F.sum(F.log1p(_c("c") / (F.lit(float(a)) * F.exp("log_prior")))).alias(f"_g{i}")
             for i, a in enumerate(real)]
    evidence = (feats.join(_long(model.counts), "feature").join(F.broadcast(p), "genre_id")
                     .groupBy("song_id", "genre_id").agg(F.first("log_prior").alias("log_prior"), *gains)
                     .join(_long(base.select("song_id", "_f")), "song_id"))
    fallback = base.select("song_id", _c("_top").alias("genre_id"), "_f", _c("_top_prior").alias("log_prior"),
                           *[F.lit(0.0).alias(f"_g{i}") for i in range(len(real))])
    both = evidence.unionByName(fallback)
    prior_score = (1 + _c("_f")) * _c("log_prior")
    picks = both.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("_candidates"),
        *[F.max_by("genre_id", F.struct(prior_score + _c(f"_g{i}"), -_c("genre_id"))).alias(f"_pick{i}")
          for i in range(len(real))])
    labels = check_labels.groupBy("song_id").agg(F.collect_set("genre_id").alias("_tags"))
    scored = base.select("song_id", "_top").join(_long(picks), "song_id", "left").join(_long(labels), "song_id", "left")
    hit = lambda col: F.sum(F.coalesce(F.array_contains("_tags", _c(col)), F.lit(False)).cast("int"))
    row = scored.agg(F.count(F.lit(1)).alias("n"), hit("_top").alias("_h_prior"),
                     *[hit(f"_pick{i}").alias(f"_h{i}") for i in range(len(real))]).first()
    n = row["n"] or 0
    rates: dict[float | None, float] = {}
    for a in smoothings:
        h = row["_h_prior"] if a is None else row[f"_h{real.index(a)}"]
        rates[a] = (h or 0) / n if n else 0.0
    return rates


def untagged_song_genres(songs: DataFrame, tags: DataFrame, genres: DataFrame, credits: DataFrame,
                         albums: DataFrame, model_path: str | None = None) -> DataFrame:
    """One existing genre per song that is untagged or held out (song_id divisible by 10)."""
    valid_tags = tags.select("song_id", "genre_id").join(genres.select("genre_id").distinct(), "genre_id").distinct()
    catalogue = songs.select("song_id").distinct()
    tagged = stored(valid_tags.join(_long(catalogue), "song_id", "left_semi"), "tagged-songs")
    held = _c("song_id") % 10 == 0
    train = tagged.where(~held)
    features = cut_lineage(song_features(songs, credits, albums))
    # validation split of the training songs picks the smoothing
    inner = _c("song_id") % 10 == 5
    fit_part, check_part = train.where(~inner), train.where(inner)
    check_songs = check_part.select("song_id").distinct()
    early = fit_genre_model(fit_part, features, genres, None)
    early = GenreModel(None, stored(early.priors, "early-priors"), stored(early.counts, "early-counts"))
    rates = validation_hit_rates(early, check_songs, check_part, features, SMOOTHINGS)
    chosen = max(SMOOTHINGS, key=lambda a: (rates[a], -SMOOTHINGS.index(a)))
    model = fit_genre_model(train, features, genres, chosen)
    if model_path:
        model.save(songs.sparkSession, model_path)
        model = GenreModel.load(songs.sparkSession, model_path)
    targets = (catalogue.join(_long(tagged.select("song_id").distinct()), "song_id", "left_anti")
                        .unionByName(tagged.where(held).select("song_id").distinct()))
    return model.suggest(targets, features).select("song_id", _c("genre_id").cast("long"))
