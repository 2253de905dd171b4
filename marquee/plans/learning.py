"""Models learned from the catalogue: rating prediction, vote forecasts, clusters.

Training runs on Spark ML, which fits models with distributed passes over
the data (gradient and k-means statistics are aggregated per task and
merged), so no table is pulled to one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import entries
from marquee.operators.ordering import with_scalars
from marquee.plans.snapshots import distinct_vote_rows


def held_out(tconst_col: str = "tconst"):
    """Titles whose id ends in 0 or 1 are kept out of training."""
    return F.substring(F.col(tconst_col), -1, 1).isin("0", "1")


def rating_features(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated title with the model's raw inputs and the label."""
    runtime = F.when((F.col("runtime_minutes") > 0) & (F.col("runtime_minutes") < 1000),
                     F.col("runtime_minutes"))
    return (ratings.where(F.col("average_rating").isNotNull())
            .select("tconst", "average_rating", "num_votes")
            .join(basics, "tconst")
            .select("tconst", F.col("average_rating").alias("label"),
                    F.coalesce("title_type", F.lit("unknown")).alias("title_type"),
                    F.coalesce(entries("genres"), F.array().cast("array<string>")).alias("genre_list"),
                    F.coalesce(F.col("start_year"), F.lit(0)).cast("double").alias("start_year_f"),
                    F.col("start_year").isNull().cast("double").alias("start_year_missing"),
                    F.coalesce(F.col("end_year") - F.col("start_year"), F.lit(-1)).cast("double")
                    .alias("run_years"),
                    F.coalesce(F.log1p(runtime), F.lit(-1.0)).alias("log_runtime"),
                    F.when(F.col("is_adult") == 1, 1.0).otherwise(0.0).alias("adult"),
                    F.coalesce(F.log1p(F.col("num_votes")), F.lit(-1.0)).alias("log_votes")))


def rating_pipeline(reg_param: float = 0.05) -> Pipeline:
    """Ridge regression over one-hot type, multi-hot genres and numeric fields.

    A linear model with an L2 penalty generalizes well from a few thousand
    rated titles and trains in a handful of distributed passes.
    """
    numeric = ["start_year_f", "start_year_missing", "run_years", "log_runtime", "adult", "log_votes"]
    return Pipeline(stages=[
        StringIndexer(inputCol="title_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_idx", outputCol="type_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["type_vec", "genre_vec", *numeric], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param),
    ])


def rating_regression(basics: DataFrame, ratings: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Predict every rated title's average rating from its catalogue fields.

    The model is fitted on titles outside the held-out set only, written to
    ``model_dir`` when given, and applied to all rated titles.
    """
    data = rating_features(basics, ratings)
    model = rating_pipeline().fit(data.where(~held_out()))
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model.transform(data).select("tconst", F.col("prediction").cast("double")
                                        .alias("predicted_rating"))


def vote_growth_forecast(feed: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecast each title's vote count ``horizon_days`` after its last observation.

    A least-squares line of votes over time per title, from five additive
    sums (count, sum t, sum v, sum t*t, sum t*v) that combine map-side, so a
    title with a long history is never gathered in one place.  Titles with a
    single observation, or all at one instant, keep their last count.
    """
    rows = distinct_vote_rows(feed)
    origin = rows.agg(F.min(F.unix_seconds("observed_at")).alias("_t0"))
    # one-row table with the earliest observation time
    t = ((F.unix_seconds("observed_at") - F.col("_t0")) / 86400.0)
    v = F.col("num_votes").cast("double")
    stats = (with_scalars(rows, origin).select("tconst", "observed_at", "loaded_at", "num_votes",
                                                        t.alias("t"), v.alias("v"))
             .groupBy("tconst")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("v").alias("sv"),
                  F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("v")).alias("stv"),
                  F.max(F.struct("observed_at", "loaded_at")).alias("_last_key"),
                  F.max_by("num_votes", F.struct("observed_at", "loaded_at")).alias("last_votes"),
                  F.max("t").alias("t_last")))
    var = F.col("stt") - F.col("st") * F.col("st") / F.col("n")
    slope = F.when(var > 1e-9, (F.col("stv") - F.col("st") * F.col("sv") / F.col("n")) / var)
    at = F.col("t_last") + horizon_days
    line = F.col("sv") / F.col("n") + slope * (at - F.col("st") / F.col("n"))
    forecast = F.coalesce(line, F.col("last_votes").cast("double"))
    return stats.select(
        "tconst", F.col("n").alias("observations"), F.col("_last_key.observed_at").alias("last_observed_at"),
        "last_votes", (F.col("_last_key.observed_at") + F.expr(f"INTERVAL {horizon_days} DAYS"))
        .alias("forecast_at"),
        F.coalesce(slope, F.lit(0.0)).alias("votes_per_day"),
        F.greatest(F.round(forecast), F.lit(0.0)).cast("long").alias("forecast_votes"))


def person_features(names: DataFrame, principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per person: shares of credit categories and title types, and professions."""
    credits = principals.select("nconst", "tconst", "category")
    totals = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("_n"))
    cats = (credits.groupBy("nconst").pivot("category").agg(F.count(F.lit(1))).na.fill(0))
    types = (credits.join(basics.select("tconst", "title_type"), "tconst", "left")
             .withColumn("title_type", F.coalesce("title_type", F.lit("unknown")))
             .groupBy("nconst").pivot("title_type").agg(F.count(F.lit(1))).na.fill(0))
    profs = names.select("nconst", F.coalesce(entries("primary_profession"),
                                              F.array().cast("array<string>")).alias("professions"))
    cat_cols = [c for c in cats.columns if c != "nconst"]
    type_cols = [c for c in types.columns if c != "nconst"]
    joined = (totals.join(cats, "nconst").join(types, "nconst")
              .join(profs, "nconst", "full_outer").na.fill(1, ["_n"]).na.fill(0)
              .withColumn("professions", F.coalesce("professions", F.array().cast("array<string>"))))
    shares = [(F.col(f"`{c}`") / F.col("_n")).alias(f"cat_{i}") for i, c in enumerate(cat_cols)] + \
             [(F.col(f"`{c}`") / F.col("_n")).alias(f"type_{i}") for i, c in enumerate(type_cols)]
    return joined.select("nconst", "professions", *shares)


def person_profession_clusters(names: DataFrame, principals: DataFrame, basics: DataFrame,
                               k: int = 8, seed: int = 11, max_iter: int = 10) -> DataFrame:
    """Group people, credited or not, by professions, credit categories and title types (k-means)."""
    feats = person_features(names, principals, basics)
    share_cols = [c for c in feats.columns if c.startswith(("cat_", "type_"))]
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="professions", outputCol="prof_vec", binary=True),
        VectorAssembler(inputCols=["prof_vec", *share_cols], outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("nconst", F.col("cluster").cast("int").alias("cluster"))
