"""Models fitted on the matchup tables.

* ``win_prediction_at_15``: a logistic regression (Spark ML) that predicts whether side A
  wins from the two laners' 15-minute snapshots, trained on stored outcomes. Matches are split
  into training and held-out sets by a hash of the match id, so all rows of a match fall on
  the same side and the split does not depend on partitioning.
* ``champion_strength_ratings``: a Bradley-Terry rating per champion and lane, fitted to all
  head-to-head lane results by repeated Newton steps until no rating moves by more than a
  tolerance. Results are first reduced to one row per ordered champion pair and lane, so each
  step touches a table bounded by the roster, not by the number of games.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from arenaflow.plans import fields as FL
from arenaflow.session import fresh_dir

FEATURES = [f"{s}_diff" for s in FL.SNAPSHOT_STATS]


def snapshot_features(interval_rows: DataFrame, minute: int = 15) -> DataFrame:
    """Pairs at one checkpoint with both snapshots, side differences as features."""
    rows = interval_rows.where(F.col("interval_min") == minute)
    for s in FL.SNAPSHOT_STATS:
        rows = rows.where(F.col(f"{s}_a").isNotNull() & F.col(f"{s}_b").isNotNull())
        rows = rows.withColumn(f"{s}_diff", (F.col(f"{s}_a") - F.col(f"{s}_b")).cast("double"))
    return rows


def holdout_split(match_id, test_share: float = 0.2):
    """``test`` for a stable share of matches (by a hash of the id), else ``train``."""
    bucket = F.pmod(F.xxhash64(match_id), F.lit(10_000)) / 10_000.0
    return F.when(bucket < test_share, F.lit("test")).otherwise(F.lit("train"))


def win_prediction(interval_rows: DataFrame, minute: int = 15, test_share: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Fit on training matches with a known outcome and score every pair.

    Output: ``match_id, lane, champion_a_id, champion_b_id``, the features, ``win_a``,
    ``split``, ``probability_a`` and ``predicted_win_a``.
    """
    rows = snapshot_features(interval_rows, minute).withColumn("split", holdout_split(F.col("match_id"), test_share))
    train = rows.where((F.col("split") == "train") & F.col("win_a").isNotNull()).withColumn(
        "label", F.col("win_a").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select(
        "match_id", "lane", "champion_a_id", "champion_b_id", *FEATURES, "win_a", "split",
        vector_to_array("probability")[1].alias("probability_a"),
        (F.col("prediction") == 1.0).alias("predicted_win_a"),
    )


def prediction_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy per split over rows with a known outcome."""
    known = scored.where(F.col("win_a").isNotNull())
    return known.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_win_a") == F.col("win_a")).cast("double")).alias("accuracy"),
    )


def head_to_head(detail: DataFrame) -> DataFrame:
    """Lane results reduced to ``lane, champion_a_id, champion_b_id, games, wins_a``; mirror
    pairings and unknown outcomes are left out. Partial aggregation runs before the shuffle."""
    known = detail.where(
        F.col("win_a").isNotNull() & F.col("champion_a_id").isNotNull() & F.col("champion_b_id").isNotNull()
        & (F.col("champion_a_id") != F.col("champion_b_id"))
    )
    return known.groupBy("lane", "champion_a_id", "champion_b_id").agg(
        F.count(F.lit(1)).cast("double").alias("games"),
        F.count_if(F.col("win_a")).cast("double").alias("wins_a"),
    )


def champion_strength_ratings(
    detail: DataFrame, reg: float = 0.1, tolerance: float = 1e-6, max_iterations: int = 200, relax: float = 1.5
) -> DataFrame:
    """Bradley-Terry log-strengths per champion and lane.

    Each step computes, for every champion and lane, the gradient and curvature of the
    penalised log-likelihood over its games (one join of the pair table with the current
    ratings and one aggregation) and moves each rating by gradient over twice the curvature.
    Twice the diagonal bounds the coupled curvature of a game between two ratings, so the
    plain step raises the likelihood and the ratings settle instead of oscillating; ``relax``
    (below 2) lengthens each step to speed up the slowly settling directions. Iteration stops when the
    largest step is below ``tolerance``; only that number reaches the driver. Each step's
    ratings are written to a fresh folder under ``spark.checkpoint.dir`` and read back, which
    cuts the lineage.
    Output: ``champion_id, lane, rating, games, wins, iterations``.
    """
    spark = detail.sparkSession
    work = fresh_dir(spark, "ratings")

    def settle(df: DataFrame, name: str) -> DataFrame:
        # A written table in the shared folder: a lost executor re-reads it instead of
        # recomputing earlier steps, and the next step starts from a plain scan.
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    pairs = settle(head_to_head(detail), "pairs")
    sides = pairs.select("lane", F.col("champion_a_id").alias("champion_id"), "games", F.col("wins_a").alias("wins")).unionByName(
        pairs.select("lane", F.col("champion_b_id").alias("champion_id"), "games", (F.col("games") - F.col("wins_a")).alias("wins"))
    )
    totals = settle(sides.groupBy("champion_id", "lane").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")), "totals")
    ratings = totals.select("champion_id", "lane", F.lit(0.0).alias("rating"))
    iterations = 0
    for iterations in range(1, max_iterations + 1):
        ra = ratings.select("lane", F.col("champion_id").alias("champion_a_id"), F.col("rating").alias("ra"))
        rb = ratings.select("lane", F.col("champion_id").alias("champion_b_id"), F.col("rating").alias("rb"))
        scored = pairs.join(ra, on=["lane", "champion_a_id"]).join(rb, on=["lane", "champion_b_id"])
        p = 1.0 / (1.0 + F.exp(F.col("rb") - F.col("ra")))
        scored = scored.withColumn("_p", p).withColumn("_w", F.col("games") * F.col("_p") * (1 - F.col("_p")))
        terms = scored.select(
            "lane", F.col("champion_a_id").alias("champion_id"),
            (F.col("wins_a") - F.col("games") * F.col("_p")).alias("g"), F.col("_w").alias("h"),
        ).unionByName(
            scored.select(
                "lane", F.col("champion_b_id").alias("champion_id"),
                ((F.col("games") - F.col("wins_a")) - F.col("games") * (1 - F.col("_p"))).alias("g"), F.col("_w").alias("h"),
            )
        )
        grad = terms.groupBy("champion_id", "lane").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
        step = ratings.join(grad, on=["champion_id", "lane"], how="left").select(
            "champion_id", "lane", "rating",
            (relax * (F.coalesce(F.col("g"), F.lit(0.0)) - reg * F.col("rating"))
             / (2.0 * F.coalesce(F.col("h"), F.lit(0.0)) + reg)).alias("_d"),
        )
        # Shifting a whole lane leaves the likelihood unchanged and at the optimum a lane's
        # ratings sum to zero, so each step is re-centred per lane (a roster-sized window).
        moved = step.select("champion_id", "lane", "rating", (F.col("rating") + F.col("_d")).alias("_new"))
        centred = moved.withColumn("_new", F.col("_new") - F.avg("_new").over(Window.partitionBy("lane")))
        ratings = centred.select(
            "champion_id", "lane", F.col("_new").alias("rating"), (F.col("_new") - F.col("rating")).alias("_d")
        )
        # Every step reads the previous ratings three times, so an uncut plan would grow
        # geometrically; writing the roster-sized ratings keeps each step's plan flat.
        # The largest step is observed while the step is written: one job per iteration.
        seen = Observation(f"step-{iterations}")
        ratings = settle(ratings.observe(seen, F.max(F.abs("_d")).alias("largest")), f"step-{iterations}")
        largest = seen.get["largest"]
        ratings = ratings.drop("_d")
        if largest is None or largest < tolerance:
            break
    else:
        raise RuntimeError(f"ratings have not settled after {max_iterations} steps: the last one moved a rating by {largest:g}")
    return ratings.join(totals, on=["champion_id", "lane"]).select(
        "champion_id", "lane", "rating", F.col("games").cast("bigint").alias("games"),
        F.col("wins").cast("bigint").alias("wins"), F.lit(iterations).cast("bigint").alias("iterations"),
    )
