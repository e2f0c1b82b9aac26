"""Fighter ratings from who beat whom.

Each fighter has a strength, and the difference of two strengths gives the
chance that one beats the other.  The strengths that explain all bouts best,
held back by half the sum of their squares, are a logistic regression without
intercept: a bout is a row with +1 for its winner and -1 for its loser.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.numbering import numbered
from ringside.operators.sizing import broadcast_if_small
from ringside.session import work_dir

MEAN_RATING = 1500.0
POINTS = 400 / math.log(10)
RATINGS_SCHEMA = "fighter string, rating double, rank int, wins bigint, losses bigint"


def _vectors(lines: DataFrame, size: int) -> DataFrame:
    """``label`` and sparse ``features`` from lines of text in LIBSVM form."""
    path = work_dir(lines.sparkSession, "rating_vectors")
    lines.write.text(path)
    return lines.sparkSession.read.format("libsvm").option("numFeatures", str(size)).load(path)


def fighter_ratings(labels: DataFrame) -> DataFrame:
    """``fighter, rating, rank, wins, losses`` over labelled bouts (``fighter1``, ``fighter2``, ``win``).

    Ratings average 1500; 400 points are odds of ten to one.  Bouts of a name
    against itself, or with a name missing, don't count.  The model holds one
    number for each fighter, so its size follows the number of people and not
    of bouts.
    """
    first_won = F.col("win") == 1
    bouts = labels.filter("fighter1 != fighter2").select(
        F.when(first_won, F.col("fighter1")).otherwise(F.col("fighter2")).alias("winner"),
        F.when(first_won, F.col("fighter2")).otherwise(F.col("fighter1")).alias("loser"),
    )
    sides = bouts.select(F.inline(F.array(
        F.struct(F.col("winner").alias("fighter"), F.lit(1).alias("won")),
        F.struct(F.col("loser").alias("fighter"), F.lit(0).alias("won")),
    )))
    record = sides.groupBy("fighter").agg(F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"))
    fighters = numbered(record, ["fighter"], "number")
    size, n_bouts = fighters.agg(F.count("*"), F.sum("wins")).first()
    if not size:
        return labels.sparkSession.createDataFrame([], RATINGS_SCHEMA)

    place = broadcast_if_small(fighters.select("fighter", (F.col("number") + 1).alias("place")))
    placed = bouts.join(place.select(F.col("fighter").alias("winner"), F.col("place").alias("w")), "winner")
    placed = placed.join(place.select(F.col("fighter").alias("loser"), F.col("place").alias("l")), "loser")
    # Each bout from both sides, so that every column varies, as the scaling inside the solver needs.
    entries = "CASE WHEN w < l THEN concat(w, ':', {0}, ' ', l, ':', {1}) ELSE concat(l, ':', {1}, ' ', w, ':', {0}) END"
    both = f"explode(array(concat('1 ', {entries.format(1, -1)}), concat('0 ', {entries.format(-1, 1)})))"
    solver = LogisticRegression(fitIntercept=False, standardization=False, regParam=1 / n_bouts, tol=1e-11, maxIter=1000)
    model = solver.fit(_vectors(placed.selectExpr(f"{both} AS value"), size))

    alone = _vectors(fighters.selectExpr("concat(number, ' ', number + 1, ':1') AS value"), size)
    strength = vector_to_array("rawPrediction")[1]
    rating = (MEAN_RATING + POINTS * strength).alias("rating")
    rated = model.transform(alone).select(F.col("label").cast("long").alias("number"), rating)
    ranked = numbered(fighters.join(rated, "number").drop("number"), [F.desc("rating"), "fighter"], "rank")
    return ranked.select("fighter", "rating", (F.col("rank") + 1).cast("int").alias("rank"), "wins", "losses")
