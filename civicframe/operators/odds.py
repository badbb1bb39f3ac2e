"""How much a category changes the odds of an outcome while others are held equal."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.stats import materialized


def adjusted_odds(
    rows: DataFrame, outcome: str, factor: str, baseline: str, held: Sequence[str], numbers: Sequence[str], count: str = "n"
) -> DataFrame:
    """The odds of ``outcome`` for each value of ``factor``, as a multiple of those of ``baseline``.

    A logistic regression on ``factor``, the categories ``held`` and the ``numbers`` gives each value a coefficient;
    half the sum of their squares is added to the loss, which keeps those of rare categories finite. ``outcome``
    is a boolean column. Categories may be null, a value of its own; numbers may not.

    Columns: ``factor``, ``count`` (its rows), ``share`` (of true outcomes) and ``odds_ratio``. The ratio is null
    if no row has the ``baseline`` or all outcomes are alike. The regression runs on counts of equal rows, so its
    passes don't grow with the table but with the combinations that occur.
    """
    cells = materialized(rows.groupBy(factor, *held, *numbers, F.col(outcome).cast("double").alias("label")).agg(F.count("*").alias("n")))
    share = F.sum(F.col("n") * F.col("label")) / F.sum("n")
    values = cells.groupBy(factor).agg(F.sum("n").alias(count), share.alias("share"))

    total, positive, known = cells.agg(F.sum("n"), F.sum(F.col("n") * F.col("label")), F.max(F.col(factor) == baseline)).first()
    if not known or positive in (0, total):
        return values.withColumn("odds_ratio", F.lit(None).cast("double"))

    categories = [factor, *held]
    indexes, flags = [f"{c}_index" for c in categories], [f"{c}_flags" for c in categories]
    # The mean loss is what gets minimised, hence the penalty of 1 is spread over all rows.
    regression = LogisticRegression(weightCol="n", regParam=1 / total, standardization=False, tol=1e-15, maxIter=1000)
    steps = [
        StringIndexer(inputCols=categories, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=[*flags, *numbers], outputCol="features"),
        regression,
    ]
    fitted = Pipeline(stages=steps).fit(cells).stages
    names = fitted[0].labelsArray[0]
    effects = dict(zip(names, fitted[-1].coefficients.toArray()[: len(names)].tolist()))
    ratios = [(name, math.exp(effect - effects[baseline])) for name, effect in effects.items()]
    found = rows.sparkSession.createDataFrame(ratios, f"`{factor}` string, odds_ratio double")
    return values.join(found, factor, "left")
