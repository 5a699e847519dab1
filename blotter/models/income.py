"""Regression of median income on census features, to impute values for zip codes missing from the income file."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incomes import average_income_per_zip
from blotter.plans.scratch import store
from blotter.sources import tables


def predict_incomes(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    """Return ``median_income`` (nullable), ``held_out`` and ``predicted_income`` for each inhabited zip code.

    Zip codes ending in 0 or 1 are held out for evaluation. The model is a ridge regression of log income
    on household size, residents per inhabited block, population and the share of inhabited blocks.
    Predictions are clipped to the range of training incomes, and default to 1 if there is no training data.
    """
    population = F.col("pop20")
    housing_units = F.col("housing20")
    residents = F.when(population > 0, population)
    has_households = (population > 0) & (housing_units > 0)
    features = {
        "household_size": F.log(
            F.sum(F.when(has_households, population))
            / F.sum(F.when(has_households, housing_units))
        ),
        "block_size": F.avg(F.log(residents)),
        "population": F.log(F.sum(residents)),
        "inhabited_share": F.count(residents) / F.count("*"),
    }
    is_training_row = ~F.col("held_out") & (F.col("median_income") > 0)
    zips = store(
        blocks.groupBy(F.col("zcta20").alias("zip_code"))
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .dropna(subset=["zip_code", "population"])
        .join(average_income_per_zip(incomes), "zip_code", "left")
        .withColumn("held_out", F.right("zip_code", F.lit(1)).isin("0", "1"))
        .withColumn("label", F.when(is_training_row, F.log("median_income"))),
        lowest=F.min("label"),
        highest=F.max("label"),
        usual_household=F.avg("household_size"),
    )
    min_label = zips.totals["lowest"] or 0.0
    max_label = zips.totals["highest"] or 0.0
    imputed = zips.frame.fillna(
        {"household_size": zips.totals["usual_household"] or 0.0}
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(imputed)
    if min_label < max_label:
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            assembled.dropna(subset="label")
        )
        predictions = model.transform(assembled)
    else:
        predictions = assembled.withColumn("prediction", F.lit(min_label))
    income = F.exp(
        F.greatest(F.lit(min_label), F.least("prediction", F.lit(max_label)))
    )
    return predictions.select(
        "zip_code", "median_income", "held_out", income.alias("predicted_income")
    )


def zip_income_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict median income from census features for every inhabited zip code."""
    return predict_incomes(tables.blocks(spark, folder), tables.incomes(spark, folder))
