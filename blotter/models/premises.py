"""A classifier for whether an incident happened on the street."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import STREET
from blotter.functions.text import empty_to_null, parse_int
from blotter.plans.scratch import make_scratch_path, store
from blotter.sources import tables

_FEATURES = ["crm_cd", "hour", "weapon_desc", "area_name"]
# L2 regularization strength, expressed as a pseudo-count of incidents supporting zero coefficients.
_PRIOR_INCIDENTS = 2.0


def predict_street_probabilities(
    training_df: DataFrame, scoring_df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return ``is_street`` (null if unknown) and ``street_probability`` for each row of ``scoring_df``.

    Fits a logistic regression on offence, hour, weapon and booking division to ``training_df``.
    Feature hashing handles missing and unseen values, and identical rows are aggregated into weighted examples.
    The model is saved to ``model_path``, which defaults to a path in the shared scratch folder.
    """
    labelled = _extract_features(training_df).dropna(subset="is_street")
    examples = store(
        labelled.groupBy(*_FEATURES, F.col("is_street").cast("int").alias("label")).agg(
            F.count("*").alias("weight")
        ),
        incidents=F.sum("weight"),
        street=F.sum(F.col("label") * F.col("weight")),
    )
    incident_count = examples.totals["incidents"] or 0
    street_count = examples.totals["street"] or 0
    if street_count in (0, incident_count):
        smoothed_prior = F.lit((street_count + 1) / (incident_count + 2))
        return _extract_features(scoring_df).select(
            "dr_no", "is_street", smoothed_prior.alias("street_probability")
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=1 << 14
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_INCIDENTS / incident_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model_path = model_path or make_scratch_path(
        training_df.sparkSession, "street-model"
    )
    estimator.fit(hasher.transform(examples.frame)).save(model_path)
    # Reload the model to drop its training summary, which would serialize the SparkSession into every task.
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(_extract_features(scoring_df))
    )
    return predictions.select(
        "dr_no",
        "is_street",
        vector_to_array("probability")[1].alias("street_probability"),
    )


def street_premises_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the older extract and predict the probability that each recent incident happened on the street."""
    return predict_street_probabilities(*tables.read_extracts(spark, folder).values())


def _extract_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {
            "hour": F.floor(parse_int("time_occ") / 100).cast("string"),
            "is_street": empty_to_null("premis_desc") == STREET,
        }
    ).select("dr_no", "is_street", *_FEATURES)
