"""Predict the probability that a device's first click leads to a registration within the attribution window.

The model is a logistic regression with one coefficient per creative, channel, campaign, country, local daypart and
weekend flag. Coefficients are regularised, so a rarely clicked creative is scored much like the rest of its channel.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit, zeroifnull

from touchline.credit import join_catalogue
from touchline.functions.clock import (
    epoch_ms,
    floor_div,
    hour_of_day,
    to_local_millis,
    weekday,
)
from touchline.functions.frames import explode_rows, sum_if
from touchline.plans.models.first_clicks import first_clicks
from touchline.sources.events import read_events, time_zone
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import cached, materialize, create_scratch_folder

# Prior standard deviation of each coefficient, in log odds.
_EFFECT_SPREAD = 0.4
_HOURS_PER_DAY_PART = 3
_SATURDAY = 5


def with_features(clicks: DataFrame, creatives: DataFrame) -> DataFrame:
    """Add ``traits``, an array of each click's categorical features as ``name=value`` tokens."""
    local_ms = to_local_millis("ts", time_zone())
    features = {
        **{
            name: col(name)
            for name in ("creative_id", "channel", "campaign", "country")
        },
        "day_part": floor_div(hour_of_day(local_ms), _HOURS_PER_DAY_PART),
        "weekend": weekday(local_ms) >= _SATURDAY,
    }
    tokens = array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
    return join_catalogue(clicks, creatives, "channel", "campaign").withColumn(
        "traits", tokens
    )


def fit_propensity(examples: DataFrame, folder: Folder) -> None:
    """Fit a model that predicts ``converted`` from ``traits`` and save it in ``folder``.

    Identical examples are aggregated into weighted rows, so training iterates over feature combinations, not clicks.
    A pseudo-count of 0.5 is added for each class to keep the odds finite when only one class has been observed.
    """
    pseudo_counts = ((array(lit("prior")), outcome, 0.5) for outcome in (False, True))
    prior = examples.sparkSession.range(1).select(
        explode_rows(("traits", "converted", "count"), *pseudo_counts)
    )
    weighted_examples = (
        examples.groupBy("traits", "converted").count().unionByName(prior)
    )
    training_df = materialize(
        weighted_examples.withColumn("label", col("converted").cast("double"))
    )
    total_weight = training_df.agg(F.sum("count")).first()[0]
    reg_param = 1 / (_EFFECT_SPREAD**2 * total_weight)
    regression = LogisticRegression(
        weightCol="count", standardization=False, regParam=reg_param, tol=1e-5
    )
    vocab_size = training_df.select(explode("traits")).distinct().count()
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    )
    model = Pipeline(stages=[encoder, regression]).fit(training_df)
    model.save((folder / "model").path)


def score_propensity(clicks: DataFrame, folder: Folder) -> DataFrame:
    """Add ``probability`` to clicks with ``traits``, using the model saved in ``folder``."""
    scored = PipelineModel.load((folder / "model").path).transform(clicks)
    return scored.select(
        *clicks.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Evaluate ``probability`` against ``converted``: calibration, Brier score and area under the ROC curve."""
    label = col("converted").cast("double")
    weight = col("count")
    with cached(
        scored.groupBy("probability", "converted").count()
    ) as prediction_counts:
        metrics = prediction_counts.agg(
            zeroifnull(F.sum(weight)).alias("clicks"),
            (sum_if(col("converted"), "count") / F.sum(weight)).alias(
                "conversion_rate"
            ),
            (F.sum(weight * col("probability")) / F.sum(weight)).alias(
                "mean_probability"
            ),
            (F.sum(weight * (col("probability") - label) ** 2) / F.sum(weight)).alias(
                "brier_score"
            ),
        ).first()
        has_both_classes = 0 < (metrics.conversion_rate or 0) < 1
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="count"
        )
        auc = (
            evaluator.evaluate(prediction_counts.withColumn("label", label))
            if has_both_classes
            else None
        )
    return {**metrics.asDict(), "area_under_roc": auc}


def propensity_backtest(
    events: DataFrame, creatives: DataFrame, split_ms: int, folder: Folder
) -> DataFrame:
    """Fit on the first clicks before ``split_ms``, score the later ones, and report on them in ``quality.json``."""
    clicks = with_features(materialize(first_clicks(events)), creatives)
    fit_propensity(clicks.where(col("ts") < split_ms), folder)
    scored = score_propensity(clicks.where(col("ts") >= split_ms), folder)
    folder.write_json("quality.json", evaluate_predictions(scored))
    return scored.select("device_id", "touch_id", "converted", "probability")


def conversion_propensity(
    spark: SparkSession, sf_dir: str, split: str = "2025-03-31"
) -> DataFrame:
    """Train on first clicks before ``split`` and return the rest with their outcome and predicted probability."""
    events = read_events(spark, sf_dir)
    creatives = read_table(spark, sf_dir, "creatives")
    return propensity_backtest(
        events, creatives, epoch_ms(split), create_scratch_folder(spark, "propensity")
    )
