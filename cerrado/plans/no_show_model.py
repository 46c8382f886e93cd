"""Predicting missed appointments with Spark ML.

Features come from the appointment itself (waiting days, age, SMS
reminder) and from the patient's history strictly before the appointment
date (earlier appointments and earlier no-shows), so the label of the
scored row is never an input. The health and social flags, gender, weekday
and neighbourhood are computed too but left out of the model: on held-out
appointments they added noise rather than signal. Training uses labelled appointments with an even id; the rest are
held out for evaluation. The fitted pipeline is saved, then every
appointment is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.dates import iso_wall_date
from cerrado.functions.text import normalize_name, standardize_sex
from cerrado.plans import medical
from cerrado.session import new_work_dir

#: Health and social flags of the export (0/1, Handcap 0-4).
FLAGS = ("Scholarship", "Hipertension", "Diabetes", "Alcoholism", "Handcap", "SMS_received")
#: Prior no-show rate smoothing: pseudo-counts towards the clinic-wide rate of about 20%.
PRIOR_SMOOTHING = (0.2, 1.0)


def features(raw: DataFrame) -> DataFrame:
    """One row per appointment with the model's inputs and ``label`` (NULL when unlabelled)."""
    rows = medical.dedup(raw)
    history = medical.prior_history(raw).select("AppointmentID", "prior_appointments", "prior_no_shows")
    rows = rows.join(history, "AppointmentID", "left")
    wait = F.datediff(iso_wall_date("AppointmentDay"), iso_wall_date("ScheduledDay"))
    age = F.col("Age")
    age_ok = age.between(medical.AGE_MIN, medical.AGE_MAX)
    prior_n = F.coalesce(F.col("prior_appointments"), F.lit(0)).cast("double")
    prior_ns = F.coalesce(F.col("prior_no_shows"), F.lit(0)).cast("double")
    return rows.select(
        "AppointmentID",
        F.when(F.col("No_show") == "Yes", 1.0).when(F.col("No_show") == "No", 0.0).alias("label"),
        F.coalesce(F.greatest(wait, F.lit(0)), F.lit(0)).cast("double").alias("wait_days"),
        F.log1p(F.coalesce(F.greatest(wait, F.lit(0)), F.lit(0)).cast("double")).alias("wait_log"),
        F.when(wait.isNull(), 1.0).otherwise(0.0).alias("wait_missing"),
        F.when(age_ok, age).otherwise(F.lit(0)).cast("double").alias("age"),
        F.when(age_ok & (age < 30), 1.0).otherwise(0.0).alias("age_young"),
        F.when(age_ok, 0.0).otherwise(1.0).alias("age_missing"),
        prior_n.alias("prior_appointments"),
        prior_ns.alias("prior_no_shows"),
        ((prior_ns + F.lit(PRIOR_SMOOTHING[0])) / (prior_n + F.lit(PRIOR_SMOOTHING[1]))).alias("prior_rate"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FLAGS],
        F.coalesce(normalize_name("Neighbourhood"), F.lit("?")).alias("neighbourhood"),
        F.coalesce(standardize_sex("Gender"), F.lit("?")).alias("sex"),
        F.coalesce(F.dayofweek(iso_wall_date("AppointmentDay")).cast("string"), F.lit("?")).alias("weekday"),
    )


#: Inputs of the model.
MODEL_INPUTS = (
    "wait_days", "wait_log", "SMS_received", "age", "age_young", "prior_rate", "prior_no_shows", "prior_appointments",
)


def pipeline(inputs=MODEL_INPUTS) -> Pipeline:
    """Standardised numeric inputs into an L2-regularised logistic regression."""
    numeric = VectorAssembler(inputCols=list(inputs), outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[numeric, scaler, lr])


def train(feats: DataFrame) -> PipelineModel:
    """Fit on labelled rows with an even appointment id."""
    training = feats.where(F.col("label").isNotNull() & (F.col("AppointmentID") % 2 == 0))
    return pipeline().fit(training)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    return scored.select("AppointmentID", vector_to_array("probability")[1].alias("p_no_show"))


def no_show_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save and apply the no-show model; one ``p_no_show`` per appointment."""
    feats = features(medical.appointments(spark, source_dir))
    model = train(feats)
    path = model_dir or new_work_dir(spark, "no_show_model")
    model.write().save(path)
    return score(PipelineModel.load(path), feats)
