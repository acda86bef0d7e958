"""Cancellation risk: learn from past outcomes which bookings get cancelled, score the open ones.

Features are limited to what is known when a booking is made: how far ahead
it was booked, the slot's local hour, weekday and length, and how many
bookings the client had made before. The model is a Spark ML logistic
regression, trained and applied as distributed DataFrame stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeparams import DEFAULT_AS_OF, DEFAULT_TZ, instant
from slotwise.plans.prefix import count_before
from slotwise.schema import OPEN_STATUSES, STATUS_CANCELLED, STATUS_COMPLETED
from slotwise.session import ensure_checkpoint_dir, use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables

NUMERIC = ["log_lead_h", "lead_days", "prior_bookings_log", "duration_min"]
CATEGORICAL = ["hour", "weekday"]


def booking_features(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """One feature row per appointment whose slot exists."""
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts", "end_ts")
    a = t.appointments.join(slots, "slot_id")
    # Earlier bookings of the client, counted per client and creation day so a busy client spans many tasks.
    day = F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000))
    a = count_before(a, ["client_id"], ["created_at", "id"], day, "_prior")
    lead_h = (F.unix_micros("start_ts") - F.unix_micros("created_at")) / F.lit(3_600_000_000)
    local = F.from_utc_timestamp("start_ts", tz)
    return a.select(
        F.col("id").alias("appointment_id"),
        "status",
        "start_ts",
        F.log1p(F.greatest(lead_h, F.lit(0.0))).alias("log_lead_h"),
        F.greatest(lead_h / 24.0, F.lit(0.0)).alias("lead_days"),
        F.log1p("_prior").alias("prior_bookings_log"),
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(60_000_000)).alias("duration_min"),
        F.hour(local).cast("double").alias("hour"),
        F.weekday(local).cast("double").alias("weekday"),
    )


def labelled(features: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past bookings with a known ending: cancelled (1) or completed (0)."""
    return features.where(
        (F.col("start_ts") < instant(as_of)) & F.col("status").isin(STATUS_CANCELLED, STATUS_COMPLETED)
    ).withColumn("label", (F.col("status") == STATUS_CANCELLED).cast("double"))


def open_bookings(features: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pending or confirmed bookings whose slot has not started."""
    return features.where((F.col("start_ts") >= instant(as_of)) & F.col("status").isin(*OPEN_STATUSES))


def fit_risk_model(training: DataFrame) -> PipelineModel:
    """The trained model, saved and loaded again.

    A model fresh from training holds a summary with the Spark session in it. Tasks
    cannot be given that once the session has observed metrics of any query.
    """
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        OneHotEncoder(inputCols=CATEGORICAL, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["numeric_scaled", *encoded], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]
    saved = work_dir(training.sparkSession, "cancellation-risk-model")
    Pipeline(stages=stages).fit(training).save(saved)
    return PipelineModel.load(saved)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """appointment_id and the predicted probability of cancellation."""
    return model.transform(rows).select(
        "appointment_id", vector_to_array("probability")[1].alias("risk")
    )


def cancellation_risk_model(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Train on past outcomes and score every open future booking with a cancellation risk."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    features = booking_features(load_tables(spark, path), tz).checkpoint()
    model = fit_risk_model(labelled(features, as_of))
    return score(model, open_bookings(features, as_of))
