from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from slotwise.operators import risk
from slotwise.sources.tables import load_tables


def test_holdout_auc(spark, sf01):
    features = risk.booking_features(load_tables(spark, sf01)).checkpoint()
    train = risk.labelled(features)
    holdout = train.where(F.col("appointment_id") % 10 == 0)
    model = risk.fit_risk_model(train.where(F.col("appointment_id") % 10 != 0))
    scored = model.transform(holdout)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert holdout.count() > 100
    assert auc >= 0.62, auc


def test_scores_every_open_future_booking(spark, sf01):
    got = risk.cancellation_risk_model(spark, sf01).collect()
    t = load_tables(spark, sf01)
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts")
    want = (
        t.appointments.join(slots, "slot_id")
        .where(F.col("status").isin("ожидает подтверждения", "подтверждена") & (F.col("start_ts") >= "2024-09-01"))
        .count()
    )
    assert len(got) == want > 0
    assert all(0.0 <= r.risk <= 1.0 for r in got)


def test_scores_after_metrics_were_observed(spark, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert all(0.0 <= r.risk <= 1.0 for r in risk.cancellation_risk_model(spark, sf001).collect())
