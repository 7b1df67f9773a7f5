"""The lapse model tells later lapses from refills better than chance."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from rxlens import ops_jobs
from rxlens.plans import fills, models, refills
from rxlens.sources.io import Sources
from tests.sources_builder import write_sources


def test_scores_rank_prescriptions_by_lapse(spark, sf01):
    cutoff = dt.date(2023, 7, 1)
    src = Sources(spark, sf01)
    rows = fills.fill_fact(src)
    opened = refills.refill_state(src, dt.datetime(2023, 7, 1), fills=rows).where("refill_status = 'Open'")
    labels = models.lapse_labels(rows, opened, cutoff)
    scored = ops_jobs.refill_lapse_model_job(spark, sf01).join(labels, "rxno").cache()
    assert scored.count() == opened.count()
    assert scored.where("not p_lapse between 0 and 1").count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_lapse", labelCol="label").evaluate(scored) >= 0.6


def test_prescriptions_entered_later_are_unknown(spark, tmp_path):
    # Made-up prescriptions: the second was backdated when it was entered.
    src = Sources(spark, write_sources(spark, str(tmp_path), {"prescription": [
        {"tran_id": 1, "created_date": "2022-06-30T10:00"}, {"tran_id": 2, "created_date": "2022-07-05T10:00"}]}))
    rows = spark.createDataFrame(
        [(1, dt.date(2022, 7, 1)), (1, dt.date(2022, 7, 2)), (1, None), (2, dt.date(2022, 6, 1))], "tran_id long, dispense_date date")
    known = models.fills_known_at(src, rows, dt.date(2022, 7, 1)).collect()
    assert sorted((r["tran_id"], str(r["dispense_date"])) for r in known) == [(1, "2022-07-01"), (1, "None")]
