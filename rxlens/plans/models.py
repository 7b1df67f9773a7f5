"""A lapse model for open prescriptions.

Features and labels are built with DataFrame operations from fill history
cut at a date, and the classifier is Spark ML's logistic regression, so
training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.dates import date_lit
from rxlens.plans.refills import FILL_COLUMNS, refill_state, renewal_links
from rxlens.sources.io import Sources, stored

FEATURES = ["days_since_last", "supplies_overdue", "remaining_refills", "fill_number",
            "days_to_expiry", "nbr_fills", "log_avg_price", "days_supply"]


def fills_known_at(src: Sources, fills: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fill rows known at ``cutoff``: those dispensed by then, and unbilled
    ones, of prescriptions that had been entered by then."""
    entered = src.prescription.where(F.col("created_date") <= date_lit(cutoff)).select("tran_id")
    dispensed = F.col("dispense_date").isNull() | (F.col("dispense_date") <= date_lit(cutoff))
    return fills.where(dispensed).join(entered, "tran_id", "left_semi")


def open_features(src: Sources, fills: DataFrame, cutoff: dt.date,
                  population: DataFrame | None = None, links: DataFrame | None = None) -> DataFrame:
    """Features from data known at ``cutoff`` for the prescriptions open then.

    The population is the given ``rxno`` set, else the prescriptions whose
    status computed from the known data alone is Open.
    """
    known = fills_known_at(src, fills, cutoff)
    st = refill_state(src, dt.datetime(cutoff.year, cutoff.month, cutoff.day), fills=known, links=links)
    if population is None:
        o = st.filter(F.col("refill_status") == "Open")
    else:
        o = population.select("rxno").join(st, "rxno", "left")
    counts = known.groupBy(F.col("rxno").alias("_r")).agg(F.count(F.lit(1)).alias("nbr_fills"))
    c = date_lit(cutoff)
    o = o.join(counts, F.col("rxno") == F.col("_r"), "left")
    d = F.greatest(F.col("days_supply"), F.lit(1)).cast("double")
    since = F.datediff(c, F.coalesce("last_dispense_date", "start_date")).cast("double")
    return o.select(
        "rxno", "days_supply",
        since.alias("days_since_last"),
        (since / d).alias("supplies_overdue"),
        F.coalesce("remaining_refills", F.lit(0)).cast("double").alias("remaining_refills"),
        F.col("fill_number").cast("double").alias("fill_number"),
        F.coalesce(F.datediff("rx_expire_date", c), F.lit(0)).cast("double").alias("days_to_expiry"),
        F.coalesce("nbr_fills", F.lit(0)).cast("double").alias("nbr_fills"),
        F.log1p(F.greatest(F.coalesce("prescription_avg_price", F.lit(0.0)), F.lit(0.0))).alias("log_avg_price"),
    ).withColumn("days_supply", F.col("days_supply").cast("double"))


def lapse_labels(fills: DataFrame, opened: DataFrame, cutoff: dt.date) -> DataFrame:
    """1 when no billed fill of the prescription is dispensed in
    (cutoff, cutoff + 2 * max(days_supply, 30) days]."""
    b = fills.filter(F.col("fill_number") >= 0).select(F.col("rxno").alias("_r"), "dispense_date")
    win = F.date_add(date_lit(cutoff), (2 * F.greatest(F.col("days_supply"), F.lit(30.0))).cast("int"))
    j = opened.select("rxno", "days_supply").join(b, F.col("rxno") == F.col("_r"), "left")
    refilled = (F.col("dispense_date") > date_lit(cutoff)) & (F.col("dispense_date") <= win)
    return j.groupBy("rxno").agg(
        F.when(F.max(F.coalesce(refilled, F.lit(False)).cast("int")) == 1, 0).otherwise(1).alias("label"))


def refill_lapse_model(src: Sources, fills: DataFrame, folder: str, train_cutoff: dt.date = dt.date(2022, 7, 1),
                       score_cutoff: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Train on prescriptions open at ``train_cutoff`` and score those open at
    ``score_cutoff``; returns ``rxno``, ``p_lapse``.

    Fills, renewal links and training rows are read many times (the last by
    every step of the fit), so they are stored once, in ``folder``.
    """
    fills = stored(fills.select("tran_id", *FILL_COLUMNS), folder, "fills")
    links = stored(renewal_links(src), folder, "renewal_links")
    train = stored(open_features(src, fills, train_cutoff, links=links), folder, "features")
    train = stored(train.join(lapse_labels(fills, train, train_cutoff), "rxno"), folder, "training_rows")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train.na.fill(0.0, FEATURES))
    score_at = dt.datetime(score_cutoff.year, score_cutoff.month, score_cutoff.day)
    # Which prescriptions are open at the scoring date is the status as of that date;
    # the features themselves only see data known by then.
    population = refill_state(src, score_at, fills=fills, links=links).filter(F.col("refill_status") == "Open")
    score = open_features(src, fills, score_cutoff, population, links).na.fill(0.0, FEATURES)
    return model.transform(score).select(
        "rxno", vector_to_array("probability")[1].alias("p_lapse"))
