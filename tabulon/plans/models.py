"""Learned reports: deviation risk of readings, traveller segments, gold-medal chances.

Each report fits a Spark ML pipeline on features built with column
expressions and returns every input row scored.  Training runs on the
executors (L-BFGS and k-means iterations aggregate partial results from
every partition), so it scales with the tables like the other reports.
Rows are split into training and held-out parts by a hash of their key,
which keeps the split stable from run to run without a random seed; the
held-out part is what ``evaluate_*`` scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import read_number
from tabulon.plans.sensors import is_flagged
from tabulon.plans.travel import AIRPLANE
from tabulon.sources.tables import Tables

# Share of rows (by key hash) used for training; the rest is held out.
TRAIN_SHARE = 8
SEGMENTS = 4


def in_training(key: Column) -> Column:
    """True for about 80% of keys, chosen by hash so the split is the same every run."""
    return F.pmod(F.xxhash64(key), F.lit(10)) < TRAIN_SHARE


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + [f"{c}_filled" for c in numeric], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def _probability(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


# Deviation risk -----------------------------------------------------------------------------

RISK_CATEGORICAL = ["Country", "HVACproduct"]
RISK_NUMERIC = ["BuildingAge", "SystemID", "SystemAge", "TargetTemp", "hour", "weekday", "month"]


def reading_features(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Readings with building, system and time features and the deviation label.

    A building listed twice is described by one of its rows (the smallest
    values), so each reading is scored once; readings of unknown buildings
    keep null building features, which the pipeline fills in.
    """
    building = buildings.groupBy("BuildingID").agg(
        F.min("Country").alias("Country"), F.min("HVACproduct").alias("HVACproduct"),
        F.min("BuildingAge").cast("double").alias("BuildingAge"),
    )
    return hvac.join(building, "BuildingID", "left").select(
        "reading_id", "BuildingID",
        F.coalesce("Country", F.lit("unknown")).alias("Country"),
        F.coalesce("HVACproduct", F.lit("unknown")).alias("HVACproduct"),
        "BuildingAge",
        F.col("SystemID").cast("double").alias("SystemID"),
        F.col("SystemAge").cast("double").alias("SystemAge"),
        F.col("TargetTemp").cast("double").alias("TargetTemp"),
        F.hour("ReadingTime").cast("double").alias("hour"),
        F.dayofweek("ReadingTime").cast("double").alias("weekday"),
        F.month("ReadingTime").cast("double").alias("month"),
        F.coalesce(is_flagged(), F.lit(False)).cast("double").alias("label"),
    )


def fit_deviation_risk(features: DataFrame) -> PipelineModel:
    return _classifier(RISK_CATEGORICAL, RISK_NUMERIC, "label").fit(
        features.where(in_training(F.col("reading_id")))
    )


def deviation_risk_model(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Every reading with its learned probability of deviating more than 5 degrees."""
    features = reading_features(buildings, hvac)
    scored = fit_deviation_risk(features).transform(features)
    return scored.select(
        "reading_id", "BuildingID", "Country",
        _probability(scored).alias("deviation_probability"),
        F.col("label").cast("int").alias("deviated"),
        (~in_training(F.col("reading_id"))).alias("held_out"),
    )


def evaluate_classifier(scored: DataFrame, probability: str, label: str) -> float:
    """Area under the ROC curve of ``probability`` for ``label`` on the held-out rows."""
    held = scored.where("held_out").select(
        F.col(probability).alias("rawPrediction"), F.col(label).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)


# Gold medal chances --------------------------------------------------------------------------

MEDAL_CATEGORICAL = ["sport", "nation"]
MEDAL_NUMERIC = ["age_value", "year_value"]


def medal_features(medals: DataFrame) -> DataFrame:
    """Medal records with sport, country, age and year features and the gold label."""
    return medals.select(
        "firstname", "lastname", "sports", "country", "age", "year",
        F.coalesce(F.lower(F.trim("sports")), F.lit("unknown")).alias("sport"),
        F.coalesce(F.upper(F.trim("country")), F.lit("unknown")).alias("nation"),
        read_number("age").alias("age_value"),
        read_number("year").alias("year_value"),
        F.coalesce(F.trim("medal_type") == "gold", F.lit(False)).cast("double").alias("label"),
        F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in medals.columns]).alias("record_key"),
    )


def medal_outcome_model(medals: DataFrame) -> DataFrame:
    """Every medal record with its learned chance of being a gold medal."""
    features = medal_features(medals)
    model = _classifier(MEDAL_CATEGORICAL, MEDAL_NUMERIC, "label").fit(
        features.where(in_training(F.col("record_key")))
    )
    scored = model.transform(features)
    return scored.select(
        "firstname", "lastname", "sports", "country", "age", "year",
        _probability(scored).alias("gold_probability"),
        F.col("label").cast("int").alias("is_gold"),
        (~in_training(F.col("record_key"))).alias("held_out"),
    )


# Traveller segments -------------------------------------------------------------------------

SEGMENT_FEATURES = ["trips_per_year", "distance_per_year", "air_share"]


def traveller_profiles(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per traveller id: yearly trips and distance, and the share of airplane trips.

    Trips are reduced per (id, year) before anything else, so a frequent
    traveller is summed map-side.  Travellers without trips count as zeros.
    """
    per_year = trips.where(F.col("id").isNotNull()).groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(read_number("distance")), F.lit(0.0)).alias("d"),
        F.count(F.when(F.col("transport_mode") == AIRPLANE, 1)).alias("a"),
    )
    per_id = per_year.groupBy("id").agg(
        (F.sum("n") / F.count(F.lit(1))).alias("trips_per_year"),
        (F.sum("d") / F.count(F.lit(1))).alias("distance_per_year"),
        (F.sum("a") / F.sum("n")).alias("air_share"),
    )
    names = travellers.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))
    return names.join(per_id, "id", "left").fillna(0.0, ["trips_per_year", "distance_per_year", "air_share"])


def traveller_segments(travellers: DataFrame, trips: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Travellers clustered into ``k`` behaviour segments by k-means on scaled profiles."""
    profiles = traveller_profiles(travellers, trips)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=7, maxIter=40),
    ])
    scored = pipeline.fit(profiles).transform(profiles)
    return scored.select("id", "name", *SEGMENT_FEATURES, F.col("segment").cast("int"))


# Jobs over a folder of raw tables -------------------------------------------------------


def deviation_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its learned probability of deviating more than 5 degrees."""
    t = Tables(spark, tables_dir)
    return deviation_risk_model(t.buildings, t.hvac_readings)


def medal_outcome_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every medal record with its learned chance of being a gold medal."""
    return medal_outcome_model(Tables(spark, tables_dir).medal_records)


def traveller_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers clustered into ``k`` behaviour segments by k-means on scaled profiles."""
    t = Tables(spark, tables_dir)
    return traveller_segments(t.travellers, t.trips)
