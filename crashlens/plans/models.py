"""Models over the crash tables, trained and applied with Spark ML.

Both models use the same recipe: coded labels are indexed and one-hot encoded (unseen or missing labels get
their own slot), numbers are cleaned, and a logistic regression is fitted on the training split. Rows are
split by their crash id, so all vehicles and persons of one crash fall on the same side and the held-out
figures are honest. Every row is scored, so the caller can measure the model on the held-out rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.dedup import distinct_rows, keys_present
from crashlens.session import checkpoint_dir

VEHICLE = ["CRASH_ID", "UNIT_NBR"]
MISSING = "(missing)"
BLANK = "(blank)"
TEST_BUCKETS = 5


def split_of(crash: str = "CRASH_ID") -> Column:
    """'test' for one crash in ``TEST_BUCKETS`` (by hash of the crash id), else 'train'."""
    return F.when(F.pmod(F.xxhash64(crash), F.lit(TEST_BUCKETS)) == 0, "test").otherwise("train")


def _features(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> tuple[DataFrame, list]:
    """Fill the feature columns and return the stages that turn them into one vector."""
    filled = df.select(
        *[c for c in df.columns if c not in set(categorical) | set(numeric)],
        *[F.when(F.trim(F.col(c).cast("string")) == "", F.lit(BLANK))
          .otherwise(F.coalesce(F.col(c).cast("string"), F.lit(MISSING))).alias(c) for c in categorical],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
    )
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(numeric), outputCol="features"),
    ]
    return filled, stages


def _fit(rows: DataFrame, stages: list):
    """Fit the pipeline on the training split, kept in memory (spilling to disk) while the solver iterates."""
    train = rows.where(F.col("split") == "train").persist()
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


# --- deaths per vehicle -------------------------------------------------------------------------------

VEHICLE_CATEGORICAL = [
    "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_TRVL_DIR_ID",
]
DRIVER_CATEGORICAL = [
    "PRSN_GNDR_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_EJCT_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
]


def _drivers_by_vehicle(persons: DataFrame) -> DataFrame:
    """One driver per vehicle (the lowest person number) with the attributes the model uses."""
    # A minimum is the same with or without repeated rows, so no dedup is needed.
    drivers = persons.where(keys_present(VEHICLE) & F.col("PRSN_TYPE_ID").isin(*schema.DRIVER_TYPES))
    picked = drivers.groupBy(*VEHICLE).agg(
        F.min(F.struct("PRSN_NBR", "PRSN_AGE", *DRIVER_CATEGORICAL)).alias("d")
    )
    return picked.select(*VEHICLE, "d.PRSN_AGE", *[f"d.{c}" for c in DRIVER_CATEGORICAL])


def fatality_risk_model(units: DataFrame, persons: DataFrame, max_iter: int = 50) -> DataFrame:
    """Score each vehicle's chance of a death (in the vehicle row or among its own persons).

    Returns CRASH_ID, UNIT_NBR, split, died (0/1) and death_risk, the predicted probability.
    """
    vehicles = units.where(keys_present(VEHICLE)).groupBy(*VEHICLE).agg(
        F.min(F.struct(*VEHICLE_CATEGORICAL, "VEH_MOD_YEAR")).alias("v"),
        F.max(F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))).alias("unit_death"),
    ).select(*VEHICLE, *[f"v.{c}" for c in VEHICLE_CATEGORICAL], "v.VEH_MOD_YEAR", "unit_death")
    person_deaths = persons.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).groupBy(
        *VEHICLE
    ).agg(F.max(F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))).alias("person_death"))
    rows = (
        vehicles.join(_drivers_by_vehicle(persons), on=VEHICLE, how="left")
        .join(person_deaths, on=VEHICLE, how="left")
        .withColumn("died", (F.col("unit_death") | F.coalesce(F.col("person_death"), F.lit(False))).cast("int"))
        .withColumn("model_year", F.when(F.col("VEH_MOD_YEAR").between(1900, 2030), F.col("VEH_MOD_YEAR")))
        .withColumn("driver_age", F.when(F.col("PRSN_AGE").between(1, 120), F.col("PRSN_AGE")))
        .withColumn("label", F.col("died").cast("double"))
        .withColumn("split", split_of())
    )
    filled, stages = _features(rows, VEHICLE_CATEGORICAL + DRIVER_CATEGORICAL, ["model_year", "driver_age"])
    stages.append(LogisticRegression(maxIter=max_iter, regParam=0.001, labelCol="label"))
    scored = _fit(filled, stages).transform(filled)
    return scored.select(
        *VEHICLE, "split", "died", vector_to_array("probability")[1].alias("death_risk")
    )


REVIEWED_CATEGORICAL = [
    "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
]
ALL_STYLES = "ALL"
SCORE_PARTS = 4096


def reviewed_fatality_scores(units: DataFrame, persons: DataFrame, max_iter: int = 50, penalty: float = 0.01) -> DataFrame:
    """Score each reviewed vehicle's chance of a death from its own and its driver's attributes.

    Returns CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID ('' if missing), held_out, died (0/1) and score. Vehicles whose CRASH_ID is
    divisible by ``TEST_BUCKETS`` are held out of training. Repeated rows count once; vehicles without a crash id or a death
    count are ignored.
    """
    vehicles = distinct_rows(units, ["CRASH_ID", "DEATH_CNT"], columns=[*VEHICLE, "DEATH_CNT", "VEH_MOD_YEAR", *REVIEWED_CATEGORICAL])
    rows = (
        vehicles.join(_drivers_by_vehicle(persons), on=VEHICLE, how="left")
        .withColumn("style", F.coalesce("VEH_BODY_STYL_ID", F.lit("")))
        .withColumn("label", (F.col("DEATH_CNT") > 0).cast("double"))
        .withColumn("model_year", F.when(F.col("VEH_MOD_YEAR").between(1900, 2030), F.col("VEH_MOD_YEAR") - 2000))
        .withColumn("driver_age", F.when(F.col("PRSN_AGE").between(1, 120), F.col("PRSN_AGE")))
        .withColumn("damage", F.regexp_extract(F.upper("VEH_DMAG_SCL_1_ID"), r"^DAMAGED +([0-7])\b", 1).try_cast("int"))
        .withColumn("split", F.when(F.col("CRASH_ID") % TEST_BUCKETS == 0, "test").otherwise("train"))
    )
    filled, stages = _features(rows, REVIEWED_CATEGORICAL + DRIVER_CATEGORICAL, ["model_year", "driver_age", "damage"])
    stages.append(LogisticRegression(maxIter=max_iter, regParam=penalty, labelCol="label"))
    scored = _fit(filled, stages).transform(filled)
    return scored.select(
        *VEHICLE, F.col("style").alias("VEH_BODY_STYL_ID"), (F.col("split") == "test").alias("held_out"),
        F.col("label").cast("int").alias("died"), vector_to_array("probability")[1].alias("score"))


def fatality_risk_model_metrics(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The :func:`score_quality` of the reviewed vehicles held out of training."""
    checkpoint_dir(units.sparkSession)
    return score_quality(reviewed_fatality_scores(units, persons).where("held_out").checkpoint())


def score_quality(scores: DataFrame) -> DataFrame:
    """Ranking, log loss and calibration of ``scores`` (VEH_BODY_STYL_ID, died, score) per body style and for 'ALL'.

    ``auc`` is exact: the chance that a fatal vehicle scores above another, ties half, or null if either kind is missing. To
    rank a group of any size, scores are cut into parts, ranked within each and shifted by the totals of the parts below.
    """
    group = "VEH_BODY_STYL_ID"
    both = scores.withColumn(group, F.explode(F.array(group, F.lit(ALL_STYLES))))
    chance = F.greatest(F.when(F.col("died") == 1, F.col("score")).otherwise(1 - F.col("score")), F.lit(1e-15))
    tied = both.groupBy(group, F.floor(F.col("score") * SCORE_PARTS).alias("part"), "score").agg(
        F.sum("died").alias("dead"), F.sum(1 - F.col("died")).alias("alive"), F.sum(-F.log(chance)).alias("loss"))
    parts = tied.groupBy(group, "part").agg(F.sum("alive").alias("part_alive"))
    below = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.coalesce(F.sum("part_alive").over(below), F.lit(0)).alias("below_part"))
    inside = Window.partitionBy(group, "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = tied.withColumn("below", F.coalesce(F.sum("alive").over(inside), F.lit(0))).join(parts, [group, "part"])
    vehicles, deaths = F.sum(F.col("dead") + F.col("alive")), F.sum("dead")
    wins = F.sum(F.col("dead") * (F.col("below_part") + F.col("below") + F.col("alive") / 2))
    pairs = deaths * F.sum("alive")
    return ranked.groupBy(group).agg(
        vehicles.alias("vehicles"), deaths.alias("deaths"), (deaths / vehicles).alias("death_rate"),
        (F.sum(F.col("score") * (F.col("dead") + F.col("alive"))) / vehicles).alias("mean_score"),
        (F.sum("loss") / vehicles).alias("log_loss"), F.when(pairs > 0, wins / pairs).alias("auc"))


# --- injury severity per person -----------------------------------------------------------------------

PERSON_CATEGORICAL = [
    "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID",
    "PRSN_ALC_RSLT_ID",
]
OWN_VEHICLE_CATEGORICAL = [
    "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_AREA_1_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
]
SEVERITIES = ["NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED"]


def _with_own_vehicle(persons: DataFrame, units: DataFrame, source: str) -> DataFrame:
    """Each distinct person row once, with the attributes of its vehicle where there is one."""
    people = distinct_rows(
        persons, columns=[*VEHICLE, "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_AGE", *PERSON_CATEGORICAL])
    vehicles = units.where(keys_present(VEHICLE)).groupBy(*VEHICLE).agg(
        F.min(F.struct(*OWN_VEHICLE_CATEGORICAL)).alias("v")
    ).select(*VEHICLE, *[f"v.{c}" for c in OWN_VEHICLE_CATEGORICAL])
    return people.join(vehicles, on=VEHICLE, how="left").withColumn("source", F.lit(source))


def injury_severity_model(
    persons: DataFrame, units: DataFrame, reviewed_persons: DataFrame, reviewed_units: DataFrame, max_iter: int = 50,
) -> DataFrame:
    """Predict each person's injury severity class from person, restraint, airbag and own-vehicle attributes.

    The model learns from the reviewed persons of known severity, whose outcomes are confirmed, except those whose
    CRASH_ID is divisible by ``TEST_BUCKETS``. Returns source ('reviewed' or 'extract'), CRASH_ID, UNIT_NBR, PRSN_NBR,
    PRSN_INJRY_SEV_ID and predicted for every distinct person row with a crash id, whatever else is missing.
    """
    rows = _with_own_vehicle(reviewed_persons, reviewed_units, "reviewed").unionByName(
        _with_own_vehicle(persons, units, "extract"))
    classes = F.array(*[F.lit(c) for c in SEVERITIES])
    learned = (F.col("source") == "reviewed") & F.col("PRSN_INJRY_SEV_ID").isin(SEVERITIES) & (
        F.col("CRASH_ID") % TEST_BUCKETS != 0)
    rows = (
        rows.withColumn("age", F.when(F.col("PRSN_AGE").between(1, 120), F.col("PRSN_AGE")))
        .withColumn("split", F.when(learned, "train").otherwise("test"))
        .withColumn("label", (F.array_position(classes, F.col("PRSN_INJRY_SEV_ID")) - 1).cast("double"))
    )
    filled, stages = _features(rows, PERSON_CATEGORICAL + OWN_VEHICLE_CATEGORICAL, ["age"])
    stages.append(LogisticRegression(maxIter=max_iter, regParam=0.001, family="multinomial", labelCol="label"))
    scored = _fit(filled, stages).transform(filled)
    return scored.select(
        "source", *VEHICLE, "PRSN_NBR", "PRSN_INJRY_SEV_ID",
        F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
    )
