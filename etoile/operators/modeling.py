"""Predictive indicators: failure risk for the next half-year, and estimates
for missing grades.

Features are built with grouped aggregations over the fact; models are
Spark MLlib estimators (distributed L-BFGS), so training and scoring run on
the executors like every other job.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import PASS_MARK, cents, mean_of_cents, normalized_type
from etoile.operators.indicators import graded
from etoile.operators.skew import join_splitting_hot_keys
from etoile.session import reliable_checkpoint

FEATURES = ["nb_notes", "moyenne_exacte", "note_min", "note_max", "part_reussite", "ecart_type", "part_examens"]


def latest_assessment(note: DataFrame, longest_break: int = 366) -> date | None:
    """The last real assessment date, without junk future ones; None if there is no date.

    Real dates follow each other closely, so it is the last one, once half of the grades
    are passed, before a break of more than ``longest_break`` days.
    """
    days = note.filter("date_evaluation is not null").groupBy("date_evaluation").count().orderBy("date_evaluation").collect()
    half, passed, last = sum(r["count"] for r in days) / 2, 0, None
    for day, count in days:  # one for each calendar date
        if last and passed >= half and (day - last).days > longest_break:
            break
        passed, last = passed + count, day
    return last


def half_year_features(
    fact: DataFrame, dim_temps: DataFrame, dim_type_evaluation: DataFrame, as_of: date, mark: float = PASS_MARK
) -> DataFrame:
    """Per (student, half-year): grade count, exact mean, range, pass share,
    spread and share of exams.  Dates after ``as_of`` (junk future dates) are left
    out.  ``periode`` = 2 * year + (half - 1), so consecutive half-years differ by 1."""
    t = F.broadcast(dim_temps.where(F.col("date_evaluation") <= F.lit(as_of)).select(
        "id_DimTemps", "annee", "semestre"
    ))
    ty = F.broadcast(dim_type_evaluation.select(
        "id_DimTypeEvaluation", (normalized_type("type_evaluation") == "examen").alias("_exam")
    ))
    rows = (
        graded(fact)
        .join(t, F.col("id_DimTemps_Fk") == F.col("id_DimTemps"))
        .join(ty, F.col("id_DimTypeEvaluation_FK") == F.col("id_DimTypeEvaluation"), "left")
    )
    return rows.groupBy("id_DimEtudiant_FK", "annee", "semestre").agg(
        F.count(F.lit(1)).cast("double").alias("nb_notes"),
        (F.sum(cents("note")).cast("double") / F.count(F.lit(1)) / 100.0).alias("moyenne_exacte"),
        F.min("note").alias("note_min"),
        F.max("note").alias("note_max"),
        F.avg((F.col("note") >= mark).cast("double")).alias("part_reussite"),
        F.coalesce(F.stddev_samp("note"), F.lit(0.0)).alias("ecart_type"),
        F.avg(F.coalesce(F.col("_exam"), F.lit(False)).cast("double")).alias("part_examens"),
        F.sum(cents("note")).alias("_s"),
    ).withColumn("periode", F.col("annee") * 2 + F.col("semestre") - 1)


def failure_training_set(features: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Half-year features labelled with whether the student's next half-year mean is below ``mark``."""
    nxt = features.select(
        "id_DimEtudiant_FK",
        (F.col("periode") - 1).alias("periode"),
        (F.col("moyenne_exacte") < mark).cast("double").alias("label"),
    )
    return features.join(nxt, ["id_DimEtudiant_FK", "periode"])


def failure_model_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def train_failure_model(training: DataFrame) -> PipelineModel:
    return failure_model_pipeline().fit(training)


def latest_half_year(features: DataFrame) -> DataFrame:
    """Each student's most recent half-year with grades."""
    last = features.groupBy("id_DimEtudiant_FK").agg(F.max("periode").alias("periode"))
    return features.join(last, ["id_DimEtudiant_FK", "periode"])


def failure_probability(model: PipelineModel) -> Column:
    """The fitted model as a column expression: ``sigmoid(b + sum w_i (x_i - mean_i) / std_i)``.

    Scoring with plain arithmetic keeps it inside generated code and ships
    only a few numbers to the executors, not the fitted model object.
    """
    scaler, lr = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    z: Column = F.lit(float(lr.intercept))
    for name, w, m, sd in zip(FEATURES, lr.coefficients.toArray(), mean, std):
        if sd > 0:  # a constant feature is scaled to 0 and adds nothing
            z = z + F.lit(float(w) / float(sd)) * (F.col(name).cast("double") - F.lit(float(m)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def failure_threshold(model: PipelineModel) -> float:
    return float(model.stages[2].getThreshold())


def score_failure_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability that each student averages below the mark next half-year."""
    p = failure_probability(model)
    return features.select(
        "id_DimEtudiant_FK",
        F.col("annee").cast("int"),
        F.col("semestre").cast("int"),
        F.col("nb_notes").cast("long"),
        mean_of_cents("_s", F.col("nb_notes").cast("long")).alias("moyenne"),
        F.round(p, 4).alias("proba_echec"),
        (p > F.lit(failure_threshold(model))).alias("echec_predit"),
    )


def predict_student_failure(
    fact: DataFrame,
    dim_temps: DataFrame,
    dim_type_evaluation: DataFrame,
    dim_etudiant: DataFrame,
    as_of: date,
    mark: float = PASS_MARK,
) -> DataFrame:
    """Train on every (half-year, next half-year) pair, then score each student's latest half-year.

    Returns every student of ``dim_etudiant``; the risk of a student without
    grades up to ``as_of`` is NULL.
    """
    features = half_year_features(fact, dim_temps, dim_type_evaluation, as_of, mark)
    features = reliable_checkpoint(features)
    model = train_failure_model(failure_training_set(features, mark))
    scored = score_failure_risk(model, latest_half_year(features))
    students = dim_etudiant.select(F.col("id_etudiant").alias("id_DimEtudiant_FK"))
    return students.join(scored, "id_DimEtudiant_FK", "left")


def _shrunk_effects(residuals: DataFrame, key: str, out: str, noise: float) -> DataFrame:
    """Per-group mean residual shrunk by its estimated reliability.

    ``residuals`` holds sums ``_r`` over ``_n`` grades each.  With ``noise`` the
    variance of one grade around its group's true effect, the spread of the true
    effects is estimated as ``tau2 = max(0, var(group means) - mean(noise / n))``
    and each group mean is multiplied by ``tau2 / (tau2 + noise / n)`` (empirical
    Bayes): groups with few grades, or effects that are mostly noise, stay near zero.
    """
    groups = residuals.groupBy(key).agg(F.sum("_n").alias("_n"), (F.sum("_r") / F.sum("_n")).alias("_m"))
    spread = groups.agg(F.var_pop("_m").alias("v"), F.avg(F.lit(noise) / F.col("_n")).alias("e")).first()
    tau2 = max(0.0, (spread["v"] or 0.0) - (spread["e"] or 0.0))
    factor = F.lit(tau2) / (F.lit(tau2) + F.lit(noise) / F.col("_n")) if tau2 > 0 else F.lit(0.0)
    return groups.select(key, (F.col("_m") * factor).alias(out))


def grade_baseline(graded_rows: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Additive baseline ``mean + subject effect + student effect``.

    Effects are shrunk mean residuals (see :func:`_shrunk_effects`).  The grades
    are read once, into sums per student and subject that give everything else.
    Returns the overall mean (one scalar) and the two effect tables.
    """
    sums = reliable_checkpoint(
        graded_rows.groupBy("id_DimEtudiant_FK", "id_DimMatiere_FK").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("note").alias("_s"), F.sum(F.col("note") * F.col("note")).alias("_q")
        )
    )
    overall = sums.agg(F.sum("_n").alias("n"), F.sum("_s").alias("s"), F.sum("_q").alias("q")).first()
    mu = overall["s"] / overall["n"] if overall["n"] else 0.0
    noise = max(0.0, overall["q"] / overall["n"] - mu * mu) if overall["n"] else 0.0
    subject = _shrunk_effects(sums.withColumn("_r", F.col("_s") - F.col("_n") * mu), "id_DimMatiere_FK", "_b_m", noise)
    with_subject = sums.join(subject, "id_DimMatiere_FK")
    student = _shrunk_effects(
        with_subject.withColumn("_r", F.col("_s") - F.col("_n") * (F.col("_b_m") + mu)), "id_DimEtudiant_FK", "_b_s", noise
    )
    return mu, subject, student


def impute_missing_grades(fact: DataFrame, student_keys: DataFrame | None = None) -> DataFrame:
    """An estimated grade for every fact row whose grade is NULL.

    ``student_keys`` (one ``id_DimEtudiant_FK`` column with the grades' key
    distribution) is where very frequent students are looked for; it is the fact
    itself otherwise.
    """
    mu, subject, student = grade_baseline(graded(fact))
    missing = fact.where(F.col("note").isNull())
    est = F.lit(mu) + F.coalesce(F.col("_b_m"), F.lit(0.0)) + F.coalesce(F.col("_b_s"), F.lit(0.0))
    effects = student.withColumnRenamed("id_DimEtudiant_FK", "_student")
    with_student = join_splitting_hot_keys(
        missing, effects, "id_DimEtudiant_FK", "_student", "left", detect_on=missing if student_keys is None else student_keys
    )
    return (
        with_student.join(subject, "id_DimMatiere_FK", "left")
        .select(
            "id_fait",
            "id_DimEtudiant_FK",
            "id_DimMatiere_FK",
            F.round(est, 2).alias("note_estimee"),
        )
    )
