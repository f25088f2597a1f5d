"""Model training data, splits, feature preparation, classifier comparison and scoring.

The training rows are the bureau summary of labelled Quick and SIL-Instore
applications.  Splits and folds are stratified by the FSPD30 label and decided
by a seeded hash of the application id, so they are exact, reproducible and
independent of partitioning: each label's applications are ranked by hash
within 4096 hash buckets (one small window per bucket) and the bucket
offsets come from a table of bucket counts.

Fitted models come from ``pyspark.ml``; metrics computed from a score column
are plain aggregates.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.functions import parse_double, safe_divide
from bureaucraft.operators.frames import one_row_per_key
from bureaucraft.operators.running import running_sums
from bureaucraft.plans.contracts import read_union
from bureaucraft.plans.labels import labelled_keys
from bureaucraft.session import materialize, new_run_folder
from bureaucraft.sources import read_table

SEED = 123
PREPARATION, MODEL = "preparation", "trees"  # saved side by side
HASH_BUCKETS = 4096
ID_COLUMNS = ("digitalLoanAccountId", "crifApplicationId", "customerId", "run_date")
# Categorical bureau summary columns used as model features.
CATEGORICAL_FEATURES = ("responseMsg", "DescisionValue", "ExclusionRuleCode", "ScoreRange", "scoreLabelValue",
                        "DataFromTest", "SubjectInfoTypeCode", "OverlimitFlag", "OverlimitFlagOther")
# Summary columns that are neither features nor ids (free text, dates, lists).
NON_FEATURES = ("DescisionDescription", "exclusionRuleLabelValue", "exclusionRuleLabelDescription",
                "scoreLabelDesc", "SubjectEventDate", "SubjectInfoTypeCodeDesc", "ScoreReasonCodes")


def training_table(keys: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary rows of labelled applications with label, product and dates; identical rows once."""
    k = keys.select("digitalLoanAccountId", "crifApplicationId", "LoanProduct", "disbursementDateTime",
                    "termsAndConditionsSubmitDateTime", "obsFSPD30", "defFSPD30")
    return summary.join(k, ["digitalLoanAccountId", "crifApplicationId"], "inner").distinct()


def _ranked(apps: DataFrame, label: str, seed: int) -> DataFrame:
    """Adds ``rank`` (1..c within each label value) by a seeded hash, without a per-label window."""
    h = F.xxhash64(F.lit(seed), F.col("digitalLoanAccountId"))
    t = apps.withColumn("__h", h).withColumn(
        "__bucket", F.shiftright(F.col("__h"), 52) + F.lit(HASH_BUCKETS // 2))
    in_bucket = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy("__h", "digitalLoanAccountId"))
    sizes = t.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most 4096 rows per label value: a proven small side.
    offsets = sizes.withColumn("__before", F.sum("__n").over(
        Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(label, "__bucket", F.coalesce("__before", F.lit(0)).alias("__before"),
                             F.sum("__n").over(Window.partitionBy(label)).alias("__class_n"))
    return (t.withColumn("__in", in_bucket).join(F.broadcast(offsets), [label, "__bucket"])
            .withColumn("rank", F.col("__before") + F.col("__in")))


def application_labels(training: DataFrame) -> DataFrame:
    apps = training.groupBy("digitalLoanAccountId").agg(F.max("defFSPD30").alias("defFSPD30"))
    return apps.withColumn("label", F.when(F.col("defFSPD30") >= 1, 1).otherwise(0))


def stratified_split(training: DataFrame, train_fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """One row per application: its defFSPD30 and 'train' or 'test'; train holds round(0.7 c) per label."""
    r = _ranked(application_labels(training), "label", seed)
    cut = F.round(F.col("__class_n") * F.lit(train_fraction))
    return r.select("digitalLoanAccountId", F.col("defFSPD30").cast("bigint"),
                    F.when(F.col("rank") <= cut, "train").otherwise("test").alias("split"))


def stratified_folds(apps: DataFrame, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` 0..folds-1, dealt round-robin down each label's hash order."""
    return _ranked(apps, "label", seed).withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int"))


def feature_columns(training: DataFrame) -> tuple[list[str], list[str]]:
    skip = set(ID_COLUMNS) | set(NON_FEATURES) | {"LoanProduct", "disbursementDateTime",
                                                  "termsAndConditionsSubmitDateTime", "obsFSPD30", "defFSPD30"}
    categorical = [c for c in CATEGORICAL_FEATURES if c in training.columns]
    numeric = [c for c in training.columns if c not in skip and c not in categorical
               and dict(training.dtypes)[c] == "string" and not c.endswith("Date")]
    return numeric, categorical


def application_features(summary: DataFrame) -> DataFrame:
    """One row per application, from its latest enquiry: ids, numbers as doubles, and categories."""
    numeric, categorical = feature_columns(summary)
    one = one_row_per_key(summary, ["digitalLoanAccountId"], prefer=[F.col("run_date"), F.col("crifApplicationId")], newest=True)
    return one.select("digitalLoanAccountId", "crifApplicationId", "run_date", *[parse_double(c).alias(c) for c in numeric],
                      *[F.coalesce(F.col(c), F.lit("NA")).alias(c) for c in categorical])


def prepare_features(training: DataFrame, split: DataFrame, save_to: str | None = None) -> DataFrame:
    """Imputation (means) and one-hot encoding fitted on train rows only, applied to all rows.

    Returns one row per application: id, split, label and the ``features`` vector.
    The fitted steps are saved to ``save_to``, which must be a new path.
    """
    numeric, categorical = feature_columns(training)
    data = application_features(training).join(split, "digitalLoanAccountId").withColumn(
        "label", F.when(F.col("defFSPD30") >= 1, 1.0).otherwise(0.0))
    imputed = [f"{c}_imp" for c in numeric]
    idx = [f"{c}_idx" for c in categorical]
    ohe = [f"{c}_ohe" for c in categorical]
    # A numeric column that is NULL on every train row has no mean; its gaps become 0.
    train = data.where(F.col("split") == "train")
    known = train.agg(*[F.count(c) for c in numeric]).first()
    with_mean = [c for c, n in zip(numeric, known) if n]
    zeros = "".join(f", coalesce(`{c}`, 0D) AS `{c}_imp`" for c in numeric if c not in with_mean)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *{zeros} FROM __THIS__"),
        Imputer(inputCols=with_mean, outputCols=[f"{c}_imp" for c in with_mean], strategy="mean"),
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ohe, outputCol="features", handleInvalid="keep"),
    ])
    model = pipeline.fit(train)
    if save_to:
        model.save(save_to)
    return model.transform(data).select("digitalLoanAccountId", "split", "defFSPD30", "label", "features")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).cast("bigint").alias("fn"))


def metric_columns() -> list[Column]:
    tp, fp, tn, fn, n = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn", "n"))
    acc = safe_divide(tp + tn, n)
    rec = safe_divide(tp, tp + fn)
    prec = safe_divide(tp, tp + fp)
    f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
    pe = safe_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    kappa = F.when(pe == 1, F.lit(None).cast("double")).otherwise((acc - pe) / (F.lit(1.0) - pe))
    mcc = safe_divide(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
    return [acc.alias("accuracy"), rec.alias("recall"), prec.alias("precision"), f1.alias("f1"),
            kappa.alias("kappa"), mcc.alias("mcc")]


def classification_metrics(scored: DataFrame) -> DataFrame:
    counts = confusion_counts(scored)
    return counts.select("n", "tp", "fp", "tn", "fn", *metric_columns())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (actual, predicted), zero cells included, with percent within the actual class."""
    c = confusion_counts(scored)
    def cell(actual: int, predicted: int, count: str) -> Column:
        return F.struct(F.lit(actual).cast("bigint").alias("actual"), F.lit(predicted).cast("bigint").alias("predicted"),
                        F.col(count).alias("n_rows"))

    cells = c.select(F.inline(F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))))
    per_actual = F.sum("n_rows").over(Window.partitionBy("actual"))
    return cells.select("actual", "predicted", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                        F.try_divide(F.col("n_rows") * F.lit(100.0), per_actual).alias("pct_of_actual"))


def _score_counts(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives at each distinct score, and at all higher ones (``pos_before``, ``neg_before``)."""
    per_score = scored.groupBy(*groups, F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))
    return running_sums(per_score.withColumn("falling", -F.col("threshold")), groups, ["falling"], ["pos", "neg"])


def _area() -> Column:
    """The trapezoids between each score and the one above it; tied scores form one edge."""
    steps = F.sum(F.col("neg").cast("double") * (2 * F.col("pos_before") + F.col("pos")))
    return F.try_divide(steps, F.lit(2.0) * F.sum("pos") * F.sum("neg")).alias("auc")


def area_under_curve(scored: DataFrame, groups: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve per group, NULL unless the group has both labels."""
    return _score_counts(scored, groups, label, score).groupBy(*groups).agg(_area())


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per distinct score (falling threshold) plus the origin, with the trapezoid AUC.

    Rows are first reduced to distinct scores, whose running totals are taken in
    ranges, so the scores may be as many as the rows.
    """
    counts = _score_counts(scored, [], label, score)
    whole = counts.agg(F.struct(F.sum("pos").cast("double").alias("p"), F.sum("neg").cast("double").alias("n"), _area())).scalar()
    points = counts.select("threshold", (F.col("pos_before") + F.col("pos")).alias("tp"), (F.col("neg_before") + F.col("neg")).alias("fp"))
    origin = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(0).alias("tp"), F.lit(0).alias("fp"))
    return origin.unionByName(points).select("threshold", F.try_divide("tp", whole["p"]).alias("tpr"), F.try_divide("fp", whole["n"]).alias("fpr"),
                                             whole["auc"].alias("auc"))


def bureau_scored(training: DataFrame) -> DataFrame:
    """Training rows with a readable score, one per bureau request: label, risk score and bureau prediction."""
    rows = training.where(parse_double("ScoreRaw").isNotNull())
    one = one_row_per_key(rows.select("crifApplicationId", "defFSPD30", "ScoreRaw", "scoreLabelValue"),
                          ["crifApplicationId"])
    return one.select("crifApplicationId",
                      F.when(F.col("defFSPD30") >= 1, 1).otherwise(0).alias("label"),
                      (-parse_double("ScoreRaw")).alias("score"),
                      F.when(F.col("scoreLabelValue").isin("1", "2"), 1).otherwise(0).alias("prediction"))


def _learners() -> dict:
    return {
        "logistic_regression": LogisticRegression(maxIter=50, regParam=0.01),
        "linear_svm": LinearSVC(maxIter=50, regParam=0.01),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=SEED),
        "random_forest": RandomForestClassifier(numTrees=30, maxDepth=5, seed=SEED),
        "gradient_boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, seed=SEED),
        "gaussian_naive_bayes": NaiveBayes(modelType="gaussian"),
        "ridge": LinearRegression(maxIter=50, regParam=1.0, elasticNetParam=0.0, labelCol="pm1"),
    }


def _score_column(name: str) -> Column:
    if name == "ridge":
        return F.col("prediction")
    if name in ("linear_svm",):
        return vector_to_array("rawPrediction")[1]
    return vector_to_array("probability")[1]


def compare_models(prepared: DataFrame, folds: int = 10, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Cross-validated leaderboard on the train rows: fold means of accuracy, AUC, recall, precision,
    F1, kappa and MCC, plus mean fit seconds; 'dummy' always predicts the majority class.

    The (learner, fold) fits are independent Spark jobs; ``parallelism`` of them are submitted at
    once from driver threads, as ``CrossValidator(parallelism=...)`` does.
    """
    train = prepared.where(F.col("split") == "train").withColumn("pm1", F.col("label") * 2 - 1)
    data = materialize(stratified_folds(train.withColumn("label", F.col("label").cast("int")), folds, seed)
                       .select("digitalLoanAccountId", F.col("label").cast("double"), "pm1", "features", "fold"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="s")
    learners = _learners()

    def run(task):
        name, k = task
        t0 = time.perf_counter()
        model = learners[name].copy().fit(data.where(F.col("fold") != k))
        seconds = time.perf_counter() - t0
        p = F.when(F.col("prediction") > 0, 1.0).otherwise(0.0) if name == "ridge" else F.col("prediction")
        scored = materialize(model.transform(data.where(F.col("fold") == k))
                             .select(F.lit(k).alias("fold"), "label", _score_column(name).alias("s"), p.alias("p")))
        both = scored.agg(F.count_distinct("label")).first()[0] == 2
        return name, k, seconds, scored, (float(evaluator.evaluate(scored)) if both else None)

    tasks = [(name, k) for name in learners for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    out = []
    for name in learners:
        mine = [r for r in results if r[0] == name]
        metrics = _fold_metrics([r[3] for r in mine], [(r[1], r[4]) for r in mine])
        out.append(metrics.withColumn("model", F.lit(name))
                   .withColumn("fit_seconds", F.lit(sum(r[2] for r in mine) / folds)))
    # Dummy: always the majority class of the train rows, with a constant score.
    pos_rate = data.agg(F.avg("label")).scalar()
    dummy_scored = [data.where(F.col("fold") == k).select(
        F.lit(k).alias("fold"), "label", F.lit(0.5).alias("s"),
        F.when(pos_rate > 0.5, 1.0).otherwise(0.0).alias("p")) for k in range(folds)]
    out.append(_fold_metrics(dummy_scored, [(k, 0.5) for k in range(folds)])
               .withColumn("model", F.lit("dummy")).withColumn("fit_seconds", F.lit(0.0)))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("model", "accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc", "fit_seconds")


def _fold_metrics(scored: list[DataFrame], aucs: list[tuple[int, float | None]]) -> DataFrame:
    allf = scored[0]
    for s in scored[1:]:
        allf = allf.unionByName(s)
    per_fold = allf.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when((F.col("label") == 1) & (F.col("p") == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("label") == 0) & (F.col("p") == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("label") == 0) & (F.col("p") == 0), 1).otherwise(0)).alias("tn"),
        F.sum(F.when((F.col("label") == 1) & (F.col("p") == 0), 1).otherwise(0)).alias("fn"))
    m = per_fold.select("fold", *metric_columns())
    auc_df = m.sparkSession.createDataFrame(aucs, "fold int, auc double")
    m = m.join(auc_df, "fold", "left")
    return m.agg(*[F.avg(F.coalesce(c, F.lit(0.0))).alias(c) if c != "auc" else F.avg(c).alias(c)
                   for c in ("accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc")])


def boosted_model_scores(prepared: DataFrame, model_path: str | None = None, seed: int = SEED) -> DataFrame:
    """GBT fitted on train rows; every test application scored.  The model is saved to ``model_path``, which must be new."""
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    model = GBTClassifier(maxIter=30, maxDepth=3, seed=seed).fit(train)
    if model_path:
        model.save(model_path)
    p = vector_to_array("probability")[1]
    return model.transform(test).select("digitalLoanAccountId", F.col("defFSPD30").cast("bigint"),
                                        p.alias("probability"),
                                        F.when(p >= 0.5, 1).otherwise(0).cast("bigint").alias("prediction"))


def train_default_model(training: DataFrame, split: DataFrame, folder: str) -> DataFrame:
    """Fits feature preparation and trees on train rows, saves both below ``folder``, and returns the scores of the test rows."""
    prepared = materialize(prepare_features(training, split, f"{folder}/{PREPARATION}"))
    return boosted_model_scores(prepared, f"{folder}/{MODEL}")


# Jobs ----------------------------------------------------------------------

def read_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = labelled_keys(read_table(spark, base_dir, "loan_master"), read_union(spark, base_dir),
                         read_table(spark, base_dir, "loan_delinquency"))
    return materialize(training_table(keys, read_table(spark, base_dir, "bureau_summary")))


def build_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bureau summary rows of labelled applications, without repeats."""
    return read_training_table(spark, base_dir)


def build_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact, seeded 70/30 split of the labelled applications, stratified by default."""
    return stratified_split(read_training_table(spark, base_dir))


def read_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    training = read_training_table(spark, base_dir)
    return materialize(prepare_features(training, materialize(stratified_split(training))))


def build_feature_preparation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of all labelled applications, fitted on the train rows."""
    return read_prepared(spark, base_dir)


def build_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """A cross-validated leaderboard of classifiers."""
    return compare_models(read_prepared(spark, base_dir))


def build_boosted_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default probabilities of the test applications; the model and its feature preparation are saved."""
    training = read_training_table(spark, base_dir)
    return train_default_model(training, materialize(stratified_split(training)), new_run_folder(spark, "boosted_model"))


def build_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, recall, precision and agreement of the bureau risk label as a predictor of default."""
    return classification_metrics(bureau_scored(read_training_table(spark, base_dir)))


def build_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ROC curve of the bureau score as a predictor of default."""
    return roc_curve(bureau_scored(read_training_table(spark, base_dir)))


def build_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the bureau risk label against default."""
    return confusion_matrix(bureau_scored(read_training_table(spark, base_dir)))
