"""Model jobs: file landing, boosted trees, k-means, text sentiment and scoring.

Fitted models live under ``<checkpoint root>/models/<job>-<input key>``,
where the key identifies the input table (path, size and modification time);
each training run adds a new version there and records it in an index.
Scoring jobs load the latest version their training job saved for the same
input, and run that training job first when there is none yet.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import fold_of, in_test_split
from ..ml import features as mf
from ..ml import models as mm
from ..ml import serve
from ..operators import drift
from ..operators import heart as h
from ..operators import metrics as m
from ..schemas import HEART_SCHEMA, REVIEW_SCHEMA, SCORING_SCHEMA
from ..session import checkpoint_root, fresh_dir
from ..sources import files
from ..sources.tables import read_table, table_key, table_path

# Request columns bound, in order, to the tree model's feature columns.
REQUEST_FEATURES = {"Age": "age", "Cholesterol": "cholesterol", "RestingBP": "restingBP",
                    "FastingBS": "fastingBS"}


def _model_path(spark, job, data_dir, table):
    return f"{checkpoint_root(spark)}/models/{job}-{table_key(spark, table_path(data_dir, table))}"


METRICS = ["accuracy", "auc_roc", "auc_pr", "f1", "log_loss", "log_loss_reduction",
           "positive_precision", "positive_recall", "negative_precision", "negative_recall"]
TRAINING_METRICS = ["auc_roc", "accuracy", "f1", "log_loss", "log_loss_reduction"]


def _metrics_row(scored: DataFrame, counts: DataFrame, metrics: list[str]) -> DataFrame:
    """One row: the columns of ``counts`` and hold-out ``metrics`` of (label, score, probability, prediction).

    Each metric family is one aggregate, fetched as one struct-valued scalar
    subquery, so the row costs four small jobs.
    """
    spark = scored.sparkSession
    parts = {
        "counts": counts,
        "cls": m.classification_metrics(scored),
        "curve": m.curve_metrics(scored),
        "loss": m.log_loss_metrics(scored),
    }
    row = spark.range(1).select(*[df.select(F.struct("*")).scalar().alias(k) for k, df in parts.items()])
    return row.select("counts.*", "cls.*", "curve.*", "loss.*").select(*counts.columns, *metrics)


def _scored_for_metrics(model, test: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    p = vector_to_array("probability")[1]
    return model.transform(test).select(F.col("label").cast("boolean").alias("label"),
                                        p.alias("score"), p.alias("probability"),
                                        (p > 0.5).alias("prediction"))


# ---- landing files ----------------------------------------------------------------------

def read_heart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart records landed as CSV with a header and read back typed."""
    return _landed_heart(spark, data_dir, fresh_dir(spark, "read_heart_csv"))


def _landed_heart(spark, data_dir, run):
    records = read_table(spark, data_dir, "heart_records")
    files.write_csv(records, f"{run}/heart_csv")
    back = files.scan_csv(spark, f"{run}/heart_csv", HEART_SCHEMA)
    files.check_row_count(records, back, "heart_records CSV")
    return back


def read_scoring_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests landed as JSON Lines and read back with a declared schema."""
    run = fresh_dir(spark, "read_scoring_json")
    files.write_json(read_table(spark, data_dir, "scoring_requests"), f"{run}/requests_json")
    return files.scan_json(spark, f"{run}/requests_json", SCORING_SCHEMA)


# ---- boosted trees on heart records --------------------------------------------------

def _heart_training_rows(records: DataFrame) -> DataFrame:
    return (h.training_rows(records)
            .select("patient_id", *[F.col(c).cast("double").alias(c) for c in h.FEATURES],
                    (F.col(h.LABEL) == 1).cast("double").alias("label"),
                    in_test_split(F.col("patient_id")).alias("is_test")))


def _fit_heart(spark, data_dir, run):
    rows = _heart_training_rows(_landed_heart(spark, data_dir, run)).persist()
    model = mm.boosted_trees_pipeline(h.FEATURES).fit(rows.filter(~F.col("is_test")))
    return rows, model


def heart_gbt_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heart model job: CSV in, valid rows, seeded 80/20 split, boosted trees, metrics, save."""
    run = fresh_dir(spark, "heart_gbt_training")
    rows, model = _fit_heart(spark, data_dir, run)
    mm.publish_model(model, _model_path(spark, "heart_gbt", data_dir, "heart_records"),
                     rows.select(*h.FEATURES).schema)
    test = rows.filter("is_test")
    counts = rows.agg(F.count_if(~F.col("is_test")).cast("long").alias("train_rows"),
                      F.count_if("is_test").cast("long").alias("test_rows"))
    scored = _scored_for_metrics(model, test).persist()
    _metrics_row(scored, counts, TRAINING_METRICS).write.parquet(f"{run}/metrics")
    result = spark.read.parquet(f"{run}/metrics")
    result.show(truncate=False)
    scored.unpersist()
    rows.unpersist()
    return result


def heart_model(spark: SparkSession, data_dir: str):
    """(path, model) of the saved heart model for this input, training it if needed."""
    home = _model_path(spark, "heart_gbt", data_dir, "heart_records")
    path, model = mm.latest_model(home)
    if model is None:
        heart_gbt_training(spark, data_dir)
        path, model = mm.latest_model(home)
    return path, model


def heart_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request scored with the saved heart model (loaded once)."""
    _, model = heart_model(spark, data_dir)
    requests = read_table(spark, data_dir, "scoring_requests")
    return serve.score_tabular(model, requests, REQUEST_FEATURES, ["request_id"]).select(
        "request_id", "prediction", "probability", "score")


def heart_sql_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests scored in SQL through the registered function MLudf."""
    path, model = heart_model(spark, data_dir)
    serve.register_model_function(spark, path, "MLudf", model)
    read_table(spark, data_dir, "scoring_requests").createOrReplaceTempView("scoring_requests")
    return spark.sql("SELECT request_id, MLudf(age, cholesterol, restingBP, fastingBS) AS prediction "
                     "FROM scoring_requests")


def heart_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training rows with the fitted model, save it, reload it and score again."""
    run = fresh_dir(spark, "heart_model_roundtrip")
    rows, model = _fit_heart(spark, data_dir, run)
    from pyspark.ml.functions import vector_to_array
    before = model.transform(rows).select(
        "patient_id", *h.FEATURES, "label", vector_to_array("probability")[1].alias("probability_before"))
    mm.save_model(model, f"{run}/model", rows.select(*h.FEATURES).schema)
    loaded = mm.load_model(f"{run}/model")
    schema = mm.load_input_schema(spark, f"{run}/model")
    after = loaded.transform(before.select("patient_id", "probability_before", *schema.fieldNames()))
    out = after.select("patient_id", "probability_before",
                       vector_to_array("probability")[1].alias("probability_after"))
    out.write.parquet(f"{run}/scores")
    rows.unpersist()
    return spark.read.parquet(f"{run}/scores")


# ---- k-means on heart records ---------------------------------------------------------

def heart_kmeans_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 3) on four heart features; sizes, metrics, positives and coordinates.

    The per-row assignment, metrics, positives and plot coordinates are
    written as side outputs to a run folder; the result is one row per
    cluster with its size and centre.
    """
    from pyspark.ml.feature import VectorAssembler
    run = fresh_dir(spark, "heart_kmeans_clustering")
    records = read_table(spark, data_dir, "heart_records")
    kept = records.filter(h.features_present())
    vectors = VectorAssembler(inputCols=list(h.FEATURES), outputCol="features").transform(
        kept.select(*[F.col(c).cast("double").alias(c) for c in h.FEATURES])).persist()
    model = mm.kmeans(vectors, k=3, tol=1e-6)
    vectors.unpersist()
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    assigned = h.assign_clusters(kept, centres, keep=("patient_id", h.LABEL)).persist()
    assigned.select("patient_id", "cluster_id", "distances").write.parquet(f"{run}/assignments")
    h.clustering_metrics(assigned, centres).write.parquet(f"{run}/metrics")
    h.positive_count(assigned).write.parquet(f"{run}/positives")
    assigned.select("patient_id", F.col("Age").cast("double").alias("Age"),
                    F.col("Cholesterol").cast("double").alias("Cholesterol"), "cluster_id",
                    F.col("distances")[0].alias("x"), F.col("distances")[1].alias("y")
                    ).write.parquet(f"{run}/coordinates")
    sizes = h.cluster_sizes(assigned, len(centres))
    centre_col = F.element_at(F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]), F.col("cluster_id"))
    sizes.select("cluster_id", "size", centre_col.alias("centre")).write.parquet(f"{run}/clusters")
    assigned.unpersist()
    return spark.read.parquet(f"{run}/clusters")


# ---- review sentiment -----------------------------------------------------------------------

def labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text and boolean sentiment label."""
    return read_table(spark, data_dir, "reviews").select(
        "review_id", F.col("ReviewText").alias("text"),
        F.coalesce(F.col("Sentiment") == 1, F.lit(False)).alias("label"))


def review_text_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word 1-2-grams and character 3-grams of each review, counted."""
    reviews = read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])
    return mf.ngram_counts(reviews)


def conflicting_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts that occur with both sentiment labels."""
    reviews = read_table(spark, data_dir, "reviews")
    counts = reviews.groupBy("ReviewText").agg(
        F.countDistinct(F.when(F.col("Sentiment") == 1, F.col("review_id"))).alias("positive_ids"),
        F.countDistinct(F.when(F.col("Sentiment") == 0, F.col("review_id"))).alias("negative_ids"))
    return counts.filter((F.col("positive_ids") > 0) & (F.col("negative_ids") > 0))


def _landed_reviews(spark, data_dir, run):
    """Reviews landed as CSV (doubled-quote escaping) and read back, label from text '1'."""
    reviews = read_table(spark, data_dir, "reviews")
    files.write_csv(reviews, f"{run}/reviews_csv")
    schema = REVIEW_SCHEMA.fieldNames()
    back = files.scan_csv(spark, f"{run}/reviews_csv", "review_id long, ReviewText string, Sentiment string")
    files.check_row_count(reviews, back, "reviews CSV")
    return back.select(*schema[:2], (F.col("Sentiment") == "1").alias("is_positive"))


def _review_training_rows(reviews: DataFrame) -> DataFrame:
    """Hashed n-grams, label and side of the split, of (review_id, ReviewText, is_positive)."""
    return mm.with_slots(reviews, "ReviewText").select(
        "review_id", "slots", F.coalesce("is_positive", F.lit(False)).cast("double").alias("label"),
        in_test_split(F.col("review_id")).alias("is_test"))


def review_sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment job: CSV in, seeded 80/20 split, n-gram logistic model, metrics, save."""
    run = fresh_dir(spark, "review_sentiment_training")
    rows = _review_training_rows(_landed_reviews(spark, data_dir, run)).persist()
    model = mm.text_classifier_pipeline().fit(rows.filter(~F.col("is_test")))
    mm.publish_model(model, _model_path(spark, "review_sentiment_hashed", data_dir, "reviews"),
                     rows.select("slots").schema)
    counts = rows.agg(F.count_if(~F.col("is_test")).cast("long").alias("train_rows"),
                      F.count_if("is_test").cast("long").alias("test_rows"))
    scored = _scored_for_metrics(model, rows.filter("is_test")).persist()
    _metrics_row(scored, counts, TRAINING_METRICS).write.parquet(f"{run}/metrics")
    result = spark.read.parquet(f"{run}/metrics")
    result.show(truncate=False)
    scored.unpersist()
    rows.unpersist()
    return result


def review_model(spark: SparkSession, data_dir: str):
    home = _model_path(spark, "review_sentiment_hashed", data_dir, "reviews")
    _, model = mm.latest_model(home)
    if model is None:
        review_sentiment_training(spark, data_dir)
        _, model = mm.latest_model(home)
    return model


def review_sql_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews scored in SQL through a registered text-model function."""
    serve.register_text_function(spark, review_model(spark, data_dir), "positive_review")
    read_table(spark, data_dir, "reviews").createOrReplaceTempView("reviews")
    return spark.sql("SELECT review_id, positive_review(ReviewText) AS prediction FROM reviews")


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review sentiment model applied to the text of every post."""
    posts = read_table(spark, data_dir, "posts")
    return serve.score_texts(review_model(spark, data_dir), posts, "text", ["post_id", "received_at"])


# ---- evaluation ------------------------------------------------------------------------------

def model_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hold-out metrics of the saved heart and sentiment models, one row each."""
    out = fresh_dir(spark, "model_holdout_report")
    reviews = labeled_reviews(spark, data_dir).select(
        "review_id", F.col("text").alias("ReviewText"), F.col("label").alias("is_positive"))
    rows = {"heart": (heart_model(spark, data_dir)[1], _heart_training_rows(read_table(spark, data_dir, "heart_records"))),
            "sentiment": (review_model(spark, data_dir), _review_training_rows(reviews))}
    for name, (model, labelled) in rows.items():
        scored = _scored_for_metrics(model, labelled.where("is_test")).persist()
        counts = scored.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("test_rows"), F.count_if("label").alias("positives"),
                            F.count_if(F.col("label") & F.col("prediction")).alias("true_positives"),
                            F.count_if(~F.col("label") & F.col("prediction")).alias("false_positives"))
        _metrics_row(scored, counts, METRICS).write.mode("append").parquet(out)
        scored.unpersist()
    report = spark.read.parquet(out)
    report.show(truncate=False, vertical=True)
    return report


def heart_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """The heart model trained and tested ``folds`` times, each patient being held out once.

    The folds are fitted at the same time: each fit is many short jobs, which leave
    executors idle when run one after the other.
    """
    out = fresh_dir(spark, "heart_cross_validation")
    rows = _heart_training_rows(read_table(spark, data_dir, "heart_records")).withColumn("fold", fold_of("patient_id", folds)).persist()
    held_out = F.col("fold")

    def validate(fold: int) -> None:
        counts = rows.agg(F.lit(fold).alias("fold"), F.count_if(held_out != fold).alias("train_rows"),
                          F.count_if(held_out == fold).alias("test_rows"))
        train = rows.where(held_out != fold)
        if train.isEmpty():
            empty = [F.lit(None).cast("double").alias(c) for c in TRAINING_METRICS]
            counts.select("*", *empty).write.parquet(f"{out}/run={fold}")
            return
        scored = _scored_for_metrics(mm.boosted_trees_pipeline(h.FEATURES).fit(train), rows.where(held_out == fold)).persist()
        _metrics_row(scored, counts, TRAINING_METRICS).write.parquet(f"{out}/run={fold}")
        scored.unpersist()

    try:
        with ThreadPoolExecutor(folds) as pool:
            list(pool.map(inheritable_thread_target(spark)(validate), range(1, folds + 1)))
    finally:
        rows.unpersist()
    return spark.read.parquet(out).drop("run")


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the patients to be scored differ from those the heart model learned from, per feature."""
    train = _heart_training_rows(read_table(spark, data_dir, "heart_records")).where("not is_test")
    requests = read_table(spark, data_dir, "scoring_requests").select(
        *[F.col(theirs).alias(ours) for ours, theirs in REQUEST_FEATURES.items()])
    moved = drift.feature_drift(train, requests, list(REQUEST_FEATURES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return moved.select("feature", F.col("before_values").alias("train_values"), F.col("now_values").alias("request_values"),
                        F.col("now_nulls").alias("request_nulls"), F.col("before_mean").alias("train_mean"),
                        F.col("now_mean").alias("request_mean"), "drift")
