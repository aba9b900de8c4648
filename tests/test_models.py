"""Model jobs: landing round trips, training laws, scoring agreement."""

import pytest
from pyspark.sql import functions as F

from tributary.ml import features as mf
from tributary.plans import models, sql_statement
from tributary.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark


def test_read_heart_csv_round_trip(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        back = models.read_heart_csv(spark, d)
        src = read_table(spark, d, "heart_records")
        assert back.schema == src.schema
        assert rows_of_spark(back) == rows_of_spark(src)


def test_csv_keeps_quotes_commas_and_spaces(spark, tmp_path):
    from tributary.sources import files
    # Made-up text values with quotes, commas, spaces and line breaks.
    df = spark.createDataFrame([(1, 'say "hi", ok ', None), (2, "", "a\r\nb"), (3, " lead", "x,y")],
                               "id long, a string, b string")
    files.write_csv(df, str(tmp_path / "t"))
    back = files.scan_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_read_scoring_json_round_trip(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert rows_of_spark(models.read_scoring_json(spark, d)) == \
            rows_of_spark(read_table(spark, d, "scoring_requests"))


def test_json_keys_are_case_sensitive(spark, tmp_path):
    from tributary.schemas import SCORING_SCHEMA
    from tributary.sources import files
    p = tmp_path / "r.json"
    # Made-up requests: one with a wrongly cased key, one malformed line.
    p.write_text('{"request_id": 1, "Age": 50, "cholesterol": 200}\n{"request_id": 2, "age": 40}\nnot json\n')
    rows = {r.request_id: r for r in files.scan_json(spark, str(p), SCORING_SCHEMA).collect()}
    assert rows[1].age is None and rows[1].cholesterol == 200.0
    assert rows[2].age == 40.0


@pytest.mark.parametrize("name", ["labeled_reviews", "conflicting_review_labels", "review_text_ngrams"])
def test_review_queries_match_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(getattr(models, name)(spark, d), d, sql_statement(name))


def python_grams(text):
    """The kind-prefixed grams of one text, in plain Python."""
    import regex
    lowered = (text or "").lower()
    tokens = regex.findall(mf.WORD_RUN, lowered)
    squeezed = regex.sub(mf.WHITE_SPACE + "+", " ", lowered).strip(" ")
    return ([f"word1:{t}" for t in tokens] + [f"word2:{a} {b}" for a, b in zip(tokens, tokens[1:])]
            + [f"char3:{squeezed[i:i + 3]}" for i in range(len(squeezed) - 2)])


def test_grams_and_their_slots_match_python(spark, small_dir):
    import xxhash
    reviews = read_table(spark, small_dir, "reviews").select("ReviewText").distinct()
    extra = spark.createDataFrame([("Été  à\tPARIS\r\n!!",), ("",), ("ab",), ("İstanbul ΟΔΟΣ",), (None,)], "ReviewText string")
    rows = reviews.unionByName(extra).select("ReviewText", mf.text_grams(F.col("ReviewText")).alias("g"),
                                             F.expr(mf.slots_sql("ReviewText")).alias("s")).collect()
    for r in rows:
        grams = python_grams(r.ReviewText)
        assert r.g == grams, r.ReviewText
        signed = [int.from_bytes(xxhash.xxh64_digest(g.encode(), 42), "big", signed=True) for g in grams]
        assert r.s == [h % mf.SLOTS for h in signed]


def test_heart_training_laws_and_scoring(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    row = models.heart_gbt_training(spark, d).first()
    assert row.train_rows + row.test_rows > 0
    for c in ("auc_roc", "accuracy", "f1"):
        assert 0.0 <= getattr(row, c) <= 1.0
    assert row.log_loss >= 0
    batch = {r.request_id: r for r in models.heart_batch_scoring(spark, d).collect()}
    sql = {r.request_id: r.prediction for r in models.heart_sql_scoring(spark, d).collect()}
    assert batch.keys() == sql.keys()
    for k, r in batch.items():
        assert r.prediction == sql[k]
        if r.probability is not None:
            assert 0.0 <= r.probability <= 1.0
    rt = models.heart_model_roundtrip(spark, d).collect()
    assert rt and all(r.probability_before == r.probability_after for r in rt)


def test_kmeans_laws(spark, small_dir):
    import numpy as np
    out = models.heart_kmeans_clustering(spark, small_dir).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in out] == [1, 2, 3]
    recs = read_table(spark, small_dir, "heart_records").dropna(
        subset=["Age", "Cholesterol", "RestingBP", "FastingBS"]).toPandas()
    x = recs[["Age", "Cholesterol", "RestingBP", "FastingBS"]].to_numpy(float)
    c = np.array([r.centre for r in out])
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    owner = d.argmin(axis=1) + 1
    assert sum(r.size for r in out) == len(x)
    for r in out:
        members = x[owner == r.cluster_id]
        assert len(members) == r.size
        if len(members):
            assert np.linalg.norm(members.mean(axis=0) - c[r.cluster_id - 1]) <= 0.01 * np.linalg.norm(c[r.cluster_id - 1])


def test_review_training_and_sql_scoring(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    row = models.review_sentiment_training(spark, d).first()
    assert row.test_rows > 0 and 0.0 <= row.auc_roc <= 1.0
    sql = models.review_sql_scoring(spark, d)
    batch = models.post_sentiment_scores(spark, d)
    assert batch.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    from tributary.ml import serve
    model = models.review_model(spark, d)
    own = serve.score_texts(model, read_table(spark, d, "reviews"), "ReviewText", ["review_id"])
    joined = sql.join(own, "review_id")
    assert joined.filter(F.col("prediction") != F.col("positive")).count() == 0
    report = {r.model: r for r in models.model_holdout_report(spark, d).collect()}
    assert report["sentiment"].test_rows == row.test_rows
    for r in report.values():
        tp, fp, negatives = r.true_positives, r.false_positives, r.test_rows - r.positives
        assert r.accuracy == pytest.approx((tp + negatives - fp) / r.test_rows)
        assert r.positive_precision == pytest.approx(tp / (tp + fp)) and r.positive_recall == pytest.approx(tp / r.positives)
        assert r.negative_recall == pytest.approx((negatives - fp) / negatives)
    for c in ("auc_roc", "accuracy", "f1", "log_loss", "log_loss_reduction"):
        assert getattr(report["sentiment"], c) == pytest.approx(getattr(row, c))


def test_model_quality_laws_at_larger_scale(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(d):
        pytest.skip("no sf0.1 data")
    heart = models.heart_gbt_training(spark, d).first()
    if heart.test_rows >= 1000:
        assert heart.auc_roc >= 0.68 and heart.log_loss_reduction > 0
    text = models.review_sentiment_training(spark, d).first()
    if text.test_rows >= 500:
        assert text.auc_roc >= 0.78
