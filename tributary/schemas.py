"""Declared schemas of the inputs that arrive as text (JSON, CSV, streams)."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

POST_SCHEMA = StructType([
    StructField("post_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("retweet", BooleanType()),
    StructField("user", StructType([StructField("id", LongType()), StructField("name", StringType()),
                                    StructField("location", StringType())])),
    StructField("context_annotations", ArrayType(StructType([
        StructField("domain", StructType([StructField("name", StringType())]))]))),
])

SCORING_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("age", FloatType()),
    StructField("cholesterol", FloatType()),
    StructField("restingBP", FloatType()),
    StructField("fastingBS", FloatType()),
])

HEART_SCHEMA = StructType([
    StructField("patient_id", LongType()),
    StructField("Age", IntegerType()),
    StructField("Sex", StringType()),
    StructField("ChestPainType", StringType()),
    StructField("RestingBP", IntegerType()),
    StructField("Cholesterol", IntegerType()),
    StructField("FastingBS", IntegerType()),
    StructField("RestingECG", StringType()),
    StructField("MaxHR", IntegerType()),
    StructField("ExerciseAngina", StringType()),
    StructField("Oldpeak", DoubleType()),
    StructField("ST_Slope", StringType()),
    StructField("HeartDisease", IntegerType()),
])

REVIEW_SCHEMA = StructType([
    StructField("review_id", LongType()),
    StructField("ReviewText", StringType()),
    StructField("Sentiment", IntegerType()),
])
