"""Model training, persistence and scoring on Spark MLlib.

Training reads distributed DataFrames and fits MLlib estimators; scoring is
``PipelineModel.transform`` or, for SQL callers, a vectorised (Arrow) pandas
function over the model's parameters, loaded once per query.
"""
