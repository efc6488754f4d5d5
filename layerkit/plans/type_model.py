"""Learn a brewery's type from its name, address and website, and fill missing types.

Submitted entries are what is learned from: their senders call a place what its
name, street and site suggest. Terms are the words of the name, street, city and
website plus the word pairs of the name, built with column functions. A Spark ML pipeline
hashes them into term frequencies, weights them by inverse document
frequency and fits a regularised multinomial logistic regression. Every step
is a distributed pass; each optimiser iteration is one tree aggregation of
fixed-size gradients, so cost grows linearly with the directory.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.contact import url_domain
from layerkit.functions.text import strip_space
from layerkit.plans import feed
from layerkit.sources.tables import read_table
from layerkit.workspace import checkpointed

# Separators between words: anything that is not a letter or a digit.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
# The path of a URL, without host and query.
SITE_PATH = r"^(?:[^/?#]*://)?[^/?#]*(/[^?#]*)"


def _words(c) -> F.Column:
    """Lower-cased words of a text; words holding digits (house numbers, ids) are
    left out because they name one brewery rather than a kind of brewery."""
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), TOKEN_SPLIT),
                    lambda w: (w != "") & ~w.rlike("[0-9]"))


def type_terms(d: DataFrame) -> DataFrame:
    """Breweries or submitted entries with ``terms`` and the normalised known type ``label_type`` (null if unknown)."""
    name = _words(F.col("name"))
    n = F.size(name)
    pairs = F.when(n > 1, F.zip_with(F.slice(name, 1, n - 1), F.slice(name, 2, n - 1),
                                     lambda a, b: F.concat_ws("_", a, b))).otherwise(F.array())
    terms = F.concat(name, pairs, _words(F.col("street")), _words(F.col("city")),
                     F.transform(_words(url_domain("website_url")), lambda w: F.concat(F.lit("site:"), w)),
                     F.transform(_words(F.regexp_extract("website_url", SITE_PATH, 1)), lambda w: F.concat(F.lit("path:"), w)))
    return d.select("*", F.nullif(F.lower(strip_space("brewery_type")), F.lit("")).alias("label_type"), terms.alias("terms"))


def fit_type_model(train: DataFrame, features: int = 1 << 14, regs: tuple[float, ...] = (0.01, 0.1, 1.0),
                   max_iter: int = 50, seed: int = 11) -> PipelineModel:
    """Fit on rows of :func:`type_terms` with a known type.

    The regularisation strength is chosen on a held-out quarter of the
    training rows (accuracy), so names without signal fall back towards the
    type prior instead of memorising noise.
    """
    known = train.where(F.col("label_type").isNotNull())
    indexer = StringIndexer(inputCol="label_type", outputCol="label").fit(known)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            elasticNetParam=0.0, maxIter=max_iter)
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        lr,
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels),
    ])
    if len(regs) == 1:
        return pipeline.copy({lr.regParam: regs[0]}).fit(known)
    search = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(regs)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.75, seed=seed)
    return search.fit(known).bestModel


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_type`` and its probability ``confidence``."""
    scored = model.stages[1].transform(rows)
    for stage in model.stages[2:]:
        scored = stage.transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def labelled_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted entries with a type, in the form the model learns from."""
    entries = type_terms(read_table(spark, tables_dir, "submissions")).where(F.col("label_type").isNotNull())
    return checkpointed(entries.select("submission_id", "terms", "label_type"))


def brewery_type_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current brewery with its predicted type and the type filled where missing.

    ``filled_type`` is the known type (trimmed, lower-cased) when there is
    one, else the prediction; ``type_source`` says which.
    """
    model = fit_type_model(labelled_entries(spark, tables_dir))
    p = predict(model, type_terms(feed.directory(spark, tables_dir)))
    return p.select("id", "name", "brewery_type", "predicted_type", "confidence",
                    F.coalesce("label_type", "predicted_type").alias("filled_type"),
                    F.when(F.col("label_type").isNotNull(), "known").otherwise("predicted").alias("type_source"))


def type_model_accuracy(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                        seed: int = 7) -> DataFrame:
    """Accuracy of the type model on submitted entries held out from it, next to the majority-type rate."""
    train, test = labelled_entries(spark, tables_dir).randomSplit([1 - test_fraction, test_fraction], seed=seed)
    p = predict(fit_type_model(train), test)
    majority = train.groupBy("label_type").count().orderBy(F.col("count").desc(), "label_type").first()
    top = majority["label_type"] if majority else None
    return p.agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("predicted_type") == F.col("label_type")).cast("double")).alias("accuracy"),
                 F.avg((F.col("label_type") == F.lit(top)).cast("double")).alias("majority_rate"))
