"""Quality classifier by co-training a view of the text and a view of the page's metadata.

Each view has a logistic regression of its own.  In every round each classifier scores all unlabelled documents
and hands labels it is sure of to the other one.  In the end both are calibrated on labelled documents kept aside, and their
evidence is added up, as views that are independent given the label allow.

Every word of every document counts: words are hashed to features, so no list of them is kept or sent around.  A fit runs
on a bounded sample of labelled documents and of those labels.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table
from erario.session import materialise, materialise_model


class Settings(NamedTuple):
    """``labelled`` bounds the labelled documents used for fitting.  ``sure`` is the probability from which a view passes on
    a label; of all those labels, about ``passed_on`` enter the other view's next fit, drawn anew in every round.
    ``features`` is how many numbers words are hashed to; words that share one share a weight."""

    labelled: int = 12_000
    passed_on: int = 12_000
    rounds: int = 2
    sure: float = 0.97
    features: int = 2**16
    iterations: int = 25
    text_regularisation: float = 0.001
    meta_regularisation: float = 0.01


def _views(docs: DataFrame) -> DataFrame:
    """Add ``tokens`` (runs of letters, lower-cased, and of symbols) and the metadata columns."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "tokens": F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("\\p{L}+|[^\\p{L}\\s]+"), F.lit(0))),
        "m_source": F.coalesce(F.col("source").cast("string"), F.lit("")), "m_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "m_size": F.floor(F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + 1)).cast("string")})


def _margins(by_text: Transformer, by_meta: Transformer, rows: DataFrame) -> DataFrame:
    """Add each view's log-odds of a good document, ``text_odds`` and ``meta_odds``."""
    for model, out in ((by_text, "text_odds"), (by_meta, "meta_odds")):
        odds = F.greatest(F.least(vector_to_array("rawPrediction")[1], F.lit(30.0)), F.lit(-30.0))
        rows = model.transform(rows).withColumn(out, odds).drop("rawPrediction", "probability", "prediction")
    return rows


def _calibration(aside: DataFrame, view: str) -> tuple[float, float]:
    """Slope (never negative) and shift that turn a view's log-odds into calibrated ones."""
    features = VectorAssembler(inputCols=[view], outputCol="features").transform(aside)
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(features)
    if model.coefficients[0] > 0:
        return float(model.coefficients[0]), float(model.intercept)
    good, n = aside.agg(F.sum("label"), F.count("*")).first()
    return 0.0, math.log(good / (n - good))


def _fit(rows: DataFrame, features: str, label: str, s: Settings) -> Transformer:
    # Scaling words by their deviation would give those of single documents the largest weights.
    is_text = features == "text_view"
    model = LogisticRegression(featuresCol=features, labelCol=label, maxIter=s.iterations, aggregationDepth=2,
                               regParam=s.text_regularisation if is_text else s.meta_regularisation,
                               standardization=not is_text).fit(rows.where(F.col(label).isNotNull()))
    return materialise_model(rows.sparkSession, model, "view-model")


def _sure(margin: str, s: Settings) -> Column:
    p = 1 / (1 + F.exp(-F.col(margin)))
    return F.when(p >= s.sure, 1.0).when(p <= 1 - s.sure, 0.0)


def _passed_on(by_text: Transformer, by_meta: Transformer, vectors: DataFrame, known: DataFrame, turn: int,
               s: Settings) -> DataFrame:
    """Unlabelled documents with the labels ``for_text`` and ``for_meta`` that the other view is sure of."""
    views = ("for_text", "for_meta")
    sure = materialise(_margins(by_text, by_meta, vectors).select(
        "doc_id", _sure("meta_odds", s).alias("for_text"), _sure("text_odds", s).alias("for_meta"))
        .where("for_text is not null or for_meta is not null").join(known, "doc_id", "left_anti"), "sure")
    found = sure.agg(*[F.count(v).alias(v) for v in views]).first()
    place = F.pmod(F.xxhash64(F.lit(turn), "doc_id"), F.lit(2**40)) / 2**40
    drawn = materialise(
        sure.select("doc_id", *[F.when(place * found[v] < s.passed_on, F.col(v)).alias(v) for v in views])
        .where("for_text is not null or for_meta is not null").dropDuplicates(["doc_id"]), "drawn")
    return materialise(vectors.join(drawn, "doc_id").select("text_view", "meta_view", *views), "passed-on")


def score_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id, score, kept`` per row of ``docs`` (``doc_id, text, lang, source, n_chars``).

    ``labels`` has ``doc_id`` and ``good`` (boolean; NULL rows are ignored, and a document labelled twice must be good both
    times).  ``score`` is the probability of a good document and ``kept`` means 0.5 or more.  NULL texts and metadata count
    as empty.  Without both good and bad labels nothing can be learned: every score is NULL and every document is kept.
    """
    s = settings
    known = materialise(labels.where("good is not null and doc_id is not null").groupBy("doc_id")
                        .agg(F.min("good").alias("good")), "known")
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars")
    chosen = materialise(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.labelled), "sample-ids")
    if rows.select("doc_id").join(chosen, "doc_id").select("good").distinct().count() < 2:
        return docs.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    views = _views(rows)
    words = HashingTF(inputCol="tokens", outputCol="text_view", numFeatures=s.features, binary=True)
    meta = FeatureHasher(inputCols=["m_source", "m_lang", "m_size"], outputCol="meta_view", numFeatures=4096)
    vectors = materialise(meta.transform(words.transform(views)).select("doc_id", "text_view", "meta_view"), "vectors")
    # A fifth of the labelled documents is kept aside for calibration.
    sample = materialise(vectors.join(chosen, "doc_id").select(
        "text_view", "meta_view", F.col("good").cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(5)) == 0).alias("aside")), "sample")
    train = sample.where("not aside").select("text_view", "meta_view", F.col("label").alias("for_text"),
                                             F.col("label").alias("for_meta"))
    both = train
    for turn in range(s.rounds + 1):
        by_text, by_meta = _fit(both, "text_view", "for_text", s), _fit(both, "meta_view", "for_meta", s)
        if turn < s.rounds:
            both = train.unionByName(_passed_on(by_text, by_meta, vectors, known, turn, s))
    aside = materialise(_margins(by_text, by_meta, sample.where("aside")).select("label", "text_odds", "meta_odds"), "aside")
    good, n = aside.agg(F.sum("label"), F.count("*")).first()
    prior = math.log(((good or 0) + 1) / (n - (good or 0) + 1))
    odds = F.lit(-prior)
    for view in ("text_odds", "meta_odds"):
        slope, shift = _calibration(aside, view) if good and good < n else (1.0, 0.0)
        odds = odds + slope * F.col(view) + shift
    scored = _margins(by_text, by_meta, vectors)
    return scored.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score")).withColumn("kept", F.col("score") >= 0.5)


def run_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; good ones are labelled as of quality and not as toxic."""
    labels = corpus_table(spark, base_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return score_quality(corpus_table(spark, base_dir, "documents"), labels)
