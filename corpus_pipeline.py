"""From raw documents to training tokens, in five stages.

Each stage works on everything that the one before has kept.  ``run`` writes each stage's result as Parquet under the
shared checkpoint folder and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.bpe import encode_texts
from erario.llm.line_dedup import drop_boilerplate
from erario.llm.mixing import mix
from erario.llm.near_dedup import drop_near_duplicates
from erario.llm.quality_rules import judge_documents
from erario.llm.shared import corpus_table
from erario.session import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or come from a host whose documents mostly do."""
    return judge_documents(docs, docs.columns).where("kept").select("carried.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each site's boilerplate lines out of the texts; ``n_chars`` follows the new text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return drop_boilerplate(docs).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken several times is repeated."""
    mixed = mix(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("carried.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs.select("doc_id", "source", "text"), vocabulary, with_ids=True).select("doc_id", "source", "bpe.*")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
