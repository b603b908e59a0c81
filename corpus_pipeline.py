"""Five-stage pipeline that turns raw documents into a tokenized training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct

from larder.llm import jobs, minhash, mixing
from larder.llm.language import LanguageModel
from larder.llm.staging import materialize
from larder.operators.joins import repartition_if_small
from larder.sources.tables import read_with_source_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that language identification rejects, and fill in missing languages."""
    predictions = LanguageModel.fit(docs).predict(
        _pack_row_with_inputs(repartition_if_small(docs), "text")
    )
    language = coalesce("document.lang", "lang_pred")
    labeled_df = predictions.withColumn(
        "document", col("document").withField("lang", language)
    )
    return labeled_df.filter("NOT rejected").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``."""
    redacted_df = jobs.corpus_scanner(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mixture. A document used in two epochs appears twice."""
    packed_df = _pack_row_with_inputs(docs, "doc_id", "text", "lang", "source")
    sampled_df = mixing.sample_mixture(
        packed_df.withColumn("domain", jobs.domain_of_source()), jobs.RECIPE
    )
    return sampled_df.select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded_df = jobs.house_tokenizer().encode(docs).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_with_source_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a struct, so operators can't overwrite it."""
    return docs.select(*input_cols, struct("*").alias("document"))
