"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: toxic documents go, then poor
ones, then near copies; what is left is mixed to the sources' target weights
and packed into sequences.  Every stage is written before the next one reads
it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm import compression_quality, mixing, near_duplicates, packing, queries, toxicity
from vintagelake.llm.tables import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity score stays below the limit."""
    model = toxicity.train(docs, read_corpus(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < queries.TOXIC_FROM).drop("_toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score reaches the limit."""
    model = compression_quality.train(docs, read_corpus(spark, folder, "labels"))
    return compression_quality.score_quality(docs, model, "_quality").where(F.col("_quality") >= queries.QUALITY_FROM).drop("_quality")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source in proportion to its target weight; a document
    comes back once for each pass over its source."""
    return mixing.mix_sources(docs, queries.mix_levels(), queries.token_estimate(), queries.MIX_WEIGHTS,
                              epochs=queries.MIX_EPOCHS, epoch_column="_epoch").drop("_epoch")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, each piece with its place in a sequence."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
