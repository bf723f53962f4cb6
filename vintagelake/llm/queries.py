"""The corpus jobs over the tables of one folder, with production settings.

Each function takes the session and the folder that holds the tables, and
returns a compact account of what its operator decided for every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm import (compression_quality, embedding_links, exact_copies, host_rules, mixing, near_duplicates, packing, resampling,
                             sharding, tokenizer_alignment, toxicity, web_archive)
from vintagelake.llm.tables import held_out, read_corpus, stored
from vintagelake.llm.token_transducer import add_token_counts

SEQUENCE_TOKENS = 2048
QUALITY_FROM, TOXIC_FROM = 0.3, 0.5
SHARDS = 16
#: Weights among siblings; domains, languages and sources not named here have weight 1.
MIX_WEIGHTS = {("crawl",): 3.0, ("curated",): 2.0, ("crawl", "en"): 4.0, ("curated", "en"): 3.0}
MIX_EPOCHS = 2


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_levels() -> dict:
    """The tree of sources.  The documents have no domain column; sources with
    an even number at the end of their name count as crawled, others as curated."""
    domain = F.when(F.col("source").rlike("[02468]$"), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def token_estimate():
    """Tokens of a text for budgets: a quarter of its bytes, rounded up."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4 + 0.25)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = stored(packing.tokenised_pieces(read_corpus(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS, 0), "pieces")
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and report every record read back."""
    pages = read_corpus(spark, folder, "pages")
    target = web_archive.archive_folder(pages)
    return web_archive.read_archive(web_archive.write_archive(pages, target), target).drop("payload", "url")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document from compressed sizes."""
    docs = read_corpus(spark, folder, "documents")
    model = compression_quality.train(docs, read_corpus(spark, folder, "labels"))
    return (compression_quality.score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen to bring domains, languages and sources to their
    target weights, once per epoch in which they are read."""
    chosen = mixing.mix_sources(read_corpus(spark, folder, "documents"), mix_levels(), token_estimate(), MIX_WEIGHTS, epochs=MIX_EPOCHS)
    return chosen.select("doc_id", *[c.alias(n) for n, c in mix_levels().items()], token_estimate().alias("tokens"), "epoch")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, shards being equal in
    rows to within one."""
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return (sharding.shuffled_shards(docs, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of tokens of every document."""
    docs = read_corpus(spark, folder, "documents")
    counted = add_token_counts(docs.select("doc_id", "text"), tokenizer_file())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicates.near_duplicates(read_corpus(spark, folder, "documents"), words=4).select("doc_id", "n_shingles", "component_id", "kept")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of every embedding at a cosine of 0.95."""
    return embedding_links.embedding_links(read_corpus(spark, folder, "embeddings"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_corpus(spark, folder, "documents")
    model = toxicity.train(docs, read_corpus(spark, folder, "labels"))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and the verdict of its source, which
    stands for the host here."""
    return host_rules.apply_host_rules(read_corpus(spark, folder, "documents"), F.col("source"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return tokenizer_alignment.align_tokenizers(read_corpus(spark, folder, "documents"), tokenizer_file(),
                                                os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))[0]


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents whose n-grams are spread as in the benchmark."""
    found = resampling.resample(read_corpus(spark, folder, "documents").select("doc_id", "text"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document; the largest id stays."""
    return exact_copies.exact_copies(read_corpus(spark, folder, "documents"), keep_largest=True)
