"""Queries that apply the operators to full corpus tables with production settings.

Each query takes a SparkSession and a directory of ``<table>.parquet``. The tables are defined in `corpus`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.llm import mixing, toxicity
from voltatlas.llm.boilerplate import remove_boilerplate
from voltatlas.llm.chat import rotate_perspectives
from voltatlas.llm.corpus import read_corpus_table
from voltatlas.llm.minhash import MinHash, as_hex, fingerprint_documents
from voltatlas.llm.neighbours import nearest_neighbours
from voltatlas.llm.packing import split_into_pieces, pack_pieces
from voltatlas.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from voltatlas.llm.salting import salted_join
from voltatlas.llm.simhash import near_duplicate_groups
from voltatlas.llm.token_store import (
    fetch_documents,
    read_stored_keys,
    write_token_store,
)
from voltatlas.llm.tokens import Encoder
from voltatlas.storage.scratch import new_scratch_path

WEIGHT_CYCLE = (1, 2, 3)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), Encoder(spark, tokenizer_file)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth are ``held_out``, with their texts and labels excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    prior = toxicity.estimate_class_prior(labels)
    model = toxicity.train_toxicity(
        documents.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a masked language model trained on all documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(
        documents, train_masked_model(documents), trained_on=True
    )


def token_store_contents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents to a token store, read each back through the index, and return its position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        documents,
        store_dir or new_scratch_path(spark, "tokens"),
        Encoder(spark, tokenizer_file),
    )
    fetched = fetch_documents(read_stored_keys(spark, store), store)
    return fetched.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint in hexadecimal."""
    fingerprinted = fingerprint_documents(
        read_corpus_table(spark, data_dir, "documents"), MinHash()
    )
    return fingerprinted.withColumn("fingerprint", as_hex("fingerprint"))


def source_mix(
    spark: SparkSession, data_dir: str, weight_cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count (``taken``)."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, weight_cycle)
    )
    sampled_counts = (
        mixing.mix(sizes, targets).groupBy("key").agg(F.sum("length").alias("taken"))
    )
    joined = (
        salted_join(sizes, targets, "source")
        .join(sampled_counts, "key", "left")
        .fillna({"taken": 0})
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as a masked chat transcript from each participant's perspective."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, returning each document's text and the number of lines removed."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(documents).select("doc_id", "text", "lines_removed")
