"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, remove cross-site boilerplate, drop near-duplicates, mix the remaining
documents by source weight and pack them. Every stage except the last preserves its input schema,
including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.llm import mixing, toxicity
from voltatlas.llm.boilerplate import remove_boilerplate
from voltatlas.llm.corpus import read_corpus_table
from voltatlas.llm.packing import split_into_pieces, pack_pieces
from voltatlas.llm.queries import WEIGHT_CYCLE
from voltatlas.llm.simhash import drop_near_duplicates
from voltatlas.llm.tokens import Encoder
from voltatlas.storage.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the confirmed positives in the ``labels`` table.

    Rows are scored on their full text only. Null and empty texts are kept. With no positive labels, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(
        docs, labels.filter("toxic = 1"), toxicity.estimate_class_prior(labels)
    )
    return toxicity.drop_toxic(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute ``n_chars``. No documents are dropped.

    A document containing only shared lines is left unchanged. Otherwise every copy of a widely mirrored article
    would be emptied before the next stage could keep one. Null texts stay null, and null sources count as one source.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("doc")
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", metadata), keep_mirrors=True
    )
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return cleaned_df.select(doc.alias("doc")).select("doc.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Null and blank texts form one group. Null ids sort last, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning a row with the original id each time one is sampled.

    Null and blank texts are never sampled. Null sources count as one source, and duplicate rows as one document.
    """
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, WEIGHT_CYCLE)
    )
    return mixing.select_mixed_documents(docs, mixing.mix(sizes, targets))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split its token ids into pieces and pack them into training sequences.

    Duplicate rows are each packed. A null text yields only the EOS token, and long texts span multiple pieces.
    """
    return pack_pieces(split_into_pieces(docs, Encoder(spark))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
