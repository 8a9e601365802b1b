"""From raw documents to packed training sequences: filter twice, drop near-duplicates, pack.

STAGES lists the steps. Each takes (spark, docs, tables_root) and works on all documents that the
one before it kept; all but the last return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.llm import cotraining, jaccard_join, packing, quality_rules
from pulsewatch.llm.common import stored
from pulsewatch.llm.tokens import tokenizer_path
from pulsewatch.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep the documents that the co-trained classifiers don't think bad."""
    labels = read_table(spark, tables_root, "labels", ("doc_id", "quality"))
    return docs.where(cotraining.bad_probability(docs, labels) < cotraining.REJECT_AT)


def apply_rules(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep the documents that pass the base rule and the learned ones.

    The rules are learned from the whole documents table: hardly any bad ones are left in `docs`.
    """
    everything = read_table(spark, tables_root, "documents", ("doc_id", "text"))
    rules = quality_rules.fit_rules(everything, read_table(spark, tables_root, "labels", ("doc_id", "quality")))
    return docs.where(quality_rules.kept_by(rules, quality_rules.counts_of("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group whose shingles overlap by 80 % or more."""
    return jaccard_join.one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The pieces of all remaining documents, each with its training sequence and place there."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`, each stage's result stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
