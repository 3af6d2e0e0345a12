"""From raw documents to piece ids: the corpus pipeline as a list of stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of the documents
table. :func:`run` writes every stage's result as Parquet to the cluster's shared checkpoint folder and reads it back
for the next, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.language import UNKNOWN, identify, train
from userfeed.llm.lineage import cut_lineage, saved
from userfeed.llm.mixing import mix_sources
from userfeed.llm.pieces import encode_pieces, load_vocabulary
from userfeed.llm.secret_scan import redact_secrets
from userfeed.llm.similar import similar_documents
from userfeed.session import checkpoint_root
from userfeed.sources.tables import read_table


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a further column that tells rows apart whose ids are null or repeated, and that column's name.

    The rows are written, so that all readings agree on their numbers.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return saved(docs.withColumn(name, F.monotonically_increasing_id())), name


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or between two languages go."""
    # Under numbers, no column can clash with a result's.
    plain = docs.toDF(*map(str, range(len(docs.columns))))
    named = identify(plain, train(docs), text_col=str(docs.columns.index("text")))
    return named.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(*plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, and every document without one."""
    rows, row = numbered(docs)
    alike = similar_documents(rows, id_col=row).where("n_links > 0").select(F.col("doc_id").alias(row), "class_id")
    alike = cut_lineage(alike.join(rows.select(row, "doc_id"), row))
    first = alike.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))).alias("first"))
    copies = alike.join(first, "class_id").where(F.col(row) != F.col("first.row")).select(row)
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a label in place of every secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them."""
    rows, row = numbered(docs)
    mix = mix_sources(rows, keep=[row]).where("copies > 0")
    taken = mix.select(row, F.explode(F.sequence(F.lit(1), "copies"))).select(row)
    return rows.join(taken, row).select(*docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    vocabulary = load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text")


STAGES = [
    ("language identification", known_languages),
    ("n-gram Jaccard join", one_of_each),
    ("secret scan", without_secrets),
    ("source mixing", mixed),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, folder, "documents")
    root = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
