"""From raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all that its predecessor kept.  Its result is
written as Parquet and read again, so a lost executor never costs more than one stage.

Rows are documents of their own even if they repeat or share an id.  Nulls in any column are allowed, columns other than
those of documents are dropped whatever their names, and an empty table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_duplicates import near_duplicates
from panelforge.llm.personal_data import find_personal_data, fit_tagger
from panelforge.llm.pieces import encode_texts, model_bytes
from panelforge.llm.quality import score_quality
from panelforge.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own each, which ids need not be."""
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("number")), "documents")


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; null texts and texts without a word go."""
    return score_quality(docs, keep=COLUMNS[1:]).where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one of the smallest id; of equal ids, any one row.

    Null texts and those without a word are like no other and stay.
    """
    docs = _numbered(docs)
    kept = near_duplicates(docs, id_col="number").where("kept").select("number")
    return docs.join(kept, "number", "left_semi").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind; null texts become empty ones."""
    found = find_personal_data(docs, fit_tagger(docs), keep=COLUMNS[2:4], masked=True)
    return found.select("doc_id", F.col("masked").alias("text"), "lang", "source",
                        F.length("masked").cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never; one without a word is never taken."""
    docs = _numbered(docs)
    taken = mix_sources(docs, id_col="number").where("copies > 0").select("number", "copies")
    return (docs.join(taken, "number").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, ending with the end id; a null text has that id alone."""
    return encode_texts(docs, model_bytes()).select("doc_id", "n_tokens", "ids")


STAGES = [("quality", drop_junk), ("near duplicates", drop_near_duplicates), ("personal data", mask_personal_data),
          ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
