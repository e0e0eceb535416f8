"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of the session, the documents so far and the folder of the input tables. Its result is
written as Parquet and read again as the next stage's documents, so a run can go on from any finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeops.llm.mixing import mixed_documents
from lakeops.llm.packing import pack_documents
from lakeops.llm.private_data import mask_private_data
from lakeops.llm.quality import keep_good_documents
from lakeops.llm.similarity import keep_one_of_similar
from lakeops.session import fresh_work_dir
from lakeops.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("private data", mask_private_data),
    ("source mix", mixed_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the document table and return the last one's result."""
    documents = read_table(spark, sf_dir, "documents")
    folder = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
