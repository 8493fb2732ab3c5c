"""From raw documents to packed training sequences: select, deduplicate, pack.

Every stage takes (spark, documents, tables_dir) and works on all that the stage before it kept. All but the
last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm.common import stored, table
from pricebook.llm.exact_dedup import drop_exact_duplicates
from pricebook.llm.language import drop_wrong_language
from pricebook.llm.near_dedup import drop_near_duplicates
from pricebook.llm.packing import pack_kept_documents
from pricebook.llm.quality import drop_low_quality

STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_wrong_language),
    ("exact copies", drop_exact_duplicates),
    ("near copies", drop_near_duplicates),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
