"""From raw documents to packed training windows.

Each stage reads what the one before it kept, written as Parquet in the session's
shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurswerk.llm import near_duplicates, packing, quality_classifier, quality_rules
from kurswerk.session import materialize
from kurswerk.sources.tables import read_table

STAGES = [
    ("quality rules", quality_rules.keep_sound_documents),
    ("quality classifier", quality_classifier.keep_good_documents),
    ("near duplicates", near_duplicates.keep_one_of_each_class),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = materialize(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
