"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns documents.  ``run``
writes what a stage returns to the shared scratch folder and reads it again
for the next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.decontamination import clean_of_benchmarks
from cohortlake.llm.jaccard_join import one_of_each_class
from cohortlake.llm.mixing import training_mix
from cohortlake.llm.quality_classifier import good_documents
from cohortlake.llm.quality_rules import clean_documents
from cohortlake.llm.storing import stored
from cohortlake.queries.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the text rules, without their hosts' boilerplate lines."""
    return clean_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_class),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mix", training_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``tables_dir``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
