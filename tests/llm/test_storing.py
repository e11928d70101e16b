"""Intermediate results in the scratch folder."""

import random

from cohortlake.llm.storing import stored

from .corpus import SCHEMA, documents, sentence


def test_stored_texts_take_little_disk(spark, workdir):
    chance = random.Random(8)
    words = sentence(chance, 3000).split()
    texts = [" ".join(chance.choices(words, k=300)) for _ in range(1500)]
    rows = [*documents(), *((1000 + i, text, "en", "a", None) for i, text in enumerate(texts))]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = stored(docs, "texts")
    assert sorted(found.collect(), key=lambda r: r.doc_id) == sorted(docs.collect(), key=lambda r: r.doc_id)

    def size(df):
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        return sum(r.file_size for r in files.collect())

    docs.write.option("compression", "snappy").parquet(f"{workdir}/snappy")
    assert size(found) < 0.8 * size(spark.read.parquet(f"{workdir}/snappy"))
