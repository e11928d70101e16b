"""The stages of the corpus pipeline, one after the other, on whole tables."""

import corpus_pipeline
from cohortlake.llm.decontamination import find_items
from cohortlake.llm.jaccard_join import near_duplicates
from cohortlake.queries.tables import load


def test_mix_holds_clean_documents_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = load(spark, folder, "documents")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == [*(c for c in docs.columns if c != "copies"), "copies"]
    ids = [r.doc_id for r in mix.select("doc_id").collect()]
    assert ids and len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert find_items(mix, load(spark, folder, "benchmark")).where("n_hit > 0").count() == 0
    assert near_duplicates(mix).where("doc_id <> component_id").count() == 0
