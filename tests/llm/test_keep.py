"""Verdicts reach the document that they are on, also where ids are missing."""

from partsflow.llm import keep


def test_documents_without_an_id_have_their_own_verdict(spark):
    rows = [(None, "good"), (None, "bad"), (None, None), (1, "good"), (2, "bad"), (None, "good")]
    docs = keep.with_keys(spark.createDataFrame(rows, "doc_id long, text string"))
    bad = docs.where("text = 'bad' or text is null")
    left = keep.without_keys(keep.without_ids(docs, bad))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, "good"), (None, "good"), (1, "good")], key=str)
    assert sorted(map(tuple, keep.without_keys(keep.with_ids(docs, bad)).collect()), key=str) == sorted([(None, "bad"), (None, None), (2, "bad")], key=str)
    assert sorted(map(tuple, keep.without_keys(keep.first_of_id(docs)).collect()), key=str) == sorted(set(rows), key=str)
