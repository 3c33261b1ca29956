"""Odd rows for the tests of text operators; all texts are made up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars int, doc string, start int, whole string"

STORY = ("The ferry left the harbour at dawn with nine sleepy passengers. Nobody noticed that the captain had stayed ashore. "
         "By noon the fog had swallowed both the lighthouse and the sound of its bell. ")


def odd_docs(spark):
    """Null and empty texts, repeated rows and ids, a long text, an ascii
    control character, and columns named like the operators' own."""
    texts = [(1, STORY * 2), (2, None), (3, ""), (4, "Intro. " + STORY + "Outro."), (4, "Intro. " + STORY + "Outro."), (5, "  \n\t "),
             (6, "word " * 30_000), (7, STORY.upper()), (7, "Another text under the same number."), (None, STORY), (8, "naïve Straße Ünï 漢字 \x00 end")]
    return spark.createDataFrame([(i, t, None if i == 5 else "en", None, None, "x", 3, "y") for i, t in texts], DOCS)
