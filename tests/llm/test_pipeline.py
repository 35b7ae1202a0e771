"""The language stage of the corpus pipeline on made-up texts without a letter or without labels."""

import corpus_pipeline
from ledgerwatch.llm import language_id

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SILENT = ["½ ½", "② 12", "", None, "?!", "٣٤"]


def _docs(spark, texts, lang):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_texts_without_a_letter_have_no_language(spark):
    model = language_id.fit_languages(_docs(spark, ["some plain words of one language"] * 20, "en"))
    found = language_id.identify_languages(_docs(spark, [*SILENT, "a", "½ é"], None), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und"] * len(SILENT) + ["en", "en"]
    assert [r["lang_rejected"] for r in found] == [True] * len(SILENT) + [False] * 2


def test_unlabelled_documents_are_kept(spark):
    docs = _docs(spark, [*SILENT, "one text", "ein Text", "文"], None)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {"one text", "ein Text", "文"}
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0
