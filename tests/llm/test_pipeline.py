import corpus_pipeline
from lavka.llm import decontamination


def test_only_near_duplicates_remove_each_other(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]  # invented words
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[3]), (5, texts[4]),
            (7, texts[5]), (6, texts[5]), (None, texts[5])]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == list(zip(texts, [None, None, None, 5, 5, 6], strict=True))


def test_a_short_answer_below_a_quotation_stays(spark):
    quoted = ", ".join(f"word{i}" for i in range(60)) + ","
    rows = [(i, x, len(x)) for i, x in enumerate([quoted, f"{quoted}\nI agree.", quoted, ""])]
    kept = corpus_pipeline.unrepeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "").collect()
    assert sorted(map(tuple, kept)) == [(0, quoted, len(quoted)), (1, "I agree.", 8), (3, "", 0)]


def test_columns_named_like_results_and_empty_tables(spark):
    rows = [(i, f"the {'river stone garden'.split()[i % 3]} number {i} and the other {i * 7} things of day {i * 13}" * 3, "en", "x", 5) for i in range(30)]
    names = "score lang_pred bits first_id removed_lines edits ids variant component hash".split()
    docs = spark.createDataFrame([(*r, *names) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    docs = docs.unionByName(docs.selectExpr("doc_id + 100 as doc_id", "text", *docs.columns[2:]))
    items = spark.createDataFrame([(1, "the"), (2, None)], "item_id long, text string")
    for table in (docs, docs.limit(0)):
        kept = table
        for stage in (corpus_pipeline.known_language, corpus_pipeline.unrepeated_passages, corpus_pipeline.one_of_each_group):
            kept = stage(spark, kept, "")
            assert kept.columns == docs.columns
        assert decontamination.without_contaminated(kept, items).count() == kept.count()
        assert (kept.count() > 0) == (table is docs)
