"""Pipeline stages on rows made up for the test."""

from tramline.llm.stages import drop_shared_lines, keep_one_of_each_class, mix_to_weights


def test_one_document_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, long), (2, long), (2, "another text under the same id"), (None, "a text without any id at all"),
            (3, long + " end"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_class(spark, docs, "").collect()
    assert len(kept) == 4
    assert {r.text for r in kept} >= {rows[2][1], rows[3][1], None}


def test_mix_and_line_stages_keep_columns_of_any_name(spark):
    clashing = ["position", "words", "repeat", "pieces", "size", "document", "_doc", "_text", "_lost", "_new", "_row", "part"]
    line = "the same long line of text in every document"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", "ab"[i % 2], 0, *clashing) for i in range(9)],
                                 ["doc_id", "text", "source", "n_chars", *clashing])
    lines = drop_shared_lines(spark, docs, "")
    assert lines.columns == docs.columns
    assert {r.doc_id: r.text for r in lines.collect()} == {i: f"own {i}" if i < 8 else f"{line}\nown 8" for i in range(9)}
    taken = mix_to_weights(spark, docs, "")
    assert taken.columns == docs.columns and taken.count() > 5
    for df in (lines, taken):
        assert {tuple(r[4:]) for r in df.collect()} == {tuple(clashing)}
    assert drop_shared_lines(spark, docs.limit(0), "").count() == mix_to_weights(spark, docs.limit(0), "").count() == 0
