"""The corpus pipeline from documents to packed pieces."""

import corpus_pipeline
from layerkit.llm.decontaminate import drop_contaminated
from layerkit.llm.near_dedup import drop_near_duplicates
from layerkit.llm.quality import drop_low_quality
from layerkit.workspace import written


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    def text(n):
        return "\n".join(" ".join(f"w{n}x{k}y{i}" for i in range(15)) for k in range(4))

    # Made-up documents: clean, a copy, a near copy, too short, quoting the benchmark, clean.
    texts = [text(0), text(0), text(0).replace("w0x1y7", "a").replace("w0x1y3", "b"), "short", f"{text(4)}\n{text(9)}", text(5)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text(9))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        result = written(stage(spark, docs, scratch), name)
        if name != "packing":
            assert result.columns == docs.columns
        left.append(sorted({r.doc_id for r in result.select("doc_id").collect()}))
        docs = result
    assert left[0] == [0, 1, 2, 4, 5] and left[1] == [0, 2, 4, 5]
    assert left[3] == left[4] == [0, 2, 5]


def test_rows_are_judged_by_themselves_whatever_their_id(spark):
    def text(n):
        return " ".join(f"w{n}x{i}" for i in range(40))

    # Made-up rows: without an id, sharing one, and one taken in twice.
    docs = spark.createDataFrame([(None, text(0), "s"), (None, "short", "s"), (1, text(1), "s"), (1, "short", "s"), (2, text(2), "s"),
                                  (2, text(2), "s"), (None, text(2), "s"), (1, text(3), "s")], "doc_id long, text string, source string")
    good = drop_low_quality(docs)
    assert good.count() == 6 and good.where("text = 'short'").count() == 0
    single = written(drop_near_duplicates(good), "single")
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == [(0, text(0)), (1, text(1)), (1, text(3)), (2, text(2))]
    clean = drop_contaminated(single, spark.createDataFrame([(1, text(0)), (2, text(3))], "item_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in clean.collect()) == [(1, text(1)), (2, text(2))]
