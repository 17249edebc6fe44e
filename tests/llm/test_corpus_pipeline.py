import corpus_pipeline


def test_stages_keep_columns_and_odd_rows(spark, make_documents, odd_rows, scratch):
    rows = [(100 + i, f"A document about subject {i}. Write to ann{i}@mail.example.com for more.") for i in range(30)]
    rows += [(200, rows[0][1]), (201, rows[0][1] + " \n")]
    docs = make_documents(rows + odd_rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[201] == "A document about subject 0. Write to [email] for more. \n"
    # The text of the row without an id is also that of row 4.
    assert not {5, 100, 200, None} & set(texts) and {3, 4, 6, 7, 9} <= set(texts)
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(texts)


def test_empty_table(spark, make_documents, scratch):
    make_documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_repeated_ids_and_rows_without_one_lose_their_duplicates(spark, make_documents):
    near = " ".join(f"w{i}" for i in range(200))
    texts = [(5, "same words"), (5, "same words"), (None, "same words"), (5, "other words"), (None, near), (7, near + " end"), (8, None)]
    docs = make_documents(texts)
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted(r.text or "" for r in exact.collect()) == sorted(["", "other words", "same words", near, near + " end"])
    rest = corpus_pipeline.drop_near_duplicates(spark, exact, "").collect()
    assert len(rest) == 4 and {r.text for r in rest} > {None, "other words", "same words"}
