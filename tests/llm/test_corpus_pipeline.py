from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.bpe import load_bpe
from ledgerlens.llm.common import tokenizer_file
from tests.llm.cases import documents


def test_stages(spark, tmp_path):
    rows = [(i, t, ["xx", "yy", None][i % 3], "s", len(t or "")) for i, t in documents(seed=4)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, (None, "no id", "xx", "s", 5)], schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs, texts = spark.read.parquet(str(tmp_path / "documents.parquet")), {i: t for i, t, *_ in rows}
    kept = [set(texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        kept.append({r.doc_id for r in docs.collect()})
    assert all(after <= before for before, after in zip(kept, kept[1:]))
    assert kept[1] == {i for i, t in texts.items() if any(map(str.isalpha, t or ""))}
    assert len(kept[2]) == len({" ".join(f"|{texts[i]}|".split()) for i in kept[1]})
    assert len(kept[3]) < len(kept[2])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[4]


def test_further_columns_pass_through_whatever_their_names(spark, tmp_path):
    names = ["row", "kept", "block", "n_bytes", "class", "first", "place"]
    docs = spark.createDataFrame([(i, f"Text number {i}.", "en", 14, *[f"{name} {i}" for name in names]) for i in range(5)],
                                 ["doc_id", "text", "lang", "n_chars", *names])
    before = sorted(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns[4:] == names and sorted(map(tuple, docs.collect())) == before


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 4}


def test_rows_that_share_an_id(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(7, "one text"), (7, "one text"), (3, "first"), (9, "first"), (9, "a text of its own"), (5, long), (8, long + " more"), (8, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert sorted(map(tuple, once.collect())) == sorted({*rows} - {(9, "first")})
    kept = corpus_pipeline.drop_near_copies(spark, once, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == sorted({*rows} - {(9, "first"), (8, long + " more")})


def test_sequences_hold_the_tokens_of_the_documents(spark, docs, document_rows, tmp_path):
    bpe = load_bpe(tokenizer_file(None))
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).withColumn("part", F.spark_partition_id()).collect()
    sequences, found = {}, {}
    for row in packed:
        part, ids = sequences.setdefault(row.sequence_id, (row.part, bytearray()))
        assert (part, len(ids)) == (row.part, 4 * row.offset)
        ids += row.ids
    for row in sorted(packed, key=lambda row: row.piece):
        ids = sequences[row.sequence_id][1][4 * row.offset:4 * (row.offset + row.length)]
        found[row.doc_id] = found.get(row.doc_id, b"") + ids
    assert {i: bpe.decode(bytes(ids[:-4])) for i, ids in found.items()} == {i: text or "" for i, text in document_rows}


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.selectExpr("doc_id", "text", "'' lang", "'' source", "0L n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
