import itertools
import os

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, odd)
        assert left.dtypes == docs.dtypes
    n = left.count()
    assert 0 < n < docs.count()
    ids = {r[0] for r in left.select("doc_id").collect()}
    found = corpus_pipeline.run(spark, odd)
    assert {r[0] for r in found.select("doc_id").collect()} == ids


def test_copies_leave_no_stub(spark):
    # Made up: a copy of a text with short and long lines.
    text = "Heading\n\nwords that only this line has\n- end"
    docs = spark.createDataFrame([(i, text, len(text)) for i in (1, 2)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()] == [(1, text, len(text))]


def test_segmentations_are_not_bound_to_the_best_pieces(spark):
    # Made-up words, of which other cuts are about as likely as the best one.
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.MODEL))
    ends = lambda ids: set(itertools.accumulate(len(model.id_to_piece(i)) for i in ids))
    text = "ndessh eaenat"
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string")
    found = corpus_pipeline.segment(spark, docs, "").collect()
    assert {model.decode(r.ids) for r in found} == {text}
    assert any(not ends(model.encode(text)) <= ends(r.ids) for r in found)
