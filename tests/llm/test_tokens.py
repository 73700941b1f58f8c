import itertools
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.llm import segmentations, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, token_files.VOCABULARY)
MODEL = os.path.join(FOLDER, segmentations.MODEL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_token_files_round_trip(spark, request, which):
    from tokenizers import Tokenizer

    folder = request.getfixturevalue(which)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    start, want = 0, []
    for r in sorted(docs, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode())):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.tokenised_documents(spark, folder).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_words_encode_like_whole_texts():
    # Made-up words around the limits of what the encoder looks up: marks, digits, letters that change when lowered or composed.
    parts = ["don't", "DON'T", "7", "a7.", "<|endoftext|>.", "É.", "e\u0301.", "\u0130.", "ΣΑΣ.", "ß?", "a...", "a.b", "x's.", "\u00a0", "\x00", "７.", "中文。", "A", "B,", "'ſ", "\u0307"]
    coder, rng = token_files.Encoder(VOCABULARY), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(parts) + rng.choice([" ", "", "\n"]) for _ in range(rng.randrange(9)))
        whole = coder.tokenizer.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == np.array(whole, coder.kind).tobytes(), text


def test_sequences_have_equal_length_and_a_mask(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 7)) for i in range(60)] + [(None, None)], "doc_id long, text string")
    folder = paths.new_workspace(spark, "token-test")
    files = token_files.write_token_files(docs, folder, VOCABULARY, length=16).collect()
    masked = 0
    for f in files:
        for b in range((t := token_files.TokenFile(folder, f.path)).sequences.num_record_batches):
            batch = t.sequences.get_batch(b)
            assert batch.column("ids").type.list_size == batch.column("mask").type.list_size == 16
            masked += sum(batch.column("mask").flatten().to_pylist())
    assert masked == sum(f.n_tokens for f in files) == sum(i * 7 + 1 for i in range(60)) + 1
    assert token_files.read_documents(token_files.write_token_files(docs.limit(0), folder, VOCABULARY), folder).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_segmentations_are_distinct_and_decode_to_the_text(spark, request, which):
    docs = spark.read.parquet(f"{request.getfixturevalue(which)}/documents.parquet").filter("doc_id % 5 = 0 OR text IS NULL").dropDuplicates(["doc_id"])
    found = segmentations.sample_segmentations(docs, MODEL, samples=3)
    joined = found.join(docs.select("doc_id", "text"), "doc_id")
    assert joined.filter(segmentations.decode(MODEL)("ids") != F.col("text")).count() == 0
    assert found.count() == found.select("doc_id", "ids").distinct().count()
    assert found.filter("size(ids) > 0").groupBy("doc_id").count().filter("count < 3").count() == 0


def test_best_pieces_equal_the_library(spark, sf01):
    grid = segmentations.lattice(MODEL, 1.0)
    texts = [r[0] for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").limit(150).collect()]
    for t in [*texts, "", " a", "a ", "a  b", "x\n\ny é𝒳 z"]:
        assert grid.best(t).tolist() == grid.model.encode(t)


def test_every_segmentation_can_be_drawn():
    grid = segmentations.lattice(MODEL, 1.0)
    names = grid.plain

    def cuts(text):
        """Every list of pieces that make up the text."""
        return [[names[text[:n]], *rest] for n in range(1, len(text) + 1) if text[:n] in names for rest in cuts(text[n:])] if text else [[]]

    for text in ("others", "to be", "a  b", "é𝒳 of", "\n"):
        ids = grid.best(text)
        parts = [[]]
        # Bytes stay as they are; all between them is cut freely.
        for fixed, run in itertools.groupby(ids.tolist(), key=lambda i: grid.model.is_byte(i)):
            run = list(run)
            ways = [run] if fixed else cuts("".join(map(grid.model.id_to_piece, run)))
            parts = [p + w for p in parts for w in ways]
        weights = {tuple(p): math.prod(1 / (i + 2) for i in p) for p in parts}
        found = grid.sample(ids, 10_000, np.random.default_rng(3))
        assert {tuple(p.tolist()) for p, _, _ in found} == set(weights) and len(found) == len(weights)
        for p, log_prob, chance in found:
            assert math.exp(log_prob) == pytest.approx(weights[tuple(p.tolist())] / sum(weights.values())) and chance == 1


def test_memory_stays_small_over_many_new_words():
    grid, rng = segmentations.Lattice(MODEL, 1.0), random.Random(4)
    tracemalloc.start()
    for i in range(80):
        # Made-up words, hardly any of them met twice.
        text = " ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(500))
        grid.sample(grid.best(text), 2, np.random.default_rng(i))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6


def test_samples_follow_the_path_probabilities():
    grid = segmentations.lattice(MODEL, 1.0)
    ids = grid.best("the thing")
    drawn = [grid.sample(ids, 2, np.random.default_rng(i)) for i in range(4000)]
    first, within, probs = {}, {}, {}
    for paths_ in drawn:
        first[tuple(paths_[0][0])] = first.get(tuple(paths_[0][0]), 0) + 1
        for p, log_prob, _ in paths_:
            within[tuple(p)] = within.get(tuple(p), 0) + 1
            probs[tuple(p)] = math.exp(log_prob)
    for p, q in probs.items():
        assert abs(first.get(p, 0) / 4000 - q) < 0.04
        second = sum(r * q / (1 - r) for o, r in probs.items() if o != p and r < 1)
        assert abs(within[p] / 4000 - q - second) < 0.05
    # Every path weighted by one over its chance of inclusion adds up to one, on average.
    assert np.mean([sum(math.exp(lp) / c for _, lp, c in x) for x in drawn]) == pytest.approx(1, abs=0.1)
