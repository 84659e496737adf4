"""Token ids against the public library, and packing as an exact partition."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolith.llm import bpe, packing

VOCABULARY = bpe.Vocabulary(bpe.read_ranks(
    os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)))
LIBRARY = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})
# The packer reads ranks; the same vocabulary is published as a tokenizer file too.
TOKENIZER = packing.Tokenizer(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)))
PUBLISHED = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet=" \n\t'abst19.,é日 ")))
def test_ids_equal_the_library_and_decode_to_the_text(text):
    ids = VOCABULARY.encode([text])[0]
    assert ids.tolist() == LIBRARY.encode_ordinary(text)
    assert VOCABULARY.decode(ids).decode() == text


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"[^ ]+ ?| +"])
@pytest.mark.parametrize("text", ["a  ", "a   ", "a\t ", " ", "  ", "a a", "a b a  b ", "a  a"])
def test_tokens_of_several_spaces_and_other_patterns(pattern, text):
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"a ": 257, b"\t ": 258}
    library = tiktoken.Encoding("spaces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    assert bpe.Vocabulary(ranks, pattern).encode([text])[0].tolist() == library.encode_ordinary(text)


def test_remembered_text_is_bounded_by_its_length(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_CHARACTERS", 5000)
    for i in range(40):
        text = f"{i}  \t  " + "word " * 200
        assert VOCABULARY.encode([text])[0].tolist() == LIBRARY.encode_ordinary(text)
        assert sum(map(len, VOCABULARY.cache)) <= 5000 + 2 * len(text)


def test_perfect_hash_is_minimal():
    keys = VOCABULARY.tokens
    assert VOCABULARY.hash.index(keys).tolist() == list(range(len(keys)))
    assert sum(int(alone.sum()) for alone, _ in VOCABULARY.hash.levels) == len(keys)


def test_columns(spark):
    texts = [None, "", "plain words", "a" * 50_000, "<|endoftext|>  x"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    shared = bpe.share_vocabulary(spark)
    coded = df.select("doc_id", bpe.encode("text", shared).alias("ids"))
    rows = coded.select("doc_id", "ids", bpe.decode("ids", shared).alias("back")).collect()
    for r in rows:
        assert r.ids == LIBRARY.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")


def test_large_batches_are_coded_a_few_rows_at_a_time():
    texts = [None if i % 7 == 0 else f"text {i} " * (i % 5) for i in range(1000)]
    coded = list(bpe.encoded(iter([pa.array(texts[:900]), pa.array(texts[900:])]), VOCABULARY))
    assert max(map(len, coded)) <= bpe.SLICE_ROWS
    assert [ids for part in coded for ids in part.to_pylist()] == [LIBRARY.encode_ordinary(t or "") for t in texts]
    back = list(bpe.decoded(iter([pa.concat_arrays(coded)]), VOCABULARY))
    assert max(map(len, back)) <= bpe.SLICE_ROWS
    assert [t.decode() for part in back for t in part.to_pylist()] == [t or "" for t in texts]


def test_large_batches_are_packed_a_few_rows_at_a_time():
    texts = [None if i % 7 == 0 else f"text {i} " * (i % 5) for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], ["doc_id", "text"])
    *coded, counted = packing.coded_batches(iter([batch]), VOCABULARY.ranks)
    tokenize = packing.Tokenizer(VOCABULARY.ranks)
    assert max(map(len, coded)) <= packing.SLICE_ROWS
    assert [ids for part in coded for ids in part["ids"].to_pylist()] == [tokenize(t or "").tobytes() for t in texts]
    assert np.frombuffer(counted["counted"][0].as_py(), "<i8")[0] == 1000


@pytest.mark.parametrize("lengths", [[1], [5, 1, 1], [8], [100, 3, 64], [7] * 40])
def test_sequences_partition_all_tokens(lengths):
    pieces = list(packing.cut_sequences(lengths, 16))
    for d, length in enumerate(lengths):
        own = [(s, n) for doc, s, n, _, _ in pieces if doc == d]
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:] + [(length, 0)]))
    sizes = {}
    for _, _, n, sequence, offset in pieces:
        assert offset == sizes.get(sequence, 0) and n > 0
        sizes[sequence] = offset + n
    assert all(n <= 16 and n & n - 1 == 0 for n in sizes.values())


def test_index_ranks_the_document_that_shares_rare_tokens():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 50, 60).astype(np.uint32) for _ in range(30)]
    docs[17] = np.append(docs[17], [900, 901, 902]).astype(np.uint32)
    docs[4] = np.append(docs[4], [900, 901, 902]).astype(np.uint32)
    index = packing.Bm25Index(docs)
    index.take(4)
    assert index.best(4) == 17
    assert sorted(packing.packing_order(docs)) == list(range(30))


def test_pack(spark):
    texts = [None, "", "alpha beta gamma " * 300, "alpha beta", "z" * 9000] + [f"text {i} of many" for i in range(80)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = packing.pack(df, shard_documents=30, size=64).collect()
    library = packing.Tokenizer(packing.share_ranks(spark).value)
    got, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, []))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        got[r.doc_id] += r.ids
    assert got == {i: library(t or "").tolist() for i, t in enumerate(texts)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) == 64
    assert packing.pack(df.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1.' \n\t\u00a0\u3000\x1c\x85é漢"), max_size=40))
def test_packed_ids_equal_the_published_tokenizer(text):
    assert TOKENIZER(text).tolist() == PUBLISHED.encode(text, add_special_tokens=False).ids + [0]


def test_full_shards_are_closed_early(spark, monkeypatch):
    texts = ["same words here"] * 200 + [f"other text {i}" for i in range(50)] + ["long " * 700]
    df = spark.createDataFrame([(i % 240, t) for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    rows = packing.pack(df, shard_documents=20, size=64).collect()
    assert sum(r.length for r in rows) == sum(len(TOKENIZER(t)) for t in texts)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & n - 1 == 0 for n in filled.values())


def test_all_tokens_of_a_seed_count():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 400, rng.integers(5, 300)).astype(np.uint32) for _ in range(90)]
    table = packing.count_frequencies(iter(docs))
    index = packing.Bm25Index(docs)
    mean = np.mean([len(d) for d in docs])
    for seed in (0, 7, 41):
        for other in range(90):
            expected = 0.0
            for t in set(docs[seed].tolist()) & set(docs[other].tolist()):
                n, f = table.spread[t], int((docs[other] == t).sum())
                expected += np.log1p((90 - n + 0.5) / (n + 0.5)) * f * 2.2 / (
                    f + 1.2 * (0.25 + 0.75 * len(docs[other]) / mean))
            if any(table.spread[t] > 1 for t in docs[seed]) and seed != other:
                assert index.scores(seed)[other] == pytest.approx(expected, rel=1e-4, abs=1e-5)


def test_a_window_is_filled_with_neighbours_of_its_seed():
    # Document 1 is like 0 and 2; 3 is most like 1, but 2 is more like the seed 0.
    seed = [*range(1, 21)]
    docs = [np.array(d, np.uint32) for d in (
        seed, [*range(1, 13), *range(40, 46)], [*range(13, 19), *range(60, 70)], [*range(40, 46), 1, 2, 80, 81],
        [90, 91, 92], [93, 94, 95])]
    assert list(packing.packing_order(docs))[:3] == [0, 1, 2]


def test_related_documents_meet_in_a_table_of_many_shards(spark):
    # Made-up texts: pairs about one subject each, among words that all share.
    rng = np.random.default_rng(5)
    common = [f"word{i}" for i in range(40)]
    subjects = [[f"{a}{b}" for a, b in rng.integers(100, 999, (12, 2))] for _ in range(300)]
    texts = [" ".join(rng.permutation([*subjects[i % 300], *rng.choice(common, 12)])) for i in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(df, shard_documents=40, size=64).select("doc_id", "sequence_id").collect()
    shards = {r.doc_id: r.sequence_id >> 32 for r in rows}
    assert len(set(shards.values())) >= 15
    assert max(Counter(shards.values()).values()) <= 60
    assert np.mean([shards[i] == shards[i + 300] for i in range(300)]) > 0.5


def test_frequencies_cover_the_whole_table(spark):
    texts = ["alpha beta", "beta", None, "gamma gamma beta"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ranks = packing.share_ranks(spark)
    got = packing.table_frequencies(packing._coded(df, "text", "doc_id", ranks))
    library = packing.Tokenizer(ranks.value)
    expected = packing.count_frequencies(library(t or "") for t in texts)
    assert got[:2] == expected[:2] and got.spread.tolist() == expected.spread.tolist()
