import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from topicgraph.llm import tokens as T

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("base", [10, 60_000])
def test_compressed_ids_decode_whole_and_by_document(base):
    rng = np.random.default_rng(2)
    ids = rng.choice(10, 30_000, p=[0.55, 0.2, *[0.03125] * 8]).astype(np.uint32)
    ids[5_000:6_000] = 3
    last = rng.random(len(ids)) < 0.01
    last[-1] = True
    rules, symbols, ends = T.compress(ids, last, base)
    assert len(symbols) < len(ids) / 2 and len(ends) == last.sum()
    lengths = T.expansion_lengths(rules, base)
    assert (T.decode(symbols, rules, lengths, base) == ids).all()
    bounds = np.flatnonzero(last) + 1
    third = T.decode(symbols[ends[2] : ends[3]], rules, lengths, base)
    assert (third == ids[bounds[2] : bounds[3]]).all()


def test_pairs_are_replaced_until_none_is_frequent():
    """Long copies end up as few symbols, and no two symbols of a document follow each other 8 times."""
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 1000, 900)
    parts = [np.r_[rng.integers(0, 1000, int(rng.integers(1, 60))), passage, 7] for _ in range(40)]
    ids, last = np.concatenate(parts).astype(np.uint32), np.zeros(sum(map(len, parts)), bool)
    last[np.cumsum([len(p) for p in parts]) - 1] = True
    rules, symbols, ends = T.compress(ids, last, 1000)
    lengths = T.expansion_lengths(rules, 1000)
    assert lengths.max() >= 450 and (T.decode(symbols, rules, lengths, 1000) == ids).all()
    pairs = Counter()
    for part in np.split(symbols, ends[:-1]):
        pairs.update(zip(part[:-1].tolist(), part[1:].tolist(), strict=True))
    assert max(pairs.values()) < 8
    # A run of one id: a symbol can't overlap itself.
    run = np.full(1001, 3, np.uint32)
    rules, symbols, _ = T.compress(run, np.arange(1001) == 1000, 10)
    assert len(symbols) < 40 and (T.decode(symbols, rules, T.expansion_lengths(rules, 10), 10) == run).all()


ODD = [None, "", " ", "a", "Hello, World... it's 'Sat' x'S 42,000.5 (é). naïve Ünï, ΑΣ. ΑΣ", "A<|endoftext|>b, <|startoftext|>",
       "<|STARTOFTEXT|>.", "...,", "漢字，文。 ok.", "é. ́x a b c.", "x" * 50_000, "word " * 50_000, ").", "rest*** a$$b$$ dogs'. it's!! naïve?! x=\u0338 y!\u0338. 漢字!! 5% …. a…. <|x", "\x00 \x1f\x0b\x0c q"]


def test_words_encode_as_in_their_text():
    plain = Tokenizer.from_file(FILE)
    encoder = T.Encoder(FILE)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(ODD))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for text, got in zip(ODD, parts, strict=True):
            assert got.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_letters_that_change_their_number_encode_as_in_their_text():
    """Made-up words: a capital I with a dot becomes two characters, and a small j with a caron becomes one."""
    texts = ["İstanbul żółw über", "J\u030c. H\u0331 T\u0308x", "\u0958\u0915. żółw", "Dİ. Ünï"]
    plain = Tokenizer.from_file(FILE)
    ids, counts = T.Encoder(FILE).encode(pa.array(texts))
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert got.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_common_words_stay_known_when_the_encoder_is_full(monkeypatch):
    monkeypatch.setattr(T, "PIECES", 40)
    plain, encoder, learned = Tokenizer.from_file(FILE), T.Encoder(FILE), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: learned.extend(pieces.to_pylist()) or learn(pieces))
    for k in range(6):
        text = "the common words " + " ".join(f"ü{'abcdefghij'[i]}{'uvwxyz'[k]} Éa{'klmnopqrst'[i]}{'uvwxyz'[k]}," for i in range(10))
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder.names) <= 40 + 24
    assert learned.count("common") == 1


def test_documents_read_back(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-9 - i, t) for i, t in enumerate(ODD)] + [(-9, None), (None, "no id")], docs.schema))
    T.write_tokens(docs.repartition(5), f"{scratch}/ids", FILE, end_id=2, block_tokens=5_000)
    got = [tuple(r) for r in T.read_documents(spark, f"{scratch}/ids").orderBy("start").collect()]
    plain, want, start = Tokenizer.from_file(FILE), [], 0
    for doc_id, text in sorted(docs.collect(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    T.write_tokens(docs.limit(0), f"{scratch}/none", FILE, end_id=2)
    assert T.read_documents(spark, f"{scratch}/none").count() == 0
