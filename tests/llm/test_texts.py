"""Tokens, records, packing, languages, scores and leaks: round trips, brute force and accuracy."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcast.llm import partial_matching
from clickcast.llm.decontamination import SeedIndex, find_leaks, without_leaks
from clickcast.llm.language_id import learn_languages, suffix_automaton, with_language
from clickcast.llm.packing import best_two_fit, pack_documents
from clickcast.llm.partial_matching import score_texts
from clickcast.llm.places import Places, Tally, distinct
from clickcast.llm.record_files import frame, parse_frame, read_token_records, store_uri, with_token_starts, write_token_records
from clickcast.llm.tokens import tokenizer_path, word_encoder
from clickcast.llm.words import split_words, text_chunks
from tests.llm.conftest import edited, prose


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(tokenizer_path())


def test_words_are_split_and_hashed_alike_everywhere():
    texts = ["The the\x0bTHE", None, "", " x ", "thé the", "end"]
    words = split_words(pa.array(texts))
    assert np.diff(words.bounds).tolist() == [3, 0, 0, 1, 2, 1]
    assert [words.text(k) for k in range(7)] == ["the", "the", "the", "x", "thé", "the", "end"]
    assert len(set(words.hashes.tolist())) == 4
    assert split_words(pa.array(["end"])).hashes[0] == words.hashes[-1]
    assert np.diff(split_words(pa.array(["a,b - c!", "&&&"]), plain=True).bounds).tolist() == [3, 0]


def test_chunks_cover_all_rows():
    batch = pa.record_batch([pa.array(["x" * n for n in (5, 0, 50, 3, 3)] + [None])], names=["text"])
    chunks = list(text_chunks(iter([batch]), limit=10))
    assert pa.Table.from_batches(chunks).to_pydict() == batch.to_pydict()
    assert max(c.num_rows for c in chunks) > 1


def test_places_find_what_was_added():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 200_000, dtype=np.uint64))
    known, half = Places(), len(keys) // 2
    for part in np.array_split(keys[:half], 5):
        known.add(part)
    assert (known.find(keys[:half]) == np.arange(half)).all() and (known.find(keys[half:]) == -1).all()
    tally = Tally()
    for part in (keys[:10], keys[5:20]):
        tally.add(*distinct(np.concatenate([part, part])))
    assert dict(zip(np.concatenate(tally.keys), tally.counts)) == {k: 4 if 5 <= i < 10 else 2 for i, k in enumerate(keys[:20])}


def test_word_by_word_ids_equal_whole_text_ids(tokenizer):
    texts = [prose(1, 300), "It's <|endoftext|>b DON'T 12,345 a\xa0b é́", None, "<|ENDOFTEXT|>", "", "x&&& y***", "中文 text"]
    ids, bounds = word_encoder(tokenizer_path()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_records_round_trip(documents, no_documents, tokenizer):
    index = write_token_records(documents, tokenizer_path(), end_id=2)
    records = with_token_starts(read_token_records(index)).orderBy("start").collect()
    start, last = 0, None
    for r in records:
        assert r["start"] == start and (last is None or r["doc_id"] >= last)
        start, last = start + r["n_tokens"], r["doc_id"]
    expected = Counter((r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2])) for r in documents.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in records) == expected
    some = index.where("doc_id % 7 = 3").orderBy(F.desc("offset"))
    assert {r["doc_id"] for r in read_token_records(some).collect()} == {r["doc_id"] for r in documents.where("doc_id % 7 = 3").collect()}
    assert with_token_starts(read_token_records(write_token_records(no_documents, tokenizer_path(), end_id=2))).count() == 0


def test_damaged_records_are_refused():
    data = bytearray(frame(7, np.arange(5), 2))
    assert parse_frame(bytes(data))[0] == 7 and parse_frame(frame(None, np.arange(0), 4))[0] is None
    data[20] ^= 1
    with pytest.raises(ValueError):
        parse_frame(bytes(data))


def test_best_two_fit_fills_bins_tightly():
    lengths = np.random.default_rng(2).integers(1, 101, 3000)
    bins = best_two_fit(lengths, 100)
    assert Counter(x for b in bins for x in b) == Counter(lengths.tolist())
    assert max(map(sum, bins)) <= 100 and len(bins) <= 1.01 * lengths.sum() / 100 + 1
    # 60 + 30 leaves a gap of 10, which 20 + 20 in place of the 30 closes
    assert sorted(map(sorted, best_two_fit(np.array([60, 30, 20, 20]), 100))) == [[20, 20, 60], [30]]


def test_packed_pieces_cover_every_document(documents, no_documents, tokenizer):
    rows = pack_documents(documents, tokenizer_path(), end_id=0, capacity=256).collect()
    expected = Counter()
    for r in documents.collect():
        ids = np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            expected[r["doc_id"], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(no_documents, tokenizer_path(), end_id=0, capacity=256).count() == 0


def test_automaton_knows_exactly_the_substrings():
    text = b"abcbcabbca"
    moves = suffix_automaton(text)

    def reads(word):
        state = 0
        for symbol in word:
            if (state := moves[state].get(symbol)) is None:
                return False
        return True

    words = [bytes([a, b, c]) for a in b"abc" for b in b"abc" for c in b"abc"]
    assert [reads(w) for w in words] == [w in text for w in words]


def test_languages_of_unseen_texts(spark, no_documents):
    rows = [(prose(i, 60, lang), lang) for i in range(40) for lang in ("en", "es")]
    model = learn_languages(spark.createDataFrame(rows + [(None, "en"), ("text", None)], "text string, lang string"))
    texts = [(prose(1000 + i, 1 + i * 9, lang), lang) for i in range(1, 60) for lang in ("en", "es")]
    texts += [(None, "und"), ("", "und"), ("12 !", "und")]
    found = with_language(spark.createDataFrame(texts, "text string, score string"), model).collect()
    expected = dict(texts)
    assert sum(r["lang_pred"] == expected[r["text"]] for r in found) >= 0.97 * len(texts)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if r["text"] in (None, "", "12 !")} == {"und"}
    long = spark.createDataFrame([(prose(7, 20000, "es"),), (prose(8, 20000),)], "text string")
    assert [r["lang_pred"] for r in with_language(long, model).collect()] == ["es", "en"]
    nothing = with_language(spark.createDataFrame(texts[:3], "text string, lang string"), learn_languages(no_documents))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_binary_files_go_to_the_stores_that_spark_names(spark, documents):
    names = {"/mnt/x": "file:///mnt/x", "file:/mnt/x": "file:/mnt/x", "s3a://bucket/x": "s3://bucket/x", "s3://bucket/x": "s3://bucket/x",
             "hdfs://host:8020/x": "hdfs://host:8020/x", "/mnt/a:b": "file:///mnt/a:b"}
    assert {path: store_uri(path) for path in names} == names
    with pytest.raises(ValueError, match="dbfs"):  # at once, not in the first task
        write_token_records(documents, "no tokenizer", 2, "dbfs:/x")


def fewest_phrases(text: str, samples: dict[str, str]) -> str:
    """Cuts ``text`` into the longest phrases that a sample holds, by plain search; a symbol it lacks ends one too."""
    bits = {}
    for lang, sample in samples.items():
        known, phrase, phrases = sample.encode(), b"", 1
        for symbol in text.lower().encode():
            longer = phrase + bytes([symbol])
            if longer not in known:
                phrases, longer = phrases + 1, bytes([symbol]) if symbol in known else b""
            phrase = longer
        bits[lang] = phrases * np.log2(len(known) + 1)
    return min(sorted(bits), key=bits.__getitem__)


def test_the_language_with_the_fewest_phrases_wins(spark):
    samples = {lang: prose(5, 300, lang) for lang in ("en", "es")}
    model = learn_languages(spark.createDataFrame([(text, lang) for lang, text in samples.items()], "text string, lang string"))
    texts = [f"{prose(i, 1 + i % 4)} {prose(i, 1 + i % 3, 'es')}" for i in range(80)]  # a mix of both, shorter than a piece
    found, _ = model.predict(pa.array(texts))
    assert set(found) == {"en", "es"}
    assert found == [fewest_phrases(text, samples) for text in texts]


def ppm(streams, wanted, order):
    """log10 probability of ``wanted`` under contexts of ``streams``, byte by byte."""
    after = defaultdict(Counter)
    for data in streams:
        for i in range(order, len(data)):
            for o in range(order + 1):
                after[data[i - o:i]][data[i]] += 1
    total = 0.0
    for i in range(order, len(wanted)):
        out = set()
        for o in range(order, -1, -1):
            left = {s: n for s, n in after.get(wanted[i - o:i], {}).items() if s not in out}
            if not left:
                continue
            if wanted[i] in left:
                total += math.log10((left[wanted[i]] - 0.5) / sum(left.values()))
                break
            total += math.log10(len(left) / 2 / sum(left.values()))
            out |= set(left)
        else:
            total -= math.log10(256 - len(after[b""]))
    return total


def test_scores_match_brute_force(documents, no_documents, monkeypatch):
    monkeypatch.setattr(partial_matching, "FREQUENT_WORDS", 20)  # most words take the join
    monkeypatch.setattr(partial_matching, "FREQUENT_ENTRIES", 3000)  # and so do rare entries
    monkeypatch.setattr(partial_matching, "PRICED_ENTRIES", 2000)
    docs = documents.where("doc_id != 1 and (text is null or length(text) < 4000)").select(
        "doc_id", "text", (F.col("doc_id") % 4 == 1).alias("held_out"))
    words = {r["doc_id"]: re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) for r in docs.collect()}
    counts = Counter(w for doc, own in words.items() if doc % 4 != 1 for w in [*own, "\n"])
    total, kinds = sum(counts.values()), len(counts)
    order = partial_matching.ORDER
    stream = {doc: bytes(order) + "".join(f"{w} " for w in own).encode() + b"\n" for doc, own in words.items()}
    found = {r["doc_id"]: r for r in score_texts(docs).collect()}
    assert set(found) == set(words)
    for doc, own in words.items():
        tokens, r = [*own, "\n"], found[doc]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens))
    learned = [data for doc, data in stream.items() if doc % 4 != 1]
    for doc in (5, 9, 401, 403, 409):
        assert found[doc]["score"] == pytest.approx(ppm(learned, stream[doc], order))
    assert score_texts(no_documents.withColumn("held_out", F.lit(False))).count() == 0


def test_leaks_are_found_despite_substitutions(spark, documents, no_documents):
    items = [(i, prose(9000 + i, n)) for i, n in enumerate((40, 25, 16, 8, 5, 3))] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passages = [(5000 + i, f"{prose(i, 50)}. {text} {prose(i + 1, 9)}") for i, text in items if text]
    passages += [(6000, edited(items[0][1], 1, 6).upper()), (6001, items[1][1].replace(" ", "&&& ")), (6002, " ".join(items[0][1].split()[5:30]))]
    leaky = spark.createDataFrame([(*row, None, None, None) for row in passages], documents.schema)
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents.union(leaky), benchmark).collect()}
    assert found == {*((5000 + i, i) for i in range(5)), (6000, 0), (6001, 1), (6002, 0)}
    assert without_leaks(documents.union(leaky), benchmark).count() == documents.count() + 1
    assert find_leaks(no_documents, benchmark).count() == 0 == find_leaks(documents, benchmark.limit(0)).count()


@pytest.mark.parametrize("n", range(5, 18))
def test_every_allowed_substitution_is_found(n):
    passage = [f"w{i}" for i in range(n)]
    index = SeedIndex([0], [" ".join(passage)])
    window = min(n, 16)
    patterns = list(combinations(range(window), window // 4))
    texts = [" ".join("other" if i in changed or i >= window else word for i, word in enumerate(passage)) for changed in patterns]
    leaks = index.leaks(split_words(pa.array(texts), plain=True))
    assert sorted(leak[0] for leak in leaks) == list(range(len(patterns)))
    beyond = ["other"] * (window // 4 + 1) + passage[window // 4 + 1:window] + ["other"] * (n - window)
    assert not index.leaks(split_words(pa.array([" ".join(beyond)]), plain=True))
