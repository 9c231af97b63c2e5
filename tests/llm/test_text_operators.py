"""Text operators against brute-force versions; all texts are made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import near_duplicates as near
from shelfwise.llm import outlier_rules, paragraph_dedup, piece_counts, piece_lattice, quality_ranking, repeated_bytes, source_mix, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _of int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _texts():
    rng = random.Random(4)
    base, passage = _prose(rng, 160), _prose(rng, 70)
    words = base.split(" ")
    edited = [" ".join(words[:k] + ["new"] + words[k + 1 :]) for k in (20, 60, 100, 140)]
    plain = [_prose(rng, n) for n in (60, 80, 200, 4000)]
    pasted = [f"{_prose(rng, 40)} {passage} {_prose(rng, 30)}" for _ in range(3)]
    return [None, "", " \n\t ", "one", "two words", "é ß  double  space\n\n x", base, base, *edited, *plain, *pasted, "ha " * 300, passage.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 0, "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(_texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near.near_duplicates(docs, width=3, percent=85, rows=8).collect()
    assert len(rows) == len(sets) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near.near_duplicates(empty).count() == 0


def test_a_passage_pasted_into_several_texts_stays_in_the_first(docs, empty):
    rows = docs.where("doc_id BETWEEN 12 AND 19 OR doc_id IS NULL OR doc_id < 3")
    found = _by_id(paragraph_dedup.drop_repeated_paragraphs(rows))
    assert found[0].text is None and found[None].text == "no id"
    texts = _texts()
    first, *later = (i for i, t in enumerate(texts) if t and texts[-1].lower() in t)
    assert found[first].text == texts[first]
    for i in later:
        assert found[i].n_removed >= 25 and texts[-1].lower() not in found[i].text
    assert all(found[i].text == texts[i] for i in (12, 13, 14))
    assert set(rows.columns) <= set(paragraph_dedup.drop_repeated_paragraphs(empty).columns)
    assert paragraph_dedup.drop_repeated_paragraphs(empty).count() == 0


def test_repeated_passages_go_from_their_first_word_to_their_last(spark):
    rng, rows, sizes = random.Random(8), [], [51] * 20 + [60, 75, 100]
    for n in sizes:
        passage = " ".join(f"x{w}" for w in _prose(rng, n).split())  # no other word has an x
        rows += [(len(rows) + k, f"{_prose(rng, rng.randint(1, 60))} {passage} {_prose(rng, rng.randint(1, 60))}") for k in range(3)]
    found = _by_id(paragraph_dedup.drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        n = sizes[i // 3]
        assert "x" not in found[i].text and n <= found[i].n_removed <= 1.25 * n if i % 3 else found[i].text == text


def test_repeated_bytes_match_a_scan_of_all_strings(docs, empty):
    found, seen = _by_id(repeated_bytes.drop_repeated_bytes(docs)), set()
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), sum(gone), spans)
        assert hashlib.sha256(found[i].kept_bytes).digest() == hashlib.sha256(kept).digest()
    assert repeated_bytes.drop_repeated_bytes(empty).count() == 0


def test_token_files_hold_the_tokenizers_ids(spark, docs, empty, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(docs.where("doc_id IS NOT NULL").distinct(), str(tmp_path / "t"), TOKENIZER)
    found, start = _by_id(token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "t")))), 0
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "e"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_very_long_words_of_two_letters_keep_their_own_ids():
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    texts = [one, one.translate(str.maketrans("ab", "ba"))]
    ids, lengths = token_files.byte_level_encoder(Path(TOKENIZER).read_text(encoding="utf-8"))(pa.array(texts))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [[*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID] for text in texts]
    assert ids.tolist() == want[0] + want[1] and lengths.tolist() == [*map(len, want)]


def test_new_words_are_tokenized_many_at_a_time(monkeypatch):
    rng = random.Random(5)
    ends = ["", "'s", "\u0120", "<|endoftext|>", "\u00e9\u4e2d", "7", "--"]
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) + rng.choice(ends) for _ in range(300)) + tail for tail in ("", " ", "\n", "\n\n", "\u200b", " a\tb\u3000")]
    definition, calls = Path(TOKENIZER).read_text(encoding="utf-8"), []
    encoder = token_files.ByteLevelEncoder(definition)
    plain = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda given: calls.extend(given) or plain(given))
    ids, lengths = encoder(pa.array(texts))
    want = [[*e.ids, token_files.END_ID] for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for one in want for i in one] and lengths.tolist() == [*map(len, want)]
    assert len(calls) < 100


def test_outlier_statistics_match_plain_counts(docs, empty):
    found = _by_id(outlier_rules.flag_outliers(docs))
    for i, text in enumerate(_texts()):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or len(again) * 2 > len(w)) and not (r.base_failed and r.kept)
    assert outlier_rules.flag_outliers(empty).count() == 0


def test_an_outlier_within_a_steady_source_is_rejected(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, rng.randint(150, 250)), "en", "s") for i in range(60)]
    rows.append((60, " ".join(w + "$%&" for w in _prose(rng, 200).split()), "en", "s"))
    found = _by_id(outlier_rules.flag_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in found.items() if not r.kept] == [60]


def test_ranking_learns_held_out_labels(spark, empty):
    rng = random.Random(2)
    texts = [_prose(rng, 120) if i % 2 else " ".join(w + "!!" for w in _prose(rng, 120).split()) for i in range(160)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(5, None), (9999, 1)], "doc_id long, quality int")
    model = quality_ranking.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_ranking.score_quality(docs, model).collect()}
    assert all((scores[i] >= quality_ranking.CUT_SCORE) == bool(i % 2) for i in range(120, 160))
    assert 0 <= scores[1000] == scores[1001] <= 1
    unlabelled = quality_ranking.fit_quality(docs, labels.where("false"))
    assert quality_ranking.keep_good(docs, unlabelled).count() == docs.count()
    assert quality_ranking.score_quality(empty, model).count() == 0


def test_piece_counts_match_greedy_matching(docs, empty):
    vocabulary = [b"a", b"b", b"c", b"ab", b"abcd", b"bc", b"cab", b"d"]
    counter, rng = piece_counts.PieceCounter(vocabulary), random.Random(3)

    def greedy(word):
        n = 0
        while word:
            word, n = word[max(len(p) for p in vocabulary if word.startswith(p)) :], n + 1
        return n

    for _ in range(2000):
        word = bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 12)))
        assert counter(word) == greedy(word)
    assert counter(b"abx") == 1
    found = _by_id(piece_counts.count_pieces(docs, piece_counts.byte_level_vocabulary(TOKENIZER)))
    assert [found[i].n_pieces for i in (0, 1)] == [0, 0] and found[4].n_words == 2
    assert piece_counts.count_pieces(empty, vocabulary).count() == 0


def test_pieces_decode_to_the_text(docs, empty):
    model = piece_lattice.piece_model()
    rows = docs.where("doc_id < 14 OR doc_id IS NULL")
    decoded = piece_lattice.decode_documents(piece_lattice.encode_documents(rows, model), model).collect()
    assert len(decoded) == rows.count() and all(r.decoded == (r.text or "") for r in decoded)
    assert piece_lattice.encode_documents(empty, model).count() == 0


def test_the_documents_table_is_encoded_and_decoded(spark, docs, tmp_path):
    docs.where("doc_id IS NOT NULL").write.parquet(str(tmp_path / "documents.parquet"))
    found = _by_id(piece_lattice.document_pieces(spark, str(tmp_path)))
    assert {i: r.decoded for i, r in found.items()} == {i: t or "" for i, t in enumerate(_texts())}


def test_ids_are_those_of_the_sentencepiece_library(spark, docs):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abeinst☃ é²\t\nA1_-") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += ["-" * 80, "é☃" * 50, "abcab" * 40, "  a   b ", " " * 40, " ", "▁ x▁", "a\x00b\r\n", "thethethe" * 2000, *_texts()]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = _by_id(piece_lattice.decode_documents(piece_lattice.encode_documents(rows, piece_lattice.piece_model()), piece_lattice.piece_model()))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [found[i].ids for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(found[i].decoded == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_no_piece_crosses_parts():
    model = piece_lattice.piece_model()
    assert not [p for p in model.ids if p.strip("▁") and len(model.split(p.removeprefix("▁").replace("▁", " "))) != 1]
    assert "".join(model.split("a1_  .é½²\t" * 9)) == "▁" + "a1_▁▁.é½²\t" * 9


def test_mix_meets_the_targets(spark, docs, empty):
    rng = random.Random(5)
    rows = [(i, _prose(rng, rng.randint(1, 60)), s) for i, s in enumerate(["a"] * 400 + ["b"] * 90 + ["c"] * 60 + [None] * 50)]
    sized = source_mix.sized(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixed = source_mix.with_copies(sized, source_mix.plan_mix(sized)).collect()
    for s in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == s]
        assert abs(sum(r.size * len(r.copies) for r in own) - own[0].target) <= 60
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
    assert abs(sum({r.source: r.target for r in mixed}.values()) - 1.5 * sum(r.size for r in mixed)) < 1e-3
    assert source_mix.mix_documents(docs).columns == docs.columns
    assert source_mix.mix_documents(empty).count() == 0


def test_features_of_no_texts():
    assert quality_ranking.text_features(pa.array(["", None, "a b"], pa.string())).shape[0] == 3


def test_paragraphs_alike_only_to_their_neighbours_form_one_cluster(spark):
    # Made up for the test: each text shares 29 of its 31 to 33 shingles with the next one, and too few with all others.
    words = [f"b{i * 7919 % 1009}" for i in range(110)]
    docs = [(i, " ".join(words[2 * i : 2 * i + 35])) for i in range(36)]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 36))


def test_the_passage_stage_cuts_paragraphs_linked_through_others(spark):
    # Made up for the test, as above.
    words = [f"c{i * 7919 % 1009}" for i in range(110)]
    docs = [(i, " ".join(words[2 * i : 2 * i + 35]), 0) for i in range(36)]
    kept = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(docs, "doc_id long, text string, n_chars int"), "")
    assert {r.doc_id for r in kept.where("text <> ''").collect()} == {0}


def test_no_pair_of_similar_paragraphs_is_left_out(spark):
    # Made up for the test: texts 2i and 2i + 1 share 25 of their 31 shingles.
    docs = [(2 * i + k, " ".join(f"d{i}x{j}" for j in range(3 * k, 3 * k + 32))) for i in range(1000) for k in (0, 1)]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 2000, 2))


def test_paragraphs_do_not_depend_on_the_next_text():
    texts = [" ".join(f"f{i}x{j}" for j in range(45)) for i in range(100)]
    together = paragraph_dedup._Paragraphs(pa.array(texts)).prints.tolist()
    assert together == [x for text in texts for x in paragraph_dedup._Paragraphs(pa.array([text])).prints.tolist()]


def test_pairs_of_a_large_cell_come_in_small_runs():
    runs = list(near._pairs_within(2048))
    assert max(len(i) for i, _ in runs) <= near.PAIRS_AT_ONCE
    assert all((np.concatenate(c) == whole).all() for c, whole in zip(zip(*runs), np.triu_indices(2048, 1)))
    assert list(near._cell_runs(np.array([3000, 2000, 1, 9000, 2]))) == [(0, 2), (2, 2), (4, 1)]


def test_variants_of_one_paragraph_are_not_all_compared_in_pairs(spark, monkeypatch):
    # Made-up texts: one sentence with one word of its own in each copy, too few equal shingles to be similar.
    sentence = [f"w{k}" for k in range(34)]
    texts = [(i, " ".join([*sentence[: 8 + i % 18], f"own{i}", *sentence[9 + i % 18 :]])) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    compared, alike = [], paragraph_dedup._alike

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return alike(pairs, sets, percent)

    monkeypatch.setattr(paragraph_dedup, "_alike", counted)
    paragraph_dedup.repeated_paragraphs(docs).collect()
    assert sum(compared) <= 5 * len(texts)


def test_pieces_decode_as_the_library_does_for_missing_and_broken_ids(spark):
    model = piece_lattice.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    whole, rare = library.encode("two  words"), library.encode("a 𓀀")
    # Made up for the test: the last ids end within a character.
    rows = [(1, whole), (2, None), (3, []), (4, rare), (5, rare[:-1])]
    found = {r.doc_id: r.decoded for r in piece_lattice.decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1), model).collect()}
    assert found == {1: "two  words", 2: "", 3: "", 4: "a 𓀀", 5: "a �"}
