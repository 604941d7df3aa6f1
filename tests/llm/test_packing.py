import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ludoframe.llm.packing import RANKS, load_tokenizer, pack, sequences, shortest_pack_first, token_pieces

TEXTS = ["", None, "One short text.", "Zwei Wörter\n\n  und   mehr 12345 'll", "long " * 300, "x" * 3000, "<|endoftext|>", "多言語 текст 🙂"]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 1000), max_size=30))
@settings(max_examples=200, deadline=None)
def test_patterns_hold_every_piece_once(histogram):
    placed = dict.fromkeys(histogram, 0)
    for count, pattern in shortest_pack_first(histogram, 64):
        assert count > 0 and sum(pattern) <= 64
        for length in pattern:
            placed[length] += count
    assert placed == histogram


def test_lengths_join_the_pattern_with_most_room():
    # Two sequences of 6 take the 4 and one 3; the other 3s share a new one.
    assert sorted(shortest_pack_first({6: 2, 4: 1, 3: 3}, 10)) == [(1, (3, 3)), (1, (6, 3)), (1, (6, 4))]


def test_sequences_give_every_document_back(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)] + [(None, "No id.", 0)], "doc_id long, text string, place int")
    packed = pack(token_pieces(docs, capacity=64), capacity=64).cache()
    rows = packed.collect()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed, capacity=64, fill=9).collect()}
    assert sorted(whole) == list(range(len(whole)))
    encoding = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    back = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        back.setdefault(r["id"], []).extend(whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist())
    assert back == {row["doc_id"]: [*encoding.encode_ordinary(row["text"] or ""), 1] for row in docs.collect()}
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for n, parts in used.items():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert len(whole[n]) == (ends[-1] if ends[-1].bit_count() == 1 else 64)
        assert set(whole[n][ends[-1] :].tolist()) <= {9}


def test_only_sequences_of_a_power_of_two_stay_unpadded(spark):
    packed = spark.createDataFrame([(0, 0, 3, b"abcd" * 3), (0, 3, 5, b"efgh" * 5), (1, 0, 7, b"ijkl" * 7)], "sequence_id long, offset long, length long, ids binary")
    got = {r["sequence_id"]: bytes(r["ids"]) for r in sequences(packed, capacity=16).collect()}
    assert got == {0: b"abcd" * 3 + b"efgh" * 5, 1: b"ijkl" * 7 + bytes(4 * 9)}


def test_empty_table_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs)).count() == 0


def test_repeated_rows_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "same")] * 5, "doc_id long, text string")
    rows = pack(token_pieces(docs)).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 5


@pytest.mark.parametrize("text", [t for t in TEXTS if t] + ["  \t\r\n a's", " " * 5000 + "end"])
def test_ids_equal_those_of_the_vocabulary_file(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    ids = load_tokenizer(os.path.join(folder, RANKS)).encode_ordinary(text)
    assert struct.pack(f"<{len(ids)}I", *ids) == struct.pack(f"<{len(ids)}I", *whole.encode(text, add_special_tokens=False).ids)
