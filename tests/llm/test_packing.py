"""Packing against tokenizing each whole text: every id exactly once."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starflow.llm.packing import first_fit, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_in_one_piece(spark):
    r = random.Random(1)
    texts = ["Ändere the   word's 12 <|endoftext|>\n" * r.randint(0, 60) + "x́ y" * r.randint(0, 9) for _ in range(60)]
    texts += ["", None, " \n\t ", "long " * 9000, "a" * 3000, "\x1cab\x85cd ef"]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 1), (3, texts[3], 1), (None, "no id", 2)]
    length = 256
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, bucket int"), PATH, length).toPandas()
    tokenizer, want = Tokenizer.from_file(PATH), []
    for doc, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want += [(-1 if doc is None else doc, s, len(ids[s:s + length]), zlib.crc32(ids[s:s + length].tobytes()), len(ids))
                 for s in range(0, len(ids), length)]
    have = got[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].fillna(-1).astype("int64")
    assert sorted(map(tuple, have.to_numpy().tolist())) == sorted(want)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= length


def test_first_fit_matches_a_scan():
    r = random.Random(2)
    lengths = sorted((r.randint(1, 50) for _ in range(300)), reverse=True)
    room, want = [], []
    for n in lengths:
        k = next((i for i, free in enumerate(room) if free >= n), len(room))
        room += [50] * (k == len(room))
        room[k] -= n
        want.append(k)
    assert list(first_fit(np.array(lengths), 50)) == want


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
