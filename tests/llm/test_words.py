import re

import numpy as np
import pyarrow as pa

from ledgerlake.llm import words as W

TEXTS = ["The cat  the\tcat", None, "", " \n", "é à\x0bé", "x" * 3000, "a b " * 2000, "A-b_c3 É", "tail"]


def hashed(texts, values, monkeypatch=None):
    out = []
    for _, _, data, offsets in W.texts(pa.array(texts, pa.string()), 500):
        w = W.words(data, offsets, values)
        for i in range(len(offsets) - 1):
            span = slice(w.first[i], w.first[i + 1])
            out.append([(bytes(data[s:e]).decode(), int(h)) for s, e, h in zip(w.start[span], w.end[span], w.hash[span])])
    return out


def test_words_equal_a_regular_expression_and_hash_by_their_bytes(monkeypatch):
    monkeypatch.setattr(W, "SEGMENT_BYTES", 64)
    names = {}
    for got, text in zip(hashed(TEXTS, W.PLAIN), TEXTS, strict=True):
        assert [w for w, _ in got] == re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for word, h in got:
            assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def test_lower_case_and_alphanumeric_words():
    (low,) = hashed(["The the THE É é"], W.LOWER)
    assert len({h for _, h in low}) == 3
    (alnum,) = hashed(["A-b_c3 É"], W.ALPHANUMERIC)
    assert [w for w, _ in alnum] == ["A", "b", "c3", "É"]


def test_windows_depend_on_order_and_content():
    h = np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64)
    w = W.windows(h, 3)
    assert len(w) == 6 and w[0] == w[3] and len(set(w.tolist())) == 5
    assert len(W.windows(h[:2], 3)) == 0
