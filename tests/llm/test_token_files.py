import os
import random
import zlib

import numpy as np
import pyarrow as pa

from ledgerlake.llm.token_files import PieceEncoder, encode_documents, read_tokens, write_tokens
from ledgerlake.llm.words import texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "The cat's hat, don't (stop)!  Two  spaces\n\nand\tlines \n",
    None,
    "",
    " ",
    "é à la carte  now  then　 end　",
    "a" * 5000,
    "1,000.5% of <|endoftext|> x",
    "\n\n\nword word word,word.word 's 'S ''s",
    "日本語 テキスト 🙂🙂 ok\x1c\x1f end",
    "\u0085 x\u0085y \x0b\x0c z",
]


def test_pieces_encode_like_whole_texts():
    encoder, rng = PieceEncoder(TOKENIZER), random.Random(5)
    alphabet = [" ", "  ", "\n", "\t", "a", "the", "The", "é", "'s", "'", ",", ".", "!", "12", " ", " ", "語", "x"]
    made = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    for row, end, data, offsets in texts(pa.array(made, pa.string()), 3000):
        ids, first = encoder.encode(data, offsets)
        for i, text in enumerate(made[row:end]):
            assert ids[first[i] : first[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_give_back_the_ids_in_document_order(spark, tmp_path):
    rows = [(7 * i % 11, text, "extra") for i, text in enumerate(ODD)] + [(3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    encode = PieceEncoder(TOKENIZER).tokenizer.encode
    write_tokens(docs, str(tmp_path / "t"), TOKENIZER)
    got = sorted((r.start, r.doc_id, list(r.ids)) for r in read_tokens(spark, str(tmp_path / "t")).collect())
    assert [d for _, d, _ in got] == sorted(d for d, _, _ in rows)
    assert [s for s, _, _ in got] == np.cumsum([0] + [len(i) for _, _, i in got])[:-1].tolist()
    assert sorted((d, i) for _, d, i in got) == sorted((d, encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows)
    told = encode_documents(spark, docs, TOKENIZER).collect()
    assert sorted((r.start, r.n_tokens, r.ids_crc32) for r in told) == [(s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for s, _, i in got]


def test_no_documents(spark):
    assert encode_documents(spark, spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
