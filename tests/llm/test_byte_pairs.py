import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlake.llm.byte_pairs import VOCABULARY, BytePairs, decode_tokens, encode_texts, encoded_documents

from .corpus import CLASHING, SCHEMA, documents, with_clashes


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def odd_texts(seed, n=3000):
    """Made-up texts of letters that merge in many ways, signs of all kinds and control strings."""
    chance = random.Random(seed)
    letters = ["a", "a", "b", " ", "the", "'s", "'ll", "\n", "\t", "1", "!", "é", "漢", "\U0001f600", "́", "\x1c",
               "<|endoftext|>", "<|endof"]
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 40))) for _ in range(n)]
    signs = ["".join(chr(chance.choice([chance.randrange(0x3000), chance.randrange(0xE000, 0x1FFFF)])) for _ in range(9))
             for _ in range(n)]
    return [*texts, *signs, "a" * 5000, "ab" * 3000, " " * 999, "-" * 400 + "=" * 77]


def test_words_equal_those_of_the_library(path):
    own, library = BytePairs(path), Tokenizer.from_file(path)
    for text in odd_texts(1):
        found = own.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids(library, text), text
        assert own.decode(found) == library.decode(ids(library, text), skip_special_tokens=False) == text


def test_bytes_that_are_no_text(path):
    own = BytePairs(path)
    broken = next(i for i, text in own.texts.items() if text == b"\xc3")
    assert own.decode(np.array([broken, 10**6], "<u4").tobytes()) == "�"


def test_tables_with_odd_rows(spark, path):
    rows = documents()
    found = encode_texts(with_clashes(spark.createDataFrame(rows, SCHEMA)).withColumnRenamed("known", "_tokens"))
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], *list(CLASHING)[:-1], "_tokens", "tokens"]
    decoded = decode_tokens(found).collect()
    assert sorted((r.doc_id, r.decoded) for r in decoded) == [(i, text or "") for i, text, *_ in rows]
    assert encode_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_of_documents(spark, path, workdir):
    rows = documents(2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: tuple(r)[1:] for r in encoded_documents(spark, workdir).collect()}
    for doc_id, text, *_ in rows:
        packed = np.array(ids(library, text), "<u4").tobytes()
        digests = [hashlib.sha256(x).hexdigest() for x in (packed, (text or "").encode())]
        assert found[doc_id] == (len(packed) // 4, *digests)
