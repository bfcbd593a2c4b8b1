"""Token files: exact round trips, and access to sequences without copying."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from rows import documents
from tokenizers import Tokenizer

from tallyroll.llm import token_files
from tallyroll.llm.token_files import Encoder, SequenceFile, read_documents, write_token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def odd_texts(number: int) -> list[str | None]:
    """Texts of characters that tokenizers treat specially."""
    draw = random.Random(5)
    alphabet = [*"abE'sDt1234.,!  \n\t\x0b\x0c\r\u00a0\u2003\u0301\u0130\u03a3\u00df\u4e2d\U0001f600",
                "<|endoftext|>", "'ll"]
    return [None, "", " ", "\n\n"] + ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(number)]


def test_ids_by_word_equal_ids_of_whole_texts(definition):
    texts = odd_texts(3000)
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for by_word in (True, False):
        encoder = Encoder(definition, by_word)
        for begin in (0, 1500, 0):
            ids, lengths = encoder.encode(pa.array(texts[begin:begin + 1600], pa.string()))
            assert np.split(ids, np.cumsum(lengths)[:-1])[-1].tolist() == want[begin:begin + 1600][-1]
            assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == want[begin:begin + 1600]


def test_documents_come_back_from_the_files(spark, scratch, definition, monkeypatch):
    monkeypatch.setattr(token_files, "SEQUENCES_PER_BATCH", 2)
    texts = odd_texts(60) + ["many words " * 300]
    docs = documents(spark, texts).withColumnRenamed("id", "key")
    docs = docs.union(docs.filter("doc_id < 3")).repartition(5)
    files = write_token_files(docs, "doc_id", "text", definition, f"{scratch}/tokens", end_id=1, length=16, by_word=True)
    found = read_documents(spark, files, "long").orderBy("start").collect()
    tokenizer = Tokenizer.from_str(definition)
    start = 0
    for row, doc_id in zip(found, [0, 0, 1, 1, 2, 2, *range(3, len(texts))], strict=True):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row["key"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for row in files.collect():
        file = SequenceFile(row["file"])
        ids, mask = file.sequence((row["n_tokens"] - 1) // 16)
        assert len(ids) == len(mask) == 16 and sum(mask.to_pylist()) == (row["n_tokens"] - 1) % 16 + 1
        assert not file.batch(0)[0].flags.owndata


def test_empty_table_and_null_keys(spark, scratch, definition):
    docs = documents(spark, ["a b", "c"])
    files = write_token_files(docs.limit(0), "doc_id", "text", definition, f"{scratch}/none", end_id=1)
    assert read_documents(spark, files, "long").count() == 0
    nulls = docs.selectExpr("cast(null as string) as name", "text")
    files = write_token_files(nulls, "name", "text", definition, f"{scratch}/nulls", end_id=1)
    assert [r["key"] for r in read_documents(spark, files, "string").collect()] == [None, None]
