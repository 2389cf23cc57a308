"""Token ids, their digests and token files against the tokenizers library."""

import zlib
from hashlib import sha256

import numpy as np
import tokenizers

from salescope.llm.bpe import round_trips, tokenizer_file
from salescope.llm.token_files import token_checksums, write_token_files

#: Made up for the tests: runs of white space that pattern searches stumble over, and odd characters.
LONG = [" " * 1_000_000 + "a", "\n" * 300_000 + "b \t c", "naïve 東京    x <|endoftext|> 𝒳\x00", "a" * 50_000]


def library():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_digests_equal_the_librarys(spark, odd):
    docs = odd.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(LONG, 100)), "doc_id long, text string"))
    tokenizer, expected = library(), []
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((str(r.doc_id), len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()))
    found = round_trips(docs, "text", tokenizer_file())
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == sorted(expected)


def test_files_hold_the_librarys_ids(spark, scratch):
    texts = [*LONG, None, "", "plain words " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    write_token_files(docs, tokenizer_file(), f"{scratch}/ids")
    tokenizer, start, expected = library(), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_checksums(spark, f"{scratch}/ids").collect())) == expected
