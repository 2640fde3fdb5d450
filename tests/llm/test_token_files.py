import zlib

import numpy as np
import pytest

from cartwise.llm import token_files
from cartwise.llm.encoding import SpacedWords, encoder, load_tokenizer_file
from cartwise.session import scratch_path


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 50_257, 2**32])
def test_ids_come_back(count, top):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, top, count, dtype=np.uint64).astype(np.uint32)
    if count > 200:
        ids[:100] = 7
        ids[3] = top - 1
    assert np.array_equal(token_files.decode_ids(token_files.encode_ids(ids)), ids)


def test_narrow_blocks_take_few_bytes():
    ids = np.full(12_800, 40_000, np.uint32)
    ids[::64] = 3_000_000
    assert len(token_files.encode_ids(ids)) < len(ids) / 2


def test_documents_in_order_with_their_starts(spark, table):
    texts = {5: "Some words, here.", 1: None, 9: "x  y " * 3000, 3: "", 7: "Été\nIt's"}
    docs = table([(i, t, "x") for i, t in texts.items()] + [(7, texts[7], None), (None, "no id", "x")],
                 "doc_id long, text string, part string")
    path = scratch_path(spark, "test-ids")
    tokenizer = load_tokenizer_file(token_files.TOKENIZER)
    token_files.write_token_shards(docs, path, tokenizer)
    got = sorted(token_files.read_token_index(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 3, 5, 7, 7, 9]
    words, at = encoder(SpacedWords, tokenizer), 0
    for r in got:
        ids = words.whole({None: "no id"}.get(r["doc_id"], texts.get(r["doc_id"])) or "") + bytes(4)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    empty = scratch_path(spark, "test-ids")
    token_files.write_token_shards(docs.limit(0), empty, tokenizer)
    assert token_files.read_token_shards(spark, empty).count() == 0
