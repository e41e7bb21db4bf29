import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, rans, token_store
from tallyhouse.llm.common.pieces import PieceCache
from tallyhouse.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　​.,;:!?'-1²\x00😀日яéßİΣJ́̌՘࢏",
    *[
        "the",
        "The",
        "it",
        "'s",
        "'ll",
        "'S",
        "aaa",
        "  ",
        " ",
        " ",
        "2024",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ],
]


def make_edge_case_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    alphabets = " ".join(
        f"{letter} {letter}a{letter}" for letter in map(chr, range(0x500))
    )
    long_words = ["a" * 20_001, "".join(TextGenerator(1).words(3000)), " " * 500]
    return [*random_texts, alphabets, "a\n\n<|endoftext|>", None, *long_words]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encode_matches_reference_tokenizer_and_round_trips():
    texts = make_edge_case_texts()
    encoded = (
        bpe.encode(
            documents(texts), resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in encoded] == reference_token_ids(
        BYTE_TOKENIZER, texts
    )
    assert [row.decoded for row in encoded] == [text or "" for text in texts]
    assert all(
        np.frombuffer(row.token_bytes, "<u4").tolist() == row.token_ids
        for row in encoded
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids():
    rng = random.Random(2)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(i % 12)]
        for i in range(500)
    ]
    decoded = bpe.decode(
        make_df(
            "n int, token_ids array<int>",
            list(enumerate([*id_lists, None, [None, -1]])),
        ),
        path,
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [text for _, text in collect_sorted_rows(decoded, "n", "decoded")] == [
        *expected,
        "",
        "",
    ]


def test_heap_merge_matches_scan_merge():
    rng = random.Random(3)
    ranks = bpe.ByteBpe(resolve_tokenizer_path(BYTE_TOKENIZER)).ranks
    for _ in range(2000):
        word = "".join(rng.choices("aaeehnrst0-", k=rng.randrange(1, 40)))
        assert bpe.merge_by_heap(word, ranks) == bpe.merge_by_scanning(word, ranks)


@pytest.mark.parametrize("slots", [1, 20, 2000])
def test_full_cache_does_not_change_token_ids(slots):
    cache = PieceCache(lambda piece: list(piece.encode()), slots=slots)
    texts = make_edge_case_texts()
    for start in range(0, 3000, 50):
        ids, offsets = cache.encode(pa.array(texts[start : start + 50]))
        decoded = [
            bytes(part.tolist()).decode() for part in np.split(ids, offsets[1:-1])
        ]
        assert decoded == texts[start : start + 50]


def test_byte_bpe_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.ByteBpe(resolve_tokenizer_path(WORD_TOKENIZER))


def make_coder(tokens):
    return rans.RansCoder(rans.normalize_frequencies(np.bincount(tokens, minlength=1)))


@pytest.mark.parametrize(
    "count",
    [
        0,
        1,
        rans.LANES,
        rans.LANES + 1,
        rans.SEGMENT_TOKENS,
        2 * rans.SEGMENT_TOKENS + 7,
    ],
)
@pytest.mark.parametrize("id_limit", [1, 70_000])
def test_rans_block_round_trip(count, id_limit):
    tokens = np.random.default_rng(count).zipf(1.3, count) % id_limit
    coder = make_coder(tokens)
    np.testing.assert_array_equal(coder.decode(coder.encode(tokens)), tokens)


@pytest.fixture(scope="module")
def long_run():
    return np.random.default_rng(0).zipf(1.3, 3 * rans.SEGMENT_TOKENS - 5) % 5000


def test_compressed_size_is_near_entropy_bound(long_run):
    counts = np.unique(long_run, return_counts=True)[1]
    block = make_coder(long_run).encode(long_run)
    assert (
        len(block.words) + len(block.states)
        < 1.03 * -(counts * np.log2(counts / counts.sum())).sum() / 8
    )


def test_corruption_is_detected_and_isolated_to_one_segment(long_run):
    coder = make_coder(long_run)
    block = coder.encode(long_run)
    # Deliberately corrupt the start of the stream.
    corrupted = block._replace(words=b"oops" + block.words[4:])
    start = rans.SEGMENT_TOKENS + 9
    np.testing.assert_array_equal(coder.decode(corrupted, start), long_run[start:])
    with pytest.raises(rans.CorruptBlockError):
        coder.decode(corrupted, 0, 10)


def read_token_rows(spark, path):
    rows = token_store.read_documents(spark, path).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [
        (row.doc_id, np.frombuffer(row.token_bytes, "<u4").tolist()) for row in rows
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_stored_ids_match_reference_tokenizer_in_document_order(spark, tmp_path, name):
    texts = make_edge_case_texts()
    path = str(tmp_path / "store")
    token_store.write_documents(
        documents(texts),
        path,
        resolve_tokenizer_path(name),
        end_id=1,
        block_tokens=2000,
    )
    expected = [[*ids, 1] for ids in reference_token_ids(name, texts)]
    assert read_token_rows(spark, path) == list(enumerate(expected))

    stream = [id_ for ids in expected for id_ in ids]
    parts = collect_sorted_rows(token_store.read_range(spark, path, 4321, 15_000))
    assert parts[0][0] == 4321
    assert [id_ for _, ids in parts for id_ in ids] == stream[4321:15_000]
    assert token_store.read_range(spark, path, len(stream), len(stream) + 5).isEmpty()


def test_tokenizer_truncation_config_is_ignored(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    (tmp_path / "cut.json").write_text(json.dumps(config))
    token_store.write_documents(
        documents(["a b c d"]),
        str(tmp_path / "store"),
        str(tmp_path / "cut.json"),
        70_000,
    )
    assert read_token_rows(spark, str(tmp_path / "store")) == [
        (0, [*reference_token_ids(BYTE_TOKENIZER, ["a b c d"])[0], 70_000])
    ]


@pytest.mark.parametrize("count", [0, len(make_edge_case_rows())], ids=["empty", "odd"])
def test_store_writes_all_edge_case_rows_and_rejects_overwrite(spark, tmp_path, count):
    path = str(tmp_path / "store")
    rows = make_edge_case_rows()[:count]
    token_store.write_documents(
        make_edge_case_documents().limit(count),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    stored = read_token_rows(spark, path)
    expected = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, [text])[0], 1])
        for doc_id, text, _ in rows
    ]
    assert sorted(stored, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in stored[:4]] == [None, None, -7, 0][:count]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_store.write_tokens(make_df("doc_id long, tokens binary", []), path, 10)
