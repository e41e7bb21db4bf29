import numpy as np
import pytest

from tallyhouse.llm import suffix_sort
from tallyhouse.llm.common.hashing import PrefixHashes
from tallyhouse.llm.substring_dedup import PIECE_BYTES, dedup_substrings
from tallyhouse.session import SKEW_THRESHOLD_ROWS, MAX_BROADCAST_BYTES
from tests.llm.corpora import TextGenerator, documents
from tests.support import make_df, collect_sorted_rows, settings


def dedup_by_brute_force(texts, window_size=50):
    """Yield each document's ID, removed spans and remaining bytes, using a set of all windows in earlier documents."""
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        windows = [
            content[i : i + window_size] for i in range(len(content) - window_size + 1)
        ]
        removed = np.zeros(len(content), bool)
        for i, window in enumerate(windows):
            if window in seen_windows:
                removed[i : i + window_size] = True
        seen_windows.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            content, np.uint8
        )[~removed].tobytes()


def assert_sorted_like_python(content, depth):
    positions = np.arange(len(content) - depth + 1)
    order, matches_previous = suffix_sort.sort_suffixes(
        np.frombuffer(content, np.uint8), positions, depth
    )
    prefixes = [content[offset : offset + depth] for offset in order]
    assert sorted(order) == list(positions)
    assert prefixes == sorted(prefixes)
    assert list(matches_previous) == [
        i > 0 and prefixes[i] == prefixes[i - 1] for i in range(len(prefixes))
    ]


def make_repetitive_bytes():
    return (
        np.random.default_rng(0)
        .choice(np.array([0, 1, 255], np.uint8), 6000, p=[0.94, 0.03, 0.03])
        .tobytes()
    )


@pytest.mark.parametrize("depth", [16, 17, 50, 64, 200])
def test_suffixes_sort_in_byte_order(depth):
    assert_sorted_like_python(make_repetitive_bytes(), depth)


def test_sort_retries_on_hash_collision(monkeypatch):
    seeds = []

    def collide_on_first_seed(data, seed):
        seeds.append(seed)
        return PrefixHashes(data if seed else data & 1, seed)

    monkeypatch.setattr(suffix_sort, "PrefixHashes", collide_on_first_seed)
    assert_sorted_like_python(make_repetitive_bytes(), 50)
    assert seeds == [0, 1]


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(1, "south")
    base = generator.text(150)
    passage = generator.text(25)
    texts = [base] * 10 + [generator.mistyped(base, 4) for _ in range(40)]
    texts += [None, "", "ab" * 400, "ba" * 30, "a" * 50] * 2
    texts += [
        f"{generator.text(i % 9)} {passage} {generator.text(i % 7)}" for i in range(90)
    ]
    texts += [f"<{i}{base[i * 9 : i * 9 + 30 + i // 2]}{i}>" for i in range(50)]
    generator.pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [16, 50, 51])
def test_removes_exactly_the_windows_seen_in_earlier_documents(texts, size):
    actual = collect_sorted_rows(
        dedup_substrings(documents(texts), size), "doc_id", "spans", "kept"
    )
    assert actual == list(dedup_by_brute_force(texts, size))


def test_dedup_matches_brute_force_with_skew_splitting_and_no_broadcast(spark, texts):
    with settings(spark, {SKEW_THRESHOLD_ROWS: 60, MAX_BROADCAST_BYTES: 0}):
        actual = collect_sorted_rows(
            dedup_substrings(documents(texts), shard_bytes=3000),
            "doc_id",
            "spans",
            "kept",
        )
    assert actual == list(dedup_by_brute_force(texts))


def test_detects_duplicates_across_chunk_boundaries():
    long_text = TextGenerator(2).text(40_000)
    windows = [
        long_text[offset : offset + 50]
        for offset in range(PIECE_BYTES - 101, PIECE_BYTES + 2, 51)
    ]
    texts = [
        *windows[:2],
        long_text,
        windows[2],
        "shifted " + long_text,
        "z" * 3 * PIECE_BYTES,
        "z" * 2 * PIECE_BYTES,
    ]
    actual = collect_sorted_rows(
        dedup_substrings(documents(texts), shard_bytes=100_000),
        "doc_id",
        "spans",
        "kept",
    )
    assert actual == list(dedup_by_brute_force(texts))


def test_ignores_matches_from_rows_with_same_or_null_id():
    first, second = "a" * 60, "b" * 60
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (3, first[:30]),
        (4, first[:30]),
    ]
    actual = collect_sorted_rows(
        dedup_substrings(make_df("doc_id long, text string", rows)).filter(
            "size(spans) > 0"
        )
    )
    assert actual == [(2, first, [(0, 60)], b"")]
