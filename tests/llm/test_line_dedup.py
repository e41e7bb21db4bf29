import random

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.common.tiles import remaining_tiles
from tallyhouse.llm.edit_distance import within_edit_distance
from tallyhouse.llm.line_dedup import LineDedupRule, dedup_lines, drop_repeated_lines
from tallyhouse.session import SKEW_THRESHOLD_ROWS, MAX_BROADCAST_BYTES
from tests.llm.corpora import TextGenerator, documents
from tests.support import make_df, collect_sorted_rows, settings


def is_within_edit_distance(left, right, max_edits):
    """Check edit distance using the full DP table, exiting early once an entire row exceeds ``max_edits``."""
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def test_banded_edit_distance_matches_full_dp():
    rng, text_gen = random.Random(1), TextGenerator(1)
    for _ in range(20_000):
        left = "".join(rng.choices("ab", k=rng.randrange(14)))
        right = text_gen.mistyped(left, rng.randrange(8), "abc")
        max_edits = rng.randrange(5)
        assert within_edit_distance(left, right, max_edits) == is_within_edit_distance(
            left, right, max_edits
        ), (left, right, max_edits)


def dedup_by_brute_force(texts, rule):
    seen = set()
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= rule.max_edits
            )
            candidates = (other for other in candidates if len(other) >= rule.min_chars)
            if line in seen:
                n_exact += 1
            elif len(line) >= rule.min_chars and any(
                is_within_edit_distance(line, other, rule.max_edits)
                for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), n_exact, n_near


@pytest.fixture(scope="module")
def texts():
    text_gen = TextGenerator(2)
    base_lines = [text_gen.text(num_words) for num_words in (3, 4, 4, 5, 7, 12)]
    line_factories = [
        lambda: text_gen.mistyped(
            text_gen.pick.choice(base_lines), text_gen.pick.randrange(6)
        ),
        lambda: f"Read by {text_gen.pick.randrange(10**4)} visitors so far",
        lambda: f"A very common start {text_gen.text(4)[:12]}",
        lambda: text_gen.text(text_gen.pick.randrange(8)),
    ]
    return [
        "\n".join(
            text_gen.pick.choice(line_factories)()
            for _ in range(text_gen.pick.randrange(12))
        )
        for _ in range(80)
    ]


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(0, 5), LineDedupRule(3, 12)], ids=str
)
def test_dedup_lines_matches_brute_force(texts, rule):
    actual = collect_sorted_rows(
        dedup_lines(documents(texts), rule), "doc_id", "text", "n_exact", "n_near"
    )
    assert actual == list(dedup_by_brute_force(texts, rule))


def test_finds_all_duplicates_with_split_buckets_and_broadcast_disabled(spark, texts):
    rule = LineDedupRule(block_bytes=5000)
    with settings(spark, {SKEW_THRESHOLD_ROWS: 30, MAX_BROADCAST_BYTES: 0}):
        actual = collect_sorted_rows(
            dedup_lines(documents(texts), rule), "doc_id", "text", "n_exact", "n_near"
        )
    assert actual == list(dedup_by_brute_force(texts, rule))


def test_skips_pairwise_block_comparison_for_lines_sharing_only_a_template(monkeypatch):
    rng, compared_ids = random.Random(4), []
    lines = [
        f"The checksum of this very page is {rng.randbytes(20).hex()}"
        for _ in range(200)
    ]

    def spy_remaining_tiles(members, capacity):
        compared_ids.extend(collect_sorted_rows(members.select("doc_id").distinct()))
        return remaining_tiles(members, capacity)

    monkeypatch.setattr(line_dedup, "remaining_tiles", spy_remaining_tiles)
    deduped = dedup_lines(
        documents([*lines, f"{lines[7][:40]}?{lines[7][41:-1]}?"]),
        LineDedupRule(block_bytes=5000),
    )
    assert collect_sorted_rows(deduped.filter("n_near > 0"), "doc_id") == [(200,)]
    assert compared_ids == [(7,), (200,)]


def test_compares_very_long_lines_without_truncation():
    line = TextGenerator(3).text(20_000)
    deduped = dedup_lines(documents([line, f"a{line}b", f"cc{line}cc", None]))
    assert collect_sorted_rows(deduped, "doc_id", "n_lines", "removed_lines") == [
        (0, 1, []),
        (1, 1, [0]),
        (2, 1, []),
        (3, 0, []),
    ]


def test_removes_short_exact_duplicates_and_keeps_blank_lines():
    # The page texts are synthetic test data.
    texts = [
        "Read more\n\nYes\n \t\n*\n*",
        "Yet\n\nRead more\n \t\nPrivacy Policy",
        "Privacy Policy\nNo\nRead more",
    ]
    assert collect_sorted_rows(
        dedup_lines(documents(texts)),
        "doc_id",
        "text",
        "removed_lines",
        "n_exact",
        "n_near",
    ) == [
        (0, "Read more\n\nYes\n \t\n*", [5], 1, 0),
        (1, "Yet\n\n \t\nPrivacy Policy", [2], 1, 0),
        (2, "No", [0, 2], 2, 0),
    ]


def test_drops_duplicate_document_including_its_short_lines():
    text = f"A title\n\n{TextGenerator(5).text(30)}\nThe end"
    assert collect_sorted_rows(drop_repeated_lines(documents([text, text]))) == [
        (0, text)
    ]


def test_drops_emptied_documents_and_updates_lengths():
    line = "A line that is long enough"
    rows = [
        (1, line, 26),
        (1, line, 26),
        (2, f"{line}!\n", 28),
        (3, f"ok\n{line}", 29),
        (4, "", 0),
        (5, None, None),
    ]
    deduped = drop_repeated_lines(
        make_df("doc_id long, text string, n_chars long", rows)
    )
    assert collect_sorted_rows(deduped) == [
        rows[0],
        rows[1],
        (3, "ok", 2),
        rows[4],
        rows[5],
    ]
