"""Bounded Levenshtein distance check using a banded bit-parallel algorithm (Hyyrö 2003)."""

from os.path import commonprefix


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the strings differ by at most ``max_edits`` insertions, deletions and substitutions.

    The ``2 * max_edits + 1`` cells of each column around the diagonal are delta-encoded as bit vectors, and this band
    shifts down one row per column. The scan exits early once the final cell's diagonal exceeds ``max_edits``.
    """
    if len(first) < len(second):
        first, second = second, first
    distance = len(first) - len(second)
    if distance > max_edits:
        return False
    # The common prefix and suffix need no edits. Each iteration strips one of them and reverses both strings.
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]

    band_mask = (2 << 2 * max_edits) - 1
    high_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + distance
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Map each character of the longer string to the column where it last entered the band and its match mask there.
    char_masks = {}
    for column in range(-max_edits, len(second)):
        if column + max_edits < len(first):
            last_column, mask = char_masks.get(first[column + max_edits], (column, 0))
            char_masks[first[column + max_edits]] = (
                column,
                mask >> column - last_column | high_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(second[column], (column, 0))
        matches = mask >> column - last_column
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
    return True
