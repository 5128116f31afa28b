"""Check whether two lines are within a given edit distance.

Spark's built-in ``levenshtein`` fills a dynamic programming (DP) table for every pair. Near-duplicates
rarely need that: a single-pass word alignment proves they are close, so only the remaining pairs
need the exact computation.
"""

# Number of consecutive matching words required to realign the lines after a mismatch.
_ANCHOR_WORDS = 3
_COLUMNS_BETWEEN_CHECKS = 64


def within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between the strings is at most ``limit``."""
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > limit:
        return False
    return _word_diff_upper_bound(left, right) <= limit or _myers_within_distance(
        longer, shorter, limit
    )


def _myers_within_distance(longer: str, shorter: str, limit: int) -> bool:
    """Check the Levenshtein distance against ``limit`` with the bit-vector algorithm of Myers (1999)."""
    char_masks = {}
    for index, char in enumerate(longer):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    # vp/vn mark the +1/-1 vertical deltas in a DP column, hp/hn the horizontal ones, d0 the zero diagonal ones.
    row_mask = vp = (1 << len(longer)) - 1
    vn = 0
    for column, char in enumerate(shorter, start=1):
        xv = char_masks.get(char, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp | xv) & row_mask
        hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp, vn = (hn | ~(d0 | hp)) & row_mask, hp & d0
        if (remaining := len(shorter) - column) % _COLUMNS_BETWEEN_CHECKS == 0:
            # Early exit is safe because values never decrease along the diagonal ending in the result.
            prefix_mask = row_mask >> remaining
            if (
                column + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
                > limit
            ):
                return False
    return True


def _word_diff_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance: the cost of rewriting the text between aligned words."""
    left_words = tuple(left.split(" "))
    right_words = tuple(right.split(" "))
    cost = left_pos = right_pos = 0
    while left_pos < len(left_words) and right_pos < len(right_words):
        if left_words[left_pos] == right_words[right_pos]:
            left_pos, right_pos = left_pos + 1, right_pos + 1
        else:
            left_anchor, right_anchor = _find_next_anchor(
                left_words, right_words, left_pos, right_pos
            )
            cost += _rewriting_cost(
                left_words[left_pos:left_anchor], right_words[right_pos:right_anchor]
            )
            left_pos, right_pos = left_anchor, right_anchor
    return cost + _rewriting_cost(left_words[left_pos:], right_words[right_pos:])


def _find_next_anchor(
    left_words: tuple, right_words: tuple, left_pos: int, right_pos: int
) -> tuple[int, int]:
    """Find the next matching positions with an exponentially growing window. The ends always match."""
    window_size = 2
    while True:
        lookahead = reversed(
            range(right_pos, min(right_pos + window_size, len(right_words) + 1))
        )
        anchors = {right_words[pos : pos + _ANCHOR_WORDS]: pos for pos in lookahead}
        for pos in range(left_pos, min(left_pos + window_size, len(left_words) + 1)):
            if (anchor := left_words[pos : pos + _ANCHOR_WORDS]) in anchors:
                return pos, anchors[anchor]
        window_size *= 4


def _rewriting_cost(*spans: tuple[str, ...]) -> int:
    return max(sum(map(len, words)) + len(words) for words in spans)
