"""Small corpora made up for the tests, with results worked out by hand.

The letters a, b, c, d, e stand for the first five Hebrew letters (U+05D0 to
U+05D4), which keeps right-to-left text out of the test source; ``heb``
translates them.  The mapping keeps sort order.
"""

from __future__ import annotations

HEB = {"a": "א", "b": "ב", "c": "ג", "d": "ד", "e": "ה"}


def heb(text: str) -> str:
    return "".join(HEB.get(ch, ch) for ch in text)


# The worked example: one file of 18 lines, in row_key order.
WORKED_GRAMS = (
    ["a b c"] * 7
    + ["a b d", "a b 7", "a b d", "a b e"]
    + ["ab c a"] * 3
    + ["a bc a", "a, b c", "a c a", "a c a"]
)


def worked_lines(split_last: bool = False):
    """Rows ``(file_id, row_key, line)``; with ``split_last`` the last line moves to a second file."""
    rows = []
    for i, g in enumerate(WORKED_GRAMS, start=1):
        file_id = 2 if (split_last and i == 18) else 1
        rows.append((file_id, i, heb(g) + "\t1991\t10\t1\t1"))
    return rows


WORKED_PREDICTIONS = [
    ("a b d", 0.0625, "ab", 1),
    ("a b e", 6 / 112, "ab", 2),
    ("a b c", 0.0, "ab", 3),
    ("ab c a", 0.25, "abc", 1),
    ("a bc a", 6 / 112, "abc", 2),
    ("a c a", 0.0625, "ac", 1),
]
