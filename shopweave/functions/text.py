"""String comparison, ordering and hashing that match the relational database's semantics."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The built-in Spark collation closest to ``loose_key``, for hand-written SQL.
LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"

# The Latin, Greek and Cyrillic blocks that contain precomposed accented letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase letter to its unaccented base letter."""
    base_letters = {}
    for letter in (
        chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block
    ):
        base, *accents = unicodedata.normalize("NFD", letter.casefold())
        if (
            letter.islower()
            and base != letter
            and all(map(unicodedata.combining, accents))
        ):
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()


def loose_key(text: Column | str) -> Column:
    """Return a normalized comparison key that ignores case, accents and trailing spaces.

    The key is a plain string rather than a collated one, so it can be hashed, stored and kept in
    streaming state.
    """
    lowercased = F.lower(text)
    without_marks = F.regexp_replace(lowercased, r"\p{M}", "")
    unaccented = F.translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.rtrim(F.when(is_ascii, lowercased).otherwise(unaccented))


def equals_ignore_case_and_accents(text: Column | str, value: str) -> Column:
    """Check whether ``text`` equals ``value``, ignoring case, accents and trailing spaces."""
    return loose_key(text) == loose_key(F.lit(value))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def label_rank(label: Column | str, labels: Sequence[str]) -> Column:
    """Return a label's position in ``labels`` as a sort key. Unknown labels sort first."""
    return F.array_position(
        F.lit(list(labels)), F.col(label) if isinstance(label, str) else label
    )


def digest(text: Column | str) -> Column:
    """Return the unsalted SHA-256 as lowercase hex. It identifies values; it can't hide secrets."""
    return F.sha2(text, 256)
