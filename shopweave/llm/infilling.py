"""The fill-in-the-middle transformation (Bavarian et al., 2022), using Arrow compute kernels.

A text is split at two unit boundaries, and the middle is moved to the end, delimited by sentinel
tokens. This trains a left-to-right model to infill text. The output formats are:

- ``psm``: ``<P>``prefix``<S>``suffix``<M>``middle
- ``spm``: ``<S>``suffix``<P>``prefix``<M>``middle
- ``plain``: the unchanged text
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import add_computed_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# RE2 patterns for the units of a text. A split point never falls inside a unit.
WORD_PATTERN = r"[A-Za-z]+|[^A-Za-z]"
CHARACTER_PATTERN = r"(?s)."
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

_SENTINEL_PATTERN = "|".join([PREFIX, SUFFIX, MIDDLE])
# This byte never occurs in valid UTF-8, so it can safely mark the start of a unit.
_MARKER_BYTE = b"\xff"
_INFILLING_SCHEMA = pa.schema(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    unit: str = WORD_PATTERN,
) -> DataFrame:
    """Transform ``percent`` of the documents, using the ``spm`` format for ``spm_percent`` of those.

    Adds the unit count ``n``, the ``form``, ``prefix_chars`` and ``middle_chars`` in code points
    (null if plain), and the ``output``. The form and both split points are derived from the SHA-256
    of ``seed:doc_id``, so reruns and duplicate rows give the same result, and a new seed gives a new
    epoch. Equal split points produce an empty middle.

    A text stays plain if it is empty or contains a sentinel, so that every output can be restored.
    Null text is treated as empty, a null id is hashed as an empty string, and invalid UTF-8 bytes
    are replaced. Other columns pass through, and empty input gives empty output.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    )
    form = (
        F.when(
            (text == "")
            | (sample_hash % 100 >= percent)
            | text.rlike(_SENTINEL_PATTERN),
            "plain",
        )
        .when(form_hash % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    return add_computed_columns(
        docs,
        partial(_rearrange, unit=unit),
        _INFILLING_SCHEMA,
        text,
        form,
        first_split_hash,
        second_split_hash,
    )


def restore_text(output: Column, form: Column) -> Column:
    """Recover the original text from the output of :func:`fill_in_middle`."""
    segments = F.split(output, _SENTINEL_PATTERN)
    first, second, middle = (F.get(segments, index) for index in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )


def _rearrange(
    texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array, unit: str
) -> dict:
    texts = texts.cast(pa.string())
    delimited = pc.replace_substring_regex(texts, unit, _MARKER_BYTE + rb"\0").view(
        pa.binary()
    )
    # Each list starts with the text before the first unit, so the units have ordinals 1 to n.
    unit_lists = pc.split_pattern(delimited, _MARKER_BYTE)
    units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    ordinals = pc.subtract(
        np.arange(len(units)), unit_lists.offsets.take(parent_indices)
    )

    num_boundaries = pc.list_value_length(unit_lists).cast(pa.int64())
    splits = _remainder(first, num_boundaries), _remainder(second, num_boundaries)
    low = pc.min_element_wise(*splits)
    high = pc.max_element_wise(*splits)
    n = pc.subtract(num_boundaries, 1)
    segment_ids = pc.add(
        *(
            pc.greater(ordinals, split.take(parent_indices)).cast(pa.int8())
            for split in splits
        )
    )

    def build_segment(segment_id: int, sizes: pa.Array) -> pa.Array:
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(sizes)])
        segment_units = pa.LargeListArray.from_arrays(
            offsets, units.filter(pc.equal(segment_ids, segment_id))
        )
        return pc.binary_join(segment_units, pa.scalar(b"")).view(pa.string())

    prefix = build_segment(0, pc.add(low, 1))
    middle = build_segment(1, pc.subtract(high, low))
    suffix = build_segment(2, pc.subtract(n, high))
    psm = pc.binary_join_element_wise(
        PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""
    )
    spm = pc.binary_join_element_wise(
        SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""
    )
    is_plain = pc.equal(forms, "plain")
    return {
        "n": n,
        "form": forms,
        "prefix_chars": pc.if_else(
            is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
        ),
        "middle_chars": pc.if_else(
            is_plain, None, pc.utf8_length(middle).cast(pa.int64())
        ),
        "output": pc.if_else(
            is_plain, texts, pc.if_else(pc.equal(forms, "spm"), spm, psm)
        ),
    }


def _remainder(dividends: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(dividends, pc.multiply(pc.divide(dividends, divisors), divisors))
