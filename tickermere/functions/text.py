"""Normalization and cleaning of scraped text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclude the four ASCII separators that Python treats as whitespace but Unicode does not.
_WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


@cache
def _dropped_chars_pattern() -> str:
    """Build a regex character class matching dots and all characters with a non-zero combining class."""
    return (
        "[."
        + "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))
        + "]"
    )


def make_text_normalizer() -> Callable[[pa.Array], pa.Array]:
    """Return the Arrow function used by :func:`normalize_texts`, for strings already in a Python worker."""
    pattern = _dropped_chars_pattern()
    return lambda texts: pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), pattern, ""
    )


def normalize_texts(texts: str) -> Column:
    """Apply NFKD to each array element, then strip combining marks and dots. ``Ação S.A.`` becomes ``Acao SA``.

    Spark has no Unicode normalization, so two Arrow kernels run over each batch's flat string buffer.
    """
    normalize = make_text_normalizer()

    def normalize_batch(arrays: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            arrays.offsets, normalize(arrays.values), mask=arrays.is_null()
        )

    return F.arrow_udf(normalize_batch, "array<string>")(F.expr(texts))


def tidy_value(text: str) -> str:
    """Remove line feeds and trim Unicode whitespace, including non-breaking spaces."""
    return text.replace("\n", "").strip(_WHITE_SPACE)


def field_name(normalized_label: str) -> str:
    """Convert a normalized label to a field name: ``Vol $ med (2m)`` becomes ``vol_med_2m``."""
    return f"lower(replace(translate({normalized_label}, ' $/()', '_'), '__', '_'))"
