"""Text helpers for member names: Unicode folding and edit-distance candidates."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tidy_text(value: str | None) -> str | None:
    """Unicode NFC without surrounding white space."""
    return None if value is None else unicodedata.normalize("NFC", value).strip()


def fold_text(value: str | None) -> str | None:
    """Unicode NFC, trimmed, then case-folded; the key under which name variants meet."""
    return None if value is None else tidy_text(value).casefold()


@pandas_udf(StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`; apply it to distinct values, not to every row."""
    return values.map(fold_text, na_action="ignore")


@pandas_udf(StringType())
def tidy_name(values: pd.Series) -> pd.Series:
    """Vectorised :func:`tidy_text`; apply it to distinct values, not to every row."""
    return values.map(tidy_text, na_action="ignore")


def segment_keys(text: Column, edits: int, inside: bool = False) -> Column:
    """Keys under which texts within ``edits`` edits of each other meet.

    A text is cut into ``edits`` + 1 segments of nearly equal length. An edit
    changes one of them at most, so one stays whole in the other text, shifted
    by ``edits`` characters at most. The keys are a text's own segments or, with
    ``inside``, all its substrings that may be a segment of such another text.
    """
    n, none = F.char_length(text), F.lit(0)
    lengths = F.sequence(F.greatest(n - edits, none), n + edits) if inside else F.array(n)
    shifts = F.sequence(F.lit(-edits), F.lit(edits)) if inside else F.array(none)

    def cut(length: Column, part: Column) -> Column:
        start = F.floor(part * length / (edits + 1)).cast("int")
        size = F.floor((part + 1) * length / (edits + 1)).cast("int") - start
        return F.transform(F.filter(shifts, lambda shift: start + shift >= 0),
                           lambda shift: F.struct(length.alias("length"), part.alias("part"),
                                                  F.substring(text, start + shift + 1, size).alias("segment")))

    parts = F.sequence(none, F.lit(edits))
    return F.array_distinct(F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(parts, lambda part: cut(length, part))))))
