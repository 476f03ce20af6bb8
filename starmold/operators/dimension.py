"""Dimension building blocks: first appearance, surrogate keys and key lookup.

Members are the distinct values of one or more natural-key columns. NULL is a
member of its own, and lookups match NULL to NULL. A member's surrogate key is
its dense rank by the position of its first row in source order, where source
order is a (major, minor) pair such as (file path, row number).

Each member set takes the first minor position per (member, major) with a
hash aggregate (partial aggregation runs before the shuffle, so a hot member
costs no more than a cold one), and a second, much smaller aggregate picks
the first (major, minor) per member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.operators.sequence import dense_sequence

SET_COL = "_set"
FIRST_MAJOR = "_first_major"
FIRST_MINOR = "_first_minor"


@dataclass(frozen=True)
class MemberSet:
    """One member set: its natural-key columns and first-row attributes to carry."""

    name: str
    keys: tuple[str, ...]
    carry: tuple[str, ...] = ()
    ordered: bool = True  # False: distinct members only, no first position (one hash aggregate)


def first_seen_members(
    df: DataFrame,
    sets: Sequence[MemberSet],
    major: str = "source_file",
    minor: str = "source_row",
) -> DataFrame:
    """Distinct members of every set with the position of their first row.

    Output columns: ``_set`` (set name), every key column of every set (NULL
    where the column is not part of the row's set), every carried column (the
    value on the member's first row, NULL included), ``_first_major`` and
    ``_first_minor``. Each set is one narrow aggregate (only its own columns
    are read); the sets are unioned into one plan, so their stages run side
    by side in one job.
    """
    key_cols: list[str] = []
    carry_cols: list[str] = []
    for s in sets:
        key_cols += [k for k in s.keys if k not in key_cols]
        carry_cols += [c for c in s.carry if c not in carry_cols]
    types = dict(df.dtypes)
    parts = []
    for s in sets:
        if not s.ordered:
            parts.append(df.groupBy(*s.keys).agg(F.lit(1).alias("_one")).select(
                F.lit(s.name).alias(SET_COL),
                *[(F.col(k) if k in s.keys else F.lit(None).cast(types[k])).alias(k) for k in key_cols],
                *[F.lit(None).cast(types[c]).alias(c) for c in carry_cols],
                F.lit(None).cast(types[major]).alias(FIRST_MAJOR),
                F.lit(None).cast(types[minor]).alias(FIRST_MINOR),
            ))
            continue
        carried = [F.min_by(F.col(c), F.col(minor)).alias(c) for c in s.carry]
        per_major = df.groupBy(*s.keys, major).agg(F.min(minor).alias(FIRST_MINOR), *carried)
        first = F.min(F.struct(F.col(major), F.col(FIRST_MINOR), *[F.col(c) for c in s.carry]))
        per_member = per_major.groupBy(*s.keys).agg(first.alias("_first"))
        parts.append(per_member.select(
            F.lit(s.name).alias(SET_COL),
            *[(F.col(k) if k in s.keys else F.lit(None).cast(types[k])).alias(k) for k in key_cols],
            *[(F.col(f"_first.{c}") if c in s.carry else F.lit(None).cast(types[c])).alias(c)
              for c in carry_cols],
            F.col(f"_first.{major}").alias(FIRST_MAJOR),
            F.col(f"_first.{FIRST_MINOR}").alias(FIRST_MINOR),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_members(members: DataFrame, name: str, ties: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Dense key 1..n per ``_set`` by first position (then ``ties``)."""
    numbered, rows = dense_sequence(
        members, [FIRST_MAJOR, FIRST_MINOR, *ties], name, group_by=[SET_COL]
    )
    return numbered.withColumn(name, F.col(name).cast("int")), rows


def member_frame(numbered: DataFrame, set_name: str, columns: Mapping[str, str]) -> DataFrame:
    """Rows of one set, with columns renamed by ``columns`` (source -> output)."""
    return numbered.filter(F.col(SET_COL) == F.lit(set_name)).select(
        *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
