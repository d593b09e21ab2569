"""Expanding multi-valued fields into rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.functions.text import LIST_SEPARATOR, split_list


def explode_list(
    df: DataFrame, col: str, out: str, keep: Sequence[str], sep: str = LIST_SEPARATOR, outer: bool = False
) -> DataFrame:
    """One row per ``sep``-separated token of ``col``.

    Tokens are neither trimmed, filtered nor de-duplicated. With ``outer`` a NULL list
    keeps its row with a NULL token; otherwise it gives no row. ``''`` is one ``''`` token.
    """
    gen = F.explode_outer if outer else F.explode
    return df.select(*keep, gen(split_list(col, sep)).alias(out))


@dataclass(frozen=True)
class TokenSource:
    """One contributor of tagged tokens.

    ``column`` is either a single-valued field (``split=False``) or a list to split.
    Single values are kept when not NULL and not ``''``; list tokens are kept when their
    raw text is not ``''`` and then trimmed when ``trim`` is set.
    """

    column: str
    tag: str
    rank: int
    split: bool = True
    trim: bool = True


def _token_struct(s: TokenSource):
    def make(tok: Column) -> Column:
        value = F.trim(tok) if s.trim else tok
        return F.struct(value.alias("token"), F.lit(s.tag).alias("tag"), F.lit(s.rank).alias("rank"))

    return make


def tagged_tokens(
    df: DataFrame, keep: Sequence[str], sources: Sequence[TokenSource], out: str = "token", sep: str = LIST_SEPARATOR
) -> DataFrame:
    """Union of the tokens of several columns, each tagged with its source and rank.

    All sources are concatenated into one array per row and expanded by one
    generator, so the input is scanned once however many sources there are.
    """
    empty = F.array().cast("array<struct<token:string,tag:string,rank:int>>")
    parts: list[Column] = []
    for s in sources:
        c = F.col(s.column)
        make = _token_struct(s)

        if s.split:
            toks = F.filter(F.coalesce(split_list(c, sep), F.array().cast("array<string>")), lambda t: t != "")
            parts.append(F.transform(toks, make))
        else:
            parts.append(F.when(c.isNotNull() & (c != ""), F.array(make(c))).otherwise(empty))
    expanded = df.select(*keep, F.inline(F.concat(*parts)))
    return expanded.withColumnRenamed("token", out)
