"""Id-to-name lookups for topics, tags and organizations.

References hold 24-character lowercase hex ids.  A lookup is a two-column
DataFrame ``(id, name)`` with unique ids.  Resolving list columns never
leaves Spark and reads the input once (:func:`map_lists`): elements are
exploded with their positions, joined to the lookup by hash, and regrouped
by the row key in position order.  Spark picks a broadcast or a shuffle join
from the measured lookup size, so a large lookup still plans as a shuffle
join instead of failing.

Rules shared by every mapping:

* element order and repeats are kept;
* a null list stays null; an empty list stays empty (topics: ``["No Topic"]``);
* a known id maps to its stored name, which may itself be null;
* an unknown id ``e`` maps to ``"Unknown <Kind> (e)"``, a null element to
  ``"Unknown <Kind> (None)"``; matching is exact and case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.functions.ids import hex_id_column

TOPIC = "Topic"
TAG = "Tag"
ORGANIZATION = "Organization"
NO_TOPIC = "No Topic"


def lookup_table(dim: DataFrame, id_col: str = "_id", name_col: str = "name") -> DataFrame:
    """``(id, name)`` with ``id`` as lowercase hex text; names as stored."""
    return dim.select(hex_id_column(dim, id_col).alias("id"), F.col(name_col).alias("name"))


def unknown_label(kind: str, element: Column) -> Column:
    """``Unknown <kind> (<element>)``, with ``None`` for a null element."""
    return F.concat(F.lit(f"Unknown {kind} ("), F.coalesce(element, F.lit("None")), F.lit(")"))


def _resolved(element: Column, hit: Column, name: Column, kind: str) -> Column:
    return F.when(hit, name).otherwise(unknown_label(kind, element))


@dataclass(frozen=True)
class ListMapping:
    """One list column to resolve: ids in ``column`` become names from ``lookup`` into ``out``."""

    column: str
    lookup: DataFrame
    kind: str
    empty_value: tuple[str, ...] | None = None
    out: str | None = None


def map_lists(df: DataFrame, key: list[str] | tuple[str, ...], mappings: list[ListMapping]) -> DataFrame:
    """Resolve several id-list columns of ``df`` in one pass.

    ``key`` names columns that identify a row of ``df`` (unique, non-null).
    Every element of every mapped list becomes its own row tagged with
    (list, position); the first element row of each input row also carries
    the whole input row.  The element rows are left-joined with the lookups
    (on list and id; a small lookup is broadcast) and regrouped by ``key``,
    rebuilding each list in position order.  When ``df`` is already
    partitioned by ``key`` (for example, the output of a grouping on it) the
    regrouping needs no shuffle; otherwise rows shuffle once, with the row
    payload sent once and not once per element.
    """
    key = list(key)
    def tag(i: int):
        return lambda e, p: F.struct(F.lit(i).alias("s"), p.alias("p"), e.alias("e"))

    def of_list(i: int):
        return lambda x: x["s"] == i

    tagged = [
        F.transform(F.coalesce(F.col(m.column), F.array().cast("array<string>")), tag(i))
        for i, m in enumerate(mappings)
    ]
    combined = F.concat(*tagged) if len(tagged) > 1 else tagged[0]
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    exploded = df.select(
        *[F.col(k).alias(f"_key{j}") for j, k in enumerate(key)],
        payload.alias("_row"),
        F.posexplode_outer(combined).alias("_n", "_el"),
    )
    exploded = exploded.select(
        *[f"_key{j}" for j in range(len(key))],
        F.when(F.col("_n").isNull() | (F.col("_n") == 0), F.col("_row")).alias("_row"),
        F.col("_el.s").alias("_s"),
        F.col("_el.p").alias("_p"),
        F.col("_el.e").alias("_e"),
    )
    names = reduce(
        DataFrame.unionByName,
        [
            m.lookup.select(
                F.lit(i).alias("_ls"), F.col("id").alias("_le"), F.col("name").alias("_name"), F.lit(True).alias("_hit")
            )
            for i, m in enumerate(mappings)
        ],
    )
    joined = exploded.join(
        names, (exploded["_s"] == names["_ls"]) & (exploded["_e"] == names["_le"]), "left"
    )
    label = F.when(F.col("_hit"), F.col("_name"))
    for i, m in enumerate(mappings):
        label = label.when(F.col("_s") == i, unknown_label(m.kind, F.col("_e")))
    element = F.when(F.col("_s").isNotNull(), F.struct(F.col("_s").alias("s"), F.col("_p").alias("p"), label.alias("v")))
    grouped = joined.groupBy(*[f"_key{j}" for j in range(len(key))]).agg(
        F.first("_row", ignorenulls=True).alias("_row"), F.collect_list(element).alias("_ms")
    )
    outs = {}
    for i, m in enumerate(mappings):
        original = F.col(f"_row.`{m.column}`")
        values = F.transform(F.array_sort(F.filter("_ms", of_list(i))), lambda x: x["v"])
        empty = F.array(*[F.lit(v) for v in m.empty_value]) if m.empty_value else F.array().cast("array<string>")
        outs[m.out or m.column] = (
            F.when(original.isNull(), F.lit(None).cast("array<string>"))
            .when(F.size(original) == 0, empty)
            .otherwise(values)
        )
    cols = [outs[c].alias(c) if c in outs else F.col(f"_row.`{c}`").alias(c) for c in df.columns]
    cols += [v.alias(c) for c, v in outs.items() if c not in df.columns]
    return grouped.select(*cols)


def map_topics(
    df: DataFrame, topics: DataFrame, key: list[str], column: str = "topics", out: str | None = None
) -> DataFrame:
    """Topic ids to names; an empty list becomes ``["No Topic"]``."""
    return map_lists(df, key, [ListMapping(column, topics, TOPIC, (NO_TOPIC,), out)])


def map_tags(df: DataFrame, tags: DataFrame, key: list[str], column: str = "tags", out: str | None = None) -> DataFrame:
    """Tag ids to names; an empty list stays empty."""
    return map_lists(df, key, [ListMapping(column, tags, TAG, None, out)])


def map_topics_and_tags(df: DataFrame, topics: DataFrame, tags: DataFrame, key: list[str]) -> DataFrame:
    """Resolve the ``topics`` and ``tags`` columns together, in one pass."""
    return map_lists(
        df, key, [ListMapping("topics", topics, TOPIC, (NO_TOPIC,)), ListMapping("tags", tags, TAG, None)]
    )


def map_organizations(
    df: DataFrame, organizations: DataFrame, key: list[str], column: str = "organizations", out: str | None = None
) -> DataFrame:
    """Organization ids to names; an empty list stays empty."""
    return map_lists(df, key, [ListMapping(column, organizations, ORGANIZATION, None, out)])


def map_id_scalar(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    kind: str,
    out: str | None = None,
    null_as_element: bool = False,
) -> DataFrame:
    """Name for the single id in ``column``; unknown ids get a placeholder.

    A null id stays null, or is labelled like a null list element
    (``Unknown <Kind> (None)``) when ``null_as_element`` is true.
    """
    out = out or column
    hits = lookup.select(F.col("id").alias("_sid"), F.col("name").alias("_sname"), F.lit(True).alias("_shit"))
    joined = df.join(hits, df[column] == hits["_sid"], "left")
    resolved = _resolved(F.col(column), F.col("_shit"), F.col("_sname"), kind)
    value = resolved if null_as_element else F.when(F.col(column).isNull(), F.lit(None).cast("string")).otherwise(
        resolved
    )
    cols = [value.alias(out) if c == out else F.col(f"`{c}`") for c in df.columns]
    if out not in df.columns:
        cols.append(value.alias(out))
    return joined.select(*cols)


def map_organization(df: DataFrame, organizations: DataFrame, column: str = "organization", out: str | None = None) -> DataFrame:
    return map_id_scalar(df, column, organizations, ORGANIZATION, out)
