"""Mix sources to target weights, where a document may belong to several sources.

Documents are grouped by membership, the set of sources they belong to. A min-cost flow then allocates words from these
groups to the source quotas, keeping repetition as low and as even as possible (see ``flow``). Each group supplies its
allocation as full passes over its documents plus a seeded sample for the remainder.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from sporeprint.functions.randomness import draw
from sporeprint.llm.columns import first_words, record, replicate_rows, word_count
from sporeprint.llm.flow import (
    Membership,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from sporeprint.operators.joins import unique_column_name
from sporeprint.operators.ranking import OrderedSeries
from sporeprint.workspace import create_local_df, materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_DOCS_PER_BUCKET = 128


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan returned by ``plan_mix``.

    source_sizes: word count per source; a document counts towards every source it belongs to.
    targets: target word count per source.
    routes: words allocated to each source from each membership group. The total falls short of a source's target only
        if overlapping sources together require more words than their documents can supply.
    """

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    routes: dict[Source, Counter[Membership]]
    _docs: DataFrame
    _text_column: str
    _identity: Column
    _sized: DataFrame
    _selection: DataFrame

    def counts(self) -> DataFrame:
        """Return each document's ``id``, ``source``, ``size`` and words ``taken``, without rereading the texts.

        ``taken`` consists of ``copies`` full copies plus the first ``part_words`` words of one more.
        """
        rows = self._with_share(self._sized, struct("membership", "draw"), "share")
        return rows.selectExpr(
            "id",
            "source",
            "size",
            "share.*",
            "size * share.copies + share.part_words AS taken",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with all columns, repeating each row as often as it is sampled. Needs no shuffle."""
        share_col, times_col, words_col = (
            unique_column_name(self._docs, name) for name in ("share", "times", "words")
        )
        text = col(self._text_column)
        part_words = col(share_col)["part_words"]
        full_copies = record(times=col(share_col)["copies"], words=lit(None))
        partial_copy = record(
            times=(part_words > 0).cast("int"), words=when(part_words > 0, part_words)
        )
        rows = self._with_share(self._docs, self._identity, share_col)
        rows = rows.select(
            "*", inline(array(full_copies, partial_copy)).alias(times_col, words_col)
        )
        rows = rows.withColumn(
            self._text_column, coalesce(first_words(text, col(words_col)), text)
        )
        return replicate_rows(rows.drop(share_col, words_col), times_col)

    def _with_share(
        self, rows: DataFrame, doc_key: Column, output_col: str
    ) -> DataFrame:
        # The selection is small enough to broadcast: one row per membership, holding the draws of a single bucket.
        group_plan = col(output_col)
        selection = broadcast(self._selection.select(struct("*").alias(output_col)))
        joined = rows.join(selection, doc_key["membership"] == group_plan["membership"])
        before_boundary = (
            pmod(doc_key["draw"], group_plan["n_buckets"]) < group_plan["edge"]
        )
        has_extra_copy = coalesce(
            before_boundary | array_contains(group_plan["draws"], doc_key["draw"]),
            lit(False),
        )
        part_words = when(
            doc_key["draw"] == group_plan["part"]["draw"], group_plan["part"]["words"]
        ).otherwise(0)
        return joined.withColumn(
            output_col,
            record(
                copies=group_plan["passes"] + has_extra_copy.cast("int"),
                part_words=part_words,
            ),
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_passes: int = 3,
    tolerance: float = 0.01,
    seed: int = 0,
    max_memberships: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, sampling no document more than ``max_passes`` times.

    The source column holds a name or an array of names. Null or an empty array is treated as a regular source named
    ``None``. ``weights`` is a mapping from source to weight, or a callable that builds one from the sources (sorted by
    code point, ``None`` last). Sources without a weight contribute nothing. Sources that cannot reach their target are
    capped at ``max_passes`` times their size, and the shortfall is redistributed to the others by weight.

    Only whole documents are sampled if that comes within the relative ``tolerance`` of a group's allocation. Otherwise
    a truncated copy of one document in the group supplies the missing words.

    Null or empty texts have size 0, groups without words contribute nothing, and empty input produces an empty mix. Ids
    may be null or duplicated; rows in a group with the same id and text are sampled together and split a truncated copy
    evenly. Texts of any length are only counted, using a few times their size in memory. The result depends on the seed
    and the rows, not on row order. One total per membership is collected to the driver; more than ``max_memberships``
    raises ``ValueError``.
    """
    source_names = col(source_column)
    if isinstance(docs.select(source_names).schema[0].dataType, ArrayType):
        source_names = when(
            F.size(source_names) > 0, sort_array(array_distinct(source_names))
        ).otherwise(array(lit(None)))
    else:
        source_names = array(source_names)
    random_key = draw("mix", seed, id_column, text_column)
    doc_key = record(
        membership=to_json(source_names.cast("array<string>")), draw=random_key
    )
    projection = {
        "id": col(id_column),
        "source": col(source_column),
        "size": word_count(text_column),
    }
    projection |= {name: doc_key[name] for name in ("membership", "draw")}
    doc_sizes = materialize(
        docs.select(*(value.alias(name) for name, value in projection.items()))
    )

    groups = (
        doc_sizes.groupBy("membership")
        .agg(F.sum("size"), count("*"))
        .limit(max_memberships + 1)
        .collect()
    )
    if len(groups) > max_memberships:
        raise ValueError(
            f"The documents have more than max_memberships={max_memberships} combinations of sources."
        )
    group_sizes = {tuple(json.loads(key)): size for key, size, _ in sorted(groups)}
    sources = sorted(
        {source for group in group_sizes for source in group},
        key=lambda name: (name is None, name),
    )
    source_sizes = dict.fromkeys(sources, 0)
    for group, size in group_sizes.items():
        for source in group:
            source_sizes[source] += size

    caps = {source: max_passes * size for source, size in source_sizes.items()}
    targets = compute_capped_targets(
        share * sum(group_sizes.values()),
        weights(sources) if callable(weights) else weights,
        caps,
    )
    routes = solve_min_cost_flow(
        group_sizes,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )
    allocations = Counter()
    for supply in routes.values():
        allocations.update(supply)
    quotas = [
        (
            key,
            *divmod(allocation, max(size, 1)),
            int(tolerance * allocation),
            n_docs // _DOCS_PER_BUCKET + 1,
        )
        for key, size, n_docs in groups
        for allocation in [allocations[tuple(json.loads(key))]]
    ]
    return MixPlan(
        source_sizes,
        targets,
        routes,
        docs,
        text_column,
        doc_key,
        doc_sizes,
        _select_remainder_docs(doc_sizes, quotas),
    )


def _select_remainder_docs(doc_sizes: DataFrame, quotas: Sequence[tuple]) -> DataFrame:
    """Sample each group's remainder: all random buckets before the boundary bucket (``edge``), plus a subset of it."""
    schema = "membership string, passes int, remainder long, slack long, n_buckets long"
    quotas_df = create_local_df(doc_sizes.sparkSession, quotas, schema)
    bucketed = doc_sizes.join(
        broadcast(quotas_df.filter("remainder > 0")), "membership"
    )
    bucketed = bucketed.withColumn("bucket", pmod("draw", "n_buckets"))
    bucket_sizes = bucketed.groupBy("membership", "remainder", "bucket").agg(
        F.sum("size").alias("words")
    )
    is_long_series = any(
        n_buckets > OrderedSeries.steps_per_slice for *_, n_buckets in quotas
    )
    cumulative = OrderedSeries(["membership"], "bucket", is_long_series).running(
        bucket_sizes, F.sum, reached="words"
    )
    capacity = col("remainder") - col("reached") + col("words")
    boundaries = cumulative.filter((capacity >= 0) & (capacity < col("words"))).select(
        "membership", "bucket", capacity.alias("room")
    )

    boundary_docs = bucketed.join(broadcast(boundaries), ["membership", "bucket"])
    group_cols = ["membership", "bucket", "room", "slack"]
    items = boundary_docs.groupBy(*group_cols, "draw").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    item_lists = items.groupBy(group_cols).agg(
        sort_array(collect_list(struct("draw", "size", "n_rows"))).alias("units")
    )
    selected = item_lists.select(
        "membership",
        col("bucket").alias("edge"),
        _first_fit("units", "room").alias("fit"),
    )
    return materialize(
        quotas_df.join(
            selected.select("membership", "edge", "fit.*"), "membership", "left"
        )
    )


def _first_fit(items_col: str, capacity_col: str) -> Column:
    """Greedily select each document that fits, in seeded order, then fill the gap with the shortest skipped one.

    That document is included whole or omitted if the error is within ``slack``, and otherwise truncated (``part``).
    """

    def add_if_fits(acc: Column, item: Column) -> Column:
        with_item = record(
            room=acc["room"] - item["size"],
            draws=array_append(acc["draws"], item["draw"]),
        )
        shortest = least(
            acc["spare"],
            record(size=item["size"], draw=item["draw"], n_rows=item["n_rows"]),
        )
        fits = item["size"] <= acc["room"]
        return when(fits, with_item.withField("spare", acc["spare"])).otherwise(
            acc.withField("spare", shortest)
        )

    def fill_shortfall(acc: Column) -> Column:
        shortest, shortfall = acc["spare"], acc["room"]
        excess = shortest["size"] - shortfall
        within_tolerance = least(shortfall, excess) <= col("slack")
        with_shortest = when(
            within_tolerance & (excess < shortfall),
            array_append(acc["draws"], shortest["draw"]),
        )
        partial_copy = record(
            draw=shortest["draw"],
            words=F.round(shortfall / shortest["n_rows"]).cast("long"),
        )
        return record(
            draws=with_shortest.otherwise(acc["draws"]),
            part=when(~within_tolerance, partial_copy),
        )

    acc_type = "struct<room: long, draws: array<long>, spare: struct<size: long, draw: long, n_rows: long>>"
    return aggregate(
        items_col,
        struct(capacity_col, array(), lit(None)).cast(acc_type),
        add_if_fits,
        fill_shortfall,
    )
