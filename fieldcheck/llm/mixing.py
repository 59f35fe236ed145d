"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source whose allocation would repeat it more than
``max_epochs`` times is capped, and the excess is redistributed among the others until no allocation
exceeds its cap. Each document is then repeated once per full epoch of its source. For the remaining
fractional epoch, the source's documents are sampled in a seeded random order until the target is
reached, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import working_name
from fieldcheck.llm.words import WORD_PATTERN
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.ranking import with_running_total
from fieldcheck.runtime.checkpoints import checkpoint, checkpoint_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan:
    """Sampling plan for ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The budget is ``budget_share`` times
    the total word count. If it exceeds the combined caps, every weighted source stays at its cap.

    Null is treated as a regular source. A null or empty text has size 0, and a source of size 0
    contributes no rows. Duplicate rows each count, and rows of a source with equal or null
    ``doc_id`` are sampled together. Empty input produces empty results. The mix is deterministic
    for a given seed.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget_share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(*weight_values, budget_share, max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )
        self._docs = docs
        self._draw = F.xxhash64(F.lit(seed), "doc_id")
        word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        size = word_count.cast("long").alias("size")
        self._sized = checkpoint_to_parquet(docs.select("doc_id", "source", size))
        source_sizes = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources = _water_fill(
            checkpoint(_assign_weights(source_sizes, weights)), budget_share, max_epochs
        )
        self._plan = Lookup(self._with_last_draws(sources), ["source"], "documents")

    def sources(self) -> DataFrame:
        """Return ``documents``, ``source_size``, ``weight`` and ``target`` for each ``source``."""
        return self._plan.table.select(
            "source", "documents", "source_size", "weight", "target"
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``size`` and ``copies``, with its source's size and target."""
        copies = self._copies(F.col("whole_epochs"), F.col("last_draw"))
        return self._plan.attach(self._sized).select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: one row per allocated copy, with all columns unchanged."""
        full_epochs_col, cutoff_col, count_col, epoch_col = map(
            working_name, ("whole", "last", "count", "epoch")
        )
        plan = self._plan.table.select(
            "source", "whole_epochs", "last_draw", "documents"
        )
        plan_lookup = Lookup(
            plan.toDF("source", full_epochs_col, cutoff_col, count_col),
            ["source"],
            count_col,
        )
        epochs = F.array_repeat(
            F.lit(0),
            self._copies(F.col(full_epochs_col), F.col(cutoff_col)).cast("int"),
        )
        repeated = plan_lookup.attach(self._docs).withColumn(
            epoch_col, F.explode(epochs)
        )
        return repeated.drop(full_epochs_col, cutoff_col, count_col, epoch_col)

    def _copies(self, full_epochs: Column, hash_cutoff: Column) -> Column:
        return full_epochs + F.when(self._draw <= hash_cutoff, 1).otherwise(0)

    def _with_last_draws(self, sources: DataFrame) -> DataFrame:
        """Add ``whole_epochs`` and ``last_draw``, the fractional epoch's inclusive hash cutoff."""
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        sources = with_running_total(sources, "source_no", "source_size")
        sources = sources.withColumn("whole_epochs", full_epochs).selectExpr(
            "* EXCEPT (weight_before, weight_total)",
            "weight_before AS words_before",
            "target - whole_epochs * source_size AS remainder",
        )
        # Range-partition one global ordering of all sources, so a large source does not cause skew.
        sizes_by_sort_key = (
            Lookup(sources, ["source"], "documents")
            .attach(self._sized)
            .withColumn("place", F.struct("source_no", self._draw.alias("draw")))
            .groupBy("place", "words_before", "remainder")
            .agg(F.sum("size").alias("size"))
        )
        hash_cutoffs = (
            with_running_total(sizes_by_sort_key, "place", "size")
            .filter("weight_before - words_before + size / 2 < remainder")
            .groupBy("place.source_no")
            .agg(F.max("place.draw").alias("last_draw"))
        )
        return sources.join(hash_cutoffs, "source_no", "left")


def _assign_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Index the sources from 0 in code point order, nulls last, and add each one's ``weight``."""
    with_sort_key = source_sizes.selectExpr(
        "*", "struct(source IS NULL AS last, source) AS rank", "1L AS one"
    )
    indexed = with_running_total(with_sort_key, "rank", "one").withColumn(
        "source_no", F.col("weight_before")
    )
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*named_weights]), F.lit([*named_weights.values()])
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(mapped_weight)
    else:
        weight_index = (F.col("source_no") % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
    return indexed.select(
        *source_sizes.columns, "source_no", F.nvl(weight, F.lit(0.0)).alias("weight")
    )


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a common water level, limited to its cap."""
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        capped_total = F.sum(F.when(is_capped, cap).otherwise(0))
        remaining_budget = F.sum("source_size") * budget_share - capped_total
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level
