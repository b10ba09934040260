"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997)."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.llm.corpus import deduplicate_documents
from batchspectra.llm.phases import run_phases
from batchspectra.llm.tasks import map_rows, named
from batchspectra.llm.words import Words
from batchspectra.sources.scratch import stage


@dataclass(frozen=True)
class Mixture:
    """Upsample and downsample documents so that each ``source`` reaches its target word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    assigned round-robin to the sources in code point order, nulls last. The word budget is
    ``share`` of the total word count, allocated by weight. Each target is capped at ``max_copies``
    times its source's size, and any excess is redistributed.

    Each source is first repeated in full as many times as fits its target. The remainder is filled
    by a sample with a fixed word count. A document's inclusion probability is proportional to
    ``priority(size)``, which by default slightly favors longer documents. Documents are ranked by
    the ratio of random odds to inclusion odds, and selected as long as that moves the source closer
    to its target, so the error is at most half a document. Random values are derived from a hash of
    the id and ``seed``.

    A null source is treated as a separate source. Texts that are null or have no words have size 0
    and get no copies, and long texts are never truncated. Ties go to the smaller id. Rows with a
    null id are dropped, and duplicate ids keep the row with the greatest text. Empty input returns
    no rows.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    share: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "weights and share cannot be negative, nor max_copies below 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, n_copies`` per document."""

        def build_plan() -> DataFrame:
            word_counts = _stage_word_counts(deduplicate_documents(docs, ["source"]))
            df = self._with_copies(word_counts, stage(self._quotas(word_counts)))
            sampled_words = (F.col("n_copies") * F.col("size")).alias("taken")
            return df.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "source",
                "n_copies",
            )

        return run_phases(docs.sparkSession, build_plan)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the documents with all their columns, each repeated as specified by ``plan``.

        Copy counts are computed from the per-source quotas, which avoids joining the texts by id.
        """
        df = deduplicate_documents(docs, docs.columns)
        quotas = run_phases(
            docs.sparkSession, lambda: self._quotas(_stage_word_counts(df))
        )
        row_struct = F.struct(*map(named, docs.columns)).alias("whole")
        df = df.select("doc_id", "source", "text", row_struct)
        df = self._with_copies(_with_word_count(df, "whole"), quotas)
        return df.selectExpr("inline(array_repeat(whole, int(n_copies)))")

    def _quotas(self, word_counts: DataFrame) -> DataFrame:
        """Return one row per source with its target, number of full copies and cutoff rank."""
        with_priority = word_counts.withColumn("priority", self.priority(F.col("size")))
        targets = stage(
            _compute_source_targets(
                with_priority, self.weights, self.share, self.max_copies
            )
        )
        candidates = stage(
            self._ranked(word_counts, targets).where("size > 0 AND remainder > 0")
        )
        cutoffs = _find_sampling_cutoffs(
            candidates, n_bins=math.isqrt(candidates.count()) + 1
        )
        return targets.join(cutoffs, "source_number", "left")

    def _ranked(self, word_counts: DataFrame, targets: DataFrame) -> DataFrame:
        """Add the source's target and a ``rank`` that increases with the Pareto ranking variable Q.

        Q is the odds of a uniform random value divided by the inclusion odds, and is 0 when the
        inclusion probability is 1. The rank's ``key`` is the probability whose odds are Q times the
        source's average inclusion odds, which makes it roughly uniform over [0, 1].
        """
        targets = targets.withColumnRenamed("source", "name")
        df = word_counts.join(targets, F.col("source").eqNullSafe(F.col("name")))
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id"), 12) + 0.5
        ) / 2**52
        scaled_priority = F.col("remainder") * self.priority(F.col("size"))
        inclusion_prob = F.least(
            F.try_divide(scaled_priority, "priority_mass"), F.lit(1.0)
        )
        pareto_q = F.try_divide(
            uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
        )
        odds = pareto_q * F.expr("try_divide(remainder, source_size - remainder)")
        sort_key = F.coalesce(odds / (1 + odds), F.lit(1.0)).alias("key")
        return df.withColumn("rank", F.struct(sort_key, "doc_id"))

    def _with_copies(self, word_counts: DataFrame, quotas: DataFrame) -> DataFrame:
        n_copies = F.expr("if(size > 0, n_whole + if(rank <= last_drawn, 1, 0), 0)")
        return self._ranked(word_counts, quotas).withColumn("n_copies", n_copies)


def _with_word_count(df: DataFrame, *extra_cols: str) -> DataFrame:
    return map_rows(
        df, ["text"], _count_words, "size long", ["doc_id", "source", *extra_cols]
    )


def _stage_word_counts(df: DataFrame) -> DataFrame:
    return stage(_with_word_count(df))


def _count_words(texts) -> tuple:
    return (Words(texts).counts,)


def _weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit(list(map(float, weights)))[F.col("source_number") % len(weights)]


def _compute_source_targets(
    docs: DataFrame, weights, share: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, split into full copies and a remainder.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, assume
    all earlier ones are capped and divide the remaining budget by the remaining weight. The actual
    rate per unit of weight is the maximum of these candidate rates.
    """
    sources = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.expr("sum(size * priority) AS priority_mass"),
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("source_number", F.row_number().over(name_window) - 1)
    sources = sources.withColumn("weight", _weight(weights))

    cap = F.col("source_size") * max_copies
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_number"
    )
    allocated = F.sum(cap).over(cap_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    remaining_budget = share * F.sum("source_size").over(global_window) - allocated
    sources = sources.withColumn(
        "rate", F.when(F.col("weight") > 0, remaining_budget / remaining_weight)
    )
    rate = F.coalesce(F.max("rate").over(global_window), F.lit(0.0))
    return (
        sources.withColumn(
            "target", F.least(cap.cast("double"), rate * F.col("weight"))
        )
        .withColumn("n_whole", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("remainder", F.expr("target - n_whole * source_size"))
        .drop("weight", "rate")
    )


def _find_sampling_cutoffs(candidates: DataFrame, n_bins: int) -> DataFrame:
    """Return each source's cutoff: the last rank selected when filling its remainder in rank order.

    Cumulative sizes are computed within bins of the rank key and offset by the totals of earlier
    bins, so even the largest source is never sorted in a single task.
    """
    candidates = candidates.withColumn("bin", F.floor(F.col("rank.key") * n_bins))
    bins = candidates.groupBy("source_number", "bin").agg(
        F.sum("size").alias("bin_size")
    )
    running_total = F.sum("bin_size").over(
        Window.partitionBy("source_number").orderBy("bin")
    )
    bins = bins.select(
        "source_number", "bin", (running_total - F.col("bin_size")).alias("before")
    )

    bin_window = Window.partitionBy("source_number", "bin").orderBy("rank")
    midpoint = F.col("before") + F.sum("size").over(bin_window) - F.col("size") / 2
    with_midpoint = candidates.join(bins, ["source_number", "bin"]).withColumn(
        "midpoint", midpoint
    )
    sampled = with_midpoint.where("midpoint < remainder")
    return sampled.groupBy("source_number").agg(F.max("rank").alias("last_drawn"))
