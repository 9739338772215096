"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks."""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from tillscope.llm.texts import unique_column_name
from tillscope.operators.ordered import SortedBlocks, running_sum
from tillscope.support.frames import collect_bounded, create_small_dataframe
from tillscope.support.workspace import Scratch

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_MAX_SOURCES = 100_000
_MIN_BLOCKS_PER_TARGET = 256


def allocate_capped_budget(
    weights: Sequence[float], caps: Sequence[float], budget: float
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a cap proportionally."""
    weights, remaining_budget = [Fraction(weight) for weight in weights], Fraction(
        budget
    )
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: Fraction(caps[index]) / weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), remaining_budget * weights[index] / remaining_weight
        )
        remaining_budget -= targets[index]
        remaining_weight -= weights[index]
    return targets


def apportion_sainte_lague(
    votes: Sequence[Fraction], total_seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate `total_seats` seats, each to the highest quotient `votes / (2 * seats + 1)`.

    Ties go to the lowest index. Parties with no votes or at their limit get no further seats.
    """
    eligible_parties = [party for party, count in enumerate(votes) if count]
    seats = [0] * len(votes)
    if not eligible_parties:
        return seats
    # Rounding at this rate assigns the highest quotients in bulk without over-allocating.
    seats_per_vote = max(
        Fraction(0), total_seats - Fraction(len(eligible_parties), 2)
    ) / sum(votes)
    for party in eligible_parties:
        seats[party] = min(
            limits[party], math.floor(votes[party] * seats_per_vote + Fraction(1, 2))
        )

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, eligible_parties))
    remaining_seats = total_seats - sum(seats)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        if seats[party] < limits[party]:
            seats[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return seats


class SourceMix:
    """A mix of `docs` (`doc_id`, `text`, `source`) with sources weighted by word count.

    The mix has `share` times the input word count, with at most `max_passes` passes over any
    source. Fixed-size blocks are allocated to sources by highest quotient and fill the shards in
    that order, so every shard and every prefix of shards has the target proportions.
    `quotas[shard][source]` holds the block counts. Each source's blocks are cut from its documents,
    concatenated in an order determined by `seed` and repeated as needed. Apart from splits at
    shard boundaries, only the last document of each source is truncated.

    The block size is `block_words`, reduced if needed to stay within 0.4% of the smallest target.
    `weights` maps sources to weights, or is a callable that builds that mapping from the sorted
    sources. Sources without a weight are excluded. Null is a valid source and sorts last. Null or
    empty texts have no words and are never sampled. All rows count, including duplicates and rows
    with a null `doc_id`. Empty input yields an empty mix; more than 100,000 sources raise an error.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_passes: int = 3,
        shards: int = 16,
        block_words: int = 1024,
        seed: int = 0,
    ):
        self._docs = docs
        self._draw = xxhash64(lit(seed), "doc_id", "text")
        word_count = coalesce(
            regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)
        )
        with Scratch() as scratch:
            doc_sizes = scratch.keep(
                docs.select(
                    "doc_id",
                    col("source").cast("string"),
                    word_count.cast("long").alias("size"),
                    self._draw.alias("draw"),
                    monotonically_increasing_id().alias("row"),
                )
            )
            source_sizes = doc_sizes.groupBy("source").sum("size")
            self.sizes = dict(collect_bounded(source_sizes, _MAX_SOURCES, "sources"))
            self.sources = sorted(
                self.sizes, key=lambda source: (source is None, source)
            )
            weights = weights(self.sources) if callable(weights) else weights
            self._apportion(weights, share, max_passes, shards, block_words)
            # `row` is only a tiebreaker, so that duplicate rows are also distributed across tasks.
            indexed_docs = self._with_plan(doc_sizes).select(
                *doc_sizes.columns, "number"
            )
            sorted_docs = SortedBlocks(
                indexed_docs, ["number"], ["draw", "doc_id", "row"]
            )
        self._line = self._with_plan(
            sorted_docs.scan(reached=running_sum("size")).drop("number")
        )

    def _apportion(
        self,
        weights: Mapping,
        share: float,
        max_passes: int,
        shards: int,
        block_words: int,
    ) -> None:
        weights = [weights.get(source, 0) for source in self.sources]
        if min([*weights, share]) < 0 or min(max_passes, shards, block_words) < 1:
            raise ValueError(
                "weights and share must not be negative, and counts must be positive"
            )
        caps = [max_passes * self.sizes[source] for source in self.sources]
        self.targets = allocate_capped_budget(
            weights, caps, Fraction(share) * sum(self.sizes.values())
        )
        max_block_words = (
            min(filter(None, self.targets), default=0) // _MIN_BLOCKS_PER_TARGET
        )
        self.block_words = max(1, min(block_words, max_block_words))
        total_blocks = round(sum(self.targets) / self.block_words)
        limits = [cap // self.block_words for cap in caps]
        cumulative_blocks = (
            total_blocks * shard // shards for shard in range(shards + 1)
        )
        allocations = np.array(
            [
                apportion_sainte_lague(self.targets, count, limits)
                for count in cumulative_blocks
            ],
            np.int64,
        )
        self.quotas = np.diff(allocations, axis=0)
        self._shard_borders = (allocations.T * self.block_words).tolist()

    def _with_plan(self, df: DataFrame) -> DataFrame:
        """Join each row to its source's allocation plan; `quota` and `borders` are in words."""
        source_plans = zip(self.sources, self.targets, self._shard_borders)
        plan = create_small_dataframe(
            df.sparkSession,
            [
                (
                    source,
                    index,
                    self.sizes[source],
                    float(target),
                    boundaries[-1],
                    boundaries,
                )
                for index, (source, target, boundaries) in enumerate(source_plans)
            ],
            "name string, number int, source_size long, target double, quota long,"
            " borders array<long>",
        )
        return df.join(broadcast(plan), expr("source <=> name")).drop("name")

    def _shares(self) -> DataFrame:
        """Return each row with `passes` (full passes) and `last` (its words in the partial pass)."""
        remaining_words = "try_mod(quota, source_size) - (reached - size)"
        return self._line.withColumns(
            {
                "passes": expr("quota DIV greatest(source_size, 1)"),
                "last": expr(f"least(size, greatest(0, {remaining_words}))"),
            }
        )

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row as `taken`.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.
        """
        sampled_words = "passes * size + last AS taken"
        return self._shares().selectExpr(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def shard_pieces(self) -> DataFrame:
        """Return the spans in each `shard`: `source`, `doc_id`, `first_word` (0-based), `words`."""
        start_offsets = "sequence(reached - size, quota - 1, source_size)"
        overlaps = """transform(slice(borders, 2, size(borders) - 1), (border, shard) -> struct(
            shard,
            greatest(borders[shard], start) - start AS first_word,
            least(border, start + size) - greatest(borders[shard], start) AS words))"""
        return (
            self._line.filter("size > 0 AND reached - size < quota")
            .withColumn("start", explode(expr(start_offsets)))
            .selectExpr(
                "source",
                "doc_id",
                f"inline(filter({overlaps}, part -> part.words > 0))",
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns and one row per sampled document occurrence.

        A truncated document keeps its leading words, and `n_chars` is recomputed if present.
        Duplicate rows are truncated equally. To avoid shuffling the texts, each row is compared
        with the cutoff of its source's last pass.
        """
        cutoff_candidate = when(
            col("last") > 0, struct("draw", floor("last").alias("words"))
        )
        cutoffs = (
            self._shares()
            .groupBy("source", "passes", "draw")
            .agg(avg("last").alias("last"))
            .groupBy("source", "passes")
            .agg(F.max(cutoff_candidate).alias("cut"))
        )
        cutoff_col = unique_column_name(self._docs, "mix")
        cutoff, text = col(cutoff_col), col("text")
        prefix_pattern = format_string(
            f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{%d}}+",
            cutoff.cut.words,
        )
        last_pass_text = when(self._draw < cutoff.cut.draw, text).when(
            self._draw == cutoff.cut.draw, regexp_substr(text, prefix_pattern)
        )
        texts = array_append(
            array_repeat(text, cutoff.passes.cast("int")), last_pass_text
        )
        join_condition = col("source").cast("string").eqNullSafe(cutoff.source)
        mixed = (
            self._docs.filter(text.rlike(f"[^{_WHITESPACE_CHARS}]"))
            .join(
                broadcast(cutoffs.select(struct("*").alias(cutoff_col))), join_condition
            )
            .withColumn("text", explode(array_compact(texts)))
            .drop(cutoff_col)
        )
        if "n_chars" not in mixed.columns:
            return mixed
        return mixed.withColumn("n_chars", length(text).cast("long"))
