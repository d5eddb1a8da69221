"""Mix sources to target weights with pivotal sampling, using only DataFrame functions.

To upsample a source to 1.4 times its word count, each document gets one copy plus a second with
probability 0.4. Independent sampling would miss the target by a random amount. Pivotal sampling
(Deville and Tillé, Biometrika 1998) instead pairs documents and transfers expected words between
them, randomly and without bias, until one is selected or rejected. The other carries the remainder
forward. Pairs are reduced in small blocks, followed by a tree reduction over the undecided
documents, so no task processes an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.shards import checkpoint_and_release, unique_column_name
from seatcast.llm.words import text_or_empty, word_count
from seatcast.operators.frames import require_columns, union_all
from seatcast.operators.joins import broadcast_if_small
from seatcast.operators.ranking import with_running_totals

FAN_IN = 64
MAX_EPOCHS = 3.0

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weighting:
    """Assign weights by source name. A None key matches rows with a null source."""
    weight = F.lit(float(otherwise))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumn("place", F.lit(1))
        ranked = with_running_totals(
            counted, [], [F.asc_nulls_last("source")], ["place"]
        )
        cycle_index = ((F.col("place_running") - 1) % len(cycle)).cast("int")
        weight = F.lit([float(value) for value in cycle])[cycle_index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``share`` times the total word count is split across sources by weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. A source
    deviates from its ``target`` by at most half its longest document. The result depends only on
    the input rows and the seed.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``draw``, the sampling hash that identifies the row. Null is treated
    as its own source. Documents with no words and sources without a positive weight get no copies.
    Rows with the same id, source and text are sampled together as one longer document.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    require_columns(documents, ["doc_id", "source", "text"], "documents")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = checkpoint_and_release(
        documents.select("doc_id", "source", size, _sampling_hash(seed).alias("draw"))
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = checkpoint_and_release(
        _with_targets(weighting(totals), share, max_epochs)
    )

    lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    doc_epochs = doc_sizes.join(lookup, F.col("source").eqNullSafe(F.col("name")))
    most_rows = sources.agg(F.max("rows")).first()[0] or 0
    extras = _pivotal_sample(doc_epochs, most_rows).withColumn("extra", F.lit(1))
    copies = F.when(
        F.col("size") > 0, F.floor("epochs") + F.coalesce("extra", F.lit(0))
    )
    plan = doc_epochs.join(extras, "draw", "left").withColumn(
        "copies", copies.otherwise(0)
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "draw"
    )


def mix(
    documents: DataFrame, weighting: Weighting, *, seed: int = 0, **limits: float
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving all columns unchanged."""
    draw_col = unique_column_name(documents, "draw")
    copies_col = unique_column_name(documents, "copies")
    plan = plan_mix(documents, weighting, seed=seed, **limits)
    selected = checkpoint_and_release(
        plan.filter("copies > 0")
        .select("draw", "copies")
        .distinct()
        .toDF(draw_col, copies_col)
    )
    joined = documents.withColumn(draw_col, _sampling_hash(seed)).join(
        selected, draw_col
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(draw_col, copies_col)


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), "doc_id", "source", F.isnull("source"), text_or_empty()
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count and ``epochs``, the ratio of target to size.

    This is a water-filling allocation: sources reach their caps in order of cap / weight. Assuming
    that all sources before a given one are capped yields a candidate level, in words per unit of
    weight, for the rest. The true level is the largest candidate.
    """
    weight = F.col("weight")
    cap = F.col("cap")
    size = F.col("source_size")
    capped = sources.withColumns(
        {"weight": F.greatest(weight, F.lit(0.0)), "cap": size * float(max_epochs)}
    )
    cap_ratio_desc = [F.try_divide(cap, weight).desc_nulls_first(), "source"]
    cumulative = with_running_totals(
        capped, [], cap_ratio_desc, ["source_size", "weight"]
    )
    total = F.col("source_size_total")
    remaining = total * float(share) - (total - F.col("source_size_running")) * float(
        max_epochs
    )
    level = (
        cumulative.agg(F.max(F.try_divide(remaining, "weight_running"))).first()[0]
        or 0.0
    )
    target = F.least(cap, weight * level)
    epochs = F.when(target == cap, float(max_epochs)).otherwise(target / size)
    return cumulative.select(
        "source", size, "rows", target.alias("target"), epochs.alias("epochs")
    )


def _pivotal_sample(doc_epochs: DataFrame, most_rows: int) -> DataFrame:
    """Return the ``draw`` keys selected for one extra copy beyond ``floor(epochs)``."""
    fraction = F.col("epochs") - F.floor("epochs")
    candidates = doc_epochs.filter((F.col("size") > 0) & (fraction > 0))
    units = candidates.groupBy("source", "rows", "epochs", "draw").agg(
        F.sum("size").alias("size")
    )
    level = units.select(
        "source",
        F.pmod("draw", F.ceil(F.col("rows") / FAN_IN)).alias("block"),
        F.struct("draw", "size", (F.col("size") * fraction).alias("mass")).alias(
            "survivor"
        ),
    )
    selected = []
    n_blocks = math.ceil(most_rows / FAN_IN)
    while n_blocks > 1:
        reduced = checkpoint_and_release(_reduce_blocks(level))
        selected.append(reduced.select(F.explode("winners").alias("draw")))
        level = reduced.withColumn("block", F.floor(F.col("block") / FAN_IN))
        n_blocks = math.ceil(n_blocks / FAN_IN)

    # Each source's last undecided document cannot be paired, so round it to the nearest whole copy.
    last = F.col("survivor")
    rounded_up = F.when(
        2 * last.mass >= last.size, F.array_append("winners", last.draw)
    )
    root_draws = _reduce_blocks(level).select(
        F.explode(rounded_up.otherwise(F.col("winners")))
    )
    return union_all([*selected, root_draws.toDF("draw")])


def _reduce_blocks(level: DataFrame) -> DataFrame:
    """Reduce each block to one undecided document (``survivor``) and its selected ``winners``."""
    members = F.col("members")
    blocks = level.groupBy("source", "block").agg(
        F.sort_array(F.collect_list("survivor")).alias("members")
    )
    initial = F.struct(
        members[0].alias("survivor"), F.array().cast("array<long>").alias("winners")
    )
    result = F.aggregate(F.slice(members, 2, F.size(members)), initial, _pivotal_step)
    return blocks.select("source", "block", F.inline(F.array(result)))


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Randomly assign two documents' combined mass to one of them, capped at its size.

    If the recipient reaches its cap, it is selected and the donor keeps the remainder. Otherwise
    the donor is rejected. The probabilities preserve each document's expected mass.
    """
    current = state.survivor
    mass = current.mass + rival.mass
    max_mass = F.least(current.size, mass)
    min_mass = mass - F.least(rival.size, mass)
    uniform = F.shiftrightunsigned(F.xxhash64(current.draw, rival.draw), 11) / 2.0**53
    current_receives = uniform * (max_mass - min_mass) < current.mass - min_mass
    recipient = F.when(current_receives, current).otherwise(rival)
    donor = F.when(current_receives, rival).otherwise(current)
    selected_state = F.struct(
        donor.withField("mass", mass - recipient.size).alias("survivor"),
        F.array_append(state.winners, recipient.draw).alias("winners"),
    )
    rejected_state = state.withField("survivor", recipient.withField("mass", mass))
    return F.when(mass >= recipient.size, selected_state).otherwise(rejected_state)
