"""Sample a corpus so that its tokens follow target shares along several margins at once, in built-in functions alone.

Tokens are summed per cell, a combination of the margins' values. Iterative proportional fitting (Deming and
Stephan, 1940) then scales the cells to one margin after another until all agree. A cell's fitted weight over its
tokens is how often each of its documents is taken on average, which up to 1 is its probability.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.quoting import quoted
from loanlens.llm.salting import salted_left_join
from loanlens.runtime import checkpoint

logger = logging.getLogger(__name__)

# So many cells fit in one task, and at two numbers each in a broadcast.
_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_JOB = 4
_DRAW_BITS = 53


@dataclass(frozen=True)
class Margin:
    """The target shares of one column's values.

    Values named in ``shares`` get those. The others, null included, divide the rest in proportion to their tokens
    raised to ``exponent``: 1 keeps their natural proportions and 0 makes them equal. The shares of the values that
    have tokens are then scaled to a sum of 1.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(share < 0 for share in self.shares.values()):
            raise ValueError(f"The shares of {self.column} must not be negative")


@dataclass(frozen=True)
class Mixture:
    """The margins to meet, with a sample that holds ``token_share`` of all tokens.

    No document is taken more than ``max_copies`` times. The other cells make up for one that would need more; a
    value whose cells all run out stays below its target. Fitting ends when a sweep over the margins moves less than
    ``tolerance`` of the sample's weight, or after ``max_sweeps``. Where margins conflict, the last one holds.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 100
    seed: int = 0
    max_copies: int = 1

    def __post_init__(self) -> None:
        if not self.margins or not 0 < self.token_share <= self.max_copies:
            raise ValueError(
                "A mixture needs a margin, and a token share above 0 and up to max_copies"
            )


def sample_mixture(
    documents: DataFrame, mixture: Mixture, cells_per_task: int = _CELLS_PER_TASK
) -> DataFrame:
    """Add or replace each row's ``probability``, whether it is ``sampled``, and in how many ``copies``.

    ``documents`` has ``doc_id``, ``n_tokens`` and the margins' columns, and is read twice; all columns stay. The
    draw is a hash of the seed and the id, so it is the same on every run and for repeated rows or null ids. Null or
    negative token counts are 0, and a cell without tokens has probability 0. No documents give no rows.
    """
    values = [F.col(quoted(margin.column)).cast("string") for margin in mixture.margins]
    cell = F.xxhash64(F.to_json(F.array(*values))).alias("cell")
    grouped = documents.groupBy(
        cell, *(value.alias(f"value_{axis}") for axis, value in enumerate(values))
    )
    cells = checkpoint(
        grouped.agg(F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")).where(
            "tokens > 0"
        )
    )
    n_cells, tokens = cells.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()
    fitted = _rake(
        cells, mixture, tokens * mixture.token_share, n_cells // cells_per_task + 1
    )

    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    rows = documents.select(F.struct("*").alias("row"), cell, draw.alias("draw"))
    if n_cells < cells_per_task:
        joined = rows.join(F.broadcast(fitted), "cell", "left")
    else:
        joined = salted_left_join(rows, fitted, ["cell"], "draw")
    rate = F.coalesce("rate", F.lit(0.0))
    copies = F.ceil(rate - F.col("draw")).cast("int")
    decided = (
        F.col("row")
        .withField("probability", F.least(rate, F.lit(1.0)))
        .withField("sampled", copies > 0)
    )
    return joined.select(decided.withField("copies", copies).alias("row")).select(
        "row.*"
    )


def explode_sampled_rows(mixed: DataFrame) -> DataFrame:
    """The sample that ``mix`` decided on: each row once for each of its ``copies``, numbered from 1 in ``copy``."""
    return mixed.where("sampled").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _rake(cells: DataFrame, mixture: Mixture, budget: float, n_tasks: int) -> DataFrame:
    """The ``rate`` at which the documents of each ``cell`` are taken, for a sample of ``budget`` tokens."""
    rate = F.least("rate", F.lit(float(mixture.max_copies)))
    weight = F.col("tokens") * rate
    cells = cells.coalesce(n_tasks)
    state = cells.withColumn("rate", F.lit(float(mixture.token_share)))
    for axis, margin in enumerate(mixture.margins):
        state = state.withColumn(
            f"target_{axis}", _target_share(cells, f"value_{axis}", margin) * budget
        )
    for sweep in range(1, mixture.max_sweeps + 1):
        state = state.withColumn("weight_before", weight)
        for axis in range(len(mixture.margins)):
            factor = F.try_divide(
                f"target_{axis}",
                F.sum(weight).over(Window.partitionBy(f"value_{axis}")),
            )
            state = state.withColumn("rate", rate * F.coalesce(factor, F.lit(0.0)))
        if sweep % _SWEEPS_PER_JOB == 0 or sweep == mixture.max_sweeps:
            state = checkpoint(state).coalesce(n_tasks)
            moved = (
                state.agg(F.sum(F.abs(weight - F.col("weight_before")))).first()[0] or 0
            )
            if moved <= mixture.tolerance * budget:
                break
    else:
        logger.warning(
            "The mixture had not settled after %d sweeps", mixture.max_sweeps
        )
    return state.select("cell", rate.alias("rate"))


def _target_share(cells: DataFrame, column: str, margin: Margin) -> Column:
    """For each cell, the share of the sample that its value in ``column`` should have."""
    listed = F.lit(None).cast("double")
    if margin.shares:
        shares = F.map_from_arrays(
            F.lit(list(margin.shares)),
            F.lit([float(x) for x in margin.shares.values()]),
        )
        listed = F.try_element_at(shares, column)
    by_value = cells.groupBy(column).agg(
        (F.sum("tokens") ** margin.exponent).alias("claim")
    )
    sums = by_value.agg(
        F.sum(listed), F.sum(F.when(listed.isNull(), F.col("claim")))
    ).first()
    promised, claimed = (total or 0.0 for total in sums)
    rest = max(1.0 - sum(margin.shares.values()), 0.0) if claimed else 0.0
    claim = F.sum("tokens").over(Window.partitionBy(column)) ** margin.exponent
    return F.try_divide(
        F.coalesce(listed, F.try_divide(claim * rest, F.lit(claimed))),
        F.lit(promised + rest),
    )
