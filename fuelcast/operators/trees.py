"""Boosted regression trees fitted on all rows of a distributed table.

A category takes part in a split as "has this value or not", which is what its
one-hot indicator says, but a row carries only the value's code.  All trees are
fitted by one barrier stage, whose tasks hold their rows throughout.  For each
level of a tree every task adds up residuals by node and input, and the tasks
agree on the splits that are best by the sums of all.  Rows with the same value
of the column with most values lie in one block, which alone reports that
value's best split; only values with very many rows are spread and added up
like the other columns.

Residuals are summed as whole numbers and rows are drawn by their content, so
the same rows and seed give the same trees on any number of tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.agreement import Agreement
from fuelcast.runtime import new_work_path
from fuelcast.settings import BoostingConfig

# Rows per block; a task holds several if there are more blocks than tasks that can run at once.
ROWS_PER_PARTITION = 80_000
# Numeric inputs are cut where a sample of about this many rows has its quantiles; all rows are then counted.
ROWS_FOR_CUTS = 20_000


@dataclass
class Trees:
    """Trees as arrays of (tree, node); the children of node i are 2i + 1 and 2i + 2.

    ``column`` is -1 at a leaf.  A row goes left if its category equals
    ``split``, or if its number is at most ``split``.
    """

    categories: int
    base: float
    column: np.ndarray
    split: np.ndarray
    value: np.ndarray

    def steps(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """What each tree in turn adds to the forecasts of the rows ``x`` (inputs by rows)."""
        depth = (self.column.shape[1] + 1).bit_length() - 2
        for column, split, value in zip(self.column, self.split, self.value):
            yield value[_descend(x, column, split, self.categories, depth)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sum(self.steps(x), np.full(x.shape[1], self.base))


def _step(x: np.ndarray, node: np.ndarray, column: np.ndarray, split: np.ndarray, categories: int) -> np.ndarray:
    """The child of its node that each row goes to; rows at a leaf stay."""
    by, at = column[node], split[node]
    value = x[by, np.arange(x.shape[1])]
    left = np.where(by < categories, value == at, value <= at)
    return np.where(by < 0, node, 2 * node + 2 - left)


def _descend(x: np.ndarray, column: np.ndarray, split: np.ndarray, categories: int, depth: int) -> np.ndarray:
    """The node that each row reaches after at most ``depth`` splits."""
    node = np.zeros(x.shape[1], np.int64)
    for _ in range(depth):
        node = _step(x, node, column, split, categories)
    return node


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) <= bins:
        return (distinct[:-1] + distinct[1:]) / 2
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, the same for the same ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pack(frames: Iterator[pd.DataFrame], cuts: list[np.ndarray], categories: int, dtype: str,
          base: float) -> Iterator[pd.DataFrame]:
    """One block per task: codes of the inputs, residuals and row numbers drawn from the rows' content."""
    frames = [f for f in frames if len(f)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values("id")
    x = rows.to_numpy("float64", copy=False)
    codes = [x[:, i] for i in range(categories)]
    codes += [np.searchsorted(c, x[:, categories + i]) for i, c in enumerate(cuts)]
    again = rows.groupby("id").cumcount().to_numpy("uint64")  # equal rows are drawn apart
    ids = _mixed(rows["id"].to_numpy("int64").view("uint64") + again * np.uint64(0x9E3779B97F4A7C15))
    yield pd.DataFrame({"number": [TaskContext.get().partitionId()],
                        "block": [pickle.dumps((np.array(codes, dtype), rows["label"].to_numpy() - base, ids))]})


@dataclass(frozen=True)
class _Plan:
    """What every pass needs to know."""

    config: BoostingConfig
    categories: int
    widths: list[int]
    wide: int
    spread: np.ndarray
    scale: float

    def allowed(self, tree: int) -> list[np.ndarray]:
        """The tree's share of the inputs: a flag for each category value, and one for each number."""
        sizes = [w if i < self.categories else 1 for i, w in enumerate(self.widths)]
        order = np.random.default_rng([self.config.seed, tree]).permutation(sum(sizes))
        return np.split(order < np.ceil(self.config.feature_sample * len(order)), np.cumsum(sizes)[:-1])


def _gain(n: np.ndarray, s: np.ndarray, all_n: np.ndarray, all_s: np.ndarray) -> np.ndarray:
    """How much the squared error falls when rows with count ``n`` and sum ``s`` part from the rest."""
    rest = all_n - n
    gain = s * s / np.maximum(n, 1) + (all_s - s) ** 2 / np.maximum(rest, 1) - all_s * all_s / np.maximum(all_n, 1)
    return np.where((n > 0) & (rest > 0), gain, 0.0)


def _drawn(block: tuple, plan: _Plan, tree: int) -> tuple:
    """Codes and scaled residuals of the rows that the tree is fitted on."""
    codes, residuals, ids = block
    draw = _mixed(ids + np.uint64((plan.config.seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 % 2 ** 64))
    used = draw < np.uint64(min(plan.config.row_sample, 1 - 1e-12) * 2 ** 64)
    return codes[:, used], np.rint(residuals[used] * plan.scale)


def _level(rows: tuple, node: np.ndarray, plan: _Plan, tree: int, depth: int, totals: np.ndarray | None) -> tuple:
    """Counts and sums by node of a level, and the best split by a value that only this block has.

    The root's totals are not known yet, so there all such values are returned.
    """
    codes, weight = rows
    node = node - (2 ** depth - 1)
    inside = node >= 0
    if not inside.all():
        codes, weight, node = codes[:, inside], weight[inside], node[inside]
    sums = []
    for code, width in zip(codes, plan.widths):
        at, size = node * width + code, width << depth
        sums.append(np.array([np.bincount(at, minlength=size), np.bincount(at, weight, size)])
                    .reshape(2, 1 << depth, width))
    own = sums[plan.wide]
    sums[plan.wide] = own[:, :, plan.spread]
    own[:, :, plan.spread] = 0
    if totals is None:
        values = np.flatnonzero(own[0, 0])
        return sums, (values, own[:, 0, values])
    gain = _gain(*own, *totals[:, :, None]) * plan.allowed(tree)[plan.wide]
    best = gain.argmax(axis=1)
    nodes = np.arange(1 << depth)
    return sums, (best, gain[nodes, best], own[:, nodes, best])


def _add_up(found: list[tuple]) -> tuple:
    """The levels of several blocks as one: sums of all, and each block's own values."""
    return [sum(parts) for parts in zip(*(sums for sums, _ in found))], [own for _, own in found]


def _best_splits(found: list[tuple], plan: _Plan, tree: int, totals: np.ndarray | None) -> tuple:
    """Per node of a level: gain, column, code, and count and sum of the left side; also the nodes' totals."""
    sums, owns = _add_up(found)
    if totals is None:
        totals = sums[-1].sum(axis=2)
    nodes, allowed = np.arange(totals.shape[1]), plan.allowed(tree)
    options = []
    for i, part in enumerate(sums):
        codes, flags = np.arange(plan.widths[i]), allowed[i]
        if i == plan.wide:
            codes, flags = plan.spread, flags[plan.spread]
        if i >= plan.categories:
            part = part.cumsum(axis=2)
        if len(codes):
            gain = _gain(*part, *totals[:, :, None]) * flags
            best = gain.argmax(axis=1)
            options.append((gain[nodes, best], np.full(len(nodes), i), codes[best], *part[:, nodes, best]))
    for own in chain.from_iterable(owns):
        if len(own) == 2:
            values, part = own
            if not len(values):
                continue
            gain = _gain(*part, *totals) * allowed[plan.wide][values]
            best = gain.argmax()
            options.append([np.array([v]) for v in (gain[best], plan.wide, values[best], *part[:, best])])
        else:
            options.append((own[1], np.full(len(nodes), plan.wide), own[0], *own[2]))
    table = np.array([np.array(o, "float64") for o in options])  # option, field, node
    # Of equal gains the first column and value win, whichever task reported them.
    first = [np.lexsort((table[:, 2, i], table[:, 1, i], -table[:, 0, i]))[0] for i in nodes]
    return table[first, :, nodes].T, totals


def _grow(blocks: list[tuple], plan: _Plan, tree: int, agreement: Agreement) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on the present residuals of all tasks: column, code and value of its nodes."""
    depth_limit, rate = plan.config.max_depth, plan.config.learning_rate
    size = 2 ** (depth_limit + 1) - 1
    column, split, value = np.full(size, -1), np.zeros(size), np.zeros(size)
    totals = None
    drawn = [_drawn(block, plan, tree) for block in blocks]
    places = [np.zeros(len(weight), np.int64) for _, weight in drawn]
    for depth in range(depth_limit):
        if depth:
            places = [_step(codes, place, column, split, plan.categories) for (codes, _), place in zip(drawn, places)]
        found = _add_up([_level(rows, place, plan, tree, depth, totals) for rows, place in zip(drawn, places)])
        (gain, by, code, n, s), totals = agreement.reach(
            found, partial(_best_splits, plan=plan, tree=tree, totals=totals))
        nodes = np.arange(1 << depth) + (1 << depth) - 1
        if depth == 0:
            value[0] = rate * totals[1, 0] / max(totals[0, 0], 1) / plan.scale
        grows = gain > 1e-9 * totals[1] ** 2 / np.maximum(totals[0], 1)
        column[nodes[grows]], split[nodes[grows]] = by[grows], code[grows]
        left = np.where(grows, [n, s], 0)
        totals = np.stack([left, np.where(grows, totals - left, 0)], axis=2).reshape(2, -1)
        children = np.arange(2 << depth) + (2 << depth) - 1
        value[children] = rate * totals[1] / np.maximum(totals[0], 1) / plan.scale
        if not grows.any():
            break
    return column, split, value


def _boost(packed: Iterator[tuple[int, bytes]], plan: _Plan, mean: float, folder: str) -> Iterator[tuple]:
    """All trees, each fitted on what the ones before leave; the first task returns them."""
    agreement = Agreement(folder)
    blocks = [pickle.loads(block) for _, block in packed]
    blocks = [(codes, residuals - mean, ids) for codes, residuals, ids in blocks]
    for tree in range(plan.config.n_trees):
        column, split, value = _grow(blocks, plan, tree, agreement)
        for codes, residuals, _ in blocks:
            residuals -= value[_descend(codes, column, split, plan.categories, plan.config.max_depth)]
        if agreement.task == 0:
            yield column, split, value


def _tasks_at_once(sc: SparkContext) -> int:
    """How many tasks the session can run at the same time, as a barrier stage needs."""
    jsc = sc._jsc.sc()
    return jsc.maxNumConcurrentTasks(jsc.resourceProfileManager().defaultResourceProfile())


def fit_trees(rows: DataFrame, categories: list[str], numbers: list[str], sizes: list[int], label: str,
              config: BoostingConfig = BoostingConfig()) -> Trees:
    """Fit boosted trees on ``rows``.

    ``categories`` hold codes from 0 to their number of values in ``sizes``,
    and neither they nor ``numbers`` hold nulls.
    """
    spark, inputs = rows.sparkSession, [*categories, *numbers]
    rows = rows.select(*[F.col(c).cast("double") for c in inputs], F.col(label).cast("double").alias("label"))
    rows = rows.withColumn("id", F.xxhash64(*rows.columns)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = None
    try:
        n, low, high = rows.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
        drawn = rows.where(F.pmod("id", F.lit(max(1, n // ROWS_FOR_CUTS))) == 0).select(*numbers).toPandas()
        if drawn.empty:
            drawn = rows.select(*numbers).limit(1).toPandas()
        cuts = [_cuts(drawn[c].to_numpy(), config.max_bins) for c in numbers]
        wide = int(np.argmax(sizes))
        often = rows.groupBy(categories[wide]).count().where(F.col("count") > ROWS_PER_PARTITION // 4).collect()
        spread = sorted(int(r[0]) for r in often)
        widths = [*sizes, *[len(c) + 1 for c in cuts]]
        base = (low + high) / 2
        # Sums of whole numbers below 2**53 are exact.
        scale = 2.0 ** np.floor(50 - np.log2(max(high - low, 1e-9) * n))
        plan = _Plan(config, len(categories), widths, wide, np.array(spread, "int64"), scale)
        apart = F.when(F.col(categories[wide]).isin(spread), F.col("id")) if spread else F.lit(None)
        parts = -(-n // ROWS_PER_PARTITION)
        blocks = (rows.repartition(parts, categories[wide], apart)
                  .mapInPandas(partial(_pack, cuts=cuts, categories=len(categories), base=base,
                                       dtype=np.min_scalar_type(-max(widths)).name), "number int, block binary")
                  .rdd.map(tuple).partitionBy(min(parts, _tasks_at_once(spark.sparkContext)), int)
                  .persist(StorageLevel.MEMORY_AND_DISK))
        mean = blocks.map(lambda b: int(np.rint(pickle.loads(b[1])[1] * scale).sum())).sum() / scale / n
        base += mean
        rows.unpersist()
        fitted = blocks.barrier().mapPartitions(
            partial(_boost, plan=plan, mean=mean, folder=new_work_path(spark, "agreements"))).collect()
    finally:
        rows.unpersist()
        if blocks is not None:
            blocks.unpersist()
    column, code, value = (np.array(x) for x in zip(*fitted))
    split = code.copy()
    for i, c in enumerate(cuts):
        at = column == len(categories) + i
        split[at] = c[code[at].astype(int)]
    return Trees(len(categories), float(base), column, split, value)
