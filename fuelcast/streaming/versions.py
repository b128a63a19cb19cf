"""Which version of each report counts, kept beside the table of a stream.

Curation keeps the latest version of a report, so a new row can replace one
that aggregates hold already.  A change log has the winning version of every
report id; a micro-batch looks up the ids of its own rows and passes on what
changed: rows that won, rows that had won before and lost now, and rows that
never won.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.strings import strip_spaces
from fuelcast.operators.curation import CURATED_COLUMNS, is_complete, normalized_columns, version_order
from fuelcast.runtime import broadcast_if_small
from fuelcast.sources.changelog import ChangeLog
from fuelcast.sources.raw import RAW_COLUMNS

NEW_WINNER, FORMER_WINNER, LOSER = "new winner", "former winner", "loser"
OUTCOME = "outcome"
NORMALIZED_COLUMNS = [c for c in CURATED_COLUMNS if c != "ingested_at"]
# Ids of repeated reports that are sent to every task rather than all winners shuffled.
BROADCAST_MAX_IDS = 2_000_000


def _last_winners(winners: DataFrame) -> DataFrame:
    w = Window.partitionBy("event_id").orderBy(F.col("batch").desc())
    return winners.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def winner_log(spark: SparkSession, root: str) -> ChangeLog:
    """The raw row that counts of every report, and the micro-batch that brought it."""
    return ChangeLog(spark, root, _last_winners)


def winners_of(outcomes: DataFrame, batch: int) -> DataFrame:
    """What a micro-batch adds to the log of winners."""
    return outcomes.where(F.col(OUTCOME) == NEW_WINNER).select("event_id", "raw", F.lit(batch).cast("bigint").alias("batch"))


def _complete(raw: DataFrame, former: bool) -> DataFrame:
    return raw.select(*normalized_columns(raw), F.struct(*RAW_COLUMNS).alias("raw"), F.lit(former).alias("former")).filter(is_complete())


def version_outcomes(raw: DataFrame, winners: ChangeLog) -> DataFrame:
    """How each complete row of a micro-batch changes which version of its report counts.

    Returns the normalised columns, a struct ``raw`` of the raw columns and
    ``outcome``.  Incomplete rows are left out.  Of identical rows one wins and
    the others lose.
    """
    versions = _complete(raw, False)
    if not winners.is_empty():
        # Few reports come again, so their ids are found first and the other winners stay where they are.
        ids = raw.select(F.xxhash64(strip_spaces("event_id")).alias("id"))
        stored = winners.runs().select(F.xxhash64("event_id").alias("id"))
        again = broadcast_if_small(stored.join(ids, "id", "left_semi").distinct(), BROADCAST_MAX_IDS)
        former = winners.read(lambda rows: rows.join(again, F.xxhash64("event_id") == again["id"], "left_semi"))
        versions = versions.unionByName(_complete(former.select("raw.*").checkpoint(), True))
    order = [*version_order(), *[F.col("raw")[c].asc_nulls_last() for c in RAW_COLUMNS], F.col("former").desc()]
    wins = F.row_number().over(Window.partitionBy("event_id").orderBy(*order)) == 1
    outcome = (F.when(F.col("wins") & ~F.col("former"), NEW_WINNER).when(~F.col("wins") & F.col("former"), FORMER_WINNER)
               .when(~F.col("wins"), LOSER))
    # A stored winner without a rival in the batch can only share the hash of an id; like any that stays, it has no outcome.
    return (versions.withColumn("wins", wins).withColumn(OUTCOME, outcome).where(F.col(OUTCOME).isNotNull())
            .select(*NORMALIZED_COLUMNS, "raw", OUTCOME))
