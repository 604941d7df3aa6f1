"""History load jobs: stage loads merged into date-partitioned history tables.

Each job writes under a folder it is given; the registered forms take a fresh folder in the
session's checkpoint area and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ludoframe import catalog
from ludoframe.operators.versions import FROM, TO
from ludoframe.plans import history as H
from ludoframe.plans.audits import require_declared
from ludoframe.preset import LINK_KINDS
from ludoframe.schemas import BRIDGE_HISTORY, ITEM_SNAPSHOT, ITEM_STAGE, POLL_RECOMMENDATIONS, POLL_STAGE, POLL_VOTES
from ludoframe.session import scratch_path
from ludoframe.storage.tables import HistoryTable
from ludoframe.storage.versions import VersionTable

LOAD = H.LOAD


def item_history_table(spark: SparkSession, path: str, hook: Callable[[str], None] | None = None) -> HistoryTable:
    return HistoryTable(spark, path, H.ITEM_KEY, ("date", LOAD), LOAD, ITEM_SNAPSHOT.names, hook=hook)


def item_version_table(spark: SparkSession, path: str) -> VersionTable:
    columns = [*H.ITEM_KEY, FROM, TO, *(c for c in ITEM_SNAPSHOT.names if c not in H.ITEM_KEY)]
    return VersionTable(spark, path, H.ITEM_KEY, ("date", LOAD), LOAD, columns)


def bridge_history_table(spark: SparkSession, path: str) -> HistoryTable:
    """The six bridge histories: one folder per kind under ``path``, each partitioned by date."""
    return HistoryTable(spark, path, H.BRIDGE_KEY, ("kind", "date", LOAD), LOAD, BRIDGE_HISTORY.names, ("kind", "date"))


def poll_vote_history_table(spark: SparkSession, path: str) -> HistoryTable:
    return HistoryTable(spark, path, H.POLL_VOTE_KEY, ("date", LOAD), LOAD, POLL_VOTES.names)


def recommendation_history_table(spark: SparkSession, path: str) -> HistoryTable:
    return HistoryTable(spark, path, H.RECOMMENDATION_KEY, ("date", LOAD), LOAD, POLL_RECOMMENDATIONS.names)


def load_item_history(spark: SparkSession, item_stage: DataFrame, path: str, **opts) -> HistoryTable:
    """Merge every item stage load not yet applied into the item history at ``path``.

    This and the other loads raise ``SchemaDrift`` before anything is read when the stage's columns are not the declared ones.
    """
    require_declared(item_stage, ITEM_STAGE)
    hook = opts.pop("hook", None)
    table = item_history_table(spark, path, hook)
    table.load(H.item_loads(item_stage), drop=[LOAD], **opts)
    return table


def load_item_versions(spark: SparkSession, item_stage: DataFrame, path: str) -> VersionTable:
    """Extend the versions of the item history at ``path`` by every load not yet recorded.

    ``ludoframe.operators.versions.as_recorded`` reads the history as it stood at an instant.
    """
    require_declared(item_stage, ITEM_STAGE)
    table = item_version_table(spark, path)
    table.load(H.item_loads(item_stage), drop=[LOAD])
    return table


def load_bridge_histories(spark: SparkSession, item_stage: DataFrame, path: str, kinds: Sequence[str] = LINK_KINDS) -> HistoryTable:
    """Merge every load's bridges into a history per kind under ``path``, in one pass over the stage."""
    require_declared(item_stage, ITEM_STAGE)
    table = bridge_history_table(spark, path)
    table.load(H.bridge_loads(item_stage, kinds), drop=[LOAD], unique=True)
    return table


def load_poll_vote_history(spark: SparkSession, poll_stage: DataFrame, path: str) -> HistoryTable:
    require_declared(poll_stage, POLL_STAGE)
    table = poll_vote_history_table(spark, path)
    table.load(H.poll_vote_loads(poll_stage), drop=[LOAD], unique=True)
    return table


def load_recommendation_history(spark: SparkSession, poll_stage: DataFrame, path: str) -> HistoryTable:
    require_declared(poll_stage, POLL_STAGE)
    table = recommendation_history_table(spark, path)
    table.load(H.recommendation_loads(poll_stage), drop=[LOAD])
    return table


# ---- registered jobs --------------------------------------------------------------------------


def upsert_item_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every item stage load, in load order, into a date-partitioned item history."""
    table = load_item_history(spark, catalog.item_stage(spark, root), scratch_path(spark, "item-history"))
    return table.read()


def item_history_as_recorded(spark: SparkSession, root: str) -> DataFrame:
    """Every state the item history ever had, so that a report can be repeated as it stood before a rerun."""
    return load_item_versions(spark, catalog.item_stage(spark, root), scratch_path(spark, "item-versions")).read()


def upsert_bridge_histories(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load's six bridges into their histories; returned as one frame with a kind column."""
    return load_bridge_histories(spark, catalog.item_stage(spark, root), scratch_path(spark, "bridge-history")).read()


def upsert_poll_vote_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load's scored poll votes into the poll vote history."""
    return load_poll_vote_history(spark, catalog.poll_stage(spark, root), scratch_path(spark, "poll-history")).read()


def upsert_recommendation_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load's winning options; keyed by all columns, so changed winners accumulate."""
    return load_recommendation_history(spark, catalog.poll_stage(spark, root), scratch_path(spark, "rec-history")).read()


class Interrupted(RuntimeError):
    """A planned stop used to exercise restarts."""


def resume_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the item history load by load, stop part way and mid-publish, then restart to the end.

    The first run applies half of the loads and stops; the second is cut inside its next merge
    after the staging copy is complete; the last run recovers that merge and finishes. The
    result equals an uninterrupted load.
    """
    stage = catalog.item_stage(spark, root)
    path = scratch_path(spark, "item-history-resume")
    loads = stage.select("date", LOAD).distinct().count()

    load_item_history(spark, stage, path, one_at_a_time=True, stop_after=loads // 2)

    def cut(step: str) -> None:
        if step == "before_publish":
            raise Interrupted(step)

    try:
        load_item_history(spark, stage, path, one_at_a_time=True, hook=cut)
    except Interrupted:
        pass
    return load_item_history(spark, stage, path, one_at_a_time=True).read()
