"""Change log monitoring: daily counts, threshold alerts, burst detection and owner notices."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.days import DAY_MS, check_day
from stakelens.functions.dates import date_of_millis, format_day
from stakelens.operators.changes import EDGE_KEYS, parse_valid_changes
from stakelens.operators.edges import deduplicate_edges, decode
from stakelens.operators.graph import Graph
from stakelens.operators.owners import find_large_stakes
from stakelens.operators.signals import detect_bursts, detect_threshold_crossings
from stakelens.operators.skew import grid_join
from stakelens.sources.register import FolderRegister
from stakelens.sources.scratch import Stored, materialize, scratch_scope
from stakelens.streaming.base import ChangeLogJob, deduplicate_changes
from stakelens.streaming.tables import INITIAL_BATCH


class DailyChangeCounts(ChangeLogJob):
    """Counts deduplicated changes, deletes and late arrivals by event date and holder kind."""

    _KEY = ("event_dt", "holder_kind")
    _COUNTS = ("n_changes", "n_deletes", "n_late")

    def __init__(self, register: FolderRegister, folder: str):
        super().__init__(register, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"event_dt string, holder_kind string, {counts_schema}"
        self.table = self._table("counts", schema, *self._KEY)

    def select(self, change_log_df: DataFrame) -> DataFrame:
        event_date = date_of_millis(F.col("event_ms"))
        next_midnight_ms = (F.unix_date(event_date) + 1).cast("long") * DAY_MS
        changes_df = change_log_df.where(event_date.isNotNull()).select(
            "change_id",
            format_day(event_date).alias("event_dt"),
            F.coalesce("holder_kind", F.lit("unknown")).alias("holder_kind"),
            "is_delete",
            (F.col("logged_ms") >= next_midnight_ms).alias("is_late"),
        )
        return deduplicate_changes(changes_df)

    def apply(self, batch: Stored, batch_id: int) -> None:
        increments_df = batch.rows.selectExpr(
            *self._KEY,
            "1 AS n_changes",
            "int(is_delete) AS n_deletes",
            "int(is_late) AS n_late",
        )
        previous_df = self.table.read(before=batch_id)
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
        counts_df = (
            previous_df.unionByName(increments_df).groupBy(*self._KEY).agg(*sum_exprs)
        )
        self.table.write(batch_id, counts_df, replacing=previous_df)


class _HistoryJob(ChangeLogJob):
    """A job whose results depend on event order and can be invalidated by late-arriving changes.

    All changes are stored in :attr:`history`. Each micro-batch recomputes the results for the
    affected keys, reading only the history buckets that contain them.
    """

    # The key column by which results are recomputed; ``pair`` is a hash of ``srcid`` and ``dstid``.
    scope: str

    def __init__(self, register: FolderRegister, folder: str):
        super().__init__(register, folder)
        schema = "change_id bigint, srcid bigint, dstid bigint, ratio double, event_ms bigint"
        self.history = self._table(
            "history", f"{schema}, pair bigint", bucket_by=self.scope
        )

    @abstractmethod
    def findings(self, changes_df: DataFrame) -> DataFrame:
        """Compute output rows from the full change history of a set of keys."""

    def select(self, change_log_df: DataFrame) -> DataFrame:
        return deduplicate_changes(parse_valid_changes(change_log_df).drop("logged_ms"))

    def apply(self, batch: Stored, batch_id: int) -> None:
        changes_df = batch.rows.withColumn("pair", F.xxhash64(*EDGE_KEYS))
        self.history.write(batch_id, changes_df)
        affected_history_df = materialize(
            self.history.rows_of(changes_df.select(self.scope))
        )
        keys_df = affected_history_df.withColumn("company", F.col("dstid"))
        self.table.write(
            batch_id, self.findings(affected_history_df), replacing=keys_df
        )


class ThresholdAlerts(_HistoryJob):
    """Emits alerts when direct holdings cross a disclosure threshold.

    Alerts invalidated by late-arriving changes are retracted.
    """

    scope = "pair"

    def __init__(self, register: FolderRegister, folder: str):
        super().__init__(register, folder)
        schema = (
            "change_id bigint, threshold_pct int, srcid bigint, dstid bigint, "
            "direction string, old_ratio double, new_ratio double"
        )
        self.table = self._table("alerts", schema, *EDGE_KEYS)

    def findings(self, changes_df: DataFrame) -> DataFrame:
        return detect_threshold_crossings(changes_df)


class ChangeBursts(_HistoryJob):
    """Detects bursts of shareholder changes per company. A late change may merge two bursts."""

    scope = "dstid"

    def __init__(self, register: FolderRegister, folder: str):
        super().__init__(register, folder)
        schema = "company bigint, first_ms bigint, last_ms bigint, n_changes bigint, n_holders bigint"
        self.table = self._table("bursts", schema, "company")

    def findings(self, changes_df: DataFrame) -> DataFrame:
        return detect_bursts(changes_df)


class OwnerNotices(ChangeLogJob):
    """Emits a notice to each major owner of a company for each change to another holder's stake."""

    def __init__(self, register: FolderRegister, folder: str, dt: str):
        super().__init__(register, folder)
        self.dt = check_day(dt)
        stake_schema = "owner_id bigint, company bigint, ratio double"
        self.owners = self._table("owners", stake_schema, bucket_by="company")
        self.table = self._table("notices", f"change_id bigint, {stake_schema}")

    @scratch_scope()
    def prepare(self) -> None:
        """Initialize the static owners table from the ``dt`` snapshot, unless already initialized."""
        if not self.owners.has_batch(INITIAL_BATCH):
            graph = Graph(deduplicate_edges(decode(self.register.raw_edges(self.dt))))
            owners_df = find_large_stakes(graph).withColumnRenamed("id", "owner_id")
            self.owners.write(INITIAL_BATCH, materialize(owners_df))

    def select(self, change_log_df: DataFrame) -> DataFrame:
        changes_df = parse_valid_changes(change_log_df).select(
            "change_id", "srcid", F.col("dstid").alias("company")
        )
        return deduplicate_changes(changes_df)

    def apply(self, batch: Stored, batch_id: int) -> None:
        owners_df = self.owners.rows_of(batch.rows.select("company"))
        notices_df = (
            grid_join(batch, owners_df, ["company"])
            .where(F.col("owner_id") != F.col("srcid"))
            .select("change_id", "owner_id", "company", "ratio")
        )
        self.table.write(batch_id, notices_df)
