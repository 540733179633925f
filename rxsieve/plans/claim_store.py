"""A persistent claims table updated incrementally from messages."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxsieve.operators.messages import (
    VERSION_ORDER,
    is_type,
    is_version,
    latest_versions,
)
from rxsieve.scaling.hot_keys import find_hot_keys
from rxsieve.scaling.joins import fits_broadcast, lookup_join, screened_join
from rxsieve.schema import CLAIM_COLUMNS, MESSAGE_SCHEMA
from rxsieve.sources.batch_tables import BATCH_NO, BatchTable, UpsertTable
from rxsieve.workspace import checkpoint

log = logging.getLogger(__name__)

_KEY = ["claim_id"]


class ClaimStore:
    """A merge-on-read table: base claims overridden by each claim's latest message version.

    Applying a batch writes only the versions that become current, and reads only the partitions
    that may contain its claim ids. Voids are kept as tombstones, so a late-arriving older message
    cannot restore a deleted claim. The result is therefore independent of batch order.

    Pass ``columns`` to store a subset of the columns. It must include claim_id.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = CLAIM_COLUMNS
    ):
        def build_schema(*names: str) -> StructType:
            return StructType([MESSAGE_SCHEMA[name] for name in names])

        self._spark = spark
        self._columns = columns
        self._version_schema = build_schema(*VERSION_ORDER, "message_type", *columns)
        self._loaded = BatchTable(
            spark, f"{folder}/loaded", build_schema(*columns), _KEY
        )
        self._versions = UpsertTable(
            spark, f"{folder}/versions", self._version_schema, _KEY, parted_by=_KEY
        )
        self._set_aside = BatchTable(spark, f"{folder}/set_aside", MESSAGE_SCHEMA)

    def create(self, claims: DataFrame, in_parts: bool = True) -> None:
        """Write the base claims. No-op if already initialized.

        ``in_parts`` partitions them, which costs a full shuffle and only speeds up :meth:`changes`.
        """
        if not self._loaded.batches():
            self._loaded.write(claims, 0, in_parts=in_parts)

    def apply(self, messages: DataFrame, batch_no: int) -> None:
        """Upsert submitted, corrected and reversed claims, and delete voided ones.

        Batch numbers must increase. A batch that was already applied is skipped.
        """
        applied_batches = self._versions.batches()
        if batch_no in applied_batches:
            log.info("Skipping batch %d, which was applied before", batch_no)
            return
        if applied_batches and batch_no < applied_batches[-1]:
            raise ValueError(
                f"Batch {batch_no} comes after batch {applied_batches[-1]} was applied"
            )

        columns = [
            F.col(field.name).cast(field.dataType) for field in self._version_schema
        ]
        versions = messages.filter(is_version())
        if find_hot_keys(versions, _KEY):
            versions = latest_versions(versions, self._columns)
        versions = versions.select(*columns)
        if applied_batches:
            affected_ids = checkpoint(messages.select("claim_id").distinct())
            existing = self._versions.read(
                only=_make_claim_id_filter(affected_ids), near=affected_ids
            )
            existing = checkpoint(existing.select("claim_id", *VERSION_ORDER))
            versions = versions.unionByName(existing, allowMissingColumns=True)
        self._set_aside.write(messages.filter(~is_version()), batch_no)
        self._versions.write(versions, batch_no, keep=_is_new_latest_version)

    def read(self) -> DataFrame:
        """Return the current snapshot of the claims."""
        base_claims = self._loaded.read()
        versions = self._versions.read()
        replaced_ids = checkpoint(versions.select("claim_id"))
        if not fits_broadcast(replaced_ids):
            # Drop ids of new claims: they would saturate the join pre-filter and let full claim
            # rows through as false positives.
            matched_ids = screened_join(
                base_claims.select("claim_id"), replaced_ids, _KEY, "left_semi"
            )
            replaced_ids = checkpoint(matched_ids.distinct())
        return self._overlay(
            screened_join(base_claims, replaced_ids, _KEY, "left_anti"), versions
        )

    def set_aside(self) -> DataFrame:
        """Return the messages quarantined for a missing claim id or an unknown message type."""
        return self._set_aside.read(self._versions.batches()).drop(BATCH_NO).distinct()

    def changes(self, batch_no: int) -> DataFrame:
        """Return a batch's changelog: ``sign`` is 1 for added rows and -1 for removed rows."""
        new_versions = self._versions.changes.read([batch_no])
        filter_affected = _make_claim_id_filter(new_versions)
        previous_versions = self._versions.read(
            before=batch_no, only=filter_affected, near=new_versions
        )
        removed = self._claims_in(previous_versions)
        if self._loaded.batches():
            base_claims = filter_affected(self._loaded.read(near=new_versions))
            replaced_ids = checkpoint(previous_versions.select("claim_id"))
            removed = self._overlay(
                lookup_join(base_claims, replaced_ids, _KEY, "left_anti"),
                previous_versions,
            )
        added = self._claims_in(new_versions)
        return added.withColumn("sign", F.lit(1)).union(
            removed.withColumn("sign", F.lit(-1))
        )

    def _claims_in(self, versions: DataFrame) -> DataFrame:
        return versions.filter(~is_type("VOID")).select(*self._columns)

    def _overlay(self, unchanged_claims: DataFrame, versions: DataFrame) -> DataFrame:
        return unchanged_claims.select(*self._columns).union(self._claims_in(versions))


def _is_new_latest_version(same_claim: WindowSpec) -> Column:
    """Return whether the row is new and is the latest version of its claim.

    The existing version is identified by a null ``message_type`` and takes precedence on ties.
    """
    is_new = F.isnotnull("message_type")
    latest_first_window = same_claim.orderBy(*map(F.desc, VERSION_ORDER), is_new)
    return is_new & (F.row_number().over(latest_first_window) == 1)


def _make_claim_id_filter(versions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    claim_ids = versions.select(F.col("claim_id").cast("string"))
    return partial(screened_join, side=claim_ids, keys=["claim_id"], how="left_semi")
