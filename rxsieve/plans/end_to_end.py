"""End-to-end pipeline from CSV ingestion to validation, dashboard tables, findings and a grade."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.plans.loading import LOADED_SCHEMA
from rxsieve.plans.reporting import findings_report, store_dashboard
from rxsieve.plans.stored_results import store_results
from rxsieve.plans.validation import store_checks
from rxsieve.sources import deliveries
from rxsieve.sources.filesystem import is_file, touch
from rxsieve.sources.tables import write_table
from rxsieve.workspace import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

VIOLATION_LISTS = (
    "ndc_violations",
    "date_violations",
    "copay_violations",
    "formulary_conflicts",
    "duplicate_claims",
)


class EndToEndPipeline:
    """A resumable pipeline run over the CSV files in ``inbox``.

    Each stage writes to ``output/STAGE`` and creates a completion marker in ``output/finished``
    only after all its tables are written. A rerun skips completed stages and overwrites the rest,
    so a new set of input files needs a new output directory.
    """

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self._spark = spark
        self._inbox = inbox
        self._output = output

    def run(self) -> DataFrame:
        """Run the unfinished stages and return the one-row run summary."""
        stages = {
            "load": self._load,
            "validation": lambda stage_dir: store_checks(self._claims(), stage_dir),
            "dashboard": lambda stage_dir: store_dashboard(self._claims(), stage_dir),
            "findings": lambda stage_dir: findings_report(self._claims(), stage_dir),
            "summary": self._summarize,
        }
        if self.is_finished("load") and (
            late_file_count := self.unloaded_files().count()
        ):
            log.warning(
                "%d files arrived after the load stage and are not in this run",
                late_file_count,
            )
        for stage, run_stage in stages.items():
            if not self.is_finished(stage):
                log.info("Running stage %s", stage)
                run_stage(f"{self._output}/{stage}")
                touch(self._spark, self._marker(stage))
        return self.result("summary")

    def is_finished(self, stage: str) -> bool:
        """Return whether the completion marker for ``stage`` exists."""
        return is_file(self._spark, self._marker(stage))

    def result(self, name: str) -> DataFrame:
        """A stored table such as ``validation/tier_spend``, provided that its stage is finished."""
        stage = name.split("/")[0]
        if not self.is_finished(stage):
            raise RuntimeError(f"The stage {stage} has not finished")
        return self._spark.read.parquet(f"{self._output}/{name}")

    def unloaded_files(self) -> DataFrame:
        """Return the file_name of each file that arrived after the load stage read the inbox."""
        inbox_files = (
            deliveries.list_files(self._spark, self._inbox)
            .select("file_name")
            .distinct()
        )
        return inbox_files.join(self.result("load/files"), "file_name", "left_anti")

    def _marker(self, stage: str) -> str:
        return f"{self._output}/finished/{stage}"

    def _claims(self) -> DataFrame:
        return self._spark.read.schema(LOADED_SCHEMA).parquet(
            f"{self._output}/load/claims"
        )

    def _load(self, stage_dir: str) -> None:
        paths = deliveries.inbox_paths(self._spark, self._inbox)
        files = deliveries.list_files(self._spark, self._inbox, paths)
        tables = {
            "claims": deliveries.typed_claims,
            "quarantine": deliveries.quarantined_lines,
            "files": lambda lines: deliveries.summarize_file_outcomes(lines, files),
        }
        with scratch_scope(self._spark):
            store_results(
                deliveries.read_files(self._spark, self._inbox, paths),
                tables,
                stage_dir,
            )

    def _summarize(self, stage_dir: str) -> None:
        files = self.result("load/files")
        counts = {
            "file_count": files.agg(F.count("*")),
            "loaded_rows": files.agg(F.zeroifnull(F.sum("loaded_rows"))),
            "quarantined_lines": files.agg(F.zeroifnull(F.sum("quarantined_lines"))),
        }
        for check in VIOLATION_LISTS:
            counts[check] = self.result(f"validation/{check}").agg(F.count("*"))
        metrics = [count_df.scalar().alias(name) for name, count_df in counts.items()]
        write_table(
            self.result("validation/executive_summary").select(*metrics, "*"), stage_dir
        )


def end_to_end_run(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Start or resume the pipeline from ``inbox`` to ``output``, and return the run summary."""
    return EndToEndPipeline(spark, inbox, output).run()


def run_end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the archived CSV files, then build the dashboard, findings and grade."""
    inbox = deliveries.restore_inbox(spark, data_dir)
    return end_to_end_run(spark, inbox, new_scratch_path(spark, "run"))
