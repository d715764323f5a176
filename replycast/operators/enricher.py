"""Batching and dispatch of pending enrichment requests.

A session is one task over one export and has its own budget. Every call is logged, and the call log is the only
state: later runs use it to derive the pending work and each session's remaining budget.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replycast.operators import spending
from replycast.operators.dispatch import (
    CALL_SCHEMA,
    Dispatcher,
    get_next_call_id,
    aggregate_costs,
)
from replycast.operators.ordered import with_running_totals
from replycast.operators.prompts import (
    BATCH_SIZE,
    TASKS,
    EnrichmentTask,
    fill_template,
    aggregate_batch_texts,
    with_profile_texts,
)
from replycast.operators.replies import backlog
from replycast.sources.outputs import IncrementalTable, JobOutput
from replycast.sources.storage import checkpointed, exists
from replycast.sources.tables import read_table

SESSION_KEYS = ["export_id", "task"]


@dataclass(frozen=True)
class Enricher:
    """Runs the enrichment ``tasks`` on each contact's ``text`` column, sending requests through ``dispatcher``."""

    dispatcher: Dispatcher
    tasks: Mapping[str, EnrichmentTask] = field(default_factory=TASKS.copy)
    text: str = "core_text"
    batch_size: int = BATCH_SIZE

    def run(self, contacts: DataFrame, call_log: IncrementalTable) -> dict[str, int]:
        """Send all pending batches within budget, append the calls to ``call_log`` and return the batch counts."""
        pending = checkpointed(self._owed_batches(contacts, call_log.read()))
        within_budget = self._affordable(pending, call_log.read())
        session_batches = within_budget.withColumn(
            "session_id",
            F.xxhash64(*SESSION_KEYS, F.lit(get_next_call_id(call_log.read()))),
        )
        n_sent = self.dispatcher.send(session_batches, SESSION_KEYS, call_log)
        return {
            "n_batches_sent": n_sent,
            "n_batches_over_budget": pending.count() - n_sent,
        }

    def _owed_batches(self, contacts: DataFrame, calls: DataFrame) -> DataFrame:
        """Build a prompt for each batch of consecutive pending rows.

        Rows must be consecutive because responses identify each row by its offset in the batch.
        """
        texts = with_profile_texts(contacts).select(
            "record_id", "export_id", "row_no", self.text
        )
        row_number_in_chunk = F.row_number().over(
            Window.partitionBy(*SESSION_KEYS, "stretch").orderBy("row_no")
        )
        pending = (
            backlog(texts, calls, self.tasks)
            .withColumn("stretch", F.floor(F.col("row_no") / self.batch_size))
            .withColumn("run", F.col("row_no") - row_number_in_chunk)
        )
        prompts = [
            F.when(F.col("task") == name, fill_template(task.template))
            for name, task in self.tasks.items()
        ]
        return aggregate_batch_texts(
            pending, [*SESSION_KEYS, "stretch", "run"], self.text
        ).select(
            *SESSION_KEYS,
            F.col("first_row_no").alias("batch_start"),
            "batch_size",
            F.coalesce(*prompts).alias("prompt"),
        )

    def _affordable(self, batches: DataFrame, calls: DataFrame) -> DataFrame:
        """Return the leading batches of each session whose cumulative estimated cost fits its remaining budget.

        The ``place`` column holds each batch's position within the session.
        """
        estimated_cost = spending.estimated_cost(self.dispatcher.llm_model, "prompt")
        batch_costs = batches.withColumns({"cost": estimated_cost, "batches": F.lit(1)})
        all_costs = batch_costs.unionByName(
            aggregate_costs(calls, SESSION_KEYS), allowMissingColumns=True
        )
        cumulative = with_running_totals(
            all_costs,
            SESSION_KEYS,
            [F.asc_nulls_first("batch_start")],
            ["cost", "batches"],
        )
        is_within_budget = F.col("batch_start").isNotNull() & (
            F.col("running_cost") <= self.dispatcher.budget
        )
        return cumulative.filter(is_within_budget).select(
            *batches.columns, F.col("running_batches").alias("place")
        )


def read_call_log(
    spark: SparkSession, data_dir: str, enrichment_dir: str | None = None
) -> DataFrame:
    """Read the enrichment job's call log from ``enrichment_dir`` if given, otherwise the ``enrichment_calls`` table."""
    if not enrichment_dir:
        return read_table(spark, data_dir, "enrichment_calls", spread_by="call_id")
    if not exists(spark, enrichment_dir):
        raise FileNotFoundError(f"There is no enrichment output in {enrichment_dir}.")
    return get_call_log_table(JobOutput(spark, enrichment_dir)).read()


def get_call_log_table(output: JobOutput) -> IncrementalTable:
    return output.incremental("enrichment_calls", CALL_SCHEMA)
