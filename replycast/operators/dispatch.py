"""Sending prompts to a language-model service within a budget, in short steps that are each logged.

An account is whatever has one budget. Its batches go out in row order, in waves that grow fourfold, so that real costs
are known before much is spent. In a step, an account's batches are dealt to lanes that run side by side. Each lane
gets an equal share of what is left of the budget, and checks its real spending before every call.
"""

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replycast.functions.numbers import coalesce_zero
from replycast.operators import spending
from replycast.sources.llm_service import Client, Completion, is_recoverable_error
from replycast.sources.outputs import IncrementalTable
from replycast.sources.storage import checkpointed, stored

CALL_SCHEMA = """
    call_id bigint, session_id bigint, export_id bigint, task string, llm_model string, batch_start int,
    batch_size int, attempt int, called_at timestamp, reply string, prompt_tokens int, completion_tokens int
"""
WAVE_GROWTH_FACTOR = 4
# An account gets one worker per this many calls it can still afford, priced at its most expensive call.
CALLS_PER_WORKER = 20
# Treat the service as unavailable if no reply has arrived after this many calls, or by the end of the run.
MAX_UNANSWERED_CALLS = 60
# Maximum number of prompts, and of completed calls, that a task buffers as Python objects.
ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class Dispatcher:
    """Sends prompts within a budget. ``connect`` is called once per Spark task to get a client for the named model."""

    connect: Callable[[str], Client]
    llm_model: str = spending.DEFAULT_MODEL
    budget_usd: float = spending.DEFAULT_BUDGET_USD
    backoff_seconds: float = 1.0
    attempts: int = 3
    step_seconds: float = 60.0

    @property
    def budget(self) -> int:
        return spending.usd_to_units(self.budget_usd)

    def send(
        self,
        batches: DataFrame,
        account_keys: Sequence[str],
        call_log: IncrementalTable,
    ) -> int:
        """Send each ``prompt`` in ``place`` order per account, log the calls, and return the number of batches sent.

        A worker exceeds its share by less than one call. As long as no call costs more than all earlier ones, an
        account exceeds its budget by at most one call or 5%. Non-retryable errors are raised after completed calls are
        logged. A killed job or task loses the calls of one step, which ends after ``step_seconds``.
        """
        wave = F.ceil(F.log(float(WAVE_GROWTH_FACTOR), "place"))
        call_id = (
            get_next_call_id(call_log.read())
            + F.monotonically_increasing_id() * self.attempts
        )
        requests_df = stored(
            batches.withColumns(
                {"call_id": call_id, "llm_model": F.lit(self.llm_model), "wave": wave}
            )
        )
        account_costs = stored(aggregate_costs(call_log.read(), account_keys))
        totals = Counter()
        for wave_no, n_pending in sorted(requests_df.groupBy("wave").count().collect()):
            pending_df = requests_df.where(F.col("wave") == wave_no)
            while n_pending:
                calls, counts = self._step(
                    self._in_lanes(pending_df, account_costs, account_keys), call_log
                )
                totals.update(counts)
                _check_service_responding(totals, MAX_UNANSWERED_CALLS)
                if not counts["batches"]:
                    break
                grouped_costs = account_costs.union(
                    aggregate_costs(calls, account_keys)
                ).groupBy(*account_keys)
                account_costs = stored(
                    grouped_costs.agg(
                        F.sum("cost").alias("cost"), F.max("dearest").alias("dearest")
                    )
                )
                if n_pending := n_pending - counts["batches"]:
                    pending_df = stored(pending_df.join(calls, "call_id", "left_anti"))
        _check_service_responding(totals, 1)
        return totals["batches"]

    def _in_lanes(
        self, batches: DataFrame, account_costs: DataFrame, account_keys: Sequence[str]
    ) -> DataFrame:
        """Keep batches of accounts with remaining budget, assigning each a worker (``lane``) and its ``allowance``."""
        remaining_budget = self.budget - coalesce_zero("cost")
        max_call_cost = F.greatest(
            coalesce_zero("dearest"), spending.estimated_cost(self.llm_model, F.lit(""))
        )
        n_workers = F.greatest(
            F.floor(remaining_budget / (CALLS_PER_WORKER * max_call_cost)), F.lit(1)
        )
        worker_columns = {
            "lane": F.xxhash64(*account_keys, F.col("place") % n_workers),
            "allowance": remaining_budget / n_workers,
        }
        assigned_df = (
            batches.join(account_costs, list(account_keys), "left")
            .where(remaining_budget > 0)
            .withColumns(worker_columns)
        )
        n_partitions = batches.sparkSession.sparkContext.defaultParallelism
        return assigned_df.repartition(n_partitions, "lane").sortWithinPartitions(
            "place"
        )

    def _step(
        self, batches: DataFrame, call_log: IncrementalTable
    ) -> tuple[DataFrame, dict[str, int]]:
        """Execute and log one step's calls, and return them with summary counts."""
        schema = StructType.fromDDL(f"{CALL_SCHEMA}, error string")
        arrow_schema = to_arrow_schema(schema)

        def send_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            call_results = self._ask(record_batches)
            while completed_calls := list(islice(call_results, ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(completed_calls, arrow_schema)

        results_df = checkpointed(batches.mapInArrow(send_partition, schema))
        summary = results_df.agg(
            F.count("call_id").alias("calls"),
            F.count("reply").alias("replies"),
            F.count_if(F.col("attempt") == 1).alias("batches"),
            F.max("error").alias("error"),
        ).first()
        calls = results_df.dropna(subset="call_id").drop("error")
        counts = summary.asDict()
        if summary.calls:
            call_log.append(calls)
        if error := counts.pop("error"):
            raise RuntimeError(f"The language-model service failed for good: {error}")
        return calls, counts

    def _ask(self, record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield a task's calls for one step as they complete, then any fatal error, since raising would lose them."""
        deadline = time.monotonic() + self.step_seconds
        cost_by_worker = Counter()
        client = None
        prompt_price, completion_price = spending.get_unit_prices(self.llm_model)
        try:
            for batch in _rows(record_batches):
                if cost_by_worker[batch["lane"]] >= batch["allowance"]:
                    continue
                client = client or self.connect(self.llm_model)
                for retry in range(self.attempts):
                    time.sleep(self.backoff_seconds * 2 ** (retry - 1) if retry else 0)
                    call = {
                        "call_id": batch["call_id"] + retry,
                        "attempt": retry + 1,
                        "called_at": datetime.now(UTC),
                    }
                    completion = _try_complete(client, batch["prompt"])
                    yield batch | call | completion._asdict()
                    if _is_json(completion.reply):
                        cost_by_worker[batch["lane"]] += (
                            completion.prompt_tokens or 0
                        ) * prompt_price
                        cost_by_worker[batch["lane"]] += (
                            completion.completion_tokens or 0
                        ) * completion_price
                        break
                if time.monotonic() > deadline:
                    break
        except (Exception, KeyboardInterrupt, SystemExit) as error:
            yield {"error": repr(error)}


def aggregate_costs(calls: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Return each account's total ``cost`` and maximum single-call cost (``dearest``)."""
    return (
        spending.with_cost(calls)
        .groupBy(*account_keys)
        .agg(F.sum("cost").alias("cost"), F.max("cost").alias("dearest"))
    )


def get_next_call_id(calls: DataFrame) -> int:
    return calls.agg(coalesce_zero(F.max("call_id")) + 1).first()[0]


def _rows(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for record_batch in record_batches:
        for start in range(0, len(record_batch), ROWS_PER_BATCH):
            yield from record_batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _check_service_responding(totals: Counter, min_calls: int) -> None:
    if totals["calls"] >= min_calls and not totals["replies"]:
        raise ConnectionError(
            f"The language-model service answered none of {totals['calls']} calls."
        )


def _try_complete(client: Client, prompt: str) -> Completion:
    try:
        return client(prompt)
    except Exception as error:
        if not is_recoverable_error(error):
            raise
        logging.getLogger(__name__).warning(
            "The language-model service failed: %s", error
        )
        return Completion(None)


def _is_json(text: str | None) -> bool:
    try:
        json.loads(text or "", parse_constant=int)
    except ValueError:
        return False
    return True
