"""LLM enrichment of any column using a user-supplied prompt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.functions.json_values import get_json_field
from replycast.functions.numbers import coalesce_zero
from replycast.operators import spending
from replycast.operators.columns import quoted_col, resolve_column_aliases
from replycast.operators.dispatch import Dispatcher
from replycast.operators.ordered import with_row_number
from replycast.operators.prompts import (
    BATCH_SIZE,
    fill_template,
    aggregate_batch_texts,
    with_position,
    with_profile_texts,
)
from replycast.operators.replies import explode_reply_items, with_reply_items
from replycast.sources.outputs import IncrementalTable
from replycast.sources.storage import stored

PROFILE_TEXT_COLUMNS = ("core_text", "extended_text")
# Here the session ID is a hash of the model and prompt, so logged replies are reused only for unchanged batches.
BATCH_KEYS = ["export_id", "batch_start", "session_id"]


@dataclass(frozen=True)
class CustomTask:
    """Enrichment task that renders ``template`` (see ``fill_template``) from a contact column or profile text."""

    input_column: str
    template: str
    output_column: str = "answer"
    answer_field: str | None = None
    batch_size: int = BATCH_SIZE

    def run(
        self, contacts: DataFrame, dispatcher: Dispatcher, call_log: IncrementalTable
    ) -> DataFrame:
        """Send the batches with no valid reply in ``call_log``, and return the answer for each ``record_id``.

        The answer is the reply item's ``answer_field``, falling back to the whole item. The budget is shared across
        all exports, and nothing is sent if the estimated cost exceeds it.
        """
        records = stored(self._records(contacts))
        batch_texts = aggregate_batch_texts(
            records, ["export_id", "batch_start"], "text"
        )
        key_columns = {
            "session_id": F.xxhash64(
                "export_id", "prompt", F.lit(dispatcher.llm_model)
            ),
            "task": F.lit("custom"),
        }
        batches = stored(
            batch_texts.withColumn("prompt", fill_template(self.template))
            .withColumns(key_columns)
            .drop("batch_data")
        )

        pending_df = batches.join(
            with_reply_items(call_log.read()).dropna(subset="items"),
            BATCH_KEYS,
            "left_anti",
        )
        cost_estimate = pending_df.agg(
            coalesce_zero(
                F.sum(spending.estimated_cost(dispatcher.llm_model, "prompt"))
            )
        ).first()[0]
        if cost_estimate > dispatcher.budget:
            cost_usd = cost_estimate / spending.UNITS_PER_USD
            raise ValueError(
                f"The estimated cost of {cost_usd:g} USD exceeds the limit of {dispatcher.budget_usd:g} USD."
            )
        dispatcher.send(
            with_row_number(pending_df, [], ["export_id", "batch_start"]),
            ["task"],
            call_log,
        )
        return self._answers(
            records, call_log.read().join(batches, BATCH_KEYS, "left_semi")
        )

    def _records(self, contacts: DataFrame) -> DataFrame:
        if self.input_column in contacts.columns:
            text = quoted_col(self.input_column).cast("string").alias("text")
            indexed_df = with_position(
                contacts.select("record_id", "export_id", "row_no", text), {}
            )
        elif self.input_column in PROFILE_TEXT_COLUMNS:
            profiles = with_profile_texts(
                resolve_column_aliases(contacts).drop("position")
            )
            indexed_df = profiles.withColumn("text", F.col(self.input_column))
        else:
            raise ValueError(f"The table has no column '{self.input_column}'.")
        batch_no = F.floor(F.col("position") / self.batch_size).cast("int")
        records = indexed_df.select(
            "record_id",
            "export_id",
            F.col("position").alias("row_no"),
            "text",
            "position",
        )
        return records.withColumns(
            {"batch_no": batch_no, "batch_start": batch_no * self.batch_size}
        )

    def _answers(self, records: DataFrame, calls: DataFrame) -> DataFrame:
        attempts = calls.groupBy("export_id", "batch_start").agg(
            F.max_by("attempt", "call_id").alias("attempts")
        )
        latest_item = F.max_by("item", F.struct("call_id", "place")).alias("item")
        items = (
            explode_reply_items(calls).groupBy("export_id", "row_no").agg(latest_item)
        )
        answer = raw_json = F.to_json("item")
        if self.answer_field:
            value = get_json_field(F.col("item"), self.answer_field)
            answer = F.nvl2(value, F.try_variant_get(value, "$", "string"), raw_json)
        return (
            records.join(attempts, ["export_id", "batch_start"], "left")
            .join(items.hint("merge"), ["export_id", "row_no"], "left")
            .withColumns(
                {
                    "attempts": coalesce_zero("attempts"),
                    self.output_column: answer,
                    "raw_item": raw_json,
                }
            )
            .select(
                "record_id",
                "export_id",
                "batch_no",
                "attempts",
                quoted_col(self.output_column),
                "raw_item",
            )
        )
