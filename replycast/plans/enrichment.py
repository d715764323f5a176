"""LLM contact enrichment jobs: request planning, execution and usage tracking.

Jobs that read the call log load it from ``enrichment_dir`` (the output of ``llm_enrichment_job``) if set,
and otherwise from the ``enrichment_calls`` table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from replycast.operators import prompts, replies, spending
from replycast.operators.custom_enrichment import CustomTask
from replycast.operators.dispatch import Dispatcher
from replycast.operators.enricher import Enricher, get_call_log_table, read_call_log
from replycast.sources.llm_service import Client, connect_openai
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table


def profile_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contact as core and extended profile text, with labelled fields, for use in LLM prompts."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    return prompts.with_profile_texts(contacts).select(
        "record_id", "core_text", "extended_text"
    )


def prompt_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = prompts.BATCH_SIZE,
    template: str | None = None,
) -> DataFrame:
    """Group each export's contacts into numbered batches, adding a rendered ``prompt`` if ``template`` is set."""
    batches = prompts.build_prompt_batches(
        read_table(spark, data_dir, "campaign_contacts"), batch_size
    )
    return (
        batches.withColumn("prompt", prompts.fill_template(template))
        if template
        else batches
    )


def enrichment_cost_estimate(
    spark: SparkSession, data_dir: str, budget_usd: float = spending.DEFAULT_BUDGET_USD
) -> DataFrame:
    """Estimate the cost of one task per export and model without making any API calls."""
    return spending.estimate_cost(
        prompts.compute_batch_lengths(read_table(spark, data_dir, "campaign_contacts")),
        budget_usd,
    )


def llm_enrichment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    llm_model: str = spending.DEFAULT_MODEL,
    budget_usd: float = spending.DEFAULT_BUDGET_USD,
    extended: bool = False,
    backoff_seconds: float = 1.0,
    connect: Callable[[str], Client] = connect_openai,
    offer: str | None = None,
) -> DataFrame:
    """Ask a language-model service for the eight ``llm_`` fields of every contact, and write its answers back.

    Each task may spend ``budget_usd`` on each export. ``extended`` sends the long profile text, which costs more.
    ``offer`` tells the model what is being sold. Run again with the same ``output_dir``, the job asks only for what is
    still unanswered.
    """
    output = JobOutput(spark, output_dir)
    contacts = read_table(spark, data_dir, "campaign_contacts")
    call_log = get_call_log_table(output)
    text_column = "extended_text" if extended else "core_text"
    enricher = Enricher(
        Dispatcher(connect, llm_model, budget_usd, backoff_seconds),
        prompts.build_tasks(offer),
        text_column,
    )
    output.record("enrichment", enricher.run(contacts, call_log))
    output.publish("enrichment_usage", spending.summarise_usage(call_log.read()))
    return apply_enrichment_replies(
        spark, data_dir, output.folder, enrichment_dir=output.folder
    )


def custom_prompt_enrichment(
    spark: SparkSession,
    data_dir: str,
    input_column: str,
    template: str,
    output_dir: str | None = None,
    table: str = "campaign_contacts",
    output_column: str = "answer",
    answer_field: str | None = None,
    batch_size: int = prompts.BATCH_SIZE,
    llm_model: str = spending.DEFAULT_MODEL,
    budget_usd: float = spending.DEFAULT_BUDGET_USD,
    backoff_seconds: float = 1.0,
    connect: Callable[[str], Client] = connect_openai,
) -> DataFrame:
    """Run a custom prompt on one column of every contact, and store each answer with its raw JSON.

    The table must have ``record_id``, ``export_id`` and ``row_no``. ``input_column`` may also be ``core_text`` or
    ``extended_text``. The template uses ``{batch_size}`` and ``{batch_data}``. ``budget_usd`` applies to the whole job.
    """
    output = JobOutput(spark, output_dir)
    contacts = read_table(spark, data_dir, table)
    task = CustomTask(input_column, template, output_column, answer_field, batch_size)
    call_log = get_call_log_table(output)
    answers = task.run(
        contacts, Dispatcher(connect, llm_model, budget_usd, backoff_seconds), call_log
    )
    enriched = output.publish(
        "enriched_contacts",
        contacts.drop(*answers.columns[1:]).join(answers, "record_id"),
    )
    output.publish("enrichment_usage", spending.summarise_usage(call_log.read()))
    return enriched.select(*answers.columns)


def apply_enrichment_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enrichment_dir: str | None = None,
) -> DataFrame:
    """Parse logged LLM responses into typed ``llm_`` columns. The output table also keeps each answer's raw JSON."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    enriched = replies.enrich_contacts(
        contacts, read_call_log(spark, data_dir, enrichment_dir)
    )
    return (
        JobOutput(spark, output_dir)
        .publish("enriched_contacts", enriched)
        .select("record_id", *prompts.TASKS)
    )


def enrichment_usage_summary(
    spark: SparkSession, data_dir: str, enrichment_dir: str | None = None
) -> DataFrame:
    """Summarise calls, tokens, cost and failed batches per task and model."""
    return spending.summarise_usage(read_call_log(spark, data_dir, enrichment_dir))


def enrichment_budget_cutoff(
    spark: SparkSession,
    data_dir: str,
    limits_cents: Sequence[int] = (1000, 5),
    enrichment_dir: str | None = None,
) -> DataFrame:
    """Simulate budget limits on each logged session to find which calls would have been rejected."""
    return spending.find_budget_cutoffs(
        read_call_log(spark, data_dir, enrichment_dir), limits_cents
    )


def enrichment_resume_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enrichment_dir: str | None = None,
) -> DataFrame:
    """List each contact's pending tasks so that a restart does not pay for completed work again."""
    records = read_table(spark, data_dir, "campaign_contacts").select(
        "record_id", "export_id", "row_no"
    )
    pending_tasks = replies.backlog(
        records, read_call_log(spark, data_dir, enrichment_dir)
    )
    backlog = pending_tasks.select(
        "record_id", "task", "export_id", "row_no", "n_attempts", "reason"
    )
    return JobOutput(spark, output_dir).publish("backlog", backlog)
