"""LLM enrichment costs. Amounts are summed as integer millionths of a cent so budget comparisons are exact."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.operators.ordered import with_running_totals
from replycast.operators.replies import with_reply_items
from replycast.sources.storage import checkpointed

# USD per million prompt tokens and per million completion tokens. Unlisted models use the default model's prices.
PRICES = {
    "gpt-4o-mini": (0.15, 0.60),
    "gpt-4o": (5.00, 15.00),
    "gpt-4-turbo": (10.00, 30.00),
}
DEFAULT_MODEL = "gpt-4o-mini"
DEFAULT_BUDGET_USD = 10.0
EXPECTED_COMPLETION_TOKENS = 300
CHARACTERS_PER_TOKEN = 4

UNITS_PER_CENT = 1_000_000
UNITS_PER_USD = 100 * UNITS_PER_CENT


def usd_to_units(usd: float) -> int:
    """Convert USD to integer cost units, capped at ``2**62`` to support infinite budgets."""
    return int(min(Decimal(str(usd)) * UNITS_PER_USD, 2**62))


def get_unit_prices(llm_model: str) -> tuple[int, ...]:
    """Return the price per prompt token and per completion token, in cost units."""
    return tuple(
        usd_to_units(price) // 1_000_000
        for price in PRICES.get(llm_model, PRICES[DEFAULT_MODEL])
    )


def cost_units(
    model: Column, prompt_tokens: Column, completion_tokens: Column
) -> Column:
    """Compute the token cost for the given model, in cost units."""

    def compute_model_cost(name: str) -> Column:
        prompt_price, completion_price = get_unit_prices(name)
        return (
            prompt_tokens.cast("bigint") * prompt_price
            + completion_tokens.cast("bigint") * completion_price
        )

    model_costs = [F.when(model == name, compute_model_cost(name)) for name in PRICES]
    return F.coalesce(*model_costs, compute_model_cost(DEFAULT_MODEL))


def estimated_tokens(char_count: Column) -> Column:
    return F.ceil(char_count / CHARACTERS_PER_TOKEN)


def estimated_cost(llm_model: str, prompt: Column | str) -> Column:
    return cost_units(
        F.lit(llm_model),
        estimated_tokens(F.length(prompt)),
        F.lit(EXPECTED_COMPLETION_TOKENS),
    )


def with_cost(calls: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``cost`` to the output of ``with_reply_items``. Both are 0 unless the reply is valid JSON."""
    prompt_tokens = coalesce_zero("prompt_tokens").cast("bigint")
    completion_tokens = coalesce_zero("completion_tokens")
    usage = {
        "tokens": prompt_tokens + completion_tokens,
        "cost": cost_units(F.col("llm_model"), prompt_tokens, completion_tokens),
    }
    return with_reply_items(calls).withColumns(
        {
            name: F.when(F.col("is_json"), amount).otherwise(0)
            for name, amount in usage.items()
        }
    )


def estimate_cost(
    batches: DataFrame, budget_usd: float = DEFAULT_BUDGET_USD
) -> DataFrame:
    """Estimate the cost of one task per export and priced model, using each batch's ``characters`` count."""
    token_totals = batches.groupBy("export_id").agg(
        F.count("*").alias("n_batches"),
        F.sum(estimated_tokens(F.col("characters"))).alias("input_tokens"),
        (F.count("*") * EXPECTED_COMPLETION_TOKENS).alias("output_tokens"),
    )
    cost = cost_units(F.col("llm_model"), F.col("input_tokens"), F.col("output_tokens"))
    return token_totals.select(
        "export_id",
        F.explode(F.lit(list(PRICES))).alias("llm_model"),
        "n_batches",
        "input_tokens",
        "output_tokens",
    ).withColumns(
        {
            "cost_usd": cost / UNITS_PER_USD,
            "within_budget": cost <= usd_to_units(budget_usd),
        }
    )


def summarise_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, tokens, cost and batches per task and model. A batch's status comes from its last attempt."""
    rows_answered = F.when(F.col("items").isNotNull(), F.col("batch_size"))
    batches = (
        with_cost(calls)
        .groupBy("task", "llm_model", "session_id", "batch_start")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("is_json").alias("calls"),
            F.sum("tokens").alias("tokens"),
            F.sum("cost").alias("cost"),
            F.max_by(rows_answered, "attempt").alias("rows_answered"),
        )
    )
    return batches.groupBy("task", "llm_model").agg(
        F.sum("attempts").alias("n_attempts"),
        F.sum("calls").alias("n_calls"),
        F.sum("tokens").alias("total_tokens"),
        (F.sum("cost") / UNITS_PER_USD).alias("cost_usd"),
        F.count("*").alias("n_batches"),
        F.count_if(F.col("rows_answered").isNull()).alias("n_failed_batches"),
        coalesce_zero(F.sum("rows_answered")).alias("rows_processed"),
    )


def find_budget_cutoffs(calls: DataFrame, limits_cents: Sequence[int]) -> DataFrame:
    """Find the cutoff per session and budget limit: the first call made after cumulative spend reached the limit."""
    costs = with_cost(calls).select(
        "session_id", "call_id", "cost", F.lit(1).alias("calls")
    )
    # Checkpoint the costs so that range-partition sampling does not parse every reply a second time.
    running_totals = with_running_totals(
        checkpointed(costs), ["session_id"], ["call_id"], ["cost", "calls"]
    )
    prior_spend = F.col("running_cost") - F.col("cost")

    def build_cutoff(limit_cents: int) -> Column:
        refused_call_id = F.when(
            prior_spend >= limit_cents * UNITS_PER_CENT, F.col("call_id")
        )
        allowed_count = F.coalesce(
            F.min_by(F.col("running_calls") - 1, refused_call_id), F.count("*")
        )
        return F.struct(
            F.lit(limit_cents).alias("limit_cents"),
            allowed_count.alias("n_allowed"),
            (F.count("*") - allowed_count).alias("n_refused"),
            (
                F.coalesce(F.min_by(prior_spend, refused_call_id), F.sum("cost"))
                / UNITS_PER_USD
            ).alias("spent_usd"),
            F.min(refused_call_id).alias("first_refused_call_id"),
        )

    cutoffs = running_totals.groupBy("session_id").agg(
        F.array(*map(build_cutoff, limits_cents)).alias("outcomes")
    )
    return cutoffs.select("session_id", F.inline_outer("outcomes"))
