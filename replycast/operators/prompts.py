"""What is sent to the language model: contacts as text, packed into numbered batches under a task's question."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replycast.functions.numbers import flag, coalesce_zero, sum_columns
from replycast.functions.text import has_content

BATCH_SIZE = 10
NO_PROFILE = "No profile data"
NO_TEXT = "[No data]"

# An export is handled in blocks of this many row numbers, so that no task or window ever holds a whole export.
BLOCK_ROWS = 2**16


@dataclass(frozen=True)
class ProfileLine:
    """A labelled line of a profile text. Long fields are shortened in it, since prompts are paid by length."""

    label: str
    columns: tuple[str, ...]
    max_length: int | None = None

    @property
    def flag(self) -> str:
        return f"has_line_{self.columns[0]}"

    def value(self, contacts: DataFrame) -> Column:
        return F.concat_ws(
            " ",
            *[
                F.coalesce(name, F.lit(""))
                for name in self.columns
                if name in contacts.columns
            ],
        )

    def entry(self, contacts: DataFrame) -> Column:
        shown = (
            F.substring(self.value(contacts), 1, self.max_length)
            if self.max_length
            else self.value(contacts)
        )
        return F.concat(F.lit(f"{self.label}: "), shown)


CORE_LINES = (
    ProfileLine("Name", ("firstname", "lastname")),
    ProfileLine("Title", ("jobtitle",)),
    ProfileLine("Company", ("companyname",)),
    ProfileLine("Industry", ("companyindustry",)),
    ProfileLine("Company Size", ("companysize",)),
    ProfileLine("Location", ("location",)),
)
EXTENDED_LINES = (
    *CORE_LINES,
    ProfileLine("Headline", ("tagline",)),
    ProfileLine("Summary", ("summary",), max_length=500),
    ProfileLine("Skills", ("skills",)),
    ProfileLine("Note", ("icebreaker",)),
    ProfileLine("Company Info", ("companydescription",), max_length=300),
    ProfileLine("Company Focus", ("companyspecialties",)),
)


@dataclass(frozen=True)
class EnrichmentTask:
    """A prompt template as ``fill_template`` takes it, and the key and type of the answer in each reply item."""

    reply_key: str
    data_type: str
    template: str


def build_question_task(
    reply_key: str, data_type: str, question: str
) -> EnrichmentTask:
    """A task that puts one question about every contact of a batch."""
    template = (
        f"Below are {{batch_size}} numbered contacts. {question}\n"
        'Answer with a JSON object whose "results" list has one object per contact, holding its number as '
        f'"index" and your answer as "{reply_key}".\n\n{{batch_data}}'
    )
    return EnrichmentTask(reply_key, data_type, template)


# The eight enrichment tasks, named after the lead field that each one fills.
TASKS = {
    "llm_quality": build_question_task(
        "quality_score",
        "int",
        "How complete and credible is each profile, from 0 to 100?",
    ),
    "llm_engagement": build_question_task(
        "engagement_score",
        "double",
        "How likely is each to answer a message, from 0 to 1?",
    ),
    "llm_decision_maker": build_question_task(
        "decision_maker_score",
        "double",
        "How likely is each to decide on purchases, from 0 to 1?",
    ),
    "llm_company_fit": build_question_task(
        "company_fit",
        "int",
        "Is their company a promising customer? 0 means no or unclear, 1 perhaps, 2 clearly.",
    ),
    "llm_seniority": build_question_task(
        "seniority",
        "string",
        "Is each one Entry (new to the job), Mid (works on their own), Senior (an expert or team lead), "
        "Executive (runs a department) or C-Level (runs the company)?",
    ),
    "llm_industry": build_question_task(
        "industry",
        "string",
        "In which industry does each work, as 'Sector - Speciality'?",
    ),
    "llm_geography": build_question_task(
        "geography",
        "string",
        "Is their city an international_hub (draws business from many countries), a regional_hub (the centre of "
        "its own region) or other?",
    ),
    "llm_business_type": build_question_task(
        "business_type",
        "string",
        "Does each belong with salespeople (who win customers), experts (who advise or specialise), workers (who "
        "run daily operations), leaders (who direct people and budgets) or others?",
    ),
}


def build_tasks(offer: str | None) -> dict[str, EnrichmentTask]:
    """The eight tasks, each introduced by what the campaign is selling if that is given."""
    quoted = (offer or "").replace("{", "{{").replace("}", "}}")
    introduction = f"We are looking for buyers of: {quoted}\n" if offer else ""
    return {
        name: replace(task, template=introduction + task.template)
        for name, task in TASKS.items()
    }


def with_profile_texts(contacts: DataFrame) -> DataFrame:
    """Add ``core_text``, ``extended_text`` and ``position``, the record's place in its export from 0.

    A line that is blank for every record of an export is left out of all that export's texts.
    """

    def text(lines: Sequence[ProfileLine]) -> Column:
        entries = [F.when(F.col(line.flag), line.entry(contacts)) for line in lines]
        return F.when(
            F.greatest(*[line.flag for line in lines]), F.concat_ws("\n", *entries)
        ).otherwise(NO_PROFILE)

    placed = with_position(
        contacts,
        {line.flag: has_content(line.value(contacts)) for line in EXTENDED_LINES},
    )
    return placed.select(
        *contacts.columns,
        text(CORE_LINES).alias("core_text"),
        text(EXTENDED_LINES).alias("extended_text"),
        "position",
    )


def with_position(contacts: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Add each record's ``position`` in its export from 0, and for each flag whether any record of it has that."""
    blocked = contacts.withColumn("block", F.floor(F.col("row_no") / BLOCK_ROWS))
    export = Window.partitionBy("export_id").orderBy("block")
    whole_export = export.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        blocked.groupBy("export_id", "block")
        .agg(
            F.count("*").alias("n"),
            *[F.max(condition).alias(name) for name, condition in flags.items()],
        )
        .select(
            "export_id",
            "block",
            coalesce_zero(
                F.sum("n").over(export.rowsBetween(Window.unboundedPreceding, -1))
            ).alias("block_start"),
            *[F.max(name).over(whole_export).alias(name) for name in flags],
        )
    )
    in_block = F.row_number().over(
        Window.partitionBy("export_id", "block").orderBy("row_no", "record_id")
    )
    position = (F.col("block_start") + in_block - 1).alias("position")
    return blocked.join(blocks, ["export_id", "block"]).select(
        *contacts.columns, *flags, position
    )


def build_prompt_batches(
    contacts: DataFrame, batch_size: int = BATCH_SIZE, text: str = "core_text"
) -> DataFrame:
    """Cut each export into full batches, numbered by ``batch_no``; only its last one may be shorter."""
    numbered = with_profile_texts(contacts).withColumn(
        "batch_no", F.floor(F.col("position") / batch_size).cast("int")
    )
    return aggregate_batch_texts(numbered, ["export_id", "batch_no"], text)


def compute_batch_lengths(
    contacts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """The ``characters`` in each of the ``consecutive_batches``, found without building or shuffling any text."""
    measured = contacts.select(
        "export_id",
        "row_no",
        "record_id",
        *[
            F.length(line.entry(contacts)).alias(f"length_{n}")
            for n, line in enumerate(CORE_LINES)
        ],
        *[
            has_content(line.value(contacts)).alias(f"filled_{n}")
            for n, line in enumerate(CORE_LINES)
        ],
    )
    placed = with_position(
        measured, {line.flag: F.col(f"filled_{n}") for n, line in enumerate(CORE_LINES)}
    )
    # Every line is counted with a line break, and the batch's last one is taken off again.
    lines = sum_columns(
        flag(F.col(line.flag)) * (F.col(f"length_{n}") + 1)
        for n, line in enumerate(CORE_LINES)
    )
    number = F.concat((F.col("position") % batch_size).cast("string"), F.lit(". "))
    entry = F.length(number) + F.when(lines > 0, lines).otherwise(len(NO_PROFILE) + 1)
    batches = placed.groupBy(
        "export_id", F.floor(F.col("position") / batch_size).alias("batch_no")
    )
    return batches.agg((F.sum(entry) - 1).alias("characters"))


def aggregate_batch_texts(
    records: DataFrame, batch: Sequence[str], text: str
) -> DataFrame:
    """One row per batch, whose ``batch_data`` lists the texts of its few records, numbered from 0 in row order."""
    entries = F.transform(
        F.sort_array(F.collect_list(F.struct("row_no", "record_id", text))),
        lambda record, index: F.concat(
            index.cast("string"), F.lit(". "), F.coalesce(record[text], F.lit(NO_TEXT))
        ),
    )
    return records.groupBy(*batch).agg(
        F.min("row_no").alias("first_row_no"),
        F.count("*").cast("int").alias("batch_size"),
        F.array_join(entries, "\n").alias("batch_data"),
    )


def fill_template(template: str) -> Column:
    """The prompt for a batch. The template names ``{batch_size}`` and ``{batch_data}`` as ``str.format`` would."""
    pieces = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        pieces.append(F.lit(literal))
        if placeholder in ("batch_size", "batch_data"):
            pieces.append(F.col(placeholder).cast("string"))
        elif placeholder is not None:
            raise ValueError(
                f"Unknown placeholder {{{placeholder}}}; write literal braces twice."
            )
    return F.concat(*pieces)
