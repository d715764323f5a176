"""CLI entry point for the corpus jobs: ``python -m replycast.llm JOB --data-dir DIR``."""

from replycast.cli import main
from replycast.llm import queries

JOBS = (
    queries.page_main_texts,
    queries.quality_scores,
    queries.quality_rule_verdicts,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.near_duplicate_components,
    queries.token_counts,
    queries.sentence_piece_digests,
    queries.packed_pieces,
    queries.token_shard_index,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
