"""CLI entry point for the corpus jobs: ``python -m tradeloom.llm --help``."""

import sys

from tradeloom.cli import main, build_command_parser
from tradeloom.llm import jobs

JOBS = (
    jobs.corpus_languages,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_removal,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.quality_selection,
    jobs.source_mix,
    jobs.chat_windows,
    jobs.stored_token_digests,
    jobs.nearest_embeddings,
)
PARSER = build_command_parser(
    "tradeloom.llm", "Jobs that prepare text corpora for training.", JOBS
)

if __name__ == "__main__":
    sys.exit(main(parser=PARSER))
