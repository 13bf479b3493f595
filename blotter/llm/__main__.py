"""Command-line interface: `python -m blotter.llm JOB DATA_DIR [options]`."""

from blotter.cli import main
from blotter.llm import queries

JOBS = (
    queries.page_texts,
    queries.quality_scores,
    queries.document_groups,
    queries.embedding_groups,
    queries.best_matches,
    queries.source_mix,
    queries.token_counts,
    queries.piece_ids,
    queries.packed_token_digests,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
