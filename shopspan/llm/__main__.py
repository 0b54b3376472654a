"""CLI entry point for the corpus operators: ``python -m shopspan.llm --help``."""

from shopspan.cli import main
from shopspan.llm import queries
from shopspan.llm.pseudonyms import require_secret

JOBS = (
    queries.secret_scan,
    queries.language_model_scores,
    queries.license_scan,
    queries.jaccard_join,
    require_secret(queries.pii_pseudonyms),
    queries.sequence_packing,
    queries.quality_scores,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.nearest_neighbours,
    queries.corpus_manifest,
    queries.manifest_check,
    queries.manifest_update,
    queries.excerpt_proofs,
    queries.excerpt_check,
    queries.token_counts,
    queries.hard_negatives,
)

if __name__ == "__main__":
    main(jobs={function.__name__: function for function in JOBS})
