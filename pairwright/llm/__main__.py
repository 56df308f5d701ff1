"""Run one corpus job: ``python -m pairwright.llm <job> <data_dir> [options]``."""

from pairwright.cli import main
from pairwright.llm import jobs

JOBS = (
    jobs.extract_articles,
    jobs.identify_languages,
    jobs.score_quality,
    jobs.score_toxicity,
    jobs.near_duplicate_groups,
    jobs.scan_secrets,
    jobs.audit_source_divergence,
    jobs.whiten_embeddings,
    jobs.nearest_embeddings,
    jobs.top_embedding_products,
    jobs.mix_documents,
    jobs.bucket_documents,
    jobs.write_token_matrices,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
