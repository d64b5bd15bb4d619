"""CLI entry point for the corpus operators: `python -m roadledger.llm run|report NAME --data-dir FOLDER`."""

from roadledger.cli import build_parser, main
from roadledger.llm import jobs, reports

JOBS = (
    jobs.filter_by_rules,
    jobs.cut_repeated_lines,
    jobs.cut_repeated_passages,
    jobs.drop_near_copies,
    jobs.index_documents,
)
REPORTS = (
    reports.page_texts,
    reports.languages,
    reports.quality_verdicts,
    reports.quality_scores,
    reports.target_likeness,
    reports.deduplicated_lines,
    reports.deduplicated_bytes,
    reports.near_duplicates,
    reports.contamination,
    reports.benchmark_matches,
    reports.source_mix,
)

if __name__ == "__main__":
    main(parser=build_parser(JOBS, REPORTS))
