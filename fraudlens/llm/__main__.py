"""Command-line entry point for the corpus jobs: ``python -m fraudlens.llm JOB --data-dir FOLDER``."""

from collections.abc import Sequence

from fraudlens import cli
from fraudlens.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = cli.build_job_parser(
        cli.discover_jobs(jobs),
        "fraudlens.llm",
        "Preparing text corpora for training on Spark.",
    )
    cli.run(parser.parse_args(argv))


if __name__ == "__main__":
    main()
