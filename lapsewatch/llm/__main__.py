"""`python -m lapsewatch.llm REPORT --input DIR`: run one report over a corpus folder."""

import argparse
import inspect
from collections.abc import Sequence

from lapsewatch.llm import queries
from lapsewatch.session import get_session

REPORTS = (
    queries.quality_rules,
    queries.jaccard_groups,
    queries.language_id,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.secret_spans,
    queries.balanced_shards,
    queries.token_files,
    queries.packed_sequences,
    queries.importance_sample,
    queries.personal_data_spans,
    queries.dataset_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report, and save its result or show its first rows."""
    parser = argparse.ArgumentParser(
        "lapsewatch.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="the corpus folder"
        )
        if "output_dir" in inspect.signature(report).parameters:
            subparser.add_argument(
                "--output", dest="output_dir", help="new folder for the files"
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )

    args = vars(parser.parse_args(argv))
    report, save_path, master = (
        args.pop(name) for name in ("report", "save", "master")
    )
    result = report(get_session(master), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(30, truncate=40)


if __name__ == "__main__":
    main()
