"""CLI entry point for ``python -m streetgauge.llm``: run a single operator on a Parquet table."""

import argparse

from streetgauge import cli
from streetgauge.llm.jobs import JOBS

PARSER = cli.add_subcommands(
    argparse.ArgumentParser("streetgauge.llm", description="Training data on Spark."),
    JOBS,
)

if __name__ == "__main__":
    cli.main(parser=PARSER)
