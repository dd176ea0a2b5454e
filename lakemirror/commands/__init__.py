"""Subcommands of ``python -m lakemirror``. Each takes a SparkSession and one JSON argument."""
