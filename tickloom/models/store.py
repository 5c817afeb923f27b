"""Save and load model parameters. Models are small, so each is one human-readable JSON file."""

import json

from pyspark.sql import SparkSession

from tickloom.sources.folder import Folder


def save_parameters(spark: SparkSession, path: str, parameters: dict) -> None:
    Folder(spark, path).write_text(json.dumps(parameters, indent=2))


def load_parameters(spark: SparkSession, path: str) -> dict:
    return json.loads(Folder(spark, path).require("model").read_text())
