"""Saved evaluation runs: merging metric files and ranking them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.operators.numbering import dense_index
from khonha.sources.files import read_labelled_csv
from khonha.sources.sinks import write_text

RUN_KEYS = ["input_type", "file_label", "row_no"]


def merge_runs(run_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each set of long metric cells with its input type and append them."""
    tagged = [df.select(F.lit(t).alias("input_type"), "file_label", "row_no", "column", "value")
              for t, df in run_sets.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def runs_from_folders(files: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """``{input_type: folder}`` to merged long cells read from the files table."""
    return merge_runs({t: read_labelled_csv(files, f) for t, f in folders.items()})


def run_metric(cells: DataFrame, column: str, alias: str, kind: str = "double") -> DataFrame:
    """One row per run with one named column cast to ``kind`` (null if absent)."""
    runs = cells.select(*RUN_KEYS).distinct()
    picked = (cells.where(F.col("column") == column)
              .groupBy(*RUN_KEYS).agg(F.first("value").alias("_v")))
    return (runs.join(picked, RUN_KEYS, "left")
            .withColumn(alias, F.col("_v").try_cast(kind)).drop("_v"))


def wide_runs(cells: DataFrame) -> DataFrame:
    """One row per run with every metric column; values stay text."""
    return cells.groupBy(*RUN_KEYS).pivot("column").agg(F.first("value"))


METRICS = {"accuracy10": "Accuracy@10", "precision10": "Precision@10", "recall10": "Recall@10",
           "mrr10": "MRR@10", "ndcg10": "NDCG@10", "map100": "MAP@100"}


def metric_leaderboard(cells: DataFrame) -> DataFrame:
    """Runs ranked like :func:`leaderboard`, each with its six cosine metrics."""
    names = ["epoch", "steps", *[f"cos_sim-{m}" for m in METRICS.values()]]
    runs = cells.groupBy(*RUN_KEYS).pivot("column", names).agg(F.first("value")).select(
        *RUN_KEYS, *[F.col(c).try_cast("bigint").alias(c) for c in names[:2]],
        *[F.col(f"`cos_sim-{m}`").try_cast("double").alias(c) for c, m in METRICS.items()])
    return dense_index(runs, [F.col("accuracy10").desc_nulls_last(), "file_label", "input_type",
                              "epoch", "row_no"], "index").select(
        "index", "file_label", "input_type", "epoch", "steps", *METRICS)


def save_run(means: DataFrame, folder: str, label: str) -> None:
    """Write one run's mean metrics as the CSV file ``{folder}/{label}.csv``.

    ``means`` has one row with ``cos_sim-`` columns; the file gets epoch and
    steps of -1, as for a finished encoder.  An earlier file of that name is
    replaced, so a run that is evaluated again does not count twice.
    """
    row = means.select(*[c for c in means.columns if c.startswith("cos_sim-")]).first().asDict()
    cells = {"epoch": -1, "steps": -1} | {c: "" if v is None else v for c, v in row.items()}
    write_text(means.sparkSession, f"{folder}/{label}.csv",
               ",".join(cells) + "\n" + ",".join(map(str, cells.values())) + "\n")


def leaderboard(cells: DataFrame, by: str = "cos_sim-Accuracy@10",
                with_row: bool = False) -> DataFrame:
    """Runs ranked by one metric, best first, missing values last.

    ``with_row`` keeps ``row_no``, which tells the runs of one file apart.

    ``index`` counts from 0 by the metric descending, then file label, input
    type and epoch ascending.
    """
    keyed = run_metric(cells, by, "acc10")
    for name in ("epoch", "steps"):
        keyed = keyed.join(run_metric(cells, name, name, "bigint"), RUN_KEYS)
    order = [F.col("acc10").desc_nulls_last(), F.col("file_label").asc(),
             F.col("input_type").asc(), F.col("epoch").asc(), F.col("row_no").asc()]
    return dense_index(keyed, order, "index").select(
        "index", "file_label", "input_type", *(["row_no"] if with_row else []),
        "epoch", "steps", "acc10")


def rank_runs(cells: DataFrame, metric: str) -> DataFrame:
    """Every run ranked by ``metric`` (as double), best first, nulls last."""
    keyed = run_metric(cells, metric, "value")
    order = [F.col("value").desc_nulls_last(), F.col("file_label").asc(),
             F.col("input_type").asc(), F.col("row_no").asc()]
    return dense_index(keyed, order, "index").select(
        "index", "file_label", "input_type", "row_no", "value")


def best_run(board: DataFrame) -> DataFrame:
    """Label and input type of the run at index 0."""
    return board.where(F.col("index") == 0).select("file_label", "input_type")


def filter_runs(board: DataFrame, substring: str) -> DataFrame:
    """Runs whose label contains ``substring`` literally (case-sensitive)."""
    return board.where(F.col("file_label").contains(F.lit(substring)))
