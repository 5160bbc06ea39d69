"""Match report job: infer the schedule from the archive, persist it, and compute audience metrics per match."""

from pyspark.sql import DataFrame

from pitchfeed.operators.matches import infer_schedule, with_audience_metrics
from pitchfeed.sinks.folders import FolderTable


def report_matches(posts: DataFrame, terms: DataFrame, schedule_path: str) -> DataFrame:
    """Overwrite the table at ``schedule_path`` with the inferred schedule, and return it with audience metrics."""
    schedule = infer_schedule(posts, terms)
    table = FolderTable(posts.sparkSession, schedule_path, schedule.schema)
    table.replace(schedule)
    return with_audience_metrics(table.read(), posts)
