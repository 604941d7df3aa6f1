"""The data dictionary: what each column of the daily models means, and how filled and varied it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.functions.dates import calendar_days
from ludoframe.plans import daily
from ludoframe.preset import LINK_KINDS
from ludoframe.session import scratch_path

# Types as readers of the dictionary know them.
TYPE_NAMES = {"bigint": "long"}

MEANINGS = {
    "date": "Day of the catalogue snapshot",
    "game_id": "The item's number in the catalogue",
    "type": "Whether the item is a base game or an expansion",
    "name": "The item's primary name",
    "url": "Address of the item's page",
    "year_published": "Year of first publication, negative before the common era; missing if unknown",
    "min_players": "Fewest players the item is made for",
    "max_players": "Most players the item is made for",
    "play_time": "Playing time stated by the publisher, in minutes",
    "min_play_time": "Shortest playing time, in minutes",
    "max_play_time": "Longest playing time, in minutes",
    "num_ratings": "Number of users who rated the item",
    "avg_rating": "Mean of the users' ratings, from 1 to 10",
    "standard_deviation_rating": "Standard deviation of the users' ratings",
    "geek_rating": "Mean rating drawn towards the middle while ratings are few; the ranking follows it",
    "num_comments": "Number of users' comments",
    "num_complexity_ratings": "Number of users who rated the item's complexity",
    "avg_complexity_rating": "Mean complexity, from 1 (light) to 5 (heavy)",
    "avg_complexity": "Complexity as one of four bands",
    "num_own": "Number of users who own the item",
    "num_wishlist": "Number of users who wish for the item",
    "num_for_trade": "Number of users who offer the item for trade",
    "num_want_in_trade": "Number of users who look for the item in trade",
    "game_rank": "Overall rank, 1 being the best; missing if the item is not ranked",
    "suggested_player_count": "Number of players that the votes are about; a plus sign means more than that",
    "player_count_rating": "The option voted for at this number of players",
    "player_count_votes": "Votes for this option",
    "total_votes_by_player_count": "Votes for all options at this number of players",
    "total_votes": "Votes for all options at all numbers of players",
    "perc_by_player_count": "Share of this number of players' votes, in whole percent",
    "perc_total_votes": "Share of all the item's votes, in whole percent",
    "rank_by_player_count": "Place of the option at this number of players, by votes",
    "player_count_recommendation": "The option with most votes, if enough were cast",
    **{f"{kind}_id": f"Number of a {kind} linked to the item" for kind in LINK_KINDS},
    **{kind: f"Name of a {kind} linked to the item" for kind in LINK_KINDS},
}

CALENDAR_MEANINGS = {
    "date": "Calendar day",
    "year": "Year of the day",
    "month": "Month of the year, from 1",
    "day": "Day of the month, from 1",
    "day_of_week": "Day of the week, from Sunday = 1",
    "day_of_year": "Day of the year, from 1",
    "week_of_year": "Week of the year, from Monday on; 0 before the first Monday",
    "quarter": "Quarter of the year, from 1",
    "day_id": "Running number of the day in the calendar, from 1",
}


def describe(models: dict[str, DataFrame], meanings: dict[str, dict[str, str]]) -> DataFrame:
    """One row per column of each model, with its rows, NULLs and exact number of distinct values.

    The cells of a model become rows of column and value as text, so that all columns are counted in one
    aggregation, and repeated values merge before the shuffle. A model without rows keeps its entries.
    """
    spark = next(iter(models.values())).sparkSession
    entries, cells = [], []
    for model, df in models.items():
        columns = []
        for position, field in enumerate(df.schema, start=1):
            kind = field.dataType.simpleString()
            entries.append((model, position, field.name, TYPE_NAMES.get(kind, kind), meanings[model][field.name]))
            columns.append(F.struct(F.lit(position).cast("long").alias("position"), F.col(field.name).cast("string").alias("value")))
        cells.append(df.select(F.lit(model).alias("model"), F.inline(F.array(*columns))))
    values = reduce(DataFrame.unionByName, cells).groupBy("model", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("model", "position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    listed = spark.createDataFrame(entries, "model string, position long, column_name string, data_type string, description string")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return listed.join(F.broadcast(counts), ["model", "position"], "left").select("model", "position", "column_name", "data_type", *numbers, "description")


def write_document(dictionary: DataFrame, path: str) -> None:
    """Replace the Markdown document at ``path``: one table of all columns, a few dozen lines, in one file."""
    shown = ["model", "column_name", "data_type", "row_count", "null_count", "distinct_count", "description"]
    head = ["| Model | Column | Type | Rows | Missing | Distinct values | Meaning |", "| --- | --- | --- | --- | --- | --- | --- |"]
    line = F.format_string("| " + " | ".join(["%s"] * len(shown)) + " |", *shown)
    title = dictionary.sparkSession.createDataFrame([("", i, text) for i, text in enumerate(head)], "model string, position long, value string")
    lines = title.unionByName(dictionary.select("model", "position", line.alias("value")))
    lines.coalesce(1).sortWithinPartitions("model", "position").select("value").write.mode("overwrite").text(path)


def renew_dictionary(models: dict[str, DataFrame], path: str) -> DataFrame:
    """Replace the dictionary under ``path``: ``columns`` for queries and ``document`` for readers."""
    meanings = {model: CALENDAR_MEANINGS if model == "calendar_days" else MEANINGS for model in models}
    found = describe(models, meanings)
    found.write.mode("overwrite").parquet(f"{path}/columns")
    stored = found.sparkSession.read.schema(found.schema).parquet(f"{path}/columns")
    write_document(stored, f"{path}/document")
    return stored


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary of the ten daily models over all dates of a catalogue folder."""
    models = {"item_snapshot": daily.item_snapshot(spark, root)}
    models |= {f"{kind}_bridge": getattr(daily, f"{kind}_bridge")(spark, root) for kind in LINK_KINDS}
    models |= {"poll_votes": daily.poll_votes(spark, root), "poll_recommendations": daily.poll_recommendations(spark, root)}
    return renew_dictionary(models | {"calendar_days": calendar_days(spark)}, scratch_path(spark, "dictionary"))
