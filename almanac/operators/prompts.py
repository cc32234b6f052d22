"""Model prompts for posted summary requests and series documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import bodies, values

# Fixed prompt text for series documents, line by line.
SERIES_HEADER = "Please provide a clear and concise summary of the following economic data:"
SERIES_FOOTER = [
    "",
    "Please provide:",
    "1. A brief overview of what this economic indicator represents",
    "2. Key trends or patterns visible in the recent data",
    "3. Any notable observations or insights",
    "4. Keep the summary concise (2-3 paragraphs maximum)",
]
# Fixed prompt text for any other JSON object.
GENERIC_HEADER = "Please provide a clear and concise summary of the following data:"
GENERIC_FOOTER = "Provide key insights and trends in 2-3 paragraphs."

PROMPT_OBSERVATIONS = 10

_INFO_SCHEMA = ("struct<id:string,title:string,units:string,frequency:string,"
                "seasonal_adjustment:string>")
_POSTED_OBS_SCHEMA = "array<struct<date:string,value:string>>"


def route_of(data: Column) -> Column:
    """'series' for a JSON object with both series_info and observations
    keys, 'generic' for any other object, 'invalid' for anything else."""
    keys = F.when(bodies.is_one_object(data), F.json_object_keys(data))
    return (F.when(keys.isNull(), F.lit("invalid"))
            .when(F.array_contains(keys, "series_info") & F.array_contains(keys, "observations"),
                  F.lit("series"))
            .otherwise(F.lit("generic")))


def route_documents(posted: DataFrame) -> DataFrame:
    """The prompt route of every posted summary document."""
    return posted.select("summary_id", route_of(F.col("data")).alias("route"))


def _na(col: Column) -> Column:
    return F.coalesce(col, F.lit("N/A"))


def series_prompt(info: Column, observations: Column, n: int = PROMPT_OBSERVATIONS) -> Column:
    """The prompt text for a series: metadata lines, the first ``n``
    observations ('No data available' for a null value), and the request."""
    shown = F.slice(F.coalesce(observations, F.array()), 1, n)
    lines = F.transform(shown, lambda o: F.concat(
        F.lit("- "), _na(o["date"]), F.lit(": "),
        F.coalesce(values.shortest_repr(o["value"]), F.lit("No data available"))))
    head = F.concat_ws(
        "\n",
        F.lit(SERIES_HEADER), F.lit(""), F.lit("Series Information:"),
        F.concat(F.lit("- Title: "), _na(info["title"])),
        F.concat(F.lit("- Series ID: "), _na(info["id"])),
        F.concat(F.lit("- Units: "), _na(info["units"])),
        F.concat(F.lit("- Frequency: "), _na(info["frequency"])),
        F.concat(F.lit("- Seasonal Adjustment: "), _na(info["seasonal_adjustment"])),
        F.lit(""),
        F.format_string("Recent Observations (showing %d most recent):", F.size(shown)),
    )
    body = F.array_join(F.transform(lines, lambda s: F.concat(s, F.lit("\n"))), "")
    tail = "".join(f"{line}\n" for line in SERIES_FOOTER)
    return F.concat(head, F.lit("\n"), body, F.lit(tail))


def series_prompts(documents: DataFrame, n: int = PROMPT_OBSERVATIONS) -> DataFrame:
    """One prompt per series document."""
    return documents.select("series_id",
                            series_prompt(F.col("series_info"), F.col("observations"), n)
                            .alias("prompt"))


def generic_prompt(data: Column) -> Column:
    """The prompt for any JSON object: the posted text exactly as given."""
    return F.concat(F.lit(GENERIC_HEADER + "\n\n"), data, F.lit("\n\n" + GENERIC_FOOTER + "\n"))


def generic_prompts(posted: DataFrame) -> DataFrame:
    """Prompts for posted documents routed 'generic'."""
    return (posted.filter(route_of(F.col("data")) == "generic")
            .select("summary_id", generic_prompt(F.col("data")).alias("prompt")))


def table_record_prompts(table: DataFrame, columns: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One generic prompt for each record of any table: the listed columns (all
    by default) as one JSON object, in their order, nulls included.  ``keep`` names
    columns to return beside the prompt.  Numbers that JSON can't hold (NaN and
    infinite ones) become strings."""
    def column(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    record = F.to_json(F.struct(*[column(c) for c in columns or table.columns]), {"ignoreNullFields": "false"})
    return table.select(*[column(c) for c in keep], generic_prompt(record).alias("prompt"))


def posted_parts(posted: DataFrame) -> DataFrame:
    """Posted documents with ``route`` and, parsed once each, their
    ``_info`` struct and ``_obs`` array (numbers kept as the doubles they
    denote).  Each part is parsed on its own so a malformed part does not
    hide the other."""
    parts = F.from_json(F.col("data"), "series_info string, observations string")
    return (posted
            .select("summary_id", "data", route_of(F.col("data")).alias("route"),
                    parts.alias("_parts"))
            .select("summary_id", "data", "route",
                    F.from_json(F.col("_parts.series_info"), _INFO_SCHEMA).alias("_info"),
                    F.from_json(F.col("_parts.observations"), _POSTED_OBS_SCHEMA).alias("_raw_obs"))
            .select("summary_id", "data", "route", "_info",
                    F.transform("_raw_obs", lambda o: F.struct(
                        o["date"].alias("date"), o["value"].try_cast("double").alias("value")))
                    .alias("_obs")))


def summary_prompts(posted: DataFrame) -> DataFrame:
    """Prompt for every posted summary request, series or generic form by
    route; null for invalid documents."""
    parsed = posted_parts(posted)
    prompt = (F.when(F.col("route") == "series", series_prompt(F.col("_info"), F.col("_obs")))
              .when(F.col("route") == "generic", generic_prompt(F.col("data"))))
    return parsed.select("summary_id", "route", prompt.alias("prompt"))


def prompt_size_stats(prompts: DataFrame) -> DataFrame:
    """Per route: prompt count, mean and largest length in characters."""
    # Null prompts are skipped by the aggregates themselves; a row filter on
    # the prompt would be pushed below the document parse and re-run it.
    return (prompts.groupBy("route")
            .agg(F.count("prompt").alias("prompts"),
                 F.avg(F.length("prompt")).alias("mean_chars"),
                 F.max(F.length("prompt")).cast("bigint").alias("max_chars"))
            .filter(F.col("prompts") > 0))


def posted_document_checks(posted: DataFrame) -> DataFrame:
    """Checks on posted series documents: listed versus declared counts,
    null values and presence of a titled series_info object."""
    data = F.col("data")
    parsed = (posted.filter(route_of(data) == "series")
              .select("summary_id",
                      F.from_json(data, "series_info string, observations string").alias("_p"),
                      F.from_json(data, "observation_count bigint")["observation_count"]
                      .alias("declared_count"))
              .select("summary_id", "declared_count",
                      F.json_array_length("_p.observations").alias("_n"),
                      F.from_json("_p.observations", "array<struct<value:string>>").alias("_els"),
                      F.json_object_keys("_p.series_info").isNotNull().alias("_is_obj"),
                      F.from_json("_p.series_info", "title string")["title"].alias("_title")))
    n_listed, declared = F.col("_n"), F.col("declared_count")
    nulls = F.when(n_listed.isNull(), F.lit(0)).otherwise(
        F.coalesce(F.size(F.filter("_els", lambda o: o["value"].isNull())), F.lit(0)))
    has_info = F.col("_is_obj") & F.col("_title").isNotNull() & (F.col("_title") != "")
    return parsed.select(
        "summary_id", n_listed.cast("int").alias("n_listed"), declared.alias("declared_count"),
        F.coalesce(n_listed.isNotNull() & declared.isNotNull() & (n_listed == declared),
                   F.lit(False)).alias("count_matches"),
        nulls.cast("int").alias("null_values"),
        F.coalesce(has_info, F.lit(False)).alias("has_info"))
