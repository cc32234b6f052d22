"""Suggestions for mistyped series ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from almanac.functions import ids


def shortened(text: Column, removed: int) -> Column:
    """A text and all texts that arise from it by leaving out up to ``removed``
    characters, each once."""
    forms = F.array(text)
    for _ in range(removed):
        # Every form without each of its characters in turn, beside the forms themselves.
        cut = F.flatten(F.transform(forms, lambda form: F.when(
            F.length(form) > 0, F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.concat(
                F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))))
            .otherwise(F.array().cast("array<string>"))))
        forms = F.array_distinct(F.concat(forms, cut))
    return forms


def suggest_series_ids(requests: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every typed id that got no document, the catalog series probably meant.

    Two ids within ``max_distance`` edits become equal when up to that many
    characters are left out of each.  Both sides are therefore indexed by their
    shortened forms and joined on these; only pairs that meet are compared, so the
    work grows with the ids and not with their product.  Typed ids too long to match
    any catalog id aren't indexed, which bounds the number of forms.

    Outer white space and case are ignored.  The closest series wins, ties go to the
    smallest id; both columns are null when none is close enough.
    """
    raw = F.col("raw_id")
    typed = (requests.select(F.upper(ids.strip_space(raw)).alias("typed_id"), ids.normalized_id(raw).alias("series_id"))
             .where("typed_id <> ''").groupBy("typed_id", "series_id").agg(F.count("*").alias("requests")))
    known = catalog.select("series_id")
    failed = (typed.where("series_id IS NULL")
              .unionByName(typed.where("series_id IS NOT NULL").join(known, "series_id", "left_anti"))
              .groupBy("typed_id").agg(F.sum("requests").alias("requests")))
    longest = known.select(F.max(F.length("series_id"))).scalar()
    forms = known.select("series_id", F.explode(shortened(F.col("series_id"), max_distance)).alias("form"))
    # Both sides hold up to a hundred forms an id: they are shuffled, never sent to all tasks.
    near = (failed.where(F.length("typed_id") <= longest + max_distance)
            .select("typed_id", F.explode(shortened(F.col("typed_id"), max_distance)).alias("form"))
            .join(forms.hint("merge"), "form").select("typed_id", "series_id").distinct()
            .withColumn("distance", F.levenshtein("typed_id", "series_id"))
            .where(F.col("distance") <= max_distance))
    best = near.groupBy("typed_id").agg(F.min(F.struct("distance", "series_id")).alias("best"))
    return failed.join(best, "typed_id", "left").select(
        "typed_id", "requests", F.col("best.series_id").alias("suggested_id"), F.col("best.distance").alias("distance"))
