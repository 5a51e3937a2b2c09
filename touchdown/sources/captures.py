"""Writing raw capture documents.

Documents are appended as lines ``<name><tab><JSON text>``, in gzip files under
a folder per UTC day: the text of a document repeats its field names for every
state, and takes a small part of its size when compressed.  A name is written once: a run that is repeated, or goes on
after a failure, adds only the documents that are missing.
``read_capture_folder`` reads them back, one row per document with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.schemas import STATE_NAMES
from touchdown.sources.store import folder_exists, materialize


def utc_label(epoch_seconds: str) -> F.Column:
    """'yyyyMMdd_HHmmss' of an epoch-second column in UTC, whatever the session
    time zone (the arithmetic is on a zone-less timestamp)."""
    return F.expr(
        f"date_format(timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00'), 'yyyyMMdd_HHmmss')"
    )


def write_documents(docs: DataFrame, target: str) -> None:
    """Append each row's ``document``, a JSON text without line breaks, under its
    unique ``name`` and its ``capture_day``.

    Only the days in ``docs`` are searched for documents stored before."""
    spark = docs.sparkSession
    if folder_exists(spark, target):
        days = [row[0] for row in docs.select("capture_day").distinct().collect()]
        stored = spark.read.schema("value string, capture_day string").text(target).where(F.col("capture_day").isin(days))
        names = stored.select(F.substring_index("value", "\t", 1).alias("name"))
        # Found by name alone, so that no document travels to be compared.
        missing = materialize(docs.select("name").join(names, "name", "left_anti").withColumnRenamed("name", "missing"))
        if missing.isEmpty():
            return
        docs = docs.join(missing, F.col("name").eqNullSafe(F.col("missing")), "left_semi")
    lines = docs.select("capture_day", F.concat("name", F.lit("\t"), "document").alias("value"))
    lines.write.mode("append").partitionBy("capture_day").text(target, compression="gzip")


def snapshot_documents(envelopes: DataFrame) -> DataFrame:
    """JSON text of each poll envelope {timestamp, aircraft_count, states},
    null fields written as JSON null, with its UTC label."""
    doc = F.struct(
        F.col("snapshot_time").alias("timestamp"),
        F.col("aircraft_count"),
        F.transform("states", lambda s: F.struct(*[s[n].alias(n) for n in STATE_NAMES])).alias("states"),
    )
    return envelopes.select(
        utc_label("snapshot_time").alias("label"),
        "snapshot_time",
        "aircraft_count",
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"),
    ).select("*", F.concat(F.lit("snapshot_"), "label").alias("name"), F.left("label", F.lit(8)).alias("capture_day"))


def relabelled_feed_documents(parsed_feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport-keyed capture documents from parsed station-feed responses.

    Every hour key is kept, even when no listed station remains under it;
    entries of the airports' stations are renamed to the airport code with
    their JSON values unchanged (null stays null, absent measures stay
    absent).  Rows are regrouped per document, a size the feed bounds."""
    valid = parsed_feed.where(F.col("reason").isNull())
    hours = valid.select("fetch_id", "fetched_at", F.explode_outer("hours").alias("hour", "entries"))
    entries = hours.select(
        "fetch_id", "fetched_at", "hour", F.explode_outer("entries").alias("station_id", "obs")
    )
    stations = airports.select("station_id", "airport")
    labelled = entries.join(stations, ["station_id"], "left")
    # Entries travel as JSON text (orderable) and become VARIANT again in the map.
    per_hour = labelled.groupBy("fetch_id", "fetched_at", "hour").agg(
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("airport").isNotNull(),
                    F.struct(F.col("airport"), F.to_json(F.col("obs")).alias("obs")),
                )
            )
        ).alias("kept")
    )
    inner = F.map_from_entries(
        F.transform("kept", lambda e: F.struct(e["airport"], F.parse_json(e["obs"])))
    )
    docs = per_hour.groupBy("fetch_id", "fetched_at").agg(
        F.collect_list(F.when(F.col("hour").isNotNull(), F.struct(F.col("hour"), inner.alias("entries"), F.size("kept").alias("n")))).alias("h")
    )
    by_hour = F.array_sort(
        "h", lambda a, b: F.when(a["hour"] < b["hour"], -1).when(a["hour"] > b["hour"], 1).otherwise(0)
    )
    document = F.to_json(
        F.map_from_entries(F.transform(by_hour, lambda x: F.struct(x["hour"], x["entries"])))
    )
    return docs.select(
        "fetch_id",
        utc_label("unix_seconds(fetched_at)").alias("label"),
        F.size("h").cast("bigint").alias("hours"),
        F.aggregate("h", F.lit(0), lambda acc, x: acc + x["n"]).cast("bigint").alias("entries"),
        document.alias("document"),
        # Names sort as the responses were fetched, also within a second.
        F.concat(
            F.lit("weather_"),
            utc_label("unix_seconds(fetched_at)"),
            F.format_string("_%06d_f%019d", F.pmod(F.unix_micros("fetched_at"), F.lit(1_000_000)), F.col("fetch_id")),
        ).alias("name"),
        F.left(utc_label("unix_seconds(fetched_at)"), F.lit(8)).alias("capture_day"),
    )
