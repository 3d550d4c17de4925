"""Landed responses of the GPU metrics service, flattened into tables.

Each response body is parsed once with ``try_parse_json`` into a VARIANT;
a body that is not valid JSON parses to NULL instead of failing the job.
Range responses carry ``values: [[ts, "v"], ...]`` per series and instant
(inventory) responses carry ``value: [ts, "v"]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_COLUMNS = {"response_id": "long", "instance": "string", "gpu": "string", "ts_s": "long", "util": "double"}
QUARANTINE_COLUMNS = {"response_id": "long", "query_kind": "string", "node": "string", "fetched_s": "long", "http_status": "int", "reason": "string"}
RESULT_TYPE = "array<struct<metric:map<string,string>,values:array<array<string>>,value:array<string>>>"


def _parsed(responses: DataFrame) -> DataFrame:
    v = F.try_parse_json("body")
    return responses.withColumn("_json", v).withColumns(
        {
            "_status": F.try_variant_get(F.col("_json"), "$.status", "string"),
            "_result": F.try_variant_get(F.col("_json"), "$.data.result", RESULT_TYPE),
        }
    )


def _good(ok_status: bool = False) -> Column:
    """A usable response: valid JSON with status ``success`` and a result list.

    Inventory responses (``ok_status``) qualify on HTTP 200, valid JSON and
    status ``success`` alone; one without a result list simply lists no GPU.
    """
    cond = F.col("_json").isNotNull() & (F.col("_status") == "success")
    if ok_status:
        return cond & (F.col("http_status") == 200)
    return cond & F.col("_result").isNotNull()


def _number_text_to_double(text: Column) -> Column:
    t = F.trim(text)
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).otherwise(t.try_cast("double"))


def gpu_samples_from_responses(responses: DataFrame) -> DataFrame:
    """One row per ``[timestamp, value]`` pair of the range responses.

    Responses that are not valid JSON, report an error or lack
    ``data.result`` give no rows. ``ts_s`` is the timestamp rounded down to
    whole seconds; ``util`` is the value as a double, ``NaN`` kept and other
    text NULL. Pairs are not deduplicated.
    """
    series = (
        _parsed(responses.where(F.col("query_kind") == "range"))
        .where(_good())
        .select("response_id", F.explode("_result").alias("_s"))
    )
    return series.select("response_id", "_s", F.explode("_s.values").alias("_p")).select("response_id", *_sample())


def _sample() -> list[Column]:
    """A sample's columns from its series ``_s`` and its pair ``_p``."""
    return [
        F.col("_s.metric").getItem("instance").alias("instance"),
        F.col("_s.metric").getItem("gpu").alias("gpu"),
        F.floor(F.get(F.col("_p"), 0).try_cast("double")).cast("long").alias("ts_s"),
        _number_text_to_double(F.get(F.col("_p"), 1)).alias("util"),
    ]


def _fault() -> Column:
    """Why a parsed response can't be used; NULL if it can."""
    return (
        F.when(F.col("_json").isNull(), F.lit("invalid_json"))
        .when(F.coalesce(F.col("_status"), F.lit("")) != "success", F.lit("error_status"))
        .when(F.col("_result").isNull(), F.lit("missing_result"))
    )


def write_responses(responses: DataFrame, path: str) -> None:
    """Write the samples of the range responses and the unusable responses to ``path``, parsing each body once.

    A row with a ``reason`` is an unusable response (see ``quarantined_responses``),
    any other a sample (see ``gpu_samples_from_responses``). They share their
    files: a folder for each would make every task sort all its samples first.
    """
    series = F.when(_fault().isNull() & (F.col("query_kind") == "range"), F.col("_result"))
    known = [c for c in QUARANTINE_COLUMNS if c != "reason"]
    rows = _parsed(responses).select(*known, _fault().alias("reason"), F.explode_outer(series).alias("_s"))
    pairs = rows.select(*known, "reason", "_s", F.posexplode_outer("_s.values").alias("_at", "_p"))
    # What a sample has in common with its response stays in the response.
    described = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in known if c != "response_id"]
    found = pairs.where(F.col("reason").isNotNull() | F.col("_at").isNotNull())
    found.select("response_id", *described, "reason", *_sample()).write.mode("overwrite").parquet(path)


def written_responses(spark: SparkSession, root: str, outcome: str, parts: list[str] | None = None) -> DataFrame:
    """The ``samples`` or ``quarantine`` rows that ``write_responses`` wrote to folders under ``root``, or to ``parts`` of them."""
    columns = SAMPLE_COLUMNS if outcome == "samples" else QUARANTINE_COLUMNS
    schema = ", ".join(f"{name} {kind}" for name, kind in {**columns, "reason": "string"}.items())
    if parts is not None and not parts:
        return spark.createDataFrame([], schema).select(*columns)
    paths = [root] if parts is None else [f"{root}/{part}" for part in parts]
    # Folders are read at any depth, as tables written earlier have one for each outcome.
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    return rows.where(F.col("reason").isNull() if outcome == "samples" else F.col("reason").isNotNull()).select(*columns)


def quarantined_responses(responses: DataFrame, query_kind: str | None = None) -> DataFrame:
    """Responses whose body does not parse or reports an error, with the reason."""
    rows = responses if query_kind is None else responses.where(F.col("query_kind") == query_kind)
    known = [c for c in QUARANTINE_COLUMNS if c != "reason"]
    return _parsed(rows).select(*known, _fault().alias("reason")).where(F.col("reason").isNotNull())


def inventory_series(responses: DataFrame) -> DataFrame:
    """One row per series of every successful instant (inventory) response."""
    rows = _parsed(responses.where(F.col("query_kind") == "instant")).where(_good(ok_status=True))
    return rows.select("response_id", "fetched_s", F.explode("_result").alias("_s")).select(
        "response_id",
        "fetched_s",
        F.col("_s.metric").getItem("instance").alias("instance"),
        F.col("_s.metric").getItem("gpu").alias("gpu"),
        F.col("_s.metric").getItem("name").alias("gpu_model"),
    )


def latest_gpu_inventory(responses: DataFrame) -> DataFrame:
    """The GPU series of the latest successful inventory response.

    The latest response (largest ``fetched_s``, then ``response_id``) is
    found with one aggregate over the qualifying responses; only its body is
    then flattened. Series without an ``instance`` label are dropped.
    """
    parsed = _parsed(responses.where(F.col("query_kind") == "instant")).where(_good(ok_status=True))
    latest = parsed.agg(F.max(F.struct("fetched_s", "response_id")).alias("_k")).select(
        F.col("_k.response_id").alias("_rid")
    )
    chosen = parsed.join(latest, F.col("response_id") == F.col("_rid"), "left_semi")
    return (
        chosen.select(F.explode("_result").alias("_s"))
        .select(
            F.col("_s.metric").getItem("instance").alias("instance"),
            F.col("_s.metric").getItem("gpu").alias("gpu"),
            F.col("_s.metric").getItem("name").alias("gpu_model"),
        )
        .where(F.col("instance").isNotNull())
    )


def last_known_gpus(responses: DataFrame) -> DataFrame:
    """Each host's GPUs in the latest successful inventory response that names it.

    Hosts since retired are thus included. A host whose series there have no
    ``gpu`` label has one row with a NULL ``gpu``.
    """
    named = inventory_series(responses).where(F.col("instance").isNotNull())
    per_response = named.groupBy("instance", "fetched_s", "response_id").agg(F.collect_set("gpu").alias("gpus"))
    latest = per_response.groupBy("instance").agg(F.max(F.struct("fetched_s", "response_id", "gpus")).alias("_last"))
    return latest.select("instance", F.explode_outer("_last.gpus").alias("gpu"))


def gpu_inventory_history(responses: DataFrame) -> DataFrame:
    """GPU count per host in every successful inventory response.

    Hosts seen in any response but absent from one get a row with count 0
    for it. The set of hosts is one bounded aggregate (hosts of the
    cluster), attached to each response and exploded, so every response
    lists every host.
    """
    series = inventory_series(responses).where(F.col("instance").isNotNull())
    counts = series.groupBy("response_id", "instance").agg(F.count_distinct("gpu").alias("gpu_count"))
    per_response = counts.groupBy("response_id").agg(
        F.map_from_entries(F.collect_list(F.struct("instance", "gpu_count"))).alias("_counts")
    )
    qualifying = (
        _parsed(responses.where(F.col("query_kind") == "instant"))
        .where(_good(ok_status=True))
        .select("response_id", "fetched_s")
    )
    hosts = series.agg(F.array_sort(F.collect_set("instance")).alias("_hosts"))
    grid = (
        qualifying.join(per_response, "response_id", "left")
        .join(F.broadcast(hosts), how="inner", on=F.lit(True))
        .select("response_id", "fetched_s", "_counts", F.explode("_hosts").alias("instance"))
    )
    return grid.select(
        "response_id",
        "fetched_s",
        "instance",
        F.coalesce(F.try_element_at(F.col("_counts"), F.col("instance")), F.lit(0)).cast("long").alias("gpu_count"),
    )
