"""Parse event files into warehouse rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from tideglass.functions.text import parse_json_strict
from tideglass.functions.times import parse_zoned_time
from tideglass.operators.core.joins import pruning_join
from tideglass.operators.core.ranking import first_per_key
from tideglass.operators.core.rejects import REJECT_REASON, with_reject_reason
from tideglass.operators.imagery.scenes import PAIR_KEYS

PATCH_KEY = (*PAIR_KEYS, "row_px", "col_px")
SCORES = ("mean_delta", "max_delta", "ndvi_score", "cnn_score", "confidence")
EVENT_COLUMNS = (*PATCH_KEY, "patch_size", *SCORES, "detected_at")
FILE_ORDER = ("file_path", "event_no")
OUTCOMES = ("loaded", "skipped", "rejected")

EVENT_FILE_PATTERN = r"/events/anomalies_([0-9]{8})_vs_([0-9]{8})\.json\z"


def parse_event_files(listing: DataFrame) -> DataFrame:
    """Parse event files into one row per array element, deduplicating files listed repeatedly.

    A file that isn't a JSON array produces one rejected row; an element without a position or an
    AOI is rejected individually. Rejected rows keep their ``text``. Files are parsed before the
    shuffle and only their elements are shuffled, so a large file is distributed across all tasks.
    """
    files = (
        listing.filter(col("file_path").rlike(EVENT_FILE_PATTERN))
        .select("file_path", "aoi_id", "file_text")
        .withColumn("_elements", parse_json_strict("file_text", "array<variant>"))
    )
    is_malformed = isnull("_elements")
    elements = (
        with_reject_reason(files, {"bad_file": is_malformed})
        .select(
            "file_path",
            "aoi_id",
            regexp_extract("file_path", EVENT_FILE_PATTERN, 1).alias("date_old"),
            regexp_extract("file_path", EVENT_FILE_PATTERN, 2).alias("date_new"),
            when(is_malformed, col("file_text")).alias("text"),
            REJECT_REASON,
            "_elements",
        )
        .select("*", posexplode_outer("_elements").alias("event_no", "_element"))
        .filter(isnotnull("event_no") | isnotnull(REJECT_REASON))
    )

    def extract_field(name: str, data_type: str) -> Column:
        return try_variant_get("_element", f"$.{name}", data_type)

    events = elements.withColumns(
        {
            "row_px": extract_field("row", "int"),
            "col_px": extract_field("col", "int"),
            "patch_size": extract_field("patch_size", "int"),
            **{score: extract_field(score, "double") for score in SCORES},
            "detected_at": parse_zoned_time(extract_field("detected_at", "string")),
        }
    )
    missing_position = isnull("row_px") | isnull("col_px")
    return (
        with_reject_reason(
            events, {"no_position": missing_position, "unknown_area": isnull("aoi_id")}
        )
        .select(
            *FILE_ORDER,
            *EVENT_COLUMNS,
            when(missing_position, coalesce("text", to_json("_element"))).alias("text"),
            REJECT_REASON,
        )
        .dropDuplicates(list(FILE_ORDER))
    )


def find_new_events(events: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the first event for each patch that is not yet in the warehouse.

    The warehouse scan is pruned to the incoming dates, and only rows matching the incoming files'
    AOIs and date pairs are shuffled.
    """
    incoming_pairs = events.select(*PAIR_KEYS).distinct()
    existing = pruning_join(
        warehouse.select(*PATCH_KEY), incoming_pairs, PAIR_KEYS, "date_new"
    ).distinct()
    return first_per_key(events, PATCH_KEY, FILE_ORDER).join(
        existing, list(PATCH_KEY), "left_anti"
    )


def lookup_stored_patches(patches: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return whether each distinct patch is in the warehouse, with its row count and minimum id."""
    requested_pairs = patches.select(*PAIR_KEYS).distinct()
    existing = pruning_join(
        warehouse.select(*PATCH_KEY, "id"), requested_pairs, PAIR_KEYS, "date_new"
    )
    counts = existing.groupBy(*PATCH_KEY).agg(
        count("*").alias("n"), F.min("id").alias("first_id")
    )
    joined = patches.select(*PATCH_KEY).distinct().join(counts, list(PATCH_KEY), "left")
    result_columns = (
        isnotnull("n").alias("is_stored"),
        zeroifnull("n").alias("copies"),
        "first_id",
    )
    return joined.select(*PATCH_KEY, *result_columns)


def element_counts(files: DataFrame, parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return each file with a ``readable`` flag and the :func:`load_counts` of its elements."""
    is_file_reject = isnull("event_no")
    malformed_files = parsed.filter(is_file_reject).select(
        "file_path", lit(False).alias("readable")
    )
    counts = load_counts(parsed.filter(~is_file_reject), loaded)
    file_stats = files.join(
        counts.unionByName(malformed_files, allowMissingColumns=True),
        "file_path",
        "left",
    )
    return file_stats.fillna({"readable": True, **dict.fromkeys(OUTCOMES, 0)})


def load_counts(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count the rows loaded, skipped as duplicates and rejected for each file."""
    return (
        parsed.select("file_path", REJECT_REASON, lit(False).alias("_loaded"))
        .unionByName(
            loaded.select("file_path", lit(True).alias("_loaded")),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            count_if("_loaded").alias("loaded"),
            count_if(~col("_loaded") & isnull(REJECT_REASON)).alias("usable"),
            count(REJECT_REASON).alias("rejected"),
        )
        .select(
            "file_path",
            "loaded",
            (col("usable") - col("loaded")).alias("skipped"),
            "rejected",
        )
    )
