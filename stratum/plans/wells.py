"""Groundwater wells: from staged raw documents to the keyed mart.

Staged documents (``well_docs``) carry ``attrs`` as ``array<struct<key, kind, text>>`` and
``geometry`` as ``array<struct<key, text>>``.  The transform resolves alias spellings, cleans
and range-checks values, keeps the first document per cleaned id, validates, scores, and
keeps the last document per stored (100-character) id before merging into the mart.

Order matters: ids are resolved and deduplicated
before anything else, flags are taken before defaults are filled, and the completeness
score is taken after them.  Everything is one DataFrame plan: the only shuffles are the
first-per-id aggregation, the last-per-stored-id aggregation and the merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import bins, fields, numbers, text
from stratum.operators import dedupe, merge, validate
from stratum.session import new_run_folder, read_table
from stratum.sources.snapshots import SnapshotTable

# Raw key spellings, in lookup order, for the well id and every mart field.
ID_ALIASES = ("WELL_ID", "Well_ID", "well_id")
SOURCE_NAME_ALIASES = ("SOURCENAM", "sourcenam")
SOURCE_TYPE_ALIASES = ("SOURCETYP", "sourcetyp")
COUNTY_ALIASES = ("COUNTY", "county")
TOWNLAND_ALIASES = ("TOWNLAND", "townland")
HOLE_DEPTH_ALIASES = ("HOLEDEPTHM", "holedepthm")
BEDROCK_DEPTH_ALIASES = ("DTB_M", "dtb_m")
DRILL_DATE_ALIASES = ("DRILL_DATE", "drill_date")
YIELD_ALIASES = ("YIELD_M3D", "yield_m3d", "YIELD", "yield")
ABSTRACTION_ALIASES = ("ABSTRACTIO", "abstractio", "ABSTRACTION", "abstraction")
X_ALIASES = ("X", "x")
Y_ALIASES = ("Y", "y")
ACCURACY_ALIASES = ("LOC_ACC", "loc_acc", "LOCACC", "locacc")

# Column limits of the mart: ids and purposes are cut to 100 characters, names to 255;
# longer source types (50), counties (100) and accuracies (50) reject the row.
ID_LENGTH = 100
NAME_LENGTH = 255
PURPOSE_LENGTH = 100
SOURCE_TYPE_MAX = 50
COUNTY_MAX = 100
ACCURACY_MAX = 50

# Valid ranges: hole depth 0..5000 m, depth to bedrock 0..1000 m; the national grid box is
# 0 < x < 1,000,000 and 0 < y < 1,200,000; stored measures overflow at 1e8.
HOLE_DEPTH_RANGE = (0.0, 5000.0)
BEDROCK_DEPTH_RANGE = (0.0, 1000.0)
GRID_X_MAX = 1000000.0
GRID_Y_MAX = 1200000.0
STORAGE_LIMIT = 1e8

# Completeness weights per non-null field, capped at 100.
COMPLETENESS_WEIGHTS = (
    ("well_id", 15), ("source_type", 15), ("county", 15),
    ("_hole_filled", 10), ("_bedrock_filled", 10), ("_x", 10), ("_y", 10),
    ("_yield_filled", 5), ("drill_year", 5), ("townland", 5),
)
COMPLETENESS_CAP = 100

MART_COLUMNS = (
    "id", "well_id", "source_name", "source_type", "county", "townland", "hole_depth_m",
    "depth_to_bedrock_m", "drill_year", "yield_m3_day", "yield_category", "abstraction_purpose",
    "coord_x", "coord_y", "location_accuracy", "data_completeness_score", "has_yield_data",
    "has_depth_data", "has_location_data", "processed_at",
)
MART_SCHEMA = (
    "id bigint, well_id string, source_name string, source_type string, county string, "
    "townland string, hole_depth_m decimal(8,2), depth_to_bedrock_m decimal(8,2), drill_year int, "
    "yield_m3_day decimal(10,2), yield_category string, abstraction_purpose string, "
    "coord_x decimal(12,4), coord_y decimal(12,4), location_accuracy string, "
    "data_completeness_score int, has_yield_data boolean, has_depth_data boolean, "
    "has_location_data boolean, processed_at timestamp"
)

COUNTER_COLUMNS = (
    "total", "valid", "missing_well_id", "duplicates", "validation_errors", "missing_county",
    "invalid_depth", "invalid_coordinates", "has_yield", "has_depth",
)


def _text_of(c: Column) -> Column:
    return c["text"]


ALL_FIELD_ALIASES = (
    SOURCE_NAME_ALIASES + SOURCE_TYPE_ALIASES + COUNTY_ALIASES + TOWNLAND_ALIASES
    + HOLE_DEPTH_ALIASES + BEDROCK_DEPTH_ALIASES + DRILL_DATE_ALIASES + YIELD_ALIASES
    + ABSTRACTION_ALIASES + X_ALIASES + Y_ALIASES + ACCURACY_ALIASES
)


def _with_entries(df: DataFrame, keys) -> tuple[DataFrame, dict[str, Column]]:
    """Look every raw key up once (as its own column) so later rules reuse the result."""
    names = {k: f"_e{i}" for i, k in enumerate(keys)}
    extracted = df.select("*", *[fields.entry(F.col("attrs"), k).alias(n) for k, n in names.items()])
    return extracted, {k: F.col(n) for k, n in names.items()}


def clean_id(docs: DataFrame, keep_gaps: bool = False) -> DataFrame:
    """``docs`` with ``well_id``: the first truthy id alias, cleaned (NULL when missing).

    With ``keep_gaps`` it is the first alias that is an id once cleaned.
    """
    extracted, e = _with_entries(docs, ID_ALIASES)
    values = [e[k] for k in ID_ALIASES]
    found = fields.first_usable(values, text.clean_text) if keep_gaps else text.clean_text(_text_of(fields.first_truthy(values)))
    return extracted.select(*docs.columns, found.alias("well_id"))


def id_dedupe(docs: DataFrame) -> DataFrame:
    """Every document's cleaned id and status: 'first', 'duplicate' or 'missing_key'."""
    ids = clean_id(docs.select("ingest_seq", "attrs")).select("ingest_seq", "well_id")
    return dedupe.tag_first_occurrence(ids, "well_id", "ingest_seq")


def first_ids(docs: DataFrame) -> DataFrame:
    """Each cleaned id with the ``ingest_seq`` of its first document."""
    ids = clean_id(docs.select("ingest_seq", "attrs")).where(F.col("well_id").isNotNull())
    return ids.groupBy("well_id").agg(F.min("ingest_seq").alias("ingest_seq"))


def resolve_documents(docs: DataFrame, keep_gaps: bool = False) -> DataFrame:
    """Resolve, clean, check, flag, default, score and validate documents, row by row.

    Input columns: ``well_id``, ``ingest_seq``, ``attrs``, ``geometry``.  The output keeps
    every intermediate flag so that the counters and the quarantine derive from it.

    ``keep_gaps`` keeps missing measures NULL instead of 0 and leaves defaults out of the
    score.  A field then takes its first alias with a usable value, so junk hides no later one.
    """
    extracted, e = _with_entries(docs, ALL_FIELD_ALIASES)

    def resolved(aliases, read) -> Column:
        values = [e[k] for k in aliases]
        return fields.first_usable(values, read) if keep_gaps else read(_text_of(fields.first_truthy(values)))

    def resolved_text(aliases) -> Column:
        return resolved(aliases, text.clean_text)

    def resolved_number(aliases, allow_infinity: bool = False) -> Column:
        return resolved(aliases, lambda c: numbers.parse_number(c, allow_infinity))

    def coordinate(aliases, geometry_key: str) -> Column:
        """First truthy coordinate alias, else the geometry's value (NULL without geometry)."""
        chosen = fields.geometry_text(F.col("geometry"), geometry_key)
        if keep_gaps:
            return F.coalesce(resolved_number(aliases), numbers.parse_number(chosen))
        for k in reversed(aliases):
            chosen = F.when(fields.is_truthy(e[k]), _text_of(e[k])).otherwise(chosen)
        return numbers.parse_number(chosen)

    step1 = extracted.select(
        "ingest_seq",
        "well_id",
        resolved_text(SOURCE_NAME_ALIASES).alias("_source_name"),
        resolved_text(SOURCE_TYPE_ALIASES).alias("_source_type"),
        resolved_text(COUNTY_ALIASES).alias("_county"),
        resolved_text(TOWNLAND_ALIASES).alias("_townland"),
        resolved_text(ABSTRACTION_ALIASES).alias("_abstraction"),
        resolved_text(ACCURACY_ALIASES).alias("_accuracy"),
        resolved_number(HOLE_DEPTH_ALIASES).alias("_hole_raw"),
        resolved_number(BEDROCK_DEPTH_ALIASES).alias("_bedrock_raw"),
        numbers.epoch_ms_year(resolved_number(DRILL_DATE_ALIASES)).alias("drill_year"),
        resolved_number(YIELD_ALIASES, allow_infinity=True).alias("_yield_any"),
        coordinate(X_ALIASES, "x").alias("_x_raw"),
        coordinate(Y_ALIASES, "y").alias("_y_raw"),
    )
    hole = numbers.in_range(F.col("_hole_raw"), *HOLE_DEPTH_RANGE)
    bedrock = numbers.in_range(F.col("_bedrock_raw"), *BEDROCK_DEPTH_RANGE)
    yield_value = numbers.finite(F.col("_yield_any"))
    x, y = F.col("_x_raw"), F.col("_y_raw")
    both_given = x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0)
    in_box = (x > 0) & (x < GRID_X_MAX) & (y > 0) & (y < GRID_Y_MAX)
    step2 = step1.select(
        "*",
        hole.alias("_hole"),
        bedrock.alias("_bedrock"),
        (F.col("_hole_raw").isNotNull() & hole.isNull()).alias("invalid_depth"),
        yield_value.alias("_yield"),
        F.when(both_given & ~in_box, F.lit(None).cast("double")).otherwise(x).alias("_x"),
        F.when(both_given & ~in_box, F.lit(None).cast("double")).otherwise(y).alias("_y"),
        (both_given & in_box).alias("has_location_data"),
        (both_given & ~in_box).alias("invalid_coordinates"),
    )
    step3 = step2.select(
        "*",
        (F.col("_hole").isNotNull() | F.col("_bedrock").isNotNull()).alias("has_depth_data"),
        F.col("_yield").isNotNull().alias("has_yield_data"),
        bins.left_closed_band(F.col("_yield"), bins.YIELD_BAND_EDGES, bins.YIELD_BAND_LABELS, bins.UNKNOWN).alias(
            "yield_category"
        ),
        text.default(text.cut(F.col("_source_name"), NAME_LENGTH), bins.UNKNOWN).alias("source_name"),
        text.default(F.col("_source_type"), bins.UNKNOWN).alias("source_type"),
        text.default(F.col("_county"), bins.UNKNOWN).alias("county"),
        F.col("_county").isNull().alias("missing_county"),
        text.cut(F.col("_townland"), NAME_LENGTH).alias("townland"),
        text.default(text.cut(F.col("_abstraction"), PURPOSE_LENGTH), bins.UNKNOWN).alias("abstraction_purpose"),
        text.default(F.col("_accuracy"), bins.UNKNOWN).alias("location_accuracy"),
        *[(F.col(c) if keep_gaps else F.coalesce(F.col(c), F.lit(0.0))).alias(f"{c}_filled") for c in ("_hole", "_bedrock", "_yield")],
    )
    undefaulted = {"source_type": "_source_type", "county": "_county"} if keep_gaps else {}
    score = sum(F.when(F.col(undefaulted.get(c, c)).isNotNull(), F.lit(w)).otherwise(F.lit(0)) for c, w in COMPLETENESS_WEIGHTS)
    rules = [
        ("source_type_too_long", F.length(F.col("_source_type")) > SOURCE_TYPE_MAX),
        ("county_too_long", F.length(F.col("_county")) > COUNTY_MAX),
        ("location_accuracy_too_long", F.length(F.col("_accuracy")) > ACCURACY_MAX),
        ("negative_yield", F.col("_yield_any") < 0),
        ("yield_overflow", F.col("_yield_any") >= STORAGE_LIMIT),
        ("coordinate_overflow", (F.abs(F.col("_x")) >= STORAGE_LIMIT) | (F.abs(F.col("_y")) >= STORAGE_LIMIT)),
    ]
    return step3.select(
        "*",
        numbers.store_decimal(F.col("_hole_filled"), 8, 2).alias("hole_depth_m"),
        numbers.store_decimal(F.col("_bedrock_filled"), 8, 2).alias("depth_to_bedrock_m"),
        numbers.store_decimal(F.col("_yield_filled"), 10, 2).alias("yield_m3_day"),
        numbers.store_decimal(F.col("_x"), 12, 4).alias("coord_x"),
        numbers.store_decimal(F.col("_y"), 12, 4).alias("coord_y"),
        F.least(score, F.lit(COMPLETENESS_CAP)).cast("int").alias("data_completeness_score"),
        validate.reasons(rules).alias("reasons"),
    )


PREPARED_COLUMNS = (
    "ingest_seq", "well_id", "source_name", "source_type", "county", "townland",
    "abstraction_purpose", "location_accuracy", "missing_county", "hole_depth_m",
    "depth_to_bedrock_m", "invalid_depth", "has_depth_data", "drill_year", "yield_m3_day",
    "yield_category", "has_yield_data", "coord_x", "coord_y", "has_location_data",
    "invalid_coordinates", "data_completeness_score", "reasons",
)


def prepared_first_rows(docs: DataFrame, columns=PREPARED_COLUMNS, keep_gaps: bool = False, count: str | None = None) -> DataFrame:
    """Every resolved field of the first document per cleaned id.

    Documents are resolved before the first-per-id aggregation, so that filters on derived
    columns (such as the validation reasons) sit above the aggregate and are never rewritten
    into the resolution rules; the aggregate also shuffles compact typed values instead of
    raw attribute arrays, and pre-combines a hot id inside each input task.

    With ``count``, a column of that name has each id's number of documents, and documents
    without an id are one more row that has nothing else.  Only
    ``columns`` are carried through the aggregation (the optimizer cannot prune fields of the
    picked struct), so a query that needs a few fields evaluates only their rules.
    """
    cols = ["ingest_seq", "well_id", *[c for c in columns if c not in ("ingest_seq", "well_id")]]
    ids = clean_id(docs.select("ingest_seq", "attrs", "geometry"), keep_gaps)
    resolved = resolve_documents(ids, keep_gaps).select(*cols)
    if count:
        return dedupe.count_and_first_per_key(resolved, "well_id", F.col("ingest_seq"), count).select(*cols, count)
    return dedupe.first_per_key(resolved, ["well_id"], F.col("ingest_seq")).select(*cols)


# ---- per-field views over first rows -------------------------------------------------


TEXT_COLUMNS = (
    "ingest_seq", "source_name", "source_type", "county", "townland", "abstraction_purpose",
    "location_accuracy", "missing_county",
)


def text_fields(docs: DataFrame) -> DataFrame:
    return prepared_first_rows(docs, columns=TEXT_COLUMNS).select(
        "ingest_seq", "source_name", "source_type", "county", "townland", "abstraction_purpose",
        "location_accuracy", "missing_county",
    )


def depth_ranges(docs: DataFrame) -> DataFrame:
    cols = ("ingest_seq", "hole_depth_m", "depth_to_bedrock_m", "invalid_depth", "has_depth_data")
    return prepared_first_rows(docs, columns=cols).select(*cols)


def yield_band(docs: DataFrame) -> DataFrame:
    cols = ("ingest_seq", "yield_m3_day", "yield_category", "has_yield_data")
    return prepared_first_rows(docs, columns=cols).select(*cols)


def coordinate_check(docs: DataFrame) -> DataFrame:
    cols = ("ingest_seq", "coord_x", "coord_y", "has_location_data", "invalid_coordinates")
    return prepared_first_rows(docs, columns=cols).select(*cols)


def completeness_score(docs: DataFrame) -> DataFrame:
    cols = ("ingest_seq", "data_completeness_score")
    return prepared_first_rows(docs, columns=cols).select(*cols)


def drill_year(docs: DataFrame) -> DataFrame:
    cols = ("ingest_seq", "drill_year")
    return prepared_first_rows(docs, columns=cols).select(*cols)


def validation_rejects(docs: DataFrame) -> DataFrame:
    first = prepared_first_rows(docs, columns=("reasons",))
    return first.where(F.size("reasons") > 0).select("ingest_seq", "well_id", "reasons")


# Every reason that a document can be quarantined for.
REJECT_REASONS = (
    "source_type_too_long", "county_too_long", "location_accuracy_too_long", "negative_yield",
    "yield_overflow", "coordinate_overflow",
)


def quarantine_reasons(docs: DataFrame) -> DataFrame:
    """Quarantined documents per reason; a document with several reasons counts for each."""
    reasons = validation_rejects(docs).select(F.explode("reasons").alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("docs"))
    known = docs.sparkSession.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    return known.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("docs"), F.lit(0)).cast("bigint").alias("docs")
    )


# ---- counters, batch and derived reports ----------------------------------------------


def counters_from(counted: DataFrame) -> DataFrame:
    """The ten run counters from prepared first rows with their number of ``documents``."""
    missing = F.col("well_id").isNull()
    rejected = F.size("reasons") > 0
    counters = counted.agg(
        F.sum("documents").alias("total"),
        F.count_if(~missing & ~rejected).alias("valid"),
        F.sum(F.when(missing, F.col("documents"))).alias("missing_well_id"),
        F.sum(F.when(~missing, F.col("documents") - 1)).alias("duplicates"),
        F.count_if(~missing & rejected).alias("validation_errors"),
        F.count_if("missing_county").alias("missing_county"),
        F.count_if("invalid_depth").alias("invalid_depth"),
        F.count_if("invalid_coordinates").alias("invalid_coordinates"),
        F.count_if("has_yield_data").alias("has_yield"),
        F.count_if("has_depth_data").alias("has_depth"),
    )
    return counters.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTER_COLUMNS])


COUNTER_INPUTS = (
    "missing_county", "invalid_depth", "invalid_coordinates", "has_yield_data", "has_depth_data", "reasons",
)


def transform_stats(docs: DataFrame) -> DataFrame:
    return counters_from(prepared_first_rows(docs, columns=COUNTER_INPUTS, count="documents"))


def quality_rate(docs: DataFrame) -> DataFrame:
    return transform_stats(docs).select(
        "total", "valid", numbers.safe_pct(F.col("valid"), F.col("total")).alias("quality_pct")
    )


def stored_id(c: Column) -> Column:
    return text.cut(c, ID_LENGTH)


def batch_from(prepared: DataFrame, processed_at: Column) -> DataFrame:
    """Valid first rows keyed by stored id, the last document winning, in mart columns."""
    valid = prepared.where(F.size("reasons") == 0).withColumn("well_id", stored_id(F.col("well_id")))
    cols = [c for c in MART_COLUMNS if c not in ("id", "processed_at")]
    last = dedupe.last_per_key(valid.select("ingest_seq", *cols), ["well_id"], F.col("ingest_seq"))
    return last.select(*cols, processed_at.cast("timestamp").alias("processed_at"))


GAP_AWARE_COLUMNS = (
    "well_id", "source_type", "county", "townland", "hole_depth_m", "depth_to_bedrock_m", "drill_year",
    "yield_m3_day", "coord_x", "coord_y", "data_completeness_score",
)


def gap_aware_records(docs: DataFrame) -> DataFrame:
    """The rows a refresh would load, with gaps kept as gaps: NULL measures, and scores of what is really there."""
    return batch_from(prepared_first_rows(docs, keep_gaps=True), F.lit(None)).select(*GAP_AWARE_COLUMNS)


MERGED_FIELDS = ("source_type", "county", "townland", "hole_depth_m", "depth_to_bedrock_m", "drill_year", "yield_m3_day")


def merged_documents(docs: DataFrame) -> DataFrame:
    """One record per cleaned id: each field from the id's first document that has a valid value for it.

    Coordinates are taken as a pair, and only inside the national grid.  ``filled`` names
    the fields that the first document left open.
    """
    resolved = resolve_documents(clean_id(docs.select("ingest_seq", "attrs", "geometry"), keep_gaps=True), keep_gaps=True)
    valid = {c: F.col(c) for c in MERGED_FIELDS} | {
        "source_type": F.when(F.length("_source_type") <= SOURCE_TYPE_MAX, F.col("_source_type")),
        "county": F.when(F.length("_county") <= COUNTY_MAX, F.col("_county")),
        "yield_m3_day": F.when((F.col("_yield_any") >= 0) & (F.col("_yield_any") < STORAGE_LIMIT), F.col("yield_m3_day")),
        "_place": F.when(F.col("has_location_data"), F.struct("coord_x", "coord_y")),
    }
    values = resolved.select("well_id", "ingest_seq", *[v.alias(c) for c, v in valid.items()])
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.struct("ingest_seq", F.col(c).alias("value")))) for c in valid}
    merged = values.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("docs"), F.min("ingest_seq").alias("_first"), *[v.alias(c) for c, v in first.items()]
    )
    source = {c: F.col(c) for c in MERGED_FIELDS} | {"coord_x": F.col("_place"), "coord_y": F.col("_place")}
    later = [F.when(source[c]["ingest_seq"] > F.col("_first"), F.lit(c)) for c in sorted(source)]
    return merged.where(F.col("well_id").isNotNull()).select(
        "well_id",
        "docs",
        *[F.col(c)["value"].alias(c) for c in MERGED_FIELDS],
        *[F.col("_place")["value"][c].alias(c) for c in ("coord_x", "coord_y")],
        F.array_compact(F.array(*later)).alias("filled"),
    )


def truncated_id_collisions(docs: DataFrame) -> DataFrame:
    first = first_ids(docs).select(stored_id(F.col("well_id")).alias("stored_id"), "ingest_seq")
    grouped = first.groupBy("stored_id").agg(
        F.count(F.lit(1)).alias("docs"), F.max("ingest_seq").alias("winner_seq")
    )
    return grouped.where(F.col("docs") >= 2)


def raw_top_counties(docs: DataFrame, n: int = 10) -> DataFrame:
    from stratum.operators.stats import group_counts, top_k

    first = prepared_first_rows(docs, columns=("county", "reasons"))
    valid = first.where(F.size("reasons") == 0).select(stored_id(F.col("well_id")).alias("well_id"), "ingest_seq", "county")
    stored = dedupe.last_per_key(valid, ["well_id"], F.col("ingest_seq"))
    counts = group_counts(stored, "county", "wells")
    return top_k(counts, [F.col("wells").desc(), F.col("county").asc()], n)


# ---- the mart job -----------------------------------------------------------------------


def run_time(value: dt.datetime | None = None) -> Column:
    ts = value or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return F.lit(ts).cast("timestamp")


def merge_into_mart(mart: DataFrame, batch: DataFrame) -> DataFrame:
    return merge.upsert(mart, batch, ["well_id"], id_col="id", columns=MART_COLUMNS)


def merge_batch(
    spark: SparkSession,
    mart_root: str,
    batch: DataFrame,
    processed_at: dt.datetime | None = None,
    initial_mart: DataFrame | None = None,
) -> DataFrame:
    """Upsert mart-shaped ``batch`` rows into the snapshot mart at ``mart_root``.

    A batch ``id`` column, if any, is ignored: stored rows keep theirs and new wells get
    fresh ones.  Every batch row is stamped with the run time.  The merged table is written
    as a new version and becomes current only after the write succeeds.
    """
    table = SnapshotTable(spark, mart_root)
    table.ensure(MART_SCHEMA if initial_mart is None else initial_mart.select(*MART_COLUMNS))
    cols = [c for c in MART_COLUMNS if c not in ("id", "processed_at")]
    stamped = batch.select(*cols, run_time(processed_at).alias("processed_at"))
    return table.update(lambda stored: merge_into_mart(stored, stamped))


def refresh_mart(
    spark: SparkSession,
    docs: DataFrame,
    mart_root: str,
    work_folder: str,
    processed_at: dt.datetime | None = None,
    initial_mart: DataFrame | None = None,
) -> DataFrame:
    """Transform staged documents and upsert them into the snapshot mart at ``mart_root``.

    Writes, under ``work_folder``, the prepared first rows (a lineage cut every output
    derives from), the quarantine with reasons and the counters; then publishes a new mart
    version.  Stops without touching the mart when no record survives.
    """
    table = SnapshotTable(spark, mart_root)
    table.ensure(MART_SCHEMA if initial_mart is None else initial_mart.select(*MART_COLUMNS))
    prepared_path = f"{work_folder}/prepared"
    prepared_first_rows(docs, count="documents").write.mode("errorifexists").parquet(prepared_path)
    counted = spark.read.parquet(prepared_path)
    prepared = counted.where("well_id is not null")
    prepared.where(F.size("reasons") > 0).select("ingest_seq", "well_id", "reasons").write.mode(
        "errorifexists"
    ).parquet(f"{work_folder}/quarantine")
    counters_path = f"{work_folder}/counters"
    counters_from(counted).write.mode("errorifexists").parquet(counters_path)
    if spark.read.parquet(counters_path).first()["valid"] == 0:
        return table.read()
    batch = batch_from(prepared, run_time(processed_at))
    return table.update(lambda stored: merge_into_mart(stored, batch))


# ---- (spark, root) entry points ------------------------------------------------------


def docs_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "well_docs")


def wells_id_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return id_dedupe(docs_of(spark, root))


def wells_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return text_fields(docs_of(spark, root))


def wells_depth_ranges(spark: SparkSession, root: str) -> DataFrame:
    return depth_ranges(docs_of(spark, root))


def wells_yield_band(spark: SparkSession, root: str) -> DataFrame:
    return yield_band(docs_of(spark, root))


def wells_coordinate_check(spark: SparkSession, root: str) -> DataFrame:
    return coordinate_check(docs_of(spark, root))


def wells_completeness_score(spark: SparkSession, root: str) -> DataFrame:
    return completeness_score(docs_of(spark, root))


def wells_drill_year(spark: SparkSession, root: str) -> DataFrame:
    return drill_year(docs_of(spark, root))


def wells_validation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return validation_rejects(docs_of(spark, root))


def wells_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_reasons(docs_of(spark, root))


def wells_transform_stats(spark: SparkSession, root: str) -> DataFrame:
    return transform_stats(docs_of(spark, root))


def wells_quality_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality_rate(docs_of(spark, root))


def wells_truncated_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return truncated_id_collisions(docs_of(spark, root))


def wells_raw_top_counties(spark: SparkSession, root: str) -> DataFrame:
    return raw_top_counties(docs_of(spark, root))


def wells_gap_aware_records(spark: SparkSession, root: str) -> DataFrame:
    return gap_aware_records(docs_of(spark, root))


def wells_merged_documents(spark: SparkSession, root: str) -> DataFrame:
    return merged_documents(docs_of(spark, root))


def wells_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a copy of the given mart from the given staged documents, in a new run folder."""
    folder = new_run_folder(spark, "wells-mart")
    return refresh_mart(
        spark,
        docs_of(spark, root),
        f"{folder}/mart",
        f"{folder}/work",
        initial_mart=read_table(spark, root, "well_mart"),
    )
