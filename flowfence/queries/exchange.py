"""Queries for ingesting database dumps and feeds, and for importing and exporting result files."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.functions.text import GAP_PATTERN
from flowfence.jobs import exchange
from flowfence.jobs.upkeep import merge_delivery
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import LATEST_MESSAGES_CTE, findings_cte
from flowfence.queries.inputs import get_table_path, create_writable_copy
from flowfence.sources.result_files import read_result_files

_SECONDS_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MICROS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"

# Each field type is a (validation regex, SQL cast template) pair; ``{}`` is the raw value.
_ID_FIELD = ("[0-9]{1,18}", "try_cast({} AS BIGINT)")
_TIMESTAMP_FIELD = (_SECONDS_PATTERN + "[.][0-9]{6}", "try_cast({} AS TIMESTAMP)")
_DECIMAL_FIELD = ("[0-9]{1,9}([.][0-9]+)?", "try_cast({} AS FLOAT)")
_BOOLEAN_FIELD = ("true|false", "try_cast({} AS BOOLEAN)")
_GAP_FIELD = (
    GAP_PATTERN,
    """list_sum(list_transform(
        list_zip(regexp_extract_all({}, '[0-9]+')[3:], [8640000, 360000, 6000, 100, 1]),
        lambda pair: pair[1]::BIGINT * pair[2] * 10000))::BIGINT""",
)


def _parse_lines_sql(
    lines_sql: str, separator: str, null: str, **fields: tuple[str, str]
) -> str:
    """Build SQL that parses the rows of ``lines_sql`` into ``line_id``, ``is_valid`` and one column per field."""
    select_exprs = []
    checks = [f"len(f) = {len(fields)}"]
    for position, (name, (pattern, cast_template)) in enumerate(
        fields.items(), start=1
    ):
        raw_expr = f"f[{position}]"
        select_exprs.append(
            f"IF(regexp_full_match({raw_expr}, '{pattern}'), {cast_template.format(raw_expr)}, NULL) AS {name}"
        )
        checks.append(f"({raw_expr} = '{null}' OR {name} IS NOT NULL)")
    return f"""
SELECT line_id, is_valid, {", ".join(f"CASE WHEN is_valid THEN {n} END AS {n}" for n in fields)}
FROM (
    SELECT line_id, {", ".join(select_exprs)}, {" AND ".join(checks)} AS is_valid
    FROM (SELECT line_id, string_split(line_text, '{separator}') AS f FROM ({lines_sql}))
)"""


def load_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from the dump and return the parse result for each data line."""
    dump_path = get_table_path(data_dir, "dump_lines")
    parsed_lines = exchange.load_dump(
        spark, dump_path, create_scratch_path(spark), create_scratch_path(spark)
    )
    return parsed_lines.drop("file_name")


LOAD_DUMP_SQL = _parse_lines_sql(
    r"""
    SELECT *, line_text LIKE 'COPY %' OR line_text = '\.' AS is_marker FROM dump_lines
    QUALIFY NOT is_marker AND last_value(CASE WHEN is_marker THEN line_text END IGNORE NULLS)
        OVER (PARTITION BY file_name ORDER BY line_id) LIKE 'COPY public.traffic %'
    """,
    separator="\t",
    null="\\N",
    detector_id=_ID_FIELD,
    starttime=(_SECONDS_PATTERN + "([.][0-9]{1,6})?", "try_cast({} AS TIMESTAMP)"),
    vehicle_count=("-?[0-9]{1,5}", "try_cast({} AS SMALLINT)"),
)


def dump_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from dump ingestion to file export and read the exported findings back."""
    exported_findings = exchange.dump_to_findings(
        spark, get_table_path(data_dir, "dump_lines"), create_scratch_path(spark)
    )
    return exported_findings.select(
        "detector_id", "starttime", "abs_diff", "r2", "is_potential"
    )


DUMP_TO_FINDINGS_SQL = f"""
WITH loaded AS ({LOAD_DUMP_SQL}), {findings_cte("loaded")}
SELECT detector_id, starttime, abs_diff, r2::FLOAT AS r2, is_potential FROM findings
"""


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the readings table and return the result."""
    readings_path = create_writable_copy(spark, data_dir, "traffic")
    return merge_delivery(
        spark,
        get_table_path(data_dir, "traffic_feed"),
        readings_path,
        create_scratch_path(spark),
    )


MERGE_FEED_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT *, 'kept' AS action FROM traffic ANTI JOIN latest USING (detector_id, starttime)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN traffic USING (detector_id, starttime)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN traffic USING (detector_id, starttime)
"""


def time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings for replay, globally sorted by timestamp, and return the exported rows."""
    return exchange.export_in_time_order(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


TIME_ORDERED_EXPORT_SQL = """
SELECT row_number() OVER w AS row_no, (row_number() OVER w + 999) // 1000 AS chunk_no, *
FROM traffic WHERE detector_id IS NOT NULL
WINDOW w AS (ORDER BY starttime NULLS LAST, detector_id, vehicle_count NULLS LAST)
"""


def export_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export findings to CSV and read them back with timestamps, flags and gaps as raw strings."""
    output_path = create_scratch_path(spark)
    exchange.export_findings(
        spark, get_table_path(data_dir, "past_findings"), output_path
    )
    schema = """checked_detector_id BIGINT, time_text STRING, traffic_difference INT, r2_fit FLOAT,
        flag_text STRING, gap_text STRING, insert_text STRING"""
    return read_result_files(spark, output_path, schema)


EXPORT_FINDINGS_CSV_SQL = f"""
SELECT checked_detector_id, strftime(measurement_start_time, '{_MICROS_FORMAT}') AS time_text,
    traffic_difference, r2_fit, is_potential::VARCHAR AS flag_text,
    CASE WHEN gap_micros >= 0 THEN printf('0 years 0 mons %d days %d hours %d mins %d.%02d secs',
        s // 86400, s // 3600 % 24, s // 60 % 60, s % 60, gap_micros // 10000 % 100)
    END AS gap_text,
    strftime(insert_dt, '{_MICROS_FORMAT}') AS insert_text
FROM (SELECT *, gap_micros // 1000000 AS s FROM past_findings)
"""


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run ledger to CSV and read it back with timestamps and flags as raw strings."""
    output_path = create_scratch_path(spark)
    exchange.export_ledger(spark, get_table_path(data_dir, "run_ledger"), output_path)
    schema = """checked_detector_id BIGINT, duration_in_seconds FLOAT, insert_text STRING,
        total_text STRING"""
    return read_result_files(spark, output_path, schema)


EXPORT_LEDGER_CSV_SQL = f"""
SELECT checked_detector_id, duration_in_seconds,
    strftime(insert_dt, '{_MICROS_FORMAT}') AS insert_text, is_total_duration::VARCHAR AS total_text
FROM run_ledger
"""


def import_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import findings from CSV and return the parse result for each line."""
    source_path = get_table_path(data_dir, "result_lines")
    work_dir = create_scratch_path(spark)
    parsed_lines = exchange.import_findings(
        spark, source_path, f"{work_dir}/findings", f"{work_dir}/quarantine"
    )
    return parsed_lines.drop("file_name")


IMPORT_FINDINGS_CSV_SQL = _parse_lines_sql(
    "SELECT * FROM result_lines WHERE file_name LIKE 'findings%'",
    separator=",",
    null="",
    checked_detector_id=_ID_FIELD,
    measurement_start_time=_TIMESTAMP_FIELD,
    traffic_difference=("[0-9]{1,9}", "try_cast({} AS INTEGER)"),
    r2_fit=_DECIMAL_FIELD,
    is_potential=_BOOLEAN_FIELD,
    gap_micros=_GAP_FIELD,
    insert_dt=_TIMESTAMP_FIELD,
)


def import_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import run ledgers from CSV and return the parse result for each line."""
    source_path = get_table_path(data_dir, "result_lines")
    work_dir = create_scratch_path(spark)
    parsed_lines = exchange.import_ledger(
        spark, source_path, f"{work_dir}/ledger", f"{work_dir}/quarantine"
    )
    return parsed_lines.drop("file_name")


IMPORT_LEDGER_CSV_SQL = _parse_lines_sql(
    "SELECT * FROM result_lines WHERE file_name LIKE 'ledger%'",
    separator=",",
    null="",
    checked_detector_id=_ID_FIELD,
    duration_in_seconds=_DECIMAL_FIELD,
    insert_dt=_TIMESTAMP_FIELD,
    is_total_duration=_BOOLEAN_FIELD,
)
