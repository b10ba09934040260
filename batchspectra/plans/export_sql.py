"""DuckDB SQL for the queries on the CSV export."""

from batchspectra.plans.shared_sql import (
    batch_context,
    with_serving_values,
    utc_timestamp,
)
from batchspectra.schemas import PROCESS_TYPES

_IS_NUMBER = r"""coalesce(
    regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(cell AS DOUBLE)), false)"""

_IS_INTEGER = (
    "(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)"
)

_PROCESS_VALUES = ", ".join(
    f"TRY_CAST(cells[{position}] AS {data_type.simpleString()}) AS {name}"
    for position, (name, data_type) in enumerate(PROCESS_TYPES.items(), 1)
)

WITH_LANDED = f"""
WITH split AS (
    SELECT *,
           [nullif(nullif(trim(c, ' '), ''), 'NaN') FOR c IN string_split(line_text, ',')] AS cells
    FROM export_lines),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN starts_with(line_text, 'Time (h)') THEN 'header'
        WHEN len(cells) < 1762 THEN 'too_few_cells'
        WHEN len(cells) > 1762 THEN 'too_many_cells'
        WHEN len([cell FOR cell IN cells IF cell IS NOT NULL AND NOT {_IS_NUMBER}]) > 0
          OR len([cell FOR cell IN cells[7:12] IF cell IS NOT NULL AND NOT {_IS_INTEGER}]) > 0
        THEN 'bad_value'
        ELSE 'good' END AS status
    FROM split),
landed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, file_name, line_no,
           {_PROCESS_VALUES}, TRY_CAST(cells AS DOUBLE[]) AS numbers
    FROM checked WHERE status = 'good')
"""

VALIDATE_EXPORT = f"""{WITH_LANDED}
SELECT file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM checked GROUP BY ALL
"""

INFER_EXPORT_SCHEMA = f"""{WITH_LANDED},
typed AS (
    SELECT file_name, "position", cell, {_IS_INTEGER} AS is_integer,
           CASE WHEN {_IS_NUMBER} THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM (SELECT file_name, CAST(unnest(range(1762)) AS INT) AS "position", unnest(cells) AS cell
          FROM checked WHERE status IN ('good', 'bad_value'))),
profile AS (
    SELECT "position", file_name,
           count(*) - count(cell) AS n_missing, count(cell) - count(number) AS n_text,
           min(number) AS min_value, max(number) AS max_value,
           CASE WHEN count(cell) > count(number) THEN 'string'
                WHEN bool_and(is_integer) FILTER (cell IS NOT NULL) THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM typed GROUP BY GROUPING SETS (("position"), ("position", file_name))),
header AS (
    SELECT string_split(line_text, ',') AS names FROM checked WHERE status = 'header'
    ORDER BY file_name, line_no LIMIT 1)
SELECT "position", (SELECT names FROM header)["position" + 1] AS column_name, inferred_type,
       n_missing, n_text, min_value, max_value,
       (SELECT CAST(count(DISTINCT f.inferred_type) AS INT) FROM profile f
        WHERE f."position" = p."position" AND f.file_name IS NOT NULL) AS n_file_types
FROM profile p WHERE file_name IS NULL
"""

ASSIGN_ROW_IDS = f"{WITH_LANDED} SELECT id, file_name, line_no FROM landed"

CSV_TO_PARQUET = f"""{WITH_LANDED}
SELECT * EXCLUDE (line_no, numbers), numbers[13:] AS intensities FROM landed
"""

INGEST_BY_HEADER = f"""
WITH lines AS (FROM export_lines WHERE trim(line_text, ' ') <> ''),
headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header, string_split(header, ',') AS names
    FROM lines GROUP BY file_name),
accepted AS MATERIALIZED (
    FROM headers WHERE list_contains(names, 'Time (h)') AND NOT list_contains(names, '')
                   AND list_unique(names) = len(names)),
split AS (
    SELECT *,
           [nullif(nullif(trim(c, ' '), ''), 'NaN') FOR c IN string_split(line_text, ',')] AS cells
    FROM lines JOIN accepted USING (file_name) WHERE line_text <> header),
landed AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, names, cells FROM split
    WHERE len(cells) = len(names)
      AND len([cell FOR cell IN cells IF cell IS NOT NULL AND NOT {_IS_NUMBER}]) = 0),
totals AS (
    SELECT column_name, count(*) AS n_values, sum(value) AS value_sum,
           first(id ORDER BY value DESC, id) AS peak_id
    FROM (SELECT id, unnest(names) AS column_name, unnest(TRY_CAST(cells AS DOUBLE[])) AS value
          FROM landed)
    WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, count(*) AS n_files, coalesce(n_values, 0) AS n_values,
       coalesce(value_sum, 0) AS value_sum, peak_id
FROM (SELECT unnest(names) AS column_name FROM accepted) LEFT JOIN totals USING (column_name)
GROUP BY ALL
"""

RANGE_CUT = f"""{WITH_LANDED}
SELECT file_name, line_no, [coalesce(x, 0) FOR x IN numbers[351:1750]] AS intensities,
       CAST(1400 - list_count(numbers[351:1750]) AS INT) AS n_filled
FROM landed WHERE raman_recorded = 1
"""

INGEST_EXPORT = f"""{WITH_LANDED}
SELECT id, time_h, penicillin_g_l, batch_id, CAST(list_count(numbers[13:]) AS INT) AS n_channels,
       coalesce(list_sum(numbers[13:]), 0) AS channel_sum
FROM landed
"""

INGEST_AND_BACKFILL = f"""{WITH_LANDED},
joined AS (
    SELECT *, sample_ts BETWEEN {utc_timestamp("2025-03-09 00:00:00")} AND {utc_timestamp("2025-03-11 00:00:00")} AS due
    FROM {batch_context("landed")} JOIN {with_serving_values("landed")} USING (id))
SELECT batch_number, count(*) AS n_rows, min(id) AS first_id,
       min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
       count(*) FILTER (due) AS n_sample_rows, count(*) FILTER (due) AS n_raman_rows,
       coalesce(sum(penicillin_concentration_g_l) FILTER (due), 0) AS concentration_sum,
       count(*) FILTER (due AND fault_flag = 1) AS n_flagged
FROM joined GROUP BY batch_number
"""
