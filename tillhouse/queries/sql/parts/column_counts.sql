-- Position, rows and nulls of each column of the table $1.
SELECT
    column_name, CAST(row_number() OVER () AS INTEGER) AS position, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM $1)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
