-- What the two runs load into one raw table; $1 is its routing column.
SELECT line_text AS raw_data, file_name, run_time AS loaded_at
FROM {{classified_lines}} WHERE kind = 'good' AND seen AND $1
