-- One row per element of the items array of each document in the raw table $1.
SELECT *, unnest(elements) AS item, CAST(unnest(range(len(elements))) AS INTEGER) AS line_no
FROM (SELECT *, json_extract(raw_data, '$.items[*]') AS elements FROM $1)
