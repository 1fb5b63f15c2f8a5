-- The documents of the raw table $1 as typed columns.
SELECT
    {{to_integer id_text}} AS customer_id, name, email, city, country,
    {{to_time time_text}} AS updated_at, file_name, loaded_at
FROM (
    SELECT
        raw_data ->> '$.customer_id' AS id_text,
        raw_data ->> '$.name' AS name,
        raw_data ->> '$.email' AS email,
        raw_data ->> '$.location.city' AS city,
        raw_data ->> '$.location.country' AS country,
        raw_data ->> '$.updated_at' AS time_text,
        file_name,
        loaded_at
    FROM $1
)
